"""Tests that each analysis with a SQL equivalent matches DuckDB on typical, edge-case and empty data."""

import pytest

from stationcast.queries import (
    diagnostics,
    diagnostics_sql,
    features,
    features_sql,
    live,
    live_sql,
    models,
    models_sql,
    screening,
    screening_sql,
    training_data,
    training_data_sql,
)
from tests.support.compare import assert_same_rows, run_sql

SQL_MODULES = {
    screening: screening_sql,
    features: features_sql,
    training_data: training_data_sql,
    models: models_sql,
    diagnostics: diagnostics_sql,
    live: live_sql,
}
SQL_CASES = [
    pytest.param(getattr(query_module, name.lower()), sql, id=name.lower())
    for query_module, sql_module in SQL_MODULES.items()
    for name, sql in vars(sql_module).items()
    if name.isupper() and hasattr(query_module, name.lower())
]


@pytest.mark.parametrize(("analysis", "sql"), SQL_CASES)
def test_analysis_matches_reference_sql(spark, any_dir, empty_dir, analysis, sql):
    if analysis is models.blend_weight_search and any_dir == empty_dir:
        with pytest.raises(ValueError, match="no fold can be scored"):
            analysis(spark, any_dir)
    else:
        assert_same_rows(analysis(spark, any_dir), run_sql(sql, any_dir))
