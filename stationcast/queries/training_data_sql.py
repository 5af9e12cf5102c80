"""DuckDB SQL equivalents of the queries in `training_data`."""

from stationcast.queries.common_sql import (
    ALL_INPUTS_JOIN,
    NUMBERED_CTE,
    USABLE_CTE,
    number,
    quantile_sql,
    time_cutoff_sql,
    trim_and_split_cte,
    union_all,
)
from stationcast.schema import MODEL_INPUTS


def _scaling_sql(constant_feature_value: float, centre: str, spread: str) -> str:
    """Build a query that scales the features of all usable rows.

    In `centre` and `spread`, `{x}` is a placeholder for a feature's training values.
    """

    def build_scaled_column(name: str) -> str:
        train_expr = f"if(split_name = 'train', {name}, NULL)"
        scaled_expr = f"({name} - {centre.format(x=train_expr)}) / ({spread.format(x=train_expr)})"
        return f"if(min({train_expr}) OVER () = max({train_expr}) OVER (), {constant_feature_value}, {scaled_expr}) AS {name}"

    return f"""
WITH {USABLE_CTE}
SELECT split_name, station, date_ts, tmp, {", ".join(map(build_scaled_column, MODEL_INPUTS))} FROM usable"""


SPLIT_TRAIN_TEST = f"""
WITH {trim_and_split_cte("clean_features")}
SELECT station, date_ts, tmp, split_name FROM sides"""

SPLIT_WITH_TRAIN_ONLY_TRIM = f"""
WITH sides AS (
    SELECT station, date_ts, tmp,
        if(epoch_us(date_ts) <= {time_cutoff_sql("clean_features")}, 'train', 'test') AS split_name
    FROM clean_features
),
train AS (SELECT * FROM sides WHERE split_name = 'train')
SELECT *, tmp BETWEEN {quantile_sql("train", "tmp", 5)} AND {quantile_sql("train", "tmp", 95)} AS kept
FROM sides"""

CHRONOLOGICAL_INDEX = f"""
WITH {NUMBERED_CTE}
SELECT station, date_ts, row_idx FROM numbered"""

STRIDE_SAMPLE = f"""
WITH {NUMBERED_CTE}
SELECT row_idx, station, date_ts, tmp FROM numbered WHERE row_idx % 1000 = 0"""

PREFIX_FOLDS = f"""
WITH {NUMBERED_CTE}
SELECT fold, station, date_ts, if(fold = own_fold, 'validation', 'train') AS side
FROM numbered JOIN (SELECT DISTINCT own_fold AS fold FROM numbered) ON own_fold <= fold"""

EARLIEST_ROWS = union_all(
    [
        f"""SELECT '{split_name}' AS split_name,
    row_number() OVER (ORDER BY date_ts, station) - 1 AS row_idx, station, date_ts, tmp
FROM {split_name}_features QUALIFY row_idx < {limit}"""
        for split_name, limit in [("train", 1000), ("test", 50)]
    ]
)

NUMERIC_FEATURE_PROFILE = f"""
WITH typed AS (SELECT * REPLACE ({number("elevation")} AS elevation) FROM train_features)
SELECT feature, count(x) AS n_values, count(station) - count(x) AS n_null, min(x) AS min_value,
    max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS std_value
FROM typed UNPIVOT INCLUDE NULLS (x FOR feature IN ({", ".join(MODEL_INPUTS)}))
{ALL_INPUTS_JOIN}
GROUP BY feature"""

MINMAX_SCALE_FEATURES = _scaling_sql(
    0.5, "min({x}) OVER ()", "max({x}) OVER () - min({x}) OVER ()"
)

STANDARD_SCALE_FEATURES = _scaling_sql(
    0.0, "avg({x}) OVER ()", "stddev_samp({x}) OVER ()"
)

FEATURE_RANGE_DRIFT = f"""
WITH {USABLE_CTE},
fitted AS (
    SELECT feature, min(x) AS train_min, max(x) AS train_max, avg(x) AS centre,
        stddev_samp(x) AS spread
    FROM inputs WHERE split_name = 'train' GROUP BY feature
)
SELECT feature, train_min, train_max,
    count(*) FILTER (x < train_min - 1e-9) AS n_below,
    count(*) FILTER (x > train_max + 1e-9) AS n_above,
    CASE WHEN train_min < train_max THEN (avg(x) FILTER (split_name = 'test') - centre) / spread END
        AS mean_shift
FROM inputs {ALL_INPUTS_JOIN} LEFT JOIN fitted USING (feature)
GROUP BY feature, train_min, train_max, centre, spread"""

LABEL_LEAK_AUDIT = union_all(
    [
        f"""SELECT '{table_name}' AS source_table, '{formula}' AS formula, count(*) AS n_rows,
    count(*) FILTER (e = 0) AS n_recovered, avg(e) AS mean_error, max(e) AS max_error,
    coalesce(max(e) = 0, false) AS leaks
FROM (SELECT abs({reconstructed_label} - tmp) AS d, if(d <= 1e-6, 0, d) AS e FROM {table_name})"""
        for table_name in ("clean_features", "train_features", "test_features")
        for formula, reconstructed_label in [
            ("lag", "tmp_lag1"),
            ("speed", "tmp_lag1 + dt_min * time_speed"),
            ("full", "tmp_lag1 + dt_min * (time_speed - time_a * dt_min)"),
        ]
    ]
)
