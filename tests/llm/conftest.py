"""Shared fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def supplied_rows(medium_dir):
    """Return `(doc_id, text)` tuples for the documents in the medium dataset."""
    table = pq.read_table(f"{medium_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values(), strict=True))
