"""Feed parsing, change labels, one-day merges and warehouse jobs equal their DuckDB statements."""

import pytest

from starload import jobs
from starload.plans import quality
from starload.sources import customer_feed
from tests.oracle import data_root, duckdb_rows


def test_fact_preview_matches_duckdb(spark):
    root = data_root("sf0.01")
    got = [tuple(r) for r in jobs.fact_preview(spark, root).collect()]
    _, expected = duckdb_rows(quality.FACT_PREVIEW_SQL, root)
    assert got == [tuple(e) for e in expected]
