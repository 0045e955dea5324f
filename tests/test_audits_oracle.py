"""Raw-rental audits and warehouse checks equal their DuckDB statements."""

import pytest

from starload import jobs
from starload.plans import facts, quality
from tests.oracle import assert_same, data_root, duckdb_rows

CASES = {
    "rental_measures": (jobs.rental_measures, facts.RENTAL_MEASURES_SQL),
    "rental_key_resolution": (jobs.rental_key_resolution, facts.RENTAL_KEY_RESOLUTION_SQL),
    "rentals_fact_build": (jobs.rentals_fact_build, facts.RENTALS_FACT_BUILD_SQL),
    "unresolved_key_counts": (jobs.unresolved_key_counts, facts.UNRESOLVED_KEY_COUNTS_SQL),
    "load_row_counts": (jobs.load_row_counts, facts.LOAD_ROW_COUNTS_SQL),
    "rental_rejects": (jobs.rental_rejects, facts.RENTAL_REJECTS_SQL),
    "business_rule_check": (jobs.business_rule_check, facts.BUSINESS_RULE_CHECK_SQL),
    "revenue_reconciliation": (jobs.revenue_reconciliation, facts.REVENUE_RECONCILIATION_SQL),
    "unmatched_cars": (jobs.unmatched_cars, quality.UNMATCHED_CARS_SQL),
    "late_rentals": (jobs.late_rentals, quality.LATE_RENTALS_SQL),
    "batch_volume_trend": (jobs.batch_volume_trend, quality.BATCH_VOLUME_TREND_SQL),
    "duplicate_rental_ids": (jobs.duplicate_rental_ids, quality.DUPLICATE_RENTAL_IDS_SQL),
    "amount_corrections": (jobs.amount_corrections, quality.AMOUNT_CORRECTIONS_SQL),
    "key_constraint_check": (jobs.key_constraint_check, quality.KEY_CONSTRAINT_CHECK_SQL),
    "foreign_key_check": (jobs.foreign_key_check, quality.FOREIGN_KEY_CHECK_SQL),
    "loaded_fact_dedup": (lambda s, r: quality.loaded_fact_dedup(s.read.parquet(r + "/loaded_rentals.parquet")),
                          quality.LOADED_FACT_DEDUP_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, scale):
    job, sql = CASES[name]
    root = data_root(scale)
    got = job(spark, root)
    cols, expected = duckdb_rows(sql, root)
    assert got.columns == cols, (got.columns, cols)
    assert_same([tuple(r) for r in got.collect()], expected)
