"""Revenue earned over the days a rental covers."""

import datetime as dt

import pytest

from starload import jobs
from starload.plans import earned
from starload.schemas import RENTALS_FACT_STORED
from tests.oracle import assert_same, data_root, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_duckdb(spark, scale):
    columns, expected = duckdb_rows(earned.EARNED_REVENUE_BY_MONTH_SQL, data_root(scale))
    got = jobs.earned_revenue_by_month(spark, data_root(scale))
    assert got.columns == columns
    assert_same([tuple(r) for r in got.collect()], expected)


def _rentals(spark, rows):
    """Made-up fact rows from (start_date_key, days, total)."""
    values = [{"rental_id": "r", "start_date_key": key, "rental_duration_days": days, "total_rental_amount": total} for key, days, total in rows]
    return spark.createDataFrame([tuple(v.get(f.name) for f in RENTALS_FACT_STORED.fields) for v in values], RENTALS_FACT_STORED)


def test_cents_left_over_go_to_the_first_days(spark):
    calendar = spark.createDataFrame([(1, dt.date(2025, 1, 30)), (2, dt.date(2025, 1, 31))], "date_key int, date date")
    rows = [(1, 4, 0.07), (1, 4, -0.07), (1, 4, -0.07), (2, 0, 5.0), (2, -3, 1.0), (2, None, 1.0), (2, 60, None), (3, 2, 99.0)]
    got = {r.month_start.month: (r.billed, r.earned, r.deferred) for r in earned.earned_revenue_by_month(_rentals(spark, rows), calendar).collect()}
    # Four days share 7 cents as 2, 2, 2 and 1; two of them are in January.
    assert got == {1: (6.93, 6.96, -0.03), 2: (0.0, -0.03, 0.0), 3: (0.0, 0.0, 0.0)}
    assert earned.earned_revenue_by_month(_rentals(spark, rows).limit(0), calendar).count() == 0


def test_everything_billed_is_earned(spark):
    rows = jobs.earned_revenue_by_month(spark, data_root("sf0.01")).orderBy("month_start").collect()
    assert sum(r.billed for r in rows) == pytest.approx(sum(r.earned for r in rows), abs=0.01)
    assert rows[-1].deferred == 0
