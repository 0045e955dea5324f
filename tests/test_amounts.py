"""Restated revenue and implausible amounts."""

import datetime as dt
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starload import jobs
from starload.plans import amounts
from starload.schemas import RENTAL_RECORD
from tests.oracle import assert_same, data_root, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.revenue_restatements, amounts.REVENUE_RESTATEMENTS_SQL),
                                      (jobs.implausible_amounts, amounts.IMPLAUSIBLE_AMOUNTS_SQL)])
def test_matches_duckdb(spark, job, sql, scale):
    root = data_root(scale)
    columns, expected = duckdb_rows(sql, root)
    got = job(spark, root)
    assert got.columns == columns
    assert_same([tuple(r) for r in got.collect()], expected)


def _rental(rental_id, day, start, amount, quantity=1, make="Ford", model="Ka"):
    """A made-up raw rental of a batch in July 2025."""
    batch = dt.date(2025, 7, day)
    return (rental_id, "C1", (make, model, 2020), (start, "2025-07-30"), ("A", "B"), amount, quantity, batch,
            dt.datetime(2025, 7, day, 12))


def test_a_correction_moves_revenue_at_its_own_batch(spark):
    rows = [_rental("r1", 1, "2025-06-30", 10.0), _rental("r1", 3, "2025-07-02", 12.345), _rental("r2", 2, "2025-07-01", 5.0),
            _rental("r2", 2, "2025-07-01", 5.0), _rental("", 4, "2025-07-01", 99.0), _rental(None, 4, "2025-07-01", 99.0),
            _rental("r3", 4, "2025-02-30", 99.0), _rental("r4", 4, "2025-07-01", None), _rental("r5", 4, None, 1.0)]
    raw = spark.createDataFrame(rows, RENTAL_RECORD)
    got = {(r.batch_date.day, r.month_start.month): (r.rentals, r.revenue, r.change) for r in amounts.revenue_restatements(raw).collect()}
    assert got == {(1, 6): (1, 10.0, 10.0), (2, 6): (1, 10.0, 0.0), (3, 6): (0, 0.0, -10.0), (4, 6): (0, 0.0, 0.0),
                   (2, 7): (1, 5.0, 5.0), (3, 7): (2, 17.35, 12.35), (4, 7): (2, 17.35, 0.0)}
    assert amounts.revenue_restatements(raw.limit(0)).count() == 0


def test_medians_are_exact_also_between_close_values(spark):
    groups = {"even": [1.0, 2.0, 3.0, 4.0], "close": [100.0 + i / 1000 for i in range(501)] * 3, "hot": [7.0] * 2000 + [8.0] * 1999,
              "wide": [10.0 ** i for i in range(-300, 300, 7)], "one": [0.1], "none": [0.0, -5.0]}
    rows = spark.createDataFrame([(name, v) for name, values in groups.items() for v in values], "name string, v double")
    got = dict(map(tuple, amounts.group_medians(rows, ["name"], "v").collect()))
    assert got == {name: statistics.median_low(values) for name, values in groups.items() if name != "none"}


def test_spelling_in_case_and_outer_spaces_does_not_split_cars(spark):
    rows = [_rental("a", 1, "", 10.0), _rental("b", 1, "", 10.0, make=" ford "), _rental("c", 1, "", 100.01, model="KA"),
            _rental("c", 1, "", 100.01, model="KA"), _rental("d", 1, "", 100.0), _rental("e", 1, "", 1.0), _rental("e", 1, "", 1.0),
            _rental("f", 1, "", 10.0), _rental("g", 1, "", 10.0), _rental("h", 1, "", 1e6, make=None), _rental("i", 1, "", 5.0, make="Fo rd")]
    found = amounts.implausible_amounts(spark.createDataFrame(rows, RENTAL_RECORD))
    assert [(r.rental_id, r.model, r.median_amount) for r in found.collect()] == [("c", "KA", 10.0)] * 2


def test_restated_changes_add_up_to_the_last_revenue(spark):
    got = jobs.revenue_restatements(spark, data_root("sf0.01"))
    by_month = defaultdict(list)
    for r in got.orderBy(F.col("batch_date")).collect():
        by_month[r.month_start].append(r)
    for rows in by_month.values():
        assert sum(r.change for r in rows) == pytest.approx(rows[-1].revenue, abs=0.01)
