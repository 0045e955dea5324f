"""One row per rental over several load histories, and batches rewritten only when they change."""

import datetime as dt

import pytest

from starload import jobs
from starload.plans.reporting import one_row_per_rental
from starload.schemas import RENTALS_FACT_STORED
from starload.sources.tables import Tables
from tests.oracle import data_root


def _row(rental_id, day, amount=1.0, key=1):
    """A made-up fact row of a batch in July 2025."""
    return (rental_id, key, 1, 1, 1, 20250701, 20250702, amount, 1, 1, amount, amount, False, dt.date(2025, 7, day) if day else None)


def expected(rows):
    """Row by row: the latest batch, then the smallest values."""
    best, loose = {}, []
    for row in rows:
        if not row[0]:
            loose.append(row)
        elif row[0] not in best or (-row[-1].toordinal(), row) < (-best[row[0]][-1].toordinal(), best[row[0]]):
            best[row[0]] = row
    return sorted([*best.values(), *loose], key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_rental_once(spark, scale):
    root = data_root(scale)
    old, new = Tables(spark, root).loaded_rentals, jobs.rentals_fact_build(spark, root)
    rows = [tuple(r) for r in old.select(*new.columns).collect() + new.collect()]
    assert sorted(map(tuple, one_row_per_rental(old, new).collect()), key=repr) == expected(rows)


def test_only_rentals_that_may_repeat_are_grouped(spark):
    rows = spark.createDataFrame([_row(f"r{i}", 1) for i in range(2000)] + [_row("r7", 2)], RENTALS_FACT_STORED)
    merged = one_row_per_rental(rows)
    assert merged.count() == 2000
    # The grouped rows come first: those of "r7", and the few that the filter takes for repeated.
    grouped = merged._jdf.queryExecution().optimizedPlan().children().head()
    assert "Aggregate" in grouped.toString() and "accepts" in grouped.toString()
