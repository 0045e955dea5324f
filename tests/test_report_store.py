"""Reports built up batch by batch equal one run over everything."""

import pytest

from starload import jobs
from starload.plans.facts import Dimensions
from starload.plans.report_store import STANDARD_REPORTS_SQL, ReportStore
from starload.session import work_dir
from starload.sources.tables import Tables
from tests.oracle import assert_same, data_root, duckdb_rows


def check(got, expected, columns):
    assert got.columns == columns
    rows = [tuple(r) for r in got.collect()]
    assert_same([r[:-1] for r in rows], [r[:-1] for r in expected])
    exact = {r[:2]: r[-1] for r in expected}
    errors = sorted(abs(r[-1] - exact[r[:2]]) / max(exact[r[:2]], 1) for r in rows)
    assert errors[-1] <= 0.2 and errors[len(errors) * 9 // 10] <= 0.1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refreshed_reports_equal_one_full_run(spark, scale):
    root = data_root(scale)
    columns, expected = duckdb_rows(STANDARD_REPORTS_SQL, root)
    check(jobs.report_refresh(spark, root), expected, columns)


def test_a_batch_that_arrives_again_replaces_its_share(spark):
    t = Tables(spark, data_root("sf0.001"))
    fact, dims = t.loaded_rentals, Dimensions(t.locations, t.cars, t.calendar, t.customer_versions)
    first, second = [r.batch_date for r in fact.select("batch_date").distinct().orderBy("batch_date").limit(2).collect()]
    store = ReportStore(spark, work_dir(spark, "reports"))
    store.refresh(fact, [first, second], dims)
    store.refresh(fact.limit(0), [second], dims)
    only_first = ReportStore(spark, work_dir(spark, "reports"))
    only_first.refresh(fact, [first], dims)
    order = ["report", "item"]
    assert store.read().orderBy(order).collect() == only_first.read().orderBy(order).collect() != []
    store.refresh(fact.limit(0), [first], dims)
    assert store.read().count() == 0
