"""Laws that must hold whatever the data: replay invariants, count identities, partition independence,
and an exact round trip of the CSV line parser."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starload import jobs
from starload.sources.customer_feed import parse_customer_lines
from tests.oracle import data_root


def test_replay_laws(spark):
    root = data_root("odd")
    start = spark.read.parquet(f"{root}/customer_versions.parquet")
    out = jobs.customer_dim_replay(spark, root).cache()
    assert out.count() == out.select("customer_key").distinct().count()
    given_rows = {tuple(r) for r in start.select("customer_key", "customer_id", "effective_date").collect()}
    kept = {tuple(r) for r in out.select("customer_key", "customer_id", "effective_date").collect()}
    assert given_rows <= kept
    # Several current rows survive only for customers that had several and never changed.
    changed_ids = {r.customer_id for r in out.join(start.select("customer_key"), "customer_key", "left_anti")
                   .select("customer_id").distinct().collect()}
    many = out.filter("is_current").groupBy("customer_id").count().filter("count > 1").collect()
    assert all(r.customer_id not in changed_ids for r in many)
    # Versions created by the replay touch: each one's end is the next one's start.
    new = out.join(start.select("customer_key"), "customer_key", "left_anti").orderBy("customer_id", "effective_date")
    prev = None
    for r in new.collect():
        if prev is not None and prev.customer_id == r.customer_id:
            assert prev.end_date == r.effective_date and not prev.is_current
        prev = r


def test_load_count_identities(spark):
    for r in jobs.load_row_counts(spark, data_root("odd")).collect():
        assert r.rows_read == r.rows_complete + r.dropped_incomplete
        assert r.rows_complete == r.rows_resolved + r.dropped_unresolved
        assert r.rows_loaded >= r.rows_resolved
    rejects = jobs.rental_rejects(spark, data_root("odd")).count()
    totals = jobs.load_row_counts(spark, data_root("odd")).agg(F.sum("rows_read"), F.sum("rows_resolved")).first()
    assert rejects == totals[0] - totals[1]


def test_results_do_not_depend_on_partition_count(spark):
    root = data_root("sf0.01")
    names = ["revenue_by_pickup_location", "customer_dim_replay", "top_customers_by_revenue", "rental_gap_days",
             "load_row_counts", "running_daily_revenue"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append({name: sorted(map(tuple, getattr(jobs, name)(spark, root).collect()), key=repr)
                            for name in names})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


# Made-up field values: printable text with commas, quotes and accents, or empty.
_field = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=12)


def _encode(value: str, quote: bool) -> str:
    if quote or '"' in value or "," in value or value.startswith('"'):
        return '"' + value.replace('"', '""') + '"'
    return value


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(_field, st.booleans()), min_size=4, max_size=4).filter(lambda f: f[0][0] != ""))
def test_csv_line_round_trip(spark, fields):
    line = ",".join(_encode(v, q) for v, q in fields)
    if line == "customer_id,name,email,phone":
        return
    df = spark.createDataFrame([(dt.date(2025, 1, 1), 1, line)], "batch_date date, line_no int, line string")
    got = parse_customer_lines(df).first()
    assert got.status == "ok"
    assert (got.customer_id, got.name, got.email, got.phone) == tuple(v if v != "" else None for v, _ in fields)


def test_upsert_counts_versions_of_ids_sent_once_and_again(spark):
    from starload.plans.upserts import ARRIVALS, STATE, present
    day = dt.datetime(2025, 7, 1)
    table = spark.createDataFrame([(i, *[None] * 13) for i in ("once", "twice")], STATE)
    arrivals = spark.createDataFrame([("once", day), ("twice", day), ("twice", day + dt.timedelta(1))], ARRIVALS)
    rows = present(table, arrivals)
    assert {r.rental_id: r.versions for r in rows.collect()} == {"once": 1, "twice": 2}
    # Only rows whose id may have come again go to the join.
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "accepts" in plan.split("Join LeftOuter")[1]
