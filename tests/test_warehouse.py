"""Warehouse tables: schema creation, seed loading, calendar extension, fact writes, upserts."""

import datetime as dt

from pyspark.sql import functions as F

from starload import jobs
from starload.plans import dimensions, upserts
from starload.session import work_dir
from starload.sources.tables import read_fact, write_fact
from tests.oracle import assert_same, data_root, duckdb_rows


def test_star_schema_create_twice_is_the_same(spark):
    root = data_root("sf0.001")
    a = sorted(tuple(r) for r in jobs.star_schema_create(spark, root).collect())
    b = sorted(tuple(r) for r in jobs.star_schema_create(spark, root).collect())
    assert a == b
    counts = {r[0]: r[4] for r in a}
    assert counts["customer_dim"] == 0 and counts["rentals_fact"] == 0 and counts["location_dim"] == 37
    assert [r[2] for r in a if r[0] == "rentals_fact"][-1] == "batch_date"


def test_static_dimension_load_matches_sql(spark):
    root = data_root("odd")
    got = jobs.static_dimension_load(spark, root)
    cols, expected = duckdb_rows(dimensions.STATIC_DIMENSION_LOAD_SQL, root)
    assert got.columns == cols
    assert_same([tuple(r) for r in got.collect()], expected)


def test_date_dim_build_extends_once(spark):
    root = data_root("sf0.001")
    cal = spark.read.parquet(f"{root}/calendar.parquet")
    first, last = dt.date(2025, 5, 1), dt.date(2025, 12, 31)
    out = dimensions.date_dim_build(cal, first, last)
    assert out.count() == cal.count() + (last - dt.date(2025, 9, 30)).days
    assert dimensions.date_dim_build(out, first, last).count() == out.count()
    assert dimensions.date_dim_build(cal, last, first).count() == cal.count()
    row = out.filter(F.col("date") == F.lit(dt.date(2025, 11, 15))).first()
    assert (row.date_key, row.year, row.month, row.day, row.quarter) == (20251115, 2025, 11, 15, 4)


def test_fact_write_replaces_batches(spark):
    root = data_root("odd")
    fact = spark.read.parquet(f"{root}/loaded_rentals.parquet")
    target = work_dir(spark, "fact_write") + "/t"
    write_fact(fact, target)
    write_fact(fact, target)
    bag = sorted(map(tuple, fact.collect()), key=repr)
    assert sorted(map(tuple, read_fact(spark, target).collect()), key=repr) == bag
    one = fact.agg(F.min("batch_date")).first()[0]
    write_fact(fact.filter(F.col("batch_date") == F.lit(one)), target)
    write_fact(fact.limit(0), target)
    assert sorted(map(tuple, read_fact(spark, target).collect()), key=repr) == bag
    write_fact(fact.filter(F.col("batch_date") == F.lit(one)), target, replace_batch=False)
    assert read_fact(spark, target).count() == fact.count() + fact.filter(F.col("batch_date") == F.lit(one)).count()


def test_upsert_matches_sql_and_is_idempotent(spark):
    root = data_root("sf0.01")
    got = jobs.rental_upsert_latest(spark, root)
    cols, expected = duckdb_rows(upserts.RENTAL_UPSERT_LATEST_SQL, root)
    assert got.columns == cols
    assert_same([tuple(r) for r in got.collect()], expected)
    raw = spark.read.parquet(f"{root}/rental_records.parquet")
    days = sorted(r.batch_date for r in raw.select("batch_date").distinct().collect())
    empty_t, empty_a = spark.createDataFrame([], upserts.STATE), spark.createDataFrame([], upserts.ARRIVALS)
    table, arrivals = upserts.upsert_latest(empty_t, raw), upserts.merge_arrivals(empty_a, raw)
    one = raw.filter(F.col("batch_date") == F.lit(days[3]))
    again = upserts.upsert_latest(table, one), upserts.merge_arrivals(arrivals, one)
    backwards = empty_t, empty_a
    for d in reversed(days[::30]):
        part = raw.filter(F.col("batch_date") >= F.lit(d))
        backwards = upserts.upsert_latest(backwards[0], part), upserts.merge_arrivals(backwards[1], part)
    key = sorted(map(tuple, upserts.present(table, arrivals).collect()), key=repr)
    assert sorted(map(tuple, upserts.present(*again).collect()), key=repr) == key
    assert sorted(map(tuple, upserts.present(*backwards).collect()), key=repr) == key


def test_customer_current_dedup_matches_sql(spark):
    from starload.plans import customers as cust
    root = data_root("sf0.01")
    got = jobs.customer_current_dedup(spark, root)
    cols, expected = duckdb_rows(cust.CUSTOMER_CURRENT_DEDUP_SQL, root)
    assert got.columns == cols
    assert_same([tuple(r) for r in got.collect()], expected)
    assert got.filter("is_current").groupBy("customer_id").count().filter("count > 1").count() == 0


def test_fact_preview_and_batch_scan(spark):
    root = data_root("odd")
    prev = jobs.fact_preview(spark, root).collect()
    cols, expected = duckdb_rows("SELECT * FROM loaded_rentals ORDER BY rental_id, batch_date LIMIT 5", root)
    assert [r.rental_id for r in prev] == [e[0] for e in expected]
    from starload.sources.batch import resolve_batch_date, scan_daily_batch
    assert resolve_batch_date("NA", dt.date(2025, 7, 9)) == dt.date(2025, 7, 9)
    raw = spark.read.parquet(f"{root}/rental_records.parquet")
    feed = spark.read.parquet(f"{root}/customer_feed.parquet")
    out = scan_daily_batch(raw, feed, "NA", dt.date(2025, 7, 9))
    assert out.filter("kind = 'rental'").count() == raw.filter(F.col("batch_date") == "2025-07-09").count()
    assert out.filter("kind = 'customer'").count() == feed.filter(F.col("batch_date") == "2025-07-09").count()
    try:
        resolve_batch_date("2025-07-09", dt.date(2025, 7, 9))
        raise AssertionError("accepted bad date text")
    except ValueError:
        pass
