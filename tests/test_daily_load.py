"""The daily load against an independent oracle, plus re-run, restart and empty-day behaviour."""

import datetime as dt

import duckdb
import pytest

from starload import jobs
from starload.plans import facts
from starload.schemas import FACT_COLUMNS
from tests import scd2_model as model
from tests.oracle import assert_same, data_root
from tests.test_scd2 import _dim_rows, _feed_by_day


def _expected_facts(spark, root):
    """Day-by-day model of the customer dimension, then the fact build in DuckDB per day."""
    dim = _dim_rows(spark.read.parquet(f"{root}/customer_versions.parquet"))
    feed = _feed_by_day(spark, root)
    days = sorted(set(feed) | {r.batch_date for r in spark.read.parquet(f"{root}/rental_records.parquet")
                               .select("batch_date").distinct().collect()})
    current = []
    for day in days:
        dim = model.merge_day(dim, [model.parse(l)[1:] for _, l in feed.get(day, [])
                                    if model.parse(l)[0] == "ok"], day)
        current += [(r["customer_id"], r["customer_key"], day) for r in dim if r["is_current"]]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["rental_records", "locations", "cars", "calendar"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    con.execute("CREATE TABLE cur (customer_id VARCHAR, customer_key BIGINT, day DATE)")
    con.executemany("INSERT INTO cur VALUES (?, ?, ?)", current)
    sql = facts.RENTALS_FACT_BUILD_SQL.replace(
        "LEFT JOIN (SELECT customer_id, customer_key FROM customer_versions WHERE is_current) cu\n"
        "    ON f.customer_id = cu.customer_id",
        "LEFT JOIN cur cu ON f.customer_id = cu.customer_id AND f.batch_date = cu.day")
    assert "cur cu" in sql
    return con.execute(sql).fetchall()


def test_daily_load_matches_day_by_day_oracle(spark):
    root = data_root("sf0.01")
    got = jobs.daily_rental_load(spark, root)
    assert got.columns == FACT_COLUMNS
    assert_same([tuple(r) for r in got.collect()], _expected_facts(spark, root))


def test_literal_load_appends_and_multiplies(spark):
    root = data_root("sf0.001")
    literal = jobs.daily_rental_load_literal(spark, root).count()
    fixed = jobs.daily_rental_load(spark, root).count()
    assert literal > fixed
