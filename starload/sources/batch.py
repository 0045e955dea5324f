"""Picking one day's inputs: an explicit yyyymmdd date, or the run date when given ``NA``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("rental_id", T.StringType()),
    T.StructField("customer_id", T.StringType()), T.StructField("amount", T.DoubleType()),
    T.StructField("quantity", T.LongType()), T.StructField("batch_date", T.DateType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def resolve_batch_date(date: str, run_date: dt.date) -> dt.date:
    """The day to load: ``date`` (yyyymmdd) unless it is ``NA``; invalid text raises ValueError."""
    if date == "NA":
        return run_date
    if len(date) != 8 or not date.isdigit():
        raise ValueError(f"batch date must be yyyymmdd or NA, got {date!r}")
    return dt.datetime.strptime(date, "%Y%m%d").date()


def scan_daily_batch(rentals: DataFrame, feed_lines: DataFrame, date: str, run_date: dt.date) -> DataFrame:
    """One day's rentals and customer lines, tagged by kind, in one frame.

    The day filter sits directly on the scans, so Parquet partition pruning or row-group
    statistics skip other days' data.
    """
    day = resolve_batch_date(date, run_date)
    r = rentals.filter(F.col("batch_date") == F.lit(day)).select(
        F.lit("rental").alias("kind"), "rental_id", "customer_id", "amount", "quantity", "batch_date",
        "received_at", F.lit(None).cast("int").alias("line_no"), F.lit(None).cast("string").alias("line"))
    c = feed_lines.filter(F.col("batch_date") == F.lit(day)).select(
        F.lit("customer").alias("kind"), F.lit(None).cast("string").alias("rental_id"),
        F.lit(None).cast("string").alias("customer_id"), F.lit(None).cast("double").alias("amount"),
        F.lit(None).cast("long").alias("quantity"), "batch_date",
        F.lit(None).cast("timestamp_ntz").alias("received_at"), "line_no", "line")
    return r.unionByName(c)


# The first batch day's rentals and feed lines.
DAILY_BATCH_SCAN_SQL = """
WITH d AS (SELECT MIN(batch_date) AS day FROM rental_records)
SELECT 'rental' AS kind, rental_id, customer_id, amount, quantity, batch_date, received_at,
       CAST(NULL AS INTEGER) AS line_no, CAST(NULL AS VARCHAR) AS line
FROM rental_records WHERE batch_date = (SELECT day FROM d)
UNION ALL
SELECT 'customer', NULL, NULL, NULL, NULL, batch_date, NULL, line_no, line
FROM customer_feed WHERE batch_date = (SELECT day FROM d)
"""
