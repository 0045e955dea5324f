"""Latest-arrival upsert of raw rentals into a table keyed by rental id.

The table keeps, per rental id, the winning row (latest ``received_at``, then latest batch
day, then the largest remaining values so ties resolve the same way every time) and the
earliest batch day. A sibling table keeps the distinct (rental id, arrival instant) pairs, from
which the number of versions is counted. Merging a batch is a grouped aggregation (max, min)
and a distinct union: both are order-free and idempotent, so the result does not depend on
batch order and re-applying a batch changes nothing. Every step combines partially before its
shuffle, so an id sent very many times is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.bloom import KeyFilter
from starload.session import stored

FLAT_COLUMNS = ["rental_id", "customer_id", "make", "model", "year", "start_date", "end_date", "pickup_location",
                "dropoff_location", "amount", "quantity", "batch_date", "received_at"]
STATE = T.StructType([
    T.StructField("rental_id", T.StringType()), T.StructField("customer_id", T.StringType()),
    T.StructField("make", T.StringType()), T.StructField("model", T.StringType()),
    T.StructField("year", T.LongType()), T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()), T.StructField("pickup_location", T.StringType()),
    T.StructField("dropoff_location", T.StringType()), T.StructField("amount", T.DoubleType()),
    T.StructField("quantity", T.LongType()), T.StructField("batch_date", T.DateType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("first_batch_date", T.DateType()),
])
ARRIVALS = T.StructType([T.StructField("rental_id", T.StringType()),
                         T.StructField("received_at", T.TimestampNTZType())])


def flatten_raw(raw: DataFrame) -> DataFrame:
    """Raw rentals with nested leaves lifted to flat columns, named as stored."""
    return raw.select(
        "rental_id", "customer_id", F.col("car.make").alias("make"), F.col("car.model").alias("model"),
        F.col("car.year").alias("year"), F.col("rental_period.start_date").alias("start_date"),
        F.col("rental_period.end_date").alias("end_date"),
        F.col("rental_location.pickup_location").alias("pickup_location"),
        F.col("rental_location.dropoff_location").alias("dropoff_location"),
        "amount", "quantity", "batch_date", "received_at")


def as_state(raw: DataFrame) -> DataFrame:
    """Batch rows (rows with NULL or empty rental id left out) in the table's layout."""
    flat = flatten_raw(raw).filter(F.col("rental_id").isNotNull() & (F.col("rental_id") != ""))
    return flat.select(*FLAT_COLUMNS, F.col("batch_date").alias("first_batch_date"))


def upsert_latest(table: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Merge a batch of raw rentals into the upsert table; returns the next table (same layout)."""
    both = table.select(*STATE.fieldNames()).unionByName(as_state(batch_rows))
    rest = [c for c in FLAT_COLUMNS if c not in ("rental_id", "received_at", "batch_date")]
    order = F.struct("received_at", "batch_date", *rest)
    merged = both.groupBy("rental_id").agg(F.max(order).alias("w"), F.min("first_batch_date").alias("first_batch_date"))
    return merged.select("rental_id", *[F.col(f"w.{c}").alias(c) for c in FLAT_COLUMNS if c != "rental_id"],
                         "first_batch_date").select(*STATE.fieldNames())


def merge_arrivals(arrivals: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Distinct (rental id, arrival instant) pairs seen so far, including the batch's."""
    new = as_state(batch_rows).select("rental_id", "received_at")
    return arrivals.select("rental_id", "received_at").unionByName(new).distinct()


def present(table: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The table as reported: one row per rental id with ``versions`` = distinct arrival instants.

    Every id of the table has arrived at least once. Only rows whose id may have arrived again are shuffled to their number.
    """
    id_hash = F.xxhash64("rental_id")
    versions = stored(arrivals.groupBy("rental_id").agg(F.count(F.lit(1)).alias("versions")).filter("versions > 1"))
    again = KeyFilter.of(versions.select(id_hash.alias("h"))).may_contain(id_hash)
    columns = [*FLAT_COLUMNS, "first_batch_date", F.coalesce("versions", F.lit(1)).cast("long").alias("versions")]
    once = table.filter(~again).withColumn("versions", F.lit(1))
    return once.select(*columns).unionByName(table.filter(again).join(versions, "rental_id", "left").select(*columns))


RENTAL_UPSERT_LATEST_SQL = """
WITH r AS (
  SELECT rental_id, customer_id, car.make AS make, car.model AS model, car.year AS year,
         rental_period.start_date AS start_date, rental_period.end_date AS end_date,
         rental_location.pickup_location AS pickup_location, rental_location.dropoff_location AS dropoff_location,
         amount, quantity, batch_date, received_at
  FROM rental_records WHERE rental_id IS NOT NULL AND rental_id <> ''),
w AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY rental_id ORDER BY received_at DESC, batch_date DESC) AS rn,
         MIN(batch_date) OVER (PARTITION BY rental_id) AS first_batch_date,
         COUNT(DISTINCT received_at) OVER (PARTITION BY rental_id) AS versions
  FROM r)
SELECT rental_id, customer_id, make, model, year, start_date, end_date, pickup_location, dropoff_location,
       amount, quantity, batch_date, received_at, first_batch_date, versions
FROM w WHERE rn = 1
"""
