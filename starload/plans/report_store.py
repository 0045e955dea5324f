"""Standard reports that keep up with new batches.

Each batch leaves its own share of every report: sums, and a sketch of its customers that can be merged with others. A
report is the sum of the shares. A new batch therefore reads its own rentals only, and a batch that arrives again replaces its
share. Distinct customers can't be added up, and a sketch can't forget some, which is why shares are kept by batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import cents
from starload.functions.money import MONEY
from starload.plans.facts import Dimensions

SHARE = f"batch_date date, report string, item string, rentals bigint, long_rentals bigint, revenue {MONEY}, customers binary"
#: Sketches of 2^12 registers are off by about 1.6 %.
SKETCH_SIZE = 12


def _items() -> Column:
    """The item of each report that a rental counts for; NULL where a key found no dimension row."""
    items = {"location": F.col("pickup"), "flow": F.concat("pickup", F.lit(" > "), "dropoff"), "car": F.concat("make", F.lit(" > "), "model"),
             "month": F.date_format("start", "yyyy-MM"), "duration": F.col("rental_duration_days").cast("string")}
    return F.array(*(F.struct(F.lit(name).alias("report"), item.alias("item")) for name, item in items.items()))


def report_shares(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """What each batch adds to each item of the reports. ``dims.customers`` holds all versions of the customers."""
    lookups = [(dims.locations, "location_key", "pickup_location_key", {"location_name": "pickup"}),
               (dims.locations, "location_key", "dropoff_location_key", {"location_name": "dropoff"}),
               (dims.cars, "car_key", "car_key", {"make": "make", "model": "model"}),
               (dims.calendar, "date_key", "start_date_key", {"date": "start"}),
               (dims.customers, "customer_key", "customer_key", {"customer_id": "customer_id"})]
    rows = fact.select("batch_date", "customer_key", "car_key", "pickup_location_key", "dropoff_location_key", "start_date_key",
                       "rental_duration_days", "is_long_rental", "total_rental_amount")
    for dim, key, column, names in lookups:
        rows = rows.join(dim.select(F.col(key).alias(column), *(F.col(n).alias(to) for n, to in names.items())), column, "left")
    return (rows.select("*", F.inline(_items())).filter("item is not null").groupBy("batch_date", "report", "item")
            .agg(F.count(F.lit(1)).alias("rentals"), F.count_if("is_long_rental").alias("long_rentals"),
                 F.sum(cents(F.col("total_rental_amount"))).cast(MONEY).alias("revenue"),
                 F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers")))


class ReportStore:
    """The shares of all batches under one folder, a partition for each batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/report_shares"

    def refresh(self, arrived: DataFrame, days: list[dt.date], dims: Dimensions) -> None:
        """Take in the rentals of the batches ``days``, which replace what these batches had added before.

        A marker row is written for every batch, so that one that arrives again without rentals loses its share too.
        """
        shares = report_shares(arrived.filter(F.col("batch_date").isin(days)), dims)
        markers = self.spark.createDataFrame([(day, *[None] * 6) for day in days], SHARE)
        (shares.unionByName(markers).hint("rebalance", "batch_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(self.path))

    def read(self) -> DataFrame:
        """All reports as of the latest refresh, one row per ``report`` and ``item``."""
        shares = self.spark.read.schema(SHARE).parquet(self.path).filter("report is not null")
        return shares.groupBy("report", "item").agg(
            F.sum("rentals").alias("rentals"), F.sum("long_rentals").alias("long_rentals"),
            F.sum("revenue").cast("double").alias("total_revenue"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"))


# The same reports in one run, with exact customer counts.
STANDARD_REPORTS_SQL = """
WITH named AS (
  SELECT p.location_name AS pickup, d.location_name AS dropoff, c.make || ' > ' || c.model AS car, strftime(s.date, '%Y-%m') AS month,
         f.rental_duration_days, f.is_long_rental, v.customer_id,
         CAST(ROUND(CAST(CAST(f.total_rental_amount AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(38,2)) AS revenue
  FROM loaded_rentals f
  LEFT JOIN locations p ON p.location_key = f.pickup_location_key LEFT JOIN locations d ON d.location_key = f.dropoff_location_key
  LEFT JOIN cars c USING (car_key) LEFT JOIN calendar s ON s.date_key = f.start_date_key LEFT JOIN customer_versions v USING (customer_key)
), items AS (
  SELECT 'location' AS report, pickup AS item, * FROM named UNION ALL SELECT 'flow', pickup || ' > ' || dropoff, * FROM named
  UNION ALL SELECT 'car', car, * FROM named UNION ALL SELECT 'month', month, * FROM named
  UNION ALL SELECT 'duration', CAST(rental_duration_days AS VARCHAR), * FROM named
)
SELECT report, item, count(*) AS rentals, count(*) FILTER (is_long_rental) AS long_rentals, CAST(sum(revenue) AS DOUBLE) AS total_revenue,
       count(DISTINCT customer_id) AS customers
FROM items WHERE item IS NOT NULL GROUP BY report, item
"""
