"""A customer with very many rentals doesn't leave all of them to one task."""

from pyspark.sql import functions as F

from starload.plans.facts import Dimensions, batch_quality, resolve_keys
from starload.schemas import CAR_DIM, CUSTOMER_DIM, DATE_DIM, LOCATION_DIM, RENTAL_RECORD

SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}


def test_rentals_of_a_large_customer_are_split(spark):
    known = {"amount": F.rand(1), "rental_id": F.col("id").cast("string"), "customer_id": F.when(F.col("id") % 2 == 0, "large").otherwise(F.col("id").cast("string"))}
    rentals = spark.range(0, 20000, 1, 8).select(*[known.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in RENTAL_RECORD])
    customers = spark.createDataFrame([(1, "large", "a", None, None, None, None, True)], CUSTOMER_DIM)
    locations, cars, calendar = (spark.createDataFrame([], schema) for schema in (LOCATION_DIM, CAR_DIM, DATE_DIM))
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    try:
        counts = batch_quality(rentals, Dimensions(locations=locations, cars=cars, calendar=calendar, customers=customers))
        assert [r.rows_read for r in counts.collect()] == [20000]
        # Spark splits a large key only if the join reads both sides straight from their shuffles.
        final = counts._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert "HashAggregate" not in final.split("SortMergeJoin", 1)[1]
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_lookup_deals_out_a_large_customer(spark):
    rentals = spark.range(0, 8000, 1, 4).select(
        F.col("id").cast("string").alias("rental_id"), F.lit(None).cast("string").alias("make"), F.lit(None).cast("string").alias("model"),
        F.lit(None).cast("long").alias("year"), F.lit("x").alias("pickup_location"), F.lit("y").alias("dropoff_location"),
        F.lit(None).cast("date").alias("start_date"), F.lit(None).cast("date").alias("end_date"),
        F.when(F.col("id") % 2 == 0, "large").when(F.col("id") % 16 != 1, F.col("id").cast("string")).alias("customer_id"))
    customers = spark.createDataFrame([(k, c, "a", None, None, None, None, True) for k, c in ((1, "large"), (2, "large"), (3, "3"))], CUSTOMER_DIM)
    locations, cars, calendar = (spark.createDataFrame([], schema) for schema in (LOCATION_DIM, CAR_DIM, DATE_DIM))
    settings = {**SETTINGS, "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        keyed = resolve_keys(rentals, Dimensions(locations=locations, cars=cars, calendar=calendar, customers=customers))
        found = keyed.groupBy("customer_key").count().collect()
        assert {r["customer_key"]: r["count"] for r in found} == {1: 4000, 2: 4000, 3: 1, None: 3999}
        by_task = [r["count"] for r in keyed.groupBy(F.spark_partition_id()).count().collect()]
        assert len(by_task) == 8 and max(by_task) < 3000
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
