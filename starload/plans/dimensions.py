"""Static dimensions and the warehouse's tables: calendar extension, seed loading, schema creation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions import date_key
from starload.schemas import CAR_DIM, CUSTOMER_DIM, DATE_DIM, LOCATION_DIM, RENTALS_FACT

DATE_COLUMNS = [f.name for f in DATE_DIM.fields]


def calendar_rows(first: dt.date, last: dt.date, spark: SparkSession) -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive with its yyyymmdd key and parts (none if last < first)."""
    if last < first:
        return spark.createDataFrame([], DATE_DIM)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    return days.select(date_key(F.col("date")).alias("date_key"), "date",
                       F.year("date").alias("year"), F.month("date").alias("month"),
                       F.dayofmonth("date").alias("day"), F.quarter("date").alias("quarter"))


def date_dim_build(calendar: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Keep the calendar's rows and add every day of [first, last] whose date and key are both missing."""
    spark = calendar.sparkSession
    new = calendar_rows(first, last, spark)
    missing = (new.join(calendar.select("date"), "date", "left_anti")
               .join(calendar.select("date_key"), "date_key", "left_anti"))
    return calendar.select(*DATE_COLUMNS).unionByName(missing.select(*DATE_COLUMNS))


def static_dimension_load(locations: DataFrame, cars: DataFrame) -> DataFrame:
    """Label each seed row 'loaded' or 'rejected' (key or business id missing or repeated in its table)."""
    def label(df: DataFrame, name: str, key: str, business: str) -> DataFrame:
        by_key = Window.partitionBy(key)
        by_id = Window.partitionBy(business)
        bad = (F.col(key).isNull() | F.col(business).isNull()
               | (F.count(F.lit(1)).over(by_key) > 1) | (F.count(F.lit(1)).over(by_id) > 1))
        return df.select(F.lit(name).alias("dimension"), F.col(key).cast("long").alias("dim_key"),
                         F.col(business).alias("business_id"),
                         F.when(bad, F.lit("rejected")).otherwise(F.lit("loaded")).alias("status"))
    return (label(locations, "location", "location_key", "location_id")
            .unionByName(label(cars, "car", "car_key", "car_id")))


STATIC_DIMENSION_LOAD_SQL = """
SELECT 'location' AS dimension, CAST(location_key AS BIGINT) AS dim_key, location_id AS business_id,
  CASE WHEN location_key IS NULL OR location_id IS NULL OR COUNT(*) OVER (PARTITION BY location_key) > 1
       OR COUNT(*) OVER (PARTITION BY location_id) > 1 THEN 'rejected' ELSE 'loaded' END AS status
FROM locations
UNION ALL
SELECT 'car', CAST(car_key AS BIGINT), car_id,
  CASE WHEN car_key IS NULL OR car_id IS NULL OR COUNT(*) OVER (PARTITION BY car_key) > 1
       OR COUNT(*) OVER (PARTITION BY car_id) > 1 THEN 'rejected' ELSE 'loaded' END
FROM cars
"""


def load_static_dimensions(locations: DataFrame, cars: DataFrame, target: str) -> DataFrame:
    """Write the loaded seed rows, unchanged, to ``target/location_dim`` and ``target/car_dim``; return labels."""
    labels = static_dimension_load(locations, cars).cache()
    ok = labels.filter(F.col("status") == "loaded")
    (locations.join(ok.filter(F.col("dimension") == "location")
                    .select(F.col("dim_key").alias("location_key"), F.col("business_id").alias("location_id")),
                    ["location_key", "location_id"], "left_semi")
     .write.mode("overwrite").parquet(f"{target}/location_dim"))
    (cars.join(ok.filter(F.col("dimension") == "car")
               .select(F.col("dim_key").alias("car_key"), F.col("business_id").alias("car_id")),
               ["car_key", "car_id"], "left_semi")
     .write.mode("overwrite").parquet(f"{target}/car_dim"))
    return labels


STAR_TABLES = [
    ("location_dim", LOCATION_DIM, None),
    ("car_dim", CAR_DIM, None),
    ("date_dim", DATE_DIM, None),
    ("customer_dim", CUSTOMER_DIM, None),
    ("rentals_fact", T.StructType(RENTALS_FACT.fields + [T.StructField("batch_date", T.DateType())]), "batch_date"),
]


def star_schema_create(spark: SparkSession, database: str, location: str, locations: DataFrame, cars: DataFrame,
                       calendar: DataFrame) -> DataFrame:
    """Create the warehouse database and its five typed tables, replacing existing ones, and seed the
    location, car and date dimensions. Returns one row per table and column with the table's row count.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, schema, part in STAR_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        partition = f" PARTITIONED BY ({part})" if part else ""
        spark.sql(f"CREATE TABLE {database}.{name} ({cols}) USING parquet{partition}")
    seeds = {"location_dim": locations, "car_dim": cars, "date_dim": calendar}
    for name, df in seeds.items():
        schema = dict((n, s) for n, s, _ in STAR_TABLES)[name]
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.insertInto(f"{database}.{name}")
    rows = []
    for name, schema, _ in STAR_TABLES:
        n = spark.table(f"{database}.{name}").count()
        for i, f in enumerate(schema.fields, start=1):
            rows.append((name, i, f.name, f.dataType.simpleString(), n))
    out = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("position", T.IntegerType()),
                        T.StructField("column_name", T.StringType()), T.StructField("data_type", T.StringType()),
                        T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(rows, out)


DATE_DIM_BUILD_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS date
              FROM generate_series(TIMESTAMP '2025-05-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) t(d)),
added AS (SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date, CAST(year(date) AS INTEGER) AS year,
                 CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
                 CAST(quarter(date) AS INTEGER) AS quarter FROM days)
SELECT date_key, date, year, month, day, quarter FROM calendar
UNION ALL
SELECT * FROM added
WHERE date NOT IN (SELECT date FROM calendar) AND date_key NOT IN (SELECT date_key FROM calendar)
"""
