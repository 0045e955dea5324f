"""Rental day files: one JSON array of nested rental objects per batch day.

The fixed schema means no inference pass over the data, a missing field reads as NULL,
and a value of the wrong type becomes NULL for that row instead of turning the whole
column into text. Each file is one multi-line document, so a day file is read by one task;
many day files (a directory or glob) are read in parallel. Files too large for one task are read in
byte ranges on request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.schemas import RENTAL_JSON
from starload.sources.json_ranges import json_objects

# A day file's name carries its batch date as yyyymmdd right before the extension
# (car_rental_20250701.json); otherwise the name of its folder ends with the date.
FILE_DATE_PATTERN = r"(?<![0-9])([0-9]{8})(?:\.[A-Za-z0-9]+)?$"
FOLDER_DATE_PATTERN = r"(?<![0-9])([0-9]{8})/[^/]+$"


def file_date(path: Column) -> Column:
    """The ``yyyymmdd`` date in a file's name or at the end of its folder's name; NULL without one."""
    digits = F.coalesce(F.nullif(F.regexp_extract(path, FILE_DATE_PATTERN, 1), F.lit("")),
                        F.nullif(F.regexp_extract(path, FOLDER_DATE_PATTERN, 1), F.lit("")))
    return F.to_date(digits, "yyyyMMdd")


def scan_rentals_json(spark: SparkSession, path: str | list[str], with_batch_date: bool = True, in_ranges: bool = False) -> DataFrame:
    """Read day files holding JSON arrays of rentals, one row per array element.

    A path that does not exist raises an error. With ``with_batch_date`` the batch date is
    taken from the ``yyyymmdd`` in each file name. ``in_ranges`` lets many tasks share a large
    file, at the price of reading it twice; use it where one day no longer fits one task.
    """
    if in_ranges:
        objects = json_objects(spark, path)
        rows = objects.select(F.from_json("element", RENTAL_JSON, {"mode": "PERMISSIVE"}).alias("r"), "file")
        return rows.select("r.*", *([file_date(F.col("file")).alias("batch_date")] if with_batch_date else []))
    reader = (spark.read.schema(RENTAL_JSON)
              .option("multiLine", True)
              .option("mode", "PERMISSIVE"))
    df = reader.json(path)
    if with_batch_date:
        df = df.withColumn("batch_date", file_date(F.input_file_name()))
    return df
