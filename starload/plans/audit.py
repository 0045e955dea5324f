"""One data-quality table over all inputs, written to a dated audit folder.

Each figure comes from an existing check, summed over all batch days, and reshaped into
(check, subject, value) rows with a ``stack`` — every source check is an aggregate, so the
union is a few dozen rows however large the inputs are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.plans import facts, quality
from starload.sources.customer_feed import (
    STATUS_BAD_FIELDS,
    STATUS_EMPTY,
    STATUS_HEADER,
    STATUS_NO_ID,
    STATUS_OK,
    parse_customer_lines,
)

FEED_STATUSES = [STATUS_HEADER, STATUS_EMPTY, STATUS_BAD_FIELDS, STATUS_NO_ID, STATUS_OK]
CONSTRAINT_SUBJECTS = [
    ("locations", "location_key"), ("locations", "location_id"), ("cars", "car_key"), ("cars", "car_id"),
    ("calendar", "date_key"), ("calendar", "date"), ("customer_versions", "customer_key"),
    ("customer_versions", "customer_id"), ("loaded_rentals", "rental_id"),
]


def _totals(df: DataFrame, check: str, columns: list[str]) -> DataFrame:
    """Sum each column over all rows and reshape to (check, subject, value); zero when no rows."""
    sums = df.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in columns])
    stack = "stack({n}, {pairs}) as (subject, value)".format(
        n=len(columns), pairs=", ".join(f"'{c}', `{c}`" for c in columns))
    return sums.selectExpr(f"'{check}' as check", stack)


def _labelled(df: DataFrame, check: str, subjects: list[str]) -> DataFrame:
    """(subject, value) rows completed with every expected subject at 0."""
    spark = df.sparkSession
    expected = spark.createDataFrame([(s,) for s in subjects], "subject string")
    return (expected.join(df, "subject", "left")
            .select(F.lit(check).alias("check"), "subject", F.coalesce(F.col("value"), F.lit(0)).cast("long").alias("value")))


def data_quality_summary(raw: DataFrame, dims: facts.Dimensions, feed_lines: DataFrame,
                         fact: DataFrame) -> DataFrame:
    """Load losses, key misses, rule breaks, feed line statuses, constraint and foreign-key violations."""
    per_batch = facts.batch_quality(raw, dims).cache()
    load = facts.load_row_counts_from(per_batch)
    load_cols = ["rows_read", "rows_complete", "dropped_incomplete", "rows_resolved", "dropped_unresolved",
                 "rows_loaded"]
    missing = facts.unresolved_key_counts_from(per_batch)
    rules = facts.business_rule_check_from(per_batch)
    feed = (parse_customer_lines(feed_lines).groupBy(F.col("status").alias("subject"))
            .agg(F.count(F.lit(1)).alias("value")))
    constraints = (quality.key_constraint_check(dims.locations, dims.cars, dims.calendar, dims.customers, fact)
                   .groupBy(F.concat_ws(".", "table_name", "column_name", "rule").alias("subject"))
                   .agg(F.count(F.lit(1)).alias("value")))
    fk_dims = {"customer_versions": dims.customers, "cars": dims.cars, "locations": dims.locations,
               "calendar": dims.calendar}
    fks = (quality.foreign_key_check(fact, fk_dims).groupBy(F.col("key_name").alias("subject"))
           .agg(F.sum("rows").alias("value")))
    return (_totals(load, "load", load_cols)
            .unionByName(_totals(missing, "missing_key", facts.MISSING_REASONS))
            .unionByName(_totals(rules, "rule", facts.RULE_COLUMNS))
            .unionByName(_labelled(feed, "feed_line", FEED_STATUSES))
            .unionByName(_labelled(constraints, "constraint",
                                   [f"{t}.{c}.{r}" for t, c in CONSTRAINT_SUBJECTS for r in ("duplicate", "null")]))
            .unionByName(_labelled(fks, "foreign_key", [k for k, _, _ in quality.FACT_FOREIGN_KEYS])))


def write_audit(summary: DataFrame, folder: str, run_date: dt.date) -> str:
    """Store the summary under ``folder/run_date=<day>`` and return that path."""
    path = f"{folder.rstrip('/')}/run_date={run_date.isoformat()}"
    summary.coalesce(1).write.mode("overwrite").parquet(path)
    return path
