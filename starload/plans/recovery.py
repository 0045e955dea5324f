"""Rentals that found no customer, car or location on their day wait in a quarantine until a later lookup succeeds.

The quarantine is kept in versions: a batch's rows are written to a new folder, and a log names the valid folder of each
batch. A recovery moves rows from there into their batch of the fact table. It first stores the new content of both sides
and notes it in a journal; then it replaces both. A run that stops in between is finished from the journal by
the next one, so each rental gets into the fact table exactly once.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions import fold_location_name
from starload.llm.bloom import KeyFilter
from starload.operators.scd2 import scd2_current
from starload.plans.facts import KEY_NAMES, Dimensions, add_measures, drop_incomplete, fact_columns, flatten_rentals, project_fact
from starload.plans.feeds import ok_feed
from starload.plans.warehouse import FactStore, log_rows
from starload.session import filed, stored
from starload.sources.tables import read_fact

_LOG = T.StructType([T.StructField("batch_date", T.DateType()), T.StructField("version", T.StringType()),
                     T.StructField("rows", T.LongType()), T.StructField("seq", T.LongType())])
_JOURNAL = T.StructType([T.StructField("version", T.StringType()), T.StructField("state", T.StringType())])


def _known(df: DataFrame, dim: DataFrame, on: dict[str, str], name: str) -> DataFrame:
    """Add whether a dimension row has the exact values, without multiplying rows."""
    values = dim.select(*(F.col(d).alias(c) for c, d in on.items())).distinct().withColumn(name, F.lit(True))
    return df.join(values, list(on), "left").withColumn(name, F.coalesce(name, F.lit(False)))


def mark_known(flat: DataFrame, dims: Dimensions) -> DataFrame:
    """Add whether car, locations and dates of flat rentals are in their dimensions: _car, _pickup, _dropoff, _start and _end."""
    flat = _known(flat, dims.cars, {"make": "make", "model": "model", "year": "year"}, "_car")
    flat = _known(flat, dims.locations, {"pickup_location": "location_name"}, "_pickup")
    flat = _known(flat, dims.locations, {"dropoff_location": "location_name"}, "_dropoff")
    flat = _known(flat, dims.calendar, {"start_date": "date"}, "_start")
    flat = _known(flat, dims.calendar, {"end_date": "date"}, "_end")
    return flat


def rejected_rentals(rentals: DataFrame, feed_lines: DataFrame, dims: Dimensions) -> DataFrame:
    """Complete rentals with a key missing on their own day, with measures and what was missing.

    ``dims.customers`` is the dimension before the first batch. A customer is known from the first feed that names them;
    no feed ever removes one.
    """
    since = (ok_feed(feed_lines).select("customer_id", "batch_date")
             .unionByName(scd2_current(dims.customers).select("customer_id", F.lit("0001-01-01").cast("date").alias("batch_date")))
             .groupBy("customer_id").agg(F.min("batch_date").alias("_since")))
    complete = drop_incomplete(rentals)
    # Most customers are known before they rent. Only rentals of the others, and those with another miss, are shuffled.
    first = complete.groupBy("customer_id").agg(F.min("batch_date").alias("_first"))
    early = filed(first.join(since, "customer_id", "left").filter("_since is null or _since > _first")
                  .select("customer_id", "_since", F.lit(True).alias("_early")), "early_customers")
    may_be_early = KeyFilter.of(early.select(F.xxhash64("customer_id").alias("h"))).may_contain(F.xxhash64("customer_id"))
    missing = {"missing_name": ~(F.col("_car") & F.col("_pickup") & F.col("_dropoff")), "missing_date": ~(F.col("_start") & F.col("_end"))}
    flat = mark_known(flatten_rentals(complete), dims).withColumns(missing).drop("_car", "_pickup", "_dropoff", "_start", "_end")
    doubtful = flat.filter(F.col("missing_name") | F.col("missing_date") | F.col("batch_date").isNull() | may_be_early)
    unknown = (F.col("_early") & F.coalesce(F.col("_since") > F.col("batch_date"), F.lit(True))) | F.col("batch_date").isNull()
    rows = doubtful.join(early, "customer_id", "left").withColumn("missing_customer", F.coalesce(unknown, F.lit(False)))
    return add_measures(rows.filter("missing_customer or missing_name or missing_date").drop("_since", "_early"))


class Quarantine:
    """Rejected rentals of a warehouse, by batch."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.root = f"{warehouse.rstrip('/')}/quarantine"

    def store(self, rows: DataFrame, version: str) -> str:
        """Write rows to a version's folder, which readers don't see until it is logged."""
        rows.hint("rebalance", "batch_date").write.mode("overwrite").parquet(f"{self.root}/rows/{version}")
        return version

    def publish(self, version: str, days: list[dt.date]) -> None:
        """Let the rows of a version replace what the quarantine held of ``days``."""
        stored = self.spark.read.parquet(f"{self.root}/rows/{version}")
        counts = {r["batch_date"]: r["count"] for r in stored.groupBy("batch_date").count().collect()}
        seq = len(log_rows(self.spark, f"{self.root}/log", _LOG))
        entries = [(day, version, counts.get(day, 0), seq + i) for i, day in enumerate(days)]
        self.spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def write(self, rows: DataFrame, days: list[dt.date]) -> None:
        """Replace the quarantined rows of ``days``, for example after loading these days again."""
        self.publish(self.store(rows.filter(F.col("batch_date").isin(days)), uuid.uuid4().hex), days)

    def read(self) -> DataFrame | None:
        """All waiting rentals; None if there are none."""
        valid = {r["batch_date"]: r for r in sorted(log_rows(self.spark, f"{self.root}/log", _LOG), key=lambda r: r["seq"])}
        filled: dict[str, list[dt.date]] = {}
        for day, entry in valid.items():
            if entry["rows"]:
                filled.setdefault(entry["version"], []).append(day)
        parts = [self.spark.read.parquet(f"{self.root}/rows/{version}").filter(F.col("batch_date").isin(days)) for version, days in filled.items()]
        out = None
        for part in parts:
            out = part if out is None else out.unionByName(part)
        return out


def _first_key(df: DataFrame, dim: DataFrame, on: dict[str, str], key: str, name: str) -> DataFrame:
    """Smallest key of the dimension rows with the exact values."""
    keys = dim.groupBy(*(F.col(d).alias(c) for c, d in on.items())).agg(F.min(key).alias(name))
    return df.join(keys, list(on), "left")


def _folded(df: DataFrame, names: list[str], combinations: DataFrame) -> DataFrame:
    """Add ``_<name>``, the folded form, for each name column. Only the distinct ``combinations`` of names are folded."""
    return df.join(combinations.select(*names, *(fold_location_name(F.col(n)).alias(f"_{n}") for n in names)), names)


def _key_despite_spelling(df: DataFrame, rejects: DataFrame, dim: DataFrame, on: dict[str, str], exact: list[str], key: str, name: str) -> DataFrame:
    """Smallest key by exact values or, failing that, by folded names; the columns in ``exact`` must be equal either way.

    The names of ``df`` are those of ``rejects``.
    """
    names = [c for c in on if c not in exact]
    renamed = dim.select(*(F.col(d).alias(c) for c, d in on.items()), F.col(key).alias("_key"))
    out = _first_key(df, renamed, {c: c for c in on}, "_key", name)
    folded = _folded(renamed, names, renamed.select(*names).distinct()).groupBy(*(f"_{n}" for n in names), *exact).agg(F.min("_key").alias("_near"))
    # Stored, so that Spark sees how few names there are and sends them to the rentals.
    spellings = filed(rejects.select(*names).distinct(), "spellings")
    out = _folded(out, names, spellings).join(folded, [*(f"_{n}" for n in names), *exact], "left")
    return out.withColumn(name, F.coalesce(name, "_near")).drop("_near", *(f"_{n}" for n in names))


def look_up_again(rejects: DataFrame, dims: Dimensions) -> DataFrame:
    """Attach the six keys to quarantined rentals, car and location names also despite case, accents, apostrophes and spaces.

    Of several matching dimension rows the smallest key counts, so a rental never becomes two.
    """
    customers = stored(scd2_current(dims.customers).groupBy("customer_id").agg(F.min("customer_key").alias("customer_key")))
    out = _key_despite_spelling(rejects, rejects, dims.cars, {"make": "make", "model": "model", "year": "year"}, ["year"], "car_key", "car_key")
    for role in ("pickup", "dropoff"):
        out = _key_despite_spelling(out, rejects, dims.locations, {f"{role}_location": "location_name"}, [], "location_key", f"{role}_location_key")
    out = _first_key(out, dims.calendar, {"start_date": "date"}, "date_key", "start_date_key")
    out = _first_key(out, dims.calendar, {"end_date": "date"}, "date_key", "end_date_key")
    return out.join(customers, "customer_id", "left")


def cause() -> Column:
    """Which keys a recovered rental had missed on its day."""
    return F.when(~F.col("missing_name"), "customer").when(~F.col("missing_customer"), "name").otherwise("both")


class Recovery:
    """Moves rentals whose keys are found by now from a warehouse's quarantine to its fact table."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.root = f"{warehouse.rstrip('/')}/recovery"
        self.facts = FactStore(spark, warehouse)
        self.quarantine = Quarantine(spark, warehouse)

    def _note(self, version: str, state: str) -> None:
        self.spark.createDataFrame([(version, state)], _JOURNAL).coalesce(1).write.mode("append").parquet(f"{self.root}/journal")

    def prepare(self, dims: Dimensions) -> str | None:
        """Store what the fact table and the quarantine will hold afterwards; None if no rental can be recovered."""
        waiting = self.quarantine.read()
        if waiting is None:
            return None
        version = uuid.uuid4().hex
        path = f"{self.root}/{version}"
        look_up_again(waiting, dims).withColumn("_found", F.forall(F.array(*KEY_NAMES), lambda k: k.isNotNull())).write.parquet(f"{path}/looked_up")
        looked_up = self.spark.read.parquet(f"{path}/looked_up")
        found = looked_up.filter("_found")
        days = [r["batch_date"] for r in found.select("batch_date").distinct().collect()]
        if not days:
            return None
        affected = looked_up.filter(F.col("batch_date").isin(days))
        self.quarantine.store(affected.filter("not _found").select(*waiting.columns), version)
        # The fact table is stored by batch. With the recovered rows in that order too, nothing is shuffled to replace the batches.
        added = project_fact(found).hint("rebalance", "batch_date")
        self.facts.read().filter(F.col("batch_date").isin(days)).unionByName(added).write.parquet(f"{path}/facts")
        self._note(version, "prepared")
        return version

    def finish(self, version: str) -> None:
        """Replace the affected batches on both sides; doing so again changes nothing."""
        looked_up = self.spark.read.parquet(f"{self.root}/{version}/looked_up")
        days = sorted(r["batch_date"] for r in looked_up.filter("_found").select("batch_date").distinct().collect())
        self.facts.write_days(read_fact(self.spark, f"{self.root}/{version}/facts"), days, by_batch=True)
        self.quarantine.publish(version, days)
        self._note(version, "done")

    def recovered(self) -> DataFrame | None:
        """Every fact row recovered so far, with its ``cause``; None if there is none."""
        out = None
        for version in sorted({r["version"] for r in log_rows(self.spark, f"{self.root}/journal", _JOURNAL) if r["state"] == "done"}):
            rows = self.spark.read.parquet(f"{self.root}/{version}/looked_up").filter("_found")
            rows = rows.select(*fact_columns(), cause().alias("cause"))
            out = rows if out is None else out.unionByName(rows)
        return out

    def run(self, dims: Dimensions) -> None:
        """Finish a recovery that was interrupted, then look all waiting rentals up again."""
        states = log_rows(self.spark, f"{self.root}/journal", _JOURNAL)
        for version in {r["version"] for r in states} - {r["version"] for r in states if r["state"] == "done"}:
            self.finish(version)
        if version := self.prepare(dims):
            self.finish(version)
