"""Rentals that arrive before the feed that names their customer wait for it.

Rentals and customer feed lines arrive as two streams, each in order of batch date. A micro-batch is first kept as it
came. Dates are then settled in order, once both streams have passed them or the caller says that they are complete: their
feed is merged into the customer dimension, and their rentals, with those still waiting, are loaded, kept waiting or
quarantined. What becomes of a rental follows from dates alone, so neither the cut into micro-batches nor a restart
changes it.

A settlement writes to a folder of its own, which readers see once it is logged. One that was interrupted is done again into
the same folder, so each rental gets into the fact table exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.operators.scd2 import snapshot_on
from starload.plans.daily_load import dimension_timeline
from starload.plans.facts import KEY_NAMES, Dimensions, add_measures, drop_unresolved, fact_columns, flatten_rentals, is_complete_flat, resolve_keys
from starload.plans.recovery import mark_known
from starload.plans.warehouse import DimensionStore, OlderBatchError, log_rows
from starload.schemas import CUSTOMER_FEED_LINE, RENTAL_RECORD, RENTALS_FACT_STORED
from starload.session import stored
from starload.streaming.jobs import read_arrivals

SOURCES = {"rentals": RENTAL_RECORD, "feed": CUSTOMER_FEED_LINE}
LOADED, WAITING, WAIT_ENDED, INCOMPLETE, MISSING_KEY = "loaded", "waiting", "wait_ended", "incomplete", "missing_key"
FACT_SCHEMA = T.StructType([*RENTALS_FACT_STORED.fields, T.StructField("loaded_on", T.DateType())])
#: Before any batch.
LONG_AGO = dt.date(1900, 1, 1)
_TAKEN = T.StructType([T.StructField("epoch", T.LongType())])
_SETTLED = T.StructType([T.StructField("step", T.LongType()), T.StructField("through", T.DateType())])


class EarlyRentals:
    """A warehouse under ``root`` whose rentals wait up to ``patience`` days for their customer.

    ``dims.customers`` is the customer dimension before the first batch.
    """

    def __init__(self, spark: SparkSession, root: str, dims: Dimensions, patience: int = 30):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dims = dims
        self.patience = patience
        self.customers = DimensionStore(spark, f"{self.root}/customer_dim")
        self.customers.seed(dims.customers)

    def _log(self, name: str, row: tuple, schema: T.StructType) -> None:
        self.spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    def _epochs(self) -> set[int]:
        return {r.epoch for r in log_rows(self.spark, f"{self.root}/taken", _TAKEN)}

    def settled(self) -> list[dt.date]:
        """The last date of each settlement, oldest first."""
        return sorted(r.through for r in log_rows(self.spark, f"{self.root}/settled", _SETTLED))

    def _arrivals(self, source: str) -> DataFrame:
        schema = SOURCES[source]
        if not self._epochs():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/arrivals/{source}").select(*schema.names)

    def take(self, batch: DataFrame, epoch: int) -> None:
        """Keep a micro-batch (structs ``rentals`` and ``feed``, one of them NULL), then settle the dates that both streams have passed.

        A row for a date that is settled already raises ``OlderBatchError``.
        """
        if epoch not in self._epochs():
            first = batch.agg(F.min(F.coalesce("rentals.batch_date", "feed.batch_date"))).first()[0]
            settled = self.settled()
            if first and settled and first <= settled[-1]:
                raise OlderBatchError(f"rows of {first} arrived after {settled[-1]} was settled")
            for source in SOURCES:
                (batch.filter(F.col(source).isNotNull()).select(f"{source}.*")
                 .write.mode("overwrite").parquet(f"{self.root}/arrivals/{source}/epoch={epoch}"))
            self._log("taken", (epoch,), _TAKEN)
        latest = [self._arrivals(source).agg(F.max("batch_date")).first()[0] for source in SOURCES]
        if all(latest):
            self.settle(min(latest) - dt.timedelta(days=1))

    def settle(self, through: dt.date) -> None:
        """Load what can be loaded up to ``through``, a date up to which both streams are complete."""
        before = self.settled()
        after = before[-1] if before else LONG_AGO
        new = F.col("batch_date").between(after + dt.timedelta(days=1), through)
        rentals, lines = (self._arrivals(source).filter(new) for source in SOURCES)
        days = sorted(r.batch_date for r in rentals.select("batch_date").union(lines.select("batch_date")).distinct().collect())
        if not days:
            return
        timeline = dimension_timeline(self.customers.read_before(days[0]), lines).persist()
        self.customers.write(days[-1], snapshot_on(timeline, F.lit(days[-1])))
        folder = f"{self.root}/steps/{len(before)}"
        self._decide(rentals, timeline, days[-1]).write.mode("overwrite").parquet(f"{folder}/rentals")
        self._facts(self.spark.read.parquet(f"{folder}/rentals"), timeline).write.mode("overwrite").parquet(f"{folder}/facts")
        self._log("settled", (len(before), days[-1]), _SETTLED)
        timeline.unpersist()

    def _decide(self, rentals: DataFrame, timeline: DataFrame, today: dt.date) -> DataFrame:
        """New and waiting rentals with their ``state`` on ``today`` and the date they load on."""
        flat = mark_known(add_measures(flatten_rentals(rentals)), self.dims)
        flags = [c for c in flat.columns if c.startswith("_")]
        all_known = F.forall(F.array(*flags), lambda known: known)
        fresh = flat.withColumn("state", F.when(~is_complete_flat(), INCOMPLETE).when(~all_known, MISSING_KEY)).drop(*flags)
        waiting = self.waiting()
        rows = fresh if waiting is None else fresh.unionByName(waiting.withColumn("state", F.lit(None).cast("string")))
        # No feed takes a customer away, so a customer is known from the first date with a current version.
        known = (timeline.filter("_from is not null or _orig_current").groupBy("customer_id")
                 .agg(F.min(F.coalesce("_from", F.lit(LONG_AGO))).alias("_known_on")))
        last = F.date_add("batch_date", self.patience)
        loads = F.col("_known_on") <= last
        state = (F.when(F.col("state").isNotNull(), F.col("state")).when(loads, LOADED)
                 .when(F.col("_known_on").isNotNull() | (last <= F.lit(today)), WAIT_ENDED).otherwise(WAITING))
        # Stored, so that Spark can split a customer with very many rentals in the join.
        return (rows.join(stored(known), "customer_id", "left").withColumn("state", state)
                .withColumn("loaded_on", F.when(F.col("state") == LOADED, F.greatest("batch_date", "_known_on"))).drop("_known_on"))

    def _facts(self, decided: DataFrame, timeline: DataFrame) -> DataFrame:
        """Fact rows of the loaded rentals, with the customer versions current on the date they load on."""
        dims = Dimensions(locations=self.dims.locations, cars=self.dims.cars, calendar=self.dims.calendar, customer_timeline=timeline)
        rows = decided.filter(F.col("state") == LOADED).withColumnRenamed("batch_date", "_own_date").withColumn("batch_date", F.col("loaded_on"))
        keyed = drop_unresolved(resolve_keys(rows, dims), KEY_NAMES)
        return keyed.withColumn("batch_date", F.col("_own_date")).select(*fact_columns(), "loaded_on")

    def waiting(self) -> DataFrame | None:
        """Rentals still waiting for their customer; None before the first settlement."""
        steps = len(self.settled())
        if not steps:
            return None
        return self.spark.read.parquet(f"{self.root}/steps/{steps - 1}/rentals").filter(F.col("state") == WAITING).drop("state", "loaded_on")

    def rejected(self) -> DataFrame | None:
        """Quarantined rentals with the reason in ``state``; None before the first settlement."""
        paths = [f"{self.root}/steps/{n}/rentals" for n in range(len(self.settled()))]
        return self.spark.read.parquet(*paths).filter(F.col("state").isin(WAIT_ENDED, INCOMPLETE, MISSING_KEY)).drop("loaded_on") if paths else None

    def facts(self) -> DataFrame:
        """All fact rows, each with the date it was loaded on."""
        paths = [f"{self.root}/steps/{n}/facts" for n in range(len(self.settled()))]
        return self.spark.read.schema(FACT_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], FACT_SCHEMA)


def start_early_rentals(spark: SparkSession, landing: dict[str, str], warehouse: EarlyRentals, checkpoint: str, files_per_trigger: int | None = None):
    """Take in all files that have landed in the folders ``landing["rentals"]`` and ``landing["feed"]``."""
    rentals, feed = (read_arrivals(spark, landing[source], schema, files_per_trigger).select(F.struct(*schema.names).alias(source))
                     for source, schema in SOURCES.items())
    return (rentals.unionByName(feed, allowMissingColumns=True).writeStream.foreachBatch(warehouse.take)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
