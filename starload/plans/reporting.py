"""One fact table for reports: several load histories together, each rental in it once."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.bloom import KeyFilter
from starload.plans.warehouse import FactStore
from starload.schemas import FACT_COLUMNS, RENTALS_FACT_STORED
from starload.session import stored, work_dir


def one_row_per_rental(*histories: DataFrame) -> DataFrame:
    """Of each rental id, the row of its latest batch; of several there, the smallest, column by column.

    Resends, corrections, batches loaded twice and rentals that matched several dimension rows thus leave one row.
    Rows without a rental id can't be told apart and all stay. Only rows whose id may come again are shuffled; the others
    stay in the order in which they are stored, by batch.
    """
    rows = reduce(DataFrame.unionByName, (h.select(*FACT_COLUMNS) for h in histories))
    values = [c for c in FACT_COLUMNS if c not in ("rental_id", "batch_date")]
    age = F.datediff(F.lit("9999-12-31").cast("date"), "batch_date")
    # A NULL would sort first, so a row without a batch date is the oldest of all.
    id_hash = F.xxhash64("rental_id")
    repeated = stored(rows.filter("rental_id <> ''").groupBy(id_hash.alias("h")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("h"))
    again = KeyFilter.of(repeated).may_contain(id_hash) & F.expr("coalesce(rental_id, '') <> ''")
    kept = (rows.filter(again).groupBy("rental_id")
            .agg(F.min(F.struct(F.coalesce(age, F.lit(2**31 - 1)).alias("age"), *values, "batch_date")).alias("row")))
    kept = kept.select("rental_id", "row.*").select(*FACT_COLUMNS).hint("rebalance", "batch_date")
    return kept.unionByName(rows.filter(~again))


def _digests(rows: DataFrame) -> dict[dt.date, tuple]:
    """Number and hash sum of the rows of each batch: one row per batch for Spark's driver."""
    row_hash = F.xxhash64(*FACT_COLUMNS).cast("decimal(38,0)")
    per_batch = rows.groupBy("batch_date").agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash).alias("hash"))
    return {r["batch_date"]: (r["n"], r["hash"]) for r in per_batch.collect()}


def refresh_reporting_table(table: FactStore, *histories: DataFrame) -> list[dt.date]:
    """Bring the table in line with the load histories; returns the batches that were rewritten.

    Only batches that gain, lose or change a row are written, so a second run writes nothing.
    """
    spark = table.spark
    path = f"{work_dir(spark, 'reporting')}/rows"
    one_row_per_rental(*histories).filter("batch_date is not null").write.partitionBy("batch_date").parquet(path)
    rows = spark.read.schema(RENTALS_FACT_STORED).parquet(path)
    wanted, held = _digests(rows), _digests(table.read())
    stale = sorted(day for day in {*wanted, *held} if wanted.get(day) != held.get(day))
    if stale:
        table.write_days(rows.filter(F.col("batch_date").isin(stale)), stale, by_batch=True)
    return stale
