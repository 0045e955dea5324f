"""Repeatable surrogate keys without a single-task global row_number.

Rows are range-partitioned on the ordering columns and sorted within each partition, so
partition ``p`` holds a contiguous slice of the global order. The slice is checkpointed to
the shared checkpoint folder (range bounds are sampled, so the layout must be fixed before
it is counted), each partition is counted, and a row's global rank is the number of rows in
earlier partitions plus its position in its own. The result equals
``row_number() OVER (ORDER BY order_by)`` and never moves all rows through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.session import ensure_checkpoint_dir


def global_rank(df: DataFrame, order_by: Sequence[Column | str], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... in ``order_by`` order; ties must not occur among rows."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition: the size of this table is bounded by the partition count.
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        ranged.join(F.broadcast(offsets.select("_pid", "_first", "_offset")), "_pid")
        .withColumn(rank_col, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long"))
        .drop("_pid", "_mid", "_first", "_offset")
    )


def assign_surrogate_keys(df: DataFrame, order_by: Sequence[Column | str], key_col: str,
                          start_after: int) -> DataFrame:
    """Give new rows keys ``start_after + 1, start_after + 2, ...`` in ``order_by`` order."""
    ranked = global_rank(df, order_by, rank_col="_rank")
    return ranked.withColumn(key_col, (F.lit(int(start_after)) + F.col("_rank")).cast("long")).drop("_rank")


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest existing key, 0 for an empty table. Returns one scalar to the Spark driver."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0
