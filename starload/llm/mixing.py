"""Mixing sources to target weights by weighted fair queueing.

Each source's documents are put in a fixed shuffled order and served as one queue. A document's
virtual finish time is the number of its source's words served up to its end, divided by the
source's target. Sorting all documents by finish time interleaves the sources in proportion to
their targets; since the targets add up to the budget, the budget runs out at virtual time 1.
A queue that ends before its target is served once more. The document that the budget cuts gives
only its first words, so every source meets its target exactly.

Documents with a null or empty text have size 0 and are never taken. A null source is a source of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, passes: int) -> DataFrame:
    """source, source_size and target of every source in ``sized`` (source, size).

    Sources in code point order, null last, take ``weights`` in turn and split ``share`` times the
    total size by weight. No target exceeds ``passes`` times its source; the excess goes to the
    others by weight. With sources sorted by the level at which they fill up, the common level is
    the largest of (budget left by the fuller ones) / (weight of the rest).
    """
    # One row per source from here on.
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    full = F.col("source_size") * float(passes)
    by_level = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("full").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(Window.partitionBy()) * float(share)
    return (sizes.withColumn("weight", cycle[turn % len(weights)]).withColumn("full", full)
            .withColumn("level", (budget - before) / rest)
            .withColumn("level", F.max("level").over(Window.partitionBy()))
            .select("source", "source_size", F.least("full", F.col("level") * F.col("weight")).alias("target")))


def schedule(sized: DataFrame, weights: Sequence[float], share: float = 1.5, passes: int = 2) -> DataFrame:
    """Add source_size, target, served (words of the source before this document in one pass) and taken.

    ``sized`` needs doc_id, source and size. ``taken`` counts the words the mix takes over all passes.
    The queue order is a hash of doc_id, so reruns agree. Running totals are summed per range
    partition and then offset, so a source with many documents is spread over many tasks.
    """
    ensure_checkpoint_dir(sized.sparkSession)
    targets = source_targets(sized, weights, share, passes)
    joined = sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    order = ["source", "ticket", "doc_id", "size"]
    ranged = (joined.select("d.*", "source_size", "target", F.xxhash64(F.lit("mix"), "doc_id").alias("ticket"))
              .repartitionByRange(*order).withColumn("slice", F.spark_partition_id())
              .checkpoint())
    in_slice = Window.partitionBy("slice", "source").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per slice and source.
    slices = ranged.groupBy("slice", "source").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(F.col("slice").alias("o_slice"), F.col("source").alias("o_source"),
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    running = (ranged.withColumn("inner", F.coalesce(F.sum("size").over(in_slice), F.lit(0)))
               .join(offsets, (F.col("slice") == F.col("o_slice")) & F.col("source").eqNullSafe(F.col("o_source")))
               .withColumn("served", F.col("offset") + F.col("inner")))
    taken = sum((words_taken(k) for k in range(passes)), F.lit(0))
    return running.withColumn("taken", taken.cast("long")).drop(
        "slice", "o_slice", "o_source", "offset", "inner", "ticket")


def words_taken(turn: int) -> Column:
    """Words of a scheduled document that its source's queue gives in pass ``turn`` before the budget runs out."""
    start = F.col("served") + turn * F.col("source_size")
    return F.greatest(F.lit(0), F.least(F.col("size"), F.round(F.col("target")).cast("long") - start))


def first_words(text: str, count: str) -> Column:
    """The text up to the end of word number ``count``; both are column names."""
    return F.expr(f"regexp_extract({text}, concat('^(?:[\\\\x20\\\\x09-\\\\x0D]*+[^\\\\x20\\\\x09-\\\\x0D]++){{', {count}, '}}+'), 0)")


def mix(docs: DataFrame, weights: Sequence[float], share: float = 1.5, passes: int = 2) -> DataFrame:
    """The mixture itself: rows of ``docs``, sorted by virtual finish time and truncated at the budget.

    A document taken twice appears twice. Only ids and sizes pass through the schedule; texts join it
    afterwards. Rows that agree in doc_id, source and text are one document served several times in a row.
    """
    keyed = docs.withColumn("_mix", F.struct("doc_id", "source", F.xxhash64("text").alias("text")))
    sized = keyed.select(F.col("_mix.doc_id"), F.col("_mix.source"), F.col("_mix.text"), word_count(F.col("text")).alias("one"))
    grouped = sized.groupBy("doc_id", "source", "text").agg(F.sum("one").alias("size"), F.count(F.lit(1)).alias("rows"))
    plan = schedule(grouped, weights, share, passes)
    turns = F.array(*[F.struct(((F.col("served") + k * F.col("source_size") + F.col("size")) / F.col("target")).alias("finish"),
                               F.ceil(words_taken(k) / F.col("rows")).alias("words"),
                               F.floor(F.col("size") / F.col("rows")).alias("size")) for k in range(passes)])
    plan = (plan.filter("taken > 0").select(F.struct("doc_id", "source", "text").alias("_mix"), turns.alias("_turns"))
            .withColumn("_key", F.xxhash64("_mix")).withColumnRenamed("_mix", "_plan"))
    text = F.when(F.col("_turn.words") < F.col("_turn.size"), first_words("text", "_turn.words")).otherwise(F.col("text"))
    mixed = (keyed.withColumn("_hash", F.xxhash64("_mix"))
             .join(plan, (F.col("_hash") == F.col("_key")) & F.col("_mix").eqNullSafe(F.col("_plan")))
             .withColumn("_turn", F.explode(F.filter("_turns", lambda t: t["words"] > 0)))
             .withColumn("text", text))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return (mixed.repartitionByRange(F.col("_turn.finish"), F.col("_hash"))
            .sortWithinPartitions(F.col("_turn.finish"), F.col("_hash")).select(*docs.columns))
