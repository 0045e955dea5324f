"""Nearest vectors by inner product through several shifted Hilbert orderings.

Each ordering projects the vectors onto a few random directions, shifts them and sorts them along a
Hilbert curve, which Spark range-partitions. A query is compared with its own block of the order and
the blocks beside it, and the results of all orderings merge. Where neighbours do not lie close on any
curve, as with vectors that have no structure, this misses some; so a sweep follows over the blocks of
the first ordering. Each block's centre and radius bound the inner products in it, and only blocks that
could still improve a query's result are compared with it. The final result is exact.

A query is compared with the vectors of its own length. Vectors that are null, zero, or hold null or
non-finite components take no part. Rows equal in id and vector count once. Of very many equal vectors only
the smallest ids can be among the nearest, so only those are indexed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.keys import global_rank
from starload.session import work_dir

RESULT = "query_id long, vec_id long, score double"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of unsigned integers below 2**bits."""
    x = [c.astype(np.int64) for c in points.T]
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(len(x)):
            flip = (x[i] & q) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(flip, x[0] ^ (q - 1), x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn, q = np.zeros_like(x[0]), 1 << (bits - 1)
    while q > 1:
        turn ^= np.where((x[-1] & q) > 0, q - 1, 0)
        q >>= 1
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for c in x:
            key = (key << 1) | (((c ^ turn) >> bit) & 1)
    return key


def curve_keys(vectors: np.ndarray, ordering: int, directions: int = 8, bits: int = 7) -> np.ndarray:
    """Keys of one ordering: random directions and a random shift that depend only on its number."""
    rng = np.random.default_rng(1000 + ordering)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    spread = unit @ rng.standard_normal((vectors.shape[1], directions)) / 6 + rng.uniform(0.4, 0.6, directions)
    return hilbert_keys(np.clip(spread * (1 << bits), 0, (1 << bits) - 1).astype(np.int64), bits)


def usable(vector: Column) -> Column:
    """No null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def best_in_block(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of a block for each query in it, for each vector length."""
    return pd.concat([best_of_length(part, k) for _, part in rows.groupby(rows["vector"].map(len))])


def best_of_length(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of equally long vectors for each query among them; ``floor`` is the score that a query has to reach."""
    asked = rows["is_query"].to_numpy()
    queries, held = rows[asked], rows[~asked]
    if not len(queries) or not len(held):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    q, x = np.stack(queries["vector"]).astype(np.float64), np.stack(held["vector"]).astype(np.float64)
    floors, ids = queries["floor"].to_numpy(), held["vec_id"].to_numpy()
    centre = x.mean(axis=0)
    radius = np.linalg.norm(x - centre, axis=1).max()
    slack = 1e-9 * (1 + np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max())
    out = []
    reach = np.flatnonzero(q @ centre + np.linalg.norm(q, axis=1) * radius + slack >= floors)
    for at in range(0, len(reach), 512):
        some = reach[at:at + 512]
        for i, scores in zip(some, q[some] @ x.T):
            least = floors[i]
            if len(scores) > k + 1:
                least = max(least, np.partition(scores, -k - 1)[-k - 1])
            near = np.flatnonzero(scores >= least - slack[i])
            near = near[ids[near] != queries["vec_id"].iloc[i]]
            # Summed the same way wherever a vector lies, so that equal vectors tie.
            exact = (x[near] * q[i]).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:k]
            out.append(pd.DataFrame({"query_id": queries["vec_id"].iloc[i], "vec_id": ids[near][order], "score": exact[order]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def top(found: DataFrame, k: int) -> DataFrame:
    """Rank each query's results: highest score first, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(vectors: DataFrame, is_query: Column, k: int = 20, orderings: int = 4, block: int = 1024, sweep: bool = True) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest rows of each query in ``vectors`` (vec_id, embedding).

    Without ``sweep`` the result is what the orderings find.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "nearest")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.filter(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    copies = Window.partitionBy(F.xxhash64("vector")).orderBy("vec_id")
    distinct = rows.select("vec_id", "vector").withColumn("copy", F.dense_rank().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")
    held = distinct.dropDuplicates(["vec_id", "vector"]).withColumn("is_query", F.lit(False))
    asked = rows.filter("is_query").dropDuplicates(["vec_id", "vector"])

    def keys(batches):
        for batch in batches:
            for length, part in batch.groupby(batch["vector"].map(len)):
                matrix = np.stack(part["vector"]).astype(np.float64)
                for o in range(orderings):
                    yield part.assign(ordering=o, length=length, key=curve_keys(matrix, o))

    keyed = held.union(asked).mapInPandas(keys, "vec_id long, vector array<double>, is_query boolean, ordering int, length int, key long")
    ranked = global_rank(keyed, ["ordering", "length", "key", "vec_id", "is_query"], rank_col="place")
    placed = stored(ranked.withColumn("block", F.floor(F.col("place") / block)).withColumn("floor", F.lit(float("-inf"))), "placed")
    around = F.when(F.col("is_query"), F.array(F.col("block") - 1, F.col("block"), F.col("block") + 1)).otherwise(F.array("block"))
    windows = placed.select("vec_id", "vector", "is_query", "floor", "ordering", F.explode(around).alias("block"))
    found = windows.groupBy("ordering", "block").applyInPandas(lambda rows: best_in_block(rows, k), RESULT)
    found = stored(top(found, k), "windows")
    if not sweep:
        return found.select("query_id", F.col("rank").cast("int"), "vec_id", "score")

    floors = found.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("known"))
    first = placed.filter("ordering = 0").drop("floor")
    ends = first.agg(F.min("block"), F.max("block"), F.count_if("is_query")).first()
    if ends[0] is None:
        return found.select("query_id", F.col("rank").cast("int"), "vec_id", "score")
    groups = ends[2] // (4 * block) + 1
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    asking = (first.filter("is_query").join(floors, "vec_id", "left").withColumn("floor", F.coalesce("known", F.lit(float("-inf"))))
              .select("vec_id", "vector", "is_query", "floor", group.cast("long").alias("group"), F.explode(F.sequence(F.lit(ends[0]), F.lit(ends[1]))).alias("block")))
    holding = first.filter("not is_query").select("vec_id", "vector", "is_query", F.lit(0.0).alias("floor"),
                                                  F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"), "block")
    more = asking.union(holding).groupBy("group", "block").applyInPandas(lambda rows: best_in_block(rows, k), RESULT)
    return top(found.select("query_id", "vec_id", "score").union(more), k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
