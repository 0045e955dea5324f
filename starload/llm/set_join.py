"""Exact Jaccard join of documents by their word shingles, as connected components.

Two documents link when 100 * shared >= percent * union over their sets of distinct five-word shingles.

1. Equal sets become one. A set can only link when at least ``percent`` of its shingles occur in
   another set, so shingles are counted in packed form and all other sets are done.
2. The rest go into an inverted index over each set's prefix, frequent shingles last. Every list's
   most central set is compared with the list's other sets, which settles most links.
3. Lists are then cut into blocks of sets that are already connected. Pairs of blocks are skipped by
   size and position. For the remaining pairs the answer is first derived from the central set that
   one of the two was compared with: a set cannot share more with another than its centre does, plus
   what it has beyond the centre. Only pairs that this leaves open are compared.

Texts without words have an empty set and link with nothing; a null text counts as empty.
Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.bloom import KeyFilter
from starload.llm.components import connected_components
from starload.llm.shingles import mix, shingle_hashes
from starload.llm.texts import bound_batches, pieces
from starload.session import ensure_checkpoint_dir, work_dir

#: Shingles in more sets than this come last in the index order.
FREQUENT = 32
#: Most shingles that are sent to every task as frequent ones; only speed depends on it.
MOST_FREQUENT = 1 << 19


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit hash for a set."""
    total = mix(np.array([len(shingles)], dtype=np.uint64) + mix(shingles).sum(dtype=np.uint64))
    return int(total.view(np.int64)[0])


def packed_sets(docs: DataFrame, shards: int, width: int) -> DataFrame:
    """One row per piece of about 2 MB of text.

    ``docs`` holds the documents' set keys and sizes. ``known`` counts each set's shingles that a different set
    of the piece also has. ``parts`` has the shingles by shard, 32 bits each, for a count over all pieces.
    """
    def run(batches):
        for batch in batches:
            for piece in pieces(batch, "text", 2_000_000):
                sets = [shingle_hashes(t, width) for t in piece.column("text").to_pylist()]
                keys = np.array([set_key(s) for s in sets])
                _, first = np.unique(keys, return_index=True)
                first = np.array([i for i in first if len(sets[i])], dtype=np.int64)
                docs_out = [{"doc_id": d, "size": len(s), "key": int(k)}
                            for d, s, k in zip(piece.column("doc_id").to_pylist(), sets, keys)]
                row = {"docs": docs_out, "known": [], "parts": []}
                if len(first):
                    sizes = [len(sets[i]) for i in first]
                    shingles, owner = np.concatenate([sets[i] for i in first]), np.repeat(np.arange(len(first)), sizes)
                    order = np.argsort(shingles, kind="stable")
                    twin = np.zeros(len(order), dtype=bool)
                    same = np.flatnonzero(shingles[order][1:] == shingles[order][:-1])
                    twin[order[same]] = twin[order[same + 1]] = True
                    known = np.bincount(owner[twin], minlength=len(first))
                    row["known"] = [{"key": int(keys[first[i]]), "n": int(known[i])} for i in np.flatnonzero(known)]
                    # A shingle that several sets of the piece share travels once, without an owner.
                    owner[twin] = len(first)
                    owner[order[same + 1]] = -1
                    shard = (shingles >> np.uint64(32)) % np.uint64(shards)
                    order = np.lexsort((owner, shard))
                    order = order[owner[order] >= 0]
                    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
                    owners = np.append(keys[first], 0)
                    for s, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        if b > a:
                            held, counts = np.unique(owner[order[a:b]], return_counts=True)
                            row["parts"].append({
                                "shard": s, "keys": owners[held].tobytes(), "counts": counts.astype(np.int32).tobytes(),
                                "loose": bool(held[-1] == len(first)), "shingles": shingles[order[a:b]].astype(np.uint32).tobytes()})
                yield pa.RecordBatch.from_pylist([row], schema=form)

    form = pa.schema([
        ("docs", pa.list_(pa.struct([("doc_id", pa.int64()), ("size", pa.int64()), ("key", pa.int64())]))),
        ("known", pa.list_(pa.struct([("key", pa.int64()), ("n", pa.int64())]))),
        ("parts", pa.list_(pa.struct([("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()),
                                      ("loose", pa.bool_()), ("shingles", pa.binary())])))])
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "docs array<struct<doc_id: long, size: long, key: long>>, known array<struct<key: long, n: long>>, "
             "parts array<struct<shard: int, keys: binary, counts: binary, loose: boolean, shingles: binary>>")


def count_shared(part: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """For one shard, how many shingles of each set occur in another set as well, packed by bucket of set keys."""
    shingles = np.concatenate([np.frombuffer(b, dtype=np.uint32) for b in part["shingles"]])
    counts = [np.frombuffer(b, dtype=np.int32) for b in part["counts"]]
    keys = np.concatenate([np.frombuffer(b, dtype=np.int64) for b in part["keys"]])
    loose = np.zeros(len(keys), dtype=bool)
    loose[np.cumsum([len(c) for c in counts])[part["loose"].to_numpy()] - 1] = True
    counts = np.concatenate(counts)
    # Copies of a set come from several pieces; the first one stands for all.
    keep = loose.copy()
    keep[np.unique(np.where(loose, 0, keys), return_index=True)[1]] = True
    rows = np.repeat(np.arange(len(keys)), counts)
    chosen = keep[rows]
    shingles, rows = shingles[chosen], rows[chosen]
    order = np.argsort(shingles)
    equal = shingles[order][1:] == shingles[order][:-1]
    shared = np.zeros(len(order), dtype=bool)
    shared[order] = np.append(equal, False) | np.append(False, equal)
    total = np.bincount(rows[shared], minlength=len(keys))
    total[loose] = 0
    at = np.flatnonzero(total)
    bucket = keys[at] % buckets
    order = np.argsort(bucket, kind="stable")
    held, first = np.unique(bucket[order], return_index=True)
    parts = np.split(at[order], first[1:]) if len(held) else []
    return pd.DataFrame({"bucket": held, "keys": [keys[p].tobytes() for p in parts], "n": [total[p].astype(np.int64).tobytes() for p in parts]})


def add_counts(bucket: pd.DataFrame) -> pd.DataFrame:
    """Sum packed counts by set key."""
    keys = np.frombuffer(b"".join(bucket["keys"]), dtype=np.int64)
    held, place = np.unique(keys, return_inverse=True)
    n = np.bincount(place, np.frombuffer(b"".join(bucket["n"]), dtype=np.int64))
    return pd.DataFrame({"key": held, "n": n.astype(np.int64)})


def index_prefixes(sets: DataFrame, frequent: np.ndarray, counts: np.ndarray, percent: int) -> DataFrame:
    """Index entries (shingle, key, size, rest, weight); ``rest`` is what the set has from this position on.

    ``frequent`` is sorted. ``weight`` is the mean count of the set's frequent shingles: high for the centre of a large group.
    """
    def run(batches):
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], [], [], []]
            for key, packed in zip(batch.column("key").to_pylist(), batch.column("shingles")):
                s = np.frombuffer(packed.as_buffer(), dtype=np.int64)
                at = np.minimum(np.searchsorted(frequent, s), max(len(frequent) - 1, 0))
                often = np.where(frequent[at] == s, counts[at], 0) if len(frequent) else np.zeros(len(s), dtype=np.int64)
                size = len(s)
                length = size - -(-percent * size // 100) + 1
                first = np.lexsort((s, often))[:length]
                values = s[first], np.full(length, key), np.full(length, size), size - np.arange(length), np.full(length, often.mean())
                for column, value in zip(columns, values):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["shingle", "key", "size", "rest", "weight"])

    return sets.select("key", "shingles").mapInArrow(run, "shingle long, key long, size long, rest long, weight double")


def overlap(a: pa.Scalar, b: pa.Scalar) -> int:
    """Number of common members of two packed sorted sets."""
    both = np.concatenate([np.frombuffer(a.as_buffer(), dtype=np.int64), np.frombuffer(b.as_buffer(), dtype=np.int64)])
    both.sort()
    return int((both[1:] == both[:-1]).sum())


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``shared`` to distinct pairs (a, b); of the two, b may be the same in very many pairs."""
    names = [*pairs.columns, "shared"]

    def run(batches):
        for batch in batches:
            shared = [overlap(x, y) for x, y in zip(batch.column("left"), batch.column("right"))]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(shared, pa.int64())], names)

    left = sets.select(F.col("key").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("key").alias("b"), F.col("shingles").alias("right"))
    both = pairs.join(left, "a").join(right, "b").select("left", "right", *pairs.columns)
    return both.mapInArrow(run, T.StructType([*pairs.schema, T.StructField("shared", T.LongType())]))


def enough(shared: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of sizes a and b that share so many members reach the similarity."""
    return 100 * shared >= percent * (a + b - shared)


def jaccard_components(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text; other columns are ignored).

    component_id is the smallest doc_id that links lead to, the row's own included.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    bound_batches(spark)
    folder = work_dir(spark, "set_join")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = stored(packed_sets(docs, shards, width), "packed")
    members = packed.select(F.inline("docs"))
    buckets = max(1, shards // 16)
    by_shard = packed.select(F.inline("parts")).groupBy("shard").applyInPandas(
        lambda part: count_shared(part, buckets), "bucket long, keys binary, n binary")
    counted = by_shard.groupBy("bucket").applyInPandas(add_counts, "key long, n long")
    shared = counted.union(packed.select(F.inline("known"))).groupBy("key").agg(F.sum("n").alias("n"))
    open_sets = stored(members.filter("size > 0").groupBy("key", "size").agg(F.min("doc_id").alias("first")).join(shared, "key")
                       .filter(F.col("n") * 100 >= percent * F.col("size")).select("key", "first"), "open")
    if open_sets.isEmpty():
        return _with_components(members, None)

    wanted = KeyFilter.of(open_sets.select(F.xxhash64("first").alias("h")))

    def sets_of(batches):
        for batch in batches:
            chosen = batch.filter(pa.array(wanted.accepts(batch.column("h").to_numpy())))
            for piece in pieces(chosen, "text", 2_000_000):
                found = [shingle_hashes(t, width) for t in piece.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array([set_key(s) for s in found], pa.int64()),
                                                  pa.array([np.sort(s.view(np.int64)).tobytes() for s in found], pa.binary())], ["key", "shingles"])

    texts = docs.select(F.xxhash64(F.col("doc_id").cast("long")).alias("h"), "text")
    found = texts.mapInArrow(sets_of, "key long, shingles binary").join(open_sets.select("key"), "key", "left_semi")
    sets = stored(found.dropDuplicates(["key"]), "sets")
    return _with_components(members, _link(sets, stored, percent))


def _link(sets: DataFrame, stored, percent: int) -> DataFrame:
    """key, component_id of all sets that link with another."""
    def unpack(batches):
        for batch in batches:
            for packed in batch.column("shingles"):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(packed.as_buffer(), dtype=np.int64))], ["shingle"])

    often = (sets.select("shingles").mapInArrow(unpack, "shingle long").groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
             .filter(F.col("n") > FREQUENT).orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).toPandas().sort_values("shingle"))
    index = stored(index_prefixes(sets, often["shingle"].to_numpy(), often["n"].to_numpy(), percent), "index")

    lists = index.groupBy("shingle").agg(F.max(F.struct("weight", "size", "key")).alias("c"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    centred = (index.join(lists, "shingle").filter("key <> c.key").filter(enough(F.least("size", "c.size"), F.col("size"), F.col("c.size"), percent))
               .select(F.col("key").alias("a"), F.col("c.key").alias("b"), "size", F.col("c.size").alias("centre_size")).distinct())
    compared = stored(compare(centred, sets), "compared")
    linked = compared.filter(enough(F.col("shared"), F.col("size"), F.col("centre_size"), percent))
    groups = stored(connected_components(linked), "groups")

    grouped = (index.drop("weight").join(groups.withColumnRenamed("id", "key"), "key", "left")
               .withColumn("block", F.coalesce("component_id", "key")).drop("component_id"))
    blocks = grouped.groupBy("shingle", "block").agg(F.min("size").alias("least"), F.max("size").alias("most"), F.max("rest").alias("rest"))
    x, y = blocks.alias("x"), blocks.alias("y")
    reach = F.least("x.rest", "y.rest", "x.most", "y.most")
    near = (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.block") < F.col("y.block")))
            .filter(enough(reach, F.col("x.least"), F.col("y.least"), percent))
            .select("x.shingle", F.col("x.block").alias("block_a"), F.col("y.block").alias("block_b")))
    one, two = (grouped.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("block", "key", "size", "rest")]) for s in "ab")
    pairs = (near.join(one, ["shingle", "block_a"]).join(two, ["shingle", "block_b"])
             .filter(enough(F.least("rest_a", "rest_b"), F.col("size_a"), F.col("size_b"), percent))
             .select("key_a", "size_a", "key_b", "size_b").distinct())
    left = _underived(pairs, compared, linked, percent)
    more = compare(left.select(F.col("key_a").alias("a"), F.col("key_b").alias("b"), "size_a", "size_b"), sets)
    more = stored(more, "more").filter(enough(F.col("shared"), F.col("size_a"), F.col("size_b"), percent))
    return connected_components(reduce(DataFrame.union, [groups.select(F.col("id").alias("a"), F.col("component_id").alias("b")), more.select("a", "b")]))


def _underived(pairs: DataFrame, compared: DataFrame, linked: DataFrame, percent: int) -> DataFrame:
    """Pairs whose answer does not follow from what a set's centre shares with the other set."""
    centre = linked.groupBy("a").agg(F.max(F.struct("shared", "b")).alias("c"))
    for own, other in (("a", "b"), ("b", "a")):
        mine = centre.select(F.col("a").alias(f"key_{own}"), F.col("c.b").alias("centre"), F.col("c.shared").alias("kept"))
        known = compared.select(F.col("a").alias(f"key_{other}"), F.col("b").alias("centre"), F.col("shared").alias("known"))
        most = F.col("known") + F.col(f"size_{own}") - F.col("kept")
        pairs = (pairs.join(mine, f"key_{own}", "left").join(known, [f"key_{other}", "centre"], "left")
                 .filter(F.col("known").isNull() | enough(most, F.col("size_a"), F.col("size_b"), percent))
                 .drop("centre", "kept", "known"))
    return pairs


def _with_components(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Name each component by its smallest doc_id; rows without shingles are components of their own."""
    own = members.filter("size = 0").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    filled = members.filter("size > 0").withColumn("group", F.col("key"))
    if groups is not None:
        filled = (filled.join(groups.withColumnRenamed("id", "key"), "key", "left")
                  .withColumn("group", F.coalesce("component_id", "key")).drop("component_id"))
    names = filled.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return filled.join(names, "group").select("doc_id", F.col("size").alias("n_shingles"), "component_id").union(own)
