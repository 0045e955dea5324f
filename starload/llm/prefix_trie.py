"""The trie of all beginnings that conversations share, with totals over every subtree.

A node stands for the first turns that a group of conversations has in common. Training or serving code that computes
a shared beginning once saves what the trie counts as repeated text.

Totals over subtrees run in bands of a fixed number of turns. A node adds its values only to its ancestors
within its band. The roots of the bands then form a smaller trie of the same kind, which is totalled in the same way, and
the totals of a band's root go to the nodes of the band above. A conversation of a million turns takes a few
rounds, and no node is ever copied more often than a band is high.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.keys import global_rank
from starload.session import work_dir

#: Turns whose hashes are summed in one window.
BLOCK = 1024
#: Conversation ids joined to one text before they meet others of their node.
ID_RANGE = 1000


def _node(depth: Column, first: Column, second: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(":", depth, first, second)))


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write and read back, so that work isn't repeated and Spark can split a key that many rows share."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (1, 2, ...), ``role`` and ``text`` of every turn, in order of ``turn``, nulls first.

    Turns at the same place go by role and text, and repeated rows are turns of their own. A null role or text becomes
    empty. Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    target = work_dir(turns.sparkSession, "turns")
    filled = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ranked = _stored(global_rank(filled, ["conv_id", "turn", "role", "text"]), f"{target}/ranked")
    first = _stored(ranked.groupBy("conv_id").agg(F.min("rank").alias("first")), f"{target}/first")
    return ranked.join(first, "conv_id").select("conv_id", (F.col("rank") - F.col("first") + 1).alias("depth"), "role", "text")


def _prefixes(numbered: DataFrame, target: str) -> DataFrame:
    """Node and parent of every turn: sums of two hashes of position, role and text, up to this turn and the one before."""
    wide = "decimal(38,0)"
    own = {f"x{i}": F.xxhash64(F.lit(i), "depth", "role", "text").cast(wide) for i in (1, 2)}
    hashed = _stored(numbered.select("conv_id", "depth", F.floor((F.col("depth") - 1) / BLOCK).alias("block"),
                                     F.char_length("text").cast("long").alias("chars"), *(c.alias(n) for n, c in own.items())),
                     f"{target}/hashed")
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    blocks = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Only conversations longer than a block have rows here.
    earlier = _stored(hashed.groupBy("conv_id", "block").agg(*(F.sum(f"x{i}").alias(f"s{i}") for i in (1, 2)))
                      .select("conv_id", "block", *(F.sum(f"s{i}").over(blocks).cast(wide).alias(f"b{i}") for i in (1, 2)))
                      .filter("block > 0"), f"{target}/earlier")
    sums = {f"h{i}": F.col(f"r{i}") + F.coalesce(f"b{i}", F.lit(0).cast(wide)) for i in (1, 2)}
    running = hashed.select("*", *(F.sum(f"x{i}").over(so_far).cast(wide).alias(f"r{i}") for i in (1, 2)))
    summed = running.join(earlier, ["conv_id", "block"], "left").withColumns({n: c.cast(wide) for n, c in sums.items()})
    return summed.select("conv_id", "depth", "chars", _node(F.col("depth"), F.col("h1"), F.col("h2")).alias("node"),
                         _node(F.col("depth") - 1, *((F.col(f"h{i}") - F.col(f"x{i}")).cast(wide) for i in (1, 2))).alias("parent"))


def _root() -> Column:
    return _node(F.lit(0), F.lit(0), F.lit(0))


def _with_ancestors(places: DataFrame, stride: int, band: int) -> DataFrame:
    """Nodes whose depth is a multiple of ``stride``, with their ``step`` (depth in strides) and their ancestors among them.

    The ancestors go up to the root of the node's band; for the root of a band, they are those of the band above.
    """
    steps = places.filter(F.col("depth") % stride == 0).select("conv_id", "node", F.floor(F.col("depth") / stride).alias("step"))
    own = F.floor((F.col("step") - 1) / band)
    spread = steps.withColumn("own", own).withColumn("band", F.explode(
        F.when(F.col("step") % band == 0, F.array(own, own + 1)).otherwise(F.array(own))))
    before = Window.partitionBy("conv_id", "band").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    above = F.collect_list("node").over(before)
    listed = spread.withColumn("above", F.when(F.col("band") == 0, F.concat(F.array(_root()), above)).otherwise(above))
    return listed.filter("band = own").groupBy("node").agg(F.first("step").alias("step"), F.first("above").alias("above"))


def subtree_totals(places: DataFrame, values: DataFrame, deepest: int, columns: list[str], target: str, band: int = 8,
                   stride: int = 1) -> DataFrame:
    """Sum ``columns`` of ``values`` (one row per ``node``) over each node and everything below it."""
    if deepest < stride:
        return values
    tree = _stored(values.join(_with_ancestors(places, stride, band), "node", "left"), f"{target}/tree{stride}")
    is_root = F.coalesce(F.col("step") % band == 0, F.lit(True))
    tops = F.when(is_root, F.array("node")).otherwise(F.concat(F.array("node"), F.col("above")))
    sums = [F.sum(c).alias(c) for c in columns]
    within = _stored(tree.select(F.explode(tops).alias("node"), *columns).groupBy("node").agg(*sums), f"{target}/within{stride}")
    if deepest < stride * band:
        return within
    roots = tree.filter(is_root).select("node", "above")
    total = subtree_totals(places, within.join(roots.select("node"), "node"), deepest, columns, target, band, stride * band)
    below = total.join(roots.filter("above is not null"), "node").select(F.explode("above").alias("node"), *columns)
    return _stored(within.unionByName(below).groupBy("node").agg(*sums), f"{target}/total{stride}")


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids that end at each node; ids flow through the hash in ranges and are never held together."""
    ranges = ends.groupBy("node", F.expr(f"conv_id div {ID_RANGE}").alias("part")).agg(
        F.concat_ws(",", F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))).alias("ids"))

    def digest(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for at, ids in zip(batch["node"], batch["ids"]):
                if at == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = at, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    return ranges.repartition("node").sortWithinPartitions("node", "part").select("node", "ids").mapInPandas(digest, "node binary, ends_sha256 string")


def prefix_trie(numbered: DataFrame, conversations: DataFrame | None = None, band: int = 8) -> DataFrame:
    """One row per distinct beginning of the conversations in ``numbered`` (see :func:`number_turns`), and one for the root.

    ``conversations`` lists the ids of all conversations, should some have no turns. Columns: ``node`` (a digest of the
    beginning), ``conv_id`` (the smallest that begins so), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (characters that the subtree's conversations
    repeat) and ``ends_sha256`` (digest of the ids that end here). Without conversations there is no row.
    """
    target = work_dir(numbered.sparkSession, "prefix_trie")
    places = _stored(_prefixes(numbered, target), f"{target}/places")
    last = places.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        last = conversations.select("conv_id").filter("conv_id is not null").distinct().join(last, "conv_id", "left")
    ends = _stored(last.select("conv_id", F.coalesce("node", _root()).alias("node")), f"{target}/ends")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0").select(
        _root().alias("node"), F.lit(None).cast("binary").alias("parent"), "conv_id", F.lit(0).cast("long").alias("depth"),
        "n_convs", F.lit(0).cast("long").alias("chars"))
    nodes = places.groupBy("node").agg(F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                                       F.count(F.lit(1)).alias("n_convs"), F.first("chars").alias("chars"))
    nodes = _stored(nodes.unionByName(root), f"{target}/nodes")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = _stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), f"{target}/counted")
    values = counted.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                            ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    deepest = places.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(places, values, deepest, ["n_leaves", "saved_tokens"], target, band)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (counted.join(parents, "parent", "left").join(totals, "node").join(_digests(ends), "node", "left")
            .select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
