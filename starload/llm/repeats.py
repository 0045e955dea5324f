"""Remove long byte strings that occur more than once, from an index family of sparse suffix arrays.

Suffixes are indexed only at anchors: of every ``length``-byte window, the position whose next ``GRAM``
bytes hash lowest. Equal windows have equal anchors, so no repeat is missed. Windows that follow each
other with one anchor form a region.

Batches of documents get sorted indexes of (anchor content, region content, count). A new batch is
merge-scanned against the existing levels for anchors that occur again, then becomes a level itself;
two levels of equal rank merge into one of the next. Only regions at anchors that occur again are read
a second time: a region with an equal elsewhere is repeated whole, and regions that share just
their anchor are compared window by window, many anchors at a time. An anchor with very many different
regions is not brought together: its windows are counted as rows of their own.

Texts are UTF-8 bytes; a null text counts as empty. Contents are told apart by 64-bit hashes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.bloom import KeyFilter
from starload.llm.shingles import BYTE_CODE, Powers, mix
from starload.llm.texts import bound_batches, pieces
from starload.session import work_dir

GRAM = 80
#: Different regions that are compared in one group; an anchor with more has its windows counted as rows.
TOGETHER = 1000
_powers = Powers()


def running_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial hash of ``data``, and the factors that move a difference of two sums to a common start."""
    up, down = _powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODE[data] * up[:-1], out=sums[1:])
    return sums, down


def window_hashes(sums: np.ndarray, down: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width``-byte string, by its start."""
    return mix((sums[width:] - sums[:-width]) * down[:len(sums) - width])


def regions(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last window start, anchor position, anchor hash and content hash of every region."""
    if len(data) < length:
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),) * 2
    sums, down = running_sums(data)
    grams = window_hashes(sums, down, GRAM)
    # The high bits order by hash; the low bits make the leftmost of equals the smallest.
    best = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    span, width = length - GRAM + 1, 1
    while width < span:
        step = min(width, span - width)
        best = np.minimum(best[:-step], best[step:])
        width += step
    anchor = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    last = np.append(first[1:], len(anchor)) - 1
    anchor = anchor[first]
    content = (sums[last + length] - sums[first]) * down[first]
    content = mix(content + mix((last - first).astype(np.uint64) << np.uint64(20) | (anchor - first).astype(np.uint64)))
    return first, last, anchor, grams[anchor], content


def region_windows(contents: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every ``length``-byte window of some regions: the region's number, the start in it, and the hash."""
    sizes = np.array([len(c) for c in contents], dtype=np.int64)
    held = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), held)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(held) - held, held)
    sums, down = running_sums(np.frombuffer(b"".join(contents), dtype=np.uint8))
    at = (np.cumsum(sizes) - sizes)[owner] + place
    return owner, place, mix((sums[at + length] - sums[at]) * down[at])


def text_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)


class IndexFamily:
    """Levels of sorted index tables (anchor, region, n) whose sizes grow geometrically."""

    def __init__(self, spark, folder: str) -> None:
        self.spark, self.folder, self.made = spark, folder, 0
        self.levels: list[tuple[int, DataFrame]] = []

    def _store(self, entries: DataFrame) -> DataFrame:
        self.made += 1
        path = f"{self.folder}/level-{self.made}"
        entries.groupBy("anchor", "region").agg(F.sum("n").alias("n")).sortWithinPartitions("anchor", "region").write.parquet(path)
        return self.spark.read.parquet(path)

    def add(self, batch: DataFrame) -> DataFrame:
        """Index a batch; returns its anchors that occur more than once in it or also in an earlier batch."""
        new = self._store(batch.withColumn("n", F.lit(1).cast("long")))
        own = new.groupBy("anchor").agg(F.sum("n").alias("n"))
        again = [own.filter("n > 1").select("anchor")]
        again += [own.join(level.select("anchor"), "anchor", "left_semi").select("anchor") for _, level in self.levels]
        path = f"{self.folder}/again-{self.made}"
        reduce(DataFrame.union, again).distinct().write.parquet(path)
        rank = 0
        while self.levels and self.levels[-1][0] == rank:
            new = self._store(self.levels.pop()[1].union(new))
            rank += 1
        self.levels.append((rank, new))
        return self.spark.read.parquet(path)


def shared_windows(single: DataFrame, kinds: DataFrame, length: int, together: int) -> DataFrame:
    """anchor, region, low, high: runs of windows that a region shares with another region of its anchor.

    ``single`` has each region's content once; ``kinds`` has the number of different regions of each anchor.
    """
    total = kinds.filter(F.col("kinds") <= together).agg(F.sum("kinds")).first()[0] or 0
    counted = single.join(kinds, "anchor")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        # Equal windows have equal anchors, so regions of several anchors can be looked at together.
        owner, place, hashes = region_windows(list(group["content"]), length)
        _, inverse, n = np.unique(hashes, return_inverse=True, return_counts=True)
        twice = np.flatnonzero(n[inverse] > 1)
        at = np.flatnonzero((np.diff(twice, prepend=-2) != 1) | (np.diff(owner[twice], prepend=-1) != 0))
        rows, ends = owner[twice[at]], np.append(at[1:], len(twice))[:len(at)] - 1
        return pd.DataFrame({"anchor": group["anchor"].to_numpy()[rows], "region": group["region"].to_numpy()[rows],
                             "low": place[twice[at]], "high": place[twice[ends]]})

    def spread(arrow_batches):
        for batch in arrow_batches:
            owner, place, hashes = region_windows(batch.column("content").to_pylist(), length)
            yield pa.RecordBatch.from_arrays([batch.column("anchor").take(pa.array(owner)), batch.column("region").take(pa.array(owner)),
                                              pa.array(place), pa.array(hashes.view(np.int64))], ["anchor", "region", "place", "window"])

    few = (counted.filter(F.col("kinds") <= together).withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(total // together + 1)))
           .select("bucket", "anchor", "region", "content").groupBy("bucket").applyInPandas(compare, "anchor long, region long, low long, high long"))
    windows = (counted.filter(F.col("kinds") > together).select("anchor", "region", "content")
               .mapInArrow(spread, "anchor long, region long, place long, window long"))
    again = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    in_region = Window.partitionBy("anchor", "region").orderBy("place")
    many = (windows.join(again, "window", "left_semi").withColumn("run", F.col("place") - F.row_number().over(in_region))
            .groupBy("anchor", "region", "run").agg(F.min("place").alias("low"), F.max("place").alias("high")).drop("run"))
    return few.union(many)


def find_repeats(docs: DataFrame, length: int = 400, batches: int = 4, together: int = TOGETHER) -> DataFrame:
    """text_hash, spans: for every text with repeated bytes, the repeated window starts as arrays of (first, last)."""
    spark = docs.sparkSession
    bound_batches(spark)
    folder = work_dir(spark, "repeats")
    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text").filter(F.octet_length("text") >= length)

    def index(arrow_batches):
        for batch in arrow_batches:
            for piece in pieces(batch, "text", 4_000_000):
                found = [regions(text_bytes(t), length)[3:] for t in piece.column("text").to_pylist()]
                sizes = [len(a) for a, _ in found]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(piece.column("text_hash").to_numpy() % batches, sizes).astype(np.int32)),
                    pa.array(np.concatenate([a for a, _ in found]).view(np.int64)),
                    pa.array(np.concatenate([r for _, r in found]).view(np.int64))], ["batch", "anchor", "region"])

    texts.mapInArrow(index, "batch int, anchor long, region long").write.partitionBy("batch").parquet(f"{folder}/entries")
    entries = spark.read.schema("anchor long, region long, batch int").parquet(f"{folder}/entries")
    family = IndexFamily(spark, folder)
    again = reduce(DataFrame.union, [family.add(entries.filter(F.col("batch") == b).drop("batch")) for b in range(batches)]).distinct()
    counts = reduce(DataFrame.union, [level for _, level in family.levels]).join(again, "anchor", "left_semi")
    counts.groupBy("anchor", "region").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    mixed = counts.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    some = KeyFilter.of(again.select(F.col("anchor").alias("h")))
    several = KeyFilter.of(mixed.select(F.col("anchor").alias("h")))

    def reread(arrow_batches):
        for batch in arrow_batches:
            for piece in pieces(batch, "text", 4_000_000):
                texts_in = [text_bytes(t) for t in piece.column("text").to_pylist()]
                found = [regions(data, length) for data in texts_in]
                owner = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                first, last, anchor, gram, content = (np.concatenate(c) for c in zip(*found))
                kept = np.flatnonzero(some.accepts(gram.view(np.int64)))
                owner, first, last, anchor, gram, content = (c[kept] for c in (owner, first, last, anchor, gram, content))
                # Bytes are needed once for each region that has to be compared with others.
                shown = np.zeros(len(kept), dtype=bool)
                shown[np.unique(content, return_index=True)[1]] = True
                shown &= several.accepts(gram.view(np.int64))
                held = [texts_in[o][a:b + length].tobytes() if s else None for o, a, b, s in zip(owner, first, last, shown)]
                keys = piece.column("text_hash").to_numpy()[owner]
                yield pa.RecordBatch.from_arrays([*map(pa.array, (keys, gram.view(np.int64), content.view(np.int64), first, last, anchor - first)),
                                                  pa.array(held, pa.binary())], names)

    names = ["text_hash", "anchor", "region", "first", "last", "lead", "content"]
    texts.mapInArrow(reread, "text_hash long, anchor long, region long, first long, last long, lead long, content binary").write.parquet(f"{folder}/regions")
    found = spark.read.parquet(f"{folder}/regions")
    whole = found.join(counts.filter("n > 1"), ["anchor", "region"], "left_semi").select("text_hash", "first", "last")

    single = found.filter("content is not null").select("anchor", "region", "content").dropDuplicates(["anchor", "region"])
    once = counts.filter("n = 1")
    parts = shared_windows(single, mixed, length, together).join(once, ["anchor", "region"], "left_semi")
    # Stored, so that the join below stands alone in its stage and a frequent region's rows can be split.
    parts.write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    partly = (found.drop("content").join(parts, ["anchor", "region"])
              .select("text_hash", (F.col("first") + F.col("low")).alias("first"), (F.col("first") + F.col("high")).alias("last")))
    return whole.union(partly).distinct().groupBy("text_hash").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 400, batches: int = 4, together: int = TOGETHER) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (binary) for every row of ``docs`` (doc_id, text; others are ignored).

    Every byte is removed that a ``length``-byte string covers which also starts anywhere else, in the same text or another.
    """
    spans = find_repeats(docs, length, batches, together)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))

    def cut(arrow_batches):
        for batch in arrow_batches:
            for piece in pieces(batch, "text", 4_000_000):
                sizes, gone, runs, kept = [], [], [], []
                for text, found in zip(piece.column("text").to_pylist(), piece.column("spans").to_pylist()):
                    data = text_bytes(text)
                    change = np.zeros(len(data) + 1, dtype=np.int32)
                    for span in found or ():
                        change[span["first"]] += 1
                        change[span["last"] + length] -= 1
                    removed = np.cumsum(change[:-1]) > 0
                    sizes.append(len(data))
                    gone.append(int(removed.sum()))
                    runs.append(int((np.diff(removed.astype(np.int8), prepend=0) == 1).sum()))
                    kept.append(data[~removed].tobytes())
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()),
                                                  pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(spans, "text_hash", "left").select(F.col("doc_id").cast("long"), "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
