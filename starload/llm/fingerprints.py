"""Document fingerprints from statistically improbable byte windows.

Every 64-byte window of a text is rated by its information content under the corpus's own byte-pair
frequencies. In each run of 64 neighbouring windows the rarest gets a vote, and windows with enough
votes become features. Features go into a chain of 2,048-bit Bloom filters, 128 per filter. Two
fingerprints are as alike as the bits their best matching filters share beyond chance.

A null text counts as empty. An empty text has an empty fingerprint, which is like another empty one
(1.0) and unlike any other (0.0). A text shorter than a window is one feature.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.shingles import mix
from starload.llm.texts import bound_batches

WINDOW = 64
VOTES = 16
FILTER_BITS = 2048
PER_FILTER = 128
HASHES = 5


def pair_costs(docs: DataFrame) -> np.ndarray:
    """Information in 1/256 bits of a byte after another, from the byte pairs of all texts."""
    bound_batches(docs.sparkSession)

    def count_pairs(batches):
        counts = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                b = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint16)
                counts += np.bincount((b[:-1] << np.uint16(8)) | b[1:], minlength=1 << 16)
        at = np.flatnonzero(counts)
        yield pd.DataFrame({"pair": at, "n": counts[at]})

    rows = (docs.select("text").filter("text <> ''").mapInPandas(count_pairs, "pair int, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
    counts = np.ones(1 << 16)
    counts[rows["pair"]] += rows["n"]
    table = counts.reshape(256, 256)
    return np.round(-256 * np.log2(table / table.sum(axis=1, keepdims=True))).astype(np.int32).ravel()


def features(data: bytes, costs: np.ndarray) -> np.ndarray:
    """64-bit hashes of the selected windows, in text order."""
    b = np.frombuffer(data.ljust(WINDOW, b"\0"), dtype=np.uint8)
    pairs = (b[:-1].astype(np.uint16) << np.uint16(8)) | b[1:]
    sums = np.zeros(len(b), dtype=np.int64)
    np.cumsum(costs[pairs], out=sums[1:])
    rarity = sums[WINDOW - 1:] - sums[:len(sums) - WINDOW + 1]
    n = len(rarity)
    # Rarity first, then the earlier window: the largest value of a run names its rarest window.
    best = (rarity << 32) | np.arange(n - 1, -1, -1)
    run = min(WINDOW, n)
    width = 1
    while width < run:
        step = min(width, run - width)
        best = np.maximum(best[:-step], best[step:])
        width += step
    winners = n - 1 - (best & 0xFFFFFFFF)
    votes = np.bincount(winners, minlength=n)
    chosen = np.flatnonzero(votes >= min(VOTES, votes.max()))
    words = np.lib.stride_tricks.sliding_window_view(b, WINDOW)[chosen].view(np.uint64)
    out = np.zeros(len(chosen), dtype=np.uint64)
    for column in words.T:
        out = mix(out + column)
    return out


def fingerprint(text: str, costs: np.ndarray) -> np.ndarray:
    """Chain of filters as a boolean matrix, one row per filter; no row for an empty text."""
    if not text:
        return np.zeros((0, FILTER_BITS), dtype=bool)
    found = features(text.encode("utf-8", "replace"), costs)
    _, first = np.unique(found, return_index=True)
    found = found[np.sort(first)]
    chain = np.zeros((-(-len(found) // PER_FILTER), FILTER_BITS), dtype=bool)
    row = np.arange(len(found)) // PER_FILTER
    for k in range(HASHES):
        chain[row, (found >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = True
    return chain


def to_text(chain: np.ndarray) -> str:
    return base64.b64encode(np.packbits(chain, axis=1).tobytes()).decode()


def from_text(printed: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(printed), dtype=np.uint8)
    return np.unpackbits(raw).reshape(-1, FILTER_BITS).astype(bool)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: for each filter of the shorter chain the best overlap beyond chance, averaged by set bits."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    x, y = a.astype(np.float32), b.astype(np.float32)
    nx, ny = x.sum(axis=1)[:, None], y.sum(axis=1)[None, :]
    chance = nx * ny / FILTER_BITS
    score = (x @ y.T - chance) / np.maximum(np.minimum(nx, ny) - chance, 1)
    return float(np.clip(np.average(score.max(axis=1), weights=nx[:, 0]), 0, 1))


def with_next(docs: DataFrame, visit, schema: str, slices: int | None = None) -> DataFrame:
    """Run ``visit(rows)`` over (doc_id, text, next_text) in ascending doc_id; the first follows the last.

    Null ids come first; rows with equal ids follow each other by text. Documents are cut into slices
    of neighbouring ids, and the first document of each slice also travels to the end of the slice before.
    """
    spark = docs.sparkSession
    slices = slices or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("place"))
    marks = rows.agg(F.percentile_approx("place", [i / slices for i in range(slices)], 100 * slices)).first()[0]
    cuts = np.unique(np.array(marks or [0], dtype=np.int64))[1:]

    @F.pandas_udf("int")
    def slice_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, place, side="right").astype(np.int32))

    # One id per slice.
    firsts = rows.select("place", slice_of("place").alias("slice")).groupBy("slice").agg(F.min("place").alias("place")).collect()
    firsts = sorted((r["slice"], r["place"]) for r in firsts)
    before = {place: firsts[i - 1][0] for i, (_, place) in enumerate(firsts)}
    if not before:
        return spark.createDataFrame([], schema)
    previous = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    here = F.struct(slice_of("place").alias("slice"), F.lit(False).alias("after"))
    there = F.struct(previous[F.col("place")].alias("slice"), F.lit(True).alias("after"))
    sent = F.when(F.col("place").isin(list(before)), F.array(here, there)).otherwise(F.array(here))
    order = ["slice", "after", "place", "text"]
    dealt = (rows.withColumn("to", F.explode(sent)).select("doc_id", "place", "text", "to.slice", "to.after")
             .repartition("slice").sortWithinPartitions(*order))

    def pairs(batches):
        held = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if held is not None and row.slice == held.slice and not held.after:
                    yield held.doc_id, held.text, row.text
                held = row

    return dealt.mapInPandas(lambda batches: visit(pairs(batches)), schema)


def compare_with_edits(docs: DataFrame, costs: np.ndarray) -> DataFrame:
    """Fingerprint every text and its edited form, whose second half is taken from the next document.

    Returns doc_id, n_chars, edited_text, fingerprint, edited_fingerprint, near_edited, near_next.
    """
    def visit(rows):
        out, size, known = [], 0, (None, None)
        for doc_id, text, following in rows:
            own = known[1] if known[0] == text else fingerprint(text, costs)
            known = (following, fingerprint(following, costs))
            half = len(text) // 2
            edited = text[:len(text) - half] + following[:half]
            changed = fingerprint(edited, costs)
            out.append((doc_id, len(text), edited, to_text(own), to_text(changed), likeness(own, changed),
                        likeness(own, known[1])))
            size += len(text)
            if size > 4_000_000 or len(out) == 2000:
                yield pd.DataFrame(out, columns=names)
                out, size = [], 0
        if out:
            yield pd.DataFrame(out, columns=names)

    names = ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return with_next(docs, visit, "doc_id long, n_chars long, edited_text string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double")
