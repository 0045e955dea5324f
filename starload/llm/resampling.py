"""Draw the documents whose n-grams are most typical of a target collection, by weighted sampling without replacement.

Every run of one to three words counts in one of a fixed number of hash buckets. A bucket's gain is the logarithm of how
much more often the target's runs fall into it than the corpus's; a document's weight is the sum over its runs. Adding
Gumbel noise from a hash of the id and keeping the highest scores draws documents with probabilities in
proportion to the exponential of their weights, and repeatably.

The lowest score that is drawn is found by halving the range of scores: exact counts over the stored scores tell on which
side it lies. Ties at that score are settled the same way by id. No task sorts or holds more than its part.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.texts import bound_batches
from starload.operators.keys import global_rank
from starload.session import work_dir

#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: The highest id, in whose place null ids are compared.
LAST_ID = (1 << 63) - 1


def word_run_buckets(text: str | None, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of every run of one to three words joined by a space."""
    words = (text or "").encode("utf-8", "replace").translate(FOLD).split()
    spaced = [b" " + word for word in words[1:]]
    # A checksum is continued by the next word, so no run is ever put together.
    ones = list(map(crc32, words))
    twos = list(map(crc32, spaced, ones))
    return len(words), np.array([*ones, *twos, *map(crc32, spaced[1:], twos)], dtype=np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many word runs of a table's ``text`` fall into each bucket; Spark's driver gets one number per bucket."""
    bound_batches(texts.sparkSession)

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(word_run_buckets(text, buckets)[1], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "n": total[filled]})

    rows = texts.select("text").mapInPandas(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(buckets, dtype=np.int64)
    for row in rows:
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share of the target over its share of the corpus, with one run added to each bucket."""
    t_all, s_all, buckets = int(target.sum()), int(corpus.sum()), len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
                     for t, s in zip(target.tolist(), corpus.tolist())], dtype=np.int64)


def gumbel_noise(doc_id: Column, seed: int = 42) -> Column:
    """Thousandths of a standard Gumbel number that depends only on seed and id; a null id counts as empty text."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    part = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((part + 0.5) / 4294967296)))


def score(docs: DataFrame, gains: np.ndarray, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document; a text without words has weight 0."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        gains = shared.value
        found = [(n, len(at), int(gains[at].sum())) for n, at in (word_run_buckets(text, len(gains)) for text in texts)]
        return pd.DataFrame(found, columns=["n_words", "n_features", "weight"])

    return docs.select("doc_id", weigh("text").alias("_found")).select(
        "doc_id", "_found.*", (F.col("_found.weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score"))


def bisect(rows: DataFrame, column: str, wanted: int, steps: int = 6) -> int | None:
    """The least value of a whole-number column at which ``wanted`` rows are at or below it; None for an empty table.

    One job counts the rows between all borders that the next ``steps`` halvings can meet.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low is not None and low < high:
        width = -(-(high - low + 1) // (1 << steps))
        part = F.expr(f"(cast({column} as decimal(20, 0)) - ({low})) div {width}")
        inside = rows.filter(F.col(column).between(low, high)).groupBy(part.alias("part")).count().collect()
        for row in sorted(inside, key=lambda r: r["part"]):
            if wanted <= row["count"]:
                low, high = low + row["part"] * width, min(high, low + (row["part"] + 1) * width - 1)
                break
            wanted -= row["count"]
    return low


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, buckets: int = 10_000, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Score every document and rank the drawn ones.

    Gives ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``. Of the documents with at
    least ``least_words`` words, ``percent`` in a hundred are drawn, rounded down; the others have a null rank. Equal
    scores go by smaller id, null ids last; of rows equal in both, any are drawn, and the number drawn stays exact.
    Null texts have no words. An empty table gives no rows, and an empty target is a collection without runs.
    """
    target_counts, corpus_counts = bucket_counts(target, buckets), bucket_counts(docs, buckets)
    path = f"{work_dir(docs.sparkSession, 'resampling')}/scores"
    score(docs, bucket_gains(target_counts, corpus_counts), seed).withColumns(
        {"_down": -F.col("score"), "_id": F.coalesce(F.col("doc_id"), F.lit(LAST_ID))}).write.parquet(path)
    scores = docs.sparkSession.read.parquet(path)
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    fit = scores.filter(F.col("n_words") >= least_words)
    wanted = fit.count() * percent // 100
    if not wanted:
        return scores.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    edge = bisect(fit, "_down", wanted)
    above = fit.filter(F.col("_down") < edge).count()
    last = bisect(fit.filter(F.col("_down") == edge), "_id", wanted - above)
    drawn = (F.col("n_words") >= least_words) & ((F.col("_down") < edge) | (F.col("_down") == edge) & (F.col("_id") <= last))
    ranked = global_rank(scores.filter(drawn), ["_down", "_id"])
    # More rows than wanted lie at the edge only if an id is repeated there.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return scores.filter(~drawn).select(*columns, F.lit(None).cast("bigint").alias("rank")).unionByName(ranked.select(*columns, "rank"))
