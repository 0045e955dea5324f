"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit a binary classifier over letter n-grams tells
the languages with a 1 from those with a 0. A text's language is the one whose codeword has the
least loss against the bits' predictions, each bit weighted by how often it was right on that
language's own training texts. Texts whose best language has no majority are flagged as ambiguous.

Null texts and texts without a letter are ``und`` with score 0. A training set without labels
yields a model that answers ``und``; one with a single language always answers that language.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.texts import bound_batches

UNKNOWN = "und"
BUCKETS = 1 << 15
#: Bytes that are not letters become spaces; bytes of other scripts and accents are kept.
TO_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Evidence saturates after this many n-grams: neighbouring n-grams are not independent.
EVIDENCE = 60


def gram_buckets(text: str) -> np.ndarray:
    """Hash buckets of all 3- and 4-byte runs of the lower-cased text, padded with spaces."""
    data = b" " + text.lower().encode("utf-8", "replace").translate(TO_LETTERS) + b"  "
    b = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    three = b[:-3] | (b[1:-2] << np.uint32(8)) | (b[2:-1] << np.uint32(16))
    four = three | (b[3:] << np.uint32(24))
    grams = np.concatenate([three[three != 0x202020] * np.uint32(2654435761), four[four != 0x20202020] * np.uint32(2246822519)])
    return (grams >> np.uint32(17)).astype(np.int32)


def codewords(count: int, random_bits: int = 48) -> np.ndarray:
    """One row of -1/+1 bits per language: every distinct split for up to 6, else well separated random words."""
    if count <= 6:
        splits = [s for s in itertools.product((1, -1), repeat=count) if s[:1] == (1,) and -1 in s]
        return np.array(splits, dtype=np.int8).reshape(-1, count).T
    rng = np.random.default_rng(7)
    tries = (rng.choice(np.array([-1, 1], dtype=np.int8), (count, random_bits)) for _ in range(200))
    return min(tries, key=lambda c: np.abs(c.astype(int) @ c.T - random_bits * np.eye(count)).max())


@dataclass
class LanguageModel:
    """``weights[g, b]``: evidence of n-gram bucket g for bit b; ``trust[l, b]``: weight of bit b for language l."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Log odds of every bit."""
        grams = gram_buckets(text)
        total = np.zeros(self.code.shape[1])
        for at in range(0, len(grams), 1 << 18):
            total += self.weights[grams[at:at + (1 << 18)]].sum(axis=0, dtype=np.float64)
        return total * min(len(grams), EVIDENCE) / max(len(grams), 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or text is None or not any(ch.isalpha() for ch in text):
            return UNKNOWN, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        losses = (self.trust * np.logaddexp(0, -self.code * self.margins(text))).sum(axis=1)
        share = np.exp(losses.min() - losses)
        share /= share.sum()
        return self.languages[int(share.argmax())], float(share.max())

    def column(self, text: Column) -> Column:
        """struct(lang, score, ambiguous) predicted from ``text`` alone."""
        @F.pandas_udf("lang string, score double, ambiguous boolean")
        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                rows = pd.DataFrame([self.predict(t) for t in texts], columns=["lang", "score"])
                rows["ambiguous"] = (rows["score"] < 0.5) & (rows["lang"] != UNKNOWN)
                yield rows

        return predict(text)


def train(labelled: DataFrame, per_language: int = 5000) -> LanguageModel:
    """Fit on ``labelled`` (text, lang and, if there is one, doc_id). Rows with a null text or lang are passed over.

    At most about ``per_language`` texts of each language are used, picked by the hash of id and
    text, so that copies of one text are picked one by one; the n-gram counts of all languages together stay small enough for the Spark driver.
    """
    bound_batches(labelled.sparkSession)
    draw = F.xxhash64(*(c for c in ("doc_id", "text") if c in labelled.columns))
    rows = labelled.select("text", "lang", draw.alias("draw")).dropna()
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if len(languages) < 2:
        return LanguageModel(languages, *[np.zeros((0, 0))] * 3)
    code = codewords(len(languages))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))])
    sample = rows.filter(F.pmod("draw", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    place = {lang: i for i, lang in enumerate(languages)}

    def count_grams(batches):
        counts = np.zeros((len(place), BUCKETS))
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                counts[place[lang]] += np.bincount(gram_buckets(text), minlength=BUCKETS)
        lang, bucket = np.nonzero(counts)
        yield pd.DataFrame({"lang": lang, "bucket": bucket, "n": counts[lang, bucket]})

    counted = (sample.mapInPandas(count_grams, "lang int, bucket int, n double")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[counted["lang"], counted["bucket"]] += counted["n"]
    profile = counts / counts.sum(axis=1, keepdims=True)
    weights = np.stack([np.log(profile[bit > 0].mean(axis=0)) - np.log(profile[bit < 0].mean(axis=0))
                        for bit in code.T], axis=1).astype(np.float32)
    model = LanguageModel(languages, code, weights, np.ones(code.shape))

    def count_hits(batches):
        hits = np.zeros((len(place), code.shape[1] + 1))
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                right = model.margins(text) * code[place[lang]] > 0
                hits[place[lang]] += np.append(right, 1)
        yield pd.DataFrame({"lang": range(len(hits)), "hits": list(hits)})

    hits = np.tile(np.append(np.ones(code.shape[1]), 2.0), (len(languages), 1))
    summed = sample.mapInPandas(count_hits, "lang int, hits array<double>").select("lang", F.posexplode("hits"))
    for r in summed.groupBy("lang", "pos").agg(F.sum("col").alias("n")).collect():
        hits[r["lang"], r["pos"]] += r["n"]
    right = hits[:, :-1] / hits[:, -1:]
    model.trust = right / right.sum(axis=1, keepdims=True) * code.shape[1] ** 0.5
    return model
