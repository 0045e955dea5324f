import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starload.llm import mixing


def targets(sizes, weights=(5, 2, 1), share=1.5, cap=2):
    """Targets by repeated resharing of what full sources leave over."""
    names = sorted([s for s in sizes if s is not None], key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    out, left, open_ = {}, share * sum(sizes.values()), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= cap * sizes[s]}
        for s in full or open_:
            out[s] = cap * sizes[s] if full else level * weight[s]
            left -= out[s]
        open_ -= full or open_
    return out


def check(rows):
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    wanted = targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(wanted[r.source])
    for s in sizes:
        assert abs(taken[s] - wanted[s]) <= 1


def test_sources_meet_their_targets(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    sized = docs.select("doc_id", "source", mixing.word_count(docs["text"]).alias("size"))
    first = mixing.schedule(sized, (5, 2, 1)).collect()
    assert len(first) == docs.count()
    check(first)
    again = mixing.schedule(sized.repartition(5), (5, 2, 1)).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))


# Rows made up for the test.
def odd(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (2, None, "x"), (3, "", None), (4, "w " * 900, None), (5, "q r", "é"), (None, "s t u", "é"), (6, None, "zero")]
    return spark.createDataFrame([(*r, 1, 7) for r in rows], "doc_id long, text string, source string, size int, target int")


def test_odd_rows(spark):
    docs = odd(spark)
    check(mixing.schedule(docs.select("doc_id", "source", mixing.word_count(docs["text"]).alias("size")), (5, 2, 1)).collect())
    assert mixing.schedule(spark.createDataFrame([], "doc_id long, source string, size long"), (5, 2, 1)).count() == 0


def test_mixture_holds_the_scheduled_words(spark):
    docs = odd(spark)
    mixed = mixing.mix(docs, (5, 2, 1))
    assert mixed.columns == docs.columns
    got = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    wanted = targets({"x": 6, None: 900, "é": 5, "zero": 0})
    assert all(abs(got.get(s, 0) - t) <= 2 for s, t in wanted.items())


def test_first_words(spark):
    df = spark.createDataFrame([("  a b\tc ", 2), ("x " * 100000, 99999)], "t string, n long")
    got = [r[0] for r in df.select(mixing.first_words("t", "n")).collect()]
    assert got[0] == "  a b" and len(got[1].split()) == 99999
