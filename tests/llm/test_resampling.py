import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest

from starload.llm import resampling
from starload.llm.queries import resampled_documents

DOCS = "doc_id long, text string, score string"


def runs(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target, percent=5, least=20):
    """Scores and ranks of (id, text) pairs, put together run by run."""
    def bucket(run):
        return zlib.crc32(run.encode()) % 10_000

    s = Counter(bucket(x) for _, text in docs for x in runs(text)[1])
    t = Counter(bucket(x) for text in target for x in runs(text)[1])
    s_all, t_all = sum(s.values()), sum(t.values())
    out, fit = {}, []
    for key, text in docs:
        n_words, found = runs(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s_all + 10_000) / ((s[b] + 1) * (t_all + 10_000)))) for b in map(bucket, found))
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[key] = (len(found), weight, score)
        if n_words >= least:
            fit.append((-score, key))
    ranks = {key: i + 1 for i, (_, key) in enumerate(sorted(fit)[:percent * len(fit) // 100])}
    return {(key, *values, ranks.get(key)) for key, values in out.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table_against_run_by_run_scores(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{root}/benchmark.parquet").select("text").collect()]
    assert len(dict(docs)) == len(docs)
    assert {tuple(r) for r in resampled_documents(spark, root).collect()} == expected(docs, target)


def test_ties_go_by_id_and_repeated_ids_keep_the_number_exact(spark):
    text = "word " * 25
    docs = spark.createDataFrame([(i % 30, text, "clash") for i in range(60)] + [(None, text, "clash"), (99, None, "clash")], DOCS)
    target = spark.createDataFrame([("word word",), (None,)], "text string")
    rows = resampling.resample(docs, target, percent=50).collect()
    drawn = sorted((r["rank"], r) for r in rows if r["rank"])
    assert len(rows) == 62 and [rank for rank, _ in drawn] == list(range(1, 31))
    least = min(r.score for _, r in drawn)
    assert all(r.score <= least for r in rows if r["rank"] is None and r.n_words)
    assert [r for r in rows if r.doc_id == 99][0].weight == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c " * 10, "")], DOCS)
    empty = spark.createDataFrame([], "text string")
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert [r["rank"] for r in resampling.resample(docs, empty, percent=100).collect()] == [1]


@pytest.mark.parametrize("wanted", [1, 2, 3, 50, 100])
def test_bisection_finds_the_value_of_a_given_place(spark, wanted):
    values = sorted([-(1 << 62), 5, 5, *range(-40, 56), (1 << 63) - 1])
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert resampling.bisect(rows, "v", wanted) == values[wanted - 1]
