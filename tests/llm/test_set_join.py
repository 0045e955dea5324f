import os
import random
import re

import pytest

from starload.llm import set_join


def expected(rows):
    """Components by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = {}
    for i, s in enumerate(sets):
        for g in s:
            holders.setdefault(g, []).append(i)
    for i, s in enumerate(sets):
        counts = {}
        for g in s:
            for j in holders[g]:
                if j < i:
                    counts[j] = counts.get(j, 0) + 1
        for j, n in counts.items():
            if 100 * n >= 75 * (len(s) + len(sets[j]) - n):
                parent[root(i)] = root(j)
    low = {}
    for i, (d, _) in enumerate(rows):
        if d is not None:
            low[root(i)] = min(low.get(root(i), d), d)
    return sorted(((d, len(sets[i]), low.get(root(i))) for i, (d, _) in enumerate(rows)), key=str)


def got(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "k") for r in rows], "doc_id long, text string, size int, key string")
    return sorted((tuple(r) for r in set_join.jaccard_components(docs).collect()), key=str)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_documents_group_as_by_all_pairs(spark, table):
    path = os.path.join(os.environ["TEST_DATA_DIR"], table, "documents.parquet")
    rows = [tuple(r) for r in spark.read.parquet(path).select("doc_id", "text").collect()]
    assert got(spark, rows) == expected(rows)


def edited(words, rng, share):
    return [f"e{rng.randrange(10**6)}" if rng.random() < share else w for w in words]


# Texts made up for the test: chains of edits around the limit, one large group, and a passage that many share.
def test_groups_at_the_limit(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(5000)}"
    base, passage = [word() for _ in range(60)], [word() for _ in range(30)]
    texts = [" ".join(edited(base, rng, rng.choice([0.01, 0.03, 0.06]))) for _ in range(250)]
    texts += [" ".join([*passage, *[word() for _ in range(rng.randrange(4, 40))]]) for _ in range(200)]
    for _ in range(40):
        chain = [word() for _ in range(rng.randrange(5, 50))]
        for _ in range(5):
            texts.append(" ".join(chain))
            chain = [*chain[rng.randrange(0, 3):], word()]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    assert got(spark, rows) == expected(rows)


# Rows made up for the test.
def test_odd_rows(spark):
    rows = [(5, None), (4, ""), (4, " \t"), (9, "a B"), (3, "A b"), (None, "a b"), (7, "a b c d e f"), (7, "a b c d e f"), (1, "x y " * 40000), (2, "é"), (None, "q")]
    assert got(spark, rows) == expected(rows)
    assert got(spark, []) == []
