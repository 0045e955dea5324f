import os
import random

from starload.llm import repeats
from starload.llm.queries import repeated_passages


def expected(rows, length=400):
    data = [(t or "").encode() for _, t in rows]
    seen = {}
    for i, d in enumerate(data):
        for p in range(len(d) - length + 1):
            seen.setdefault(hash(d[p:p + length]), []).append((i, p))
    gone = [bytearray(len(d)) for d in data]
    for places in seen.values():
        if len(places) > 1:
            for i, p in places:
                gone[i][p:p + length] = b"\x01" * length
    return sorted(((r[0], len(d), sum(g), bytes(g).replace(b"\0", b" ").split().__len__(), bytes(b for b, x in zip(d, g) if not x))
                   for r, d, g in zip(rows, data, gone)), key=str)


def got(spark, rows, **options):
    docs = spark.createDataFrame([(*r, 3, 4) for r in rows], "doc_id long, text string, first int, anchor int")
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs, **options).collect()), key=str)


def test_documents_lose_what_repeats(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")
    rows = [tuple(r) for r in spark.read.parquet(path).select("doc_id", "text").collect()]
    assert got(spark, rows) == expected(rows)


# Texts made up for the test: passages of lengths around the limit, periodic text, copies, and odd rows.
def test_odd_rows(spark):
    rng = random.Random(5)
    fresh = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passage = fresh(900)
    texts = [fresh(50) + passage[:n] + fresh(rng.randrange(300)) for n in (399, 400, 401, 700, 900)]
    texts += [passage[200:650], passage[:450] + "X" + passage[450:], "ab" * 900, "z" * 401, "z" * 400, None, "", "é", fresh(500)] + [texts[0]] * 2
    rows = [(i // 2 if i % 7 else None, t) for i, t in enumerate(texts)]
    assert got(spark, rows) == expected(rows)
    assert got(spark, rows, together=1) == expected(rows)
    assert got(spark, []) == []


def test_what_is_left_comes_as_text(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = repeated_passages(spark, root).collect()
    assert len(rows) == len(docs) and any(r.n_removed for r in rows)
    for r in rows:
        assert (r.text == docs[r.doc_id]) == (r.n_removed == 0)
        assert "\ufffd" in r.text or len(r.text.encode()) == r.n_bytes - r.n_removed
