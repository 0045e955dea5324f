import os

import numpy as np

from starload.llm import fingerprints as fp


def test_neighbours_edits_and_likeness(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text")
    rows = sorted(fp.compare_with_edits(docs, fp.pair_costs(docs)).collect(), key=lambda r: r.doc_id)
    texts = [r.text or "" for r in docs.orderBy("doc_id").collect()]
    assert len(rows) == len(texts)
    for i, r in enumerate(rows):
        half = len(texts[i]) // 2
        assert r.edited_text == texts[i][:len(texts[i]) - half] + texts[(i + 1) % len(texts)][:half]
    long = [r for r in rows if r.n_chars > 500]
    assert np.mean([r.near_edited > r.near_next for r in long]) > 0.95
    assert np.median([r.near_next for r in long]) < 0.1 and 0.3 < np.median([r.near_edited for r in long]) < 0.8


# Texts made up for the test.
def test_odd_rows(spark):
    rows = [(2, None), (2, ""), (None, "abc"), (2, "abc"), (9, "é" * 200), (11, "lorem ipsum " * 30000), (11, "z\x00")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, slice int")
    got = sorted(fp.compare_with_edits(docs, fp.pair_costs(docs)).collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.n_chars))
    assert [r.n_chars for r in got] == [3, 0, 0, 3, 200, 2, 360000]
    assert got[0].fingerprint == got[3].fingerprint and got[1].near_next == 1.0
    assert all(0 <= r.near_edited <= 1 for r in got)


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "abcd")], "doc_id long, text string")
    assert [r.edited_text for r in fp.compare_with_edits(one, fp.pair_costs(one)).collect()] == ["abab"]
    assert fp.compare_with_edits(one.limit(0), fp.pair_costs(one.limit(0))).count() == 0


def test_printed_form_round_trips():
    costs = np.full(1 << 16, 2000, dtype=np.int32)
    chain = fp.fingerprint("some words that go on " * 2000, costs)
    assert (fp.from_text(fp.to_text(chain)) == chain).all() and fp.likeness(chain, chain) == 1.0
