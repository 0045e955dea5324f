import os

import corpus_pipeline
from starload.llm import set_join


def test_stages_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        sizes.append(docs.count())
        if name == "near_copies":
            groups = set_join.jaccard_components(docs)
            assert groups.filter("doc_id <> component_id").count() == 0
    assert sizes[0] * 0.95 < sizes[1] and sizes[2] < sizes[1] and sizes[3] == sizes[2]
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.count() == sizes[4] and last.filter("n_tokens > 0").count() > 0.9 * sizes[4]


# Texts made up for the test.
def test_near_copies_are_told_apart_by_more_than_their_id(spark):
    first, second, third = (" ".join(f"{w}{i}" for i in range(60)) for w in ("red", "blue", "green"))
    rows = [(1, first, "a"), (2, first + " end", "a"), (2, second, "b"), (2, third, "c"), (None, second + " end", "a"), (None, "x " + second, "b"),
            (None, "so " + third[::-1], "a"), (None, "so " + third[::-1], "a"), (None, third[::-1], "b"), (7, "short text", None), (7, "short text", None)]
    docs = spark.createDataFrame([(i, t, "en", s, len(t)) for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted(((r.doc_id or 0, r.text) for r in kept.collect()))
    assert got == sorted([(1, first), (2, second), (2, third), (0, "so " + third[::-1]), (7, "short text")])
