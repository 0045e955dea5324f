import os

import numpy as np

from starload.llm import language


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).filter("lang is not null")
    model = language.train(docs.filter("doc_id % 4 <> 2"))
    rows = docs.filter("doc_id % 4 = 2").select("lang", model.column(docs["text"]).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang for r in rows]) > 0.97
    assert np.mean([r.p.ambiguous for r in rows]) < 0.01


# Texts made up for the test.
def test_odd_rows(spark):
    rows = [("the cat sat with the hat", "en"), ("le chat est sur la table", "fr"), (None, "en"), ("x", None)] * 5
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    texts = spark.createDataFrame([(None,), ("",), ("123 !",), ("the hat",), ("la table " * 50000,)], "text string")
    got = [r[0] for r in texts.select(model.column(texts["text"])).collect()]
    assert [g.lang for g in got] == ["und", "und", "und", "en", "fr"]
    assert all(0 <= g.score <= 1 for g in got)


def test_a_language_of_copies_is_learned(spark):
    for text in ("the cat sat with the hat", "one two three", "where is my car", "good morning to you"):
        rows = [(i, text, "en") for i in range(3000)] + [(i, f"le chat numéro {i} est sur la table", "fr") for i in range(3000)]
        model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), per_language=200)
        assert model.predict(text)[0] == "en"


def test_without_labels_and_with_one_language(spark):
    none = language.train(spark.createDataFrame([], "text string, lang string"))
    assert none.predict("hello") == ("und", 0.0)
    one = language.train(spark.createDataFrame([("hello", "en")], "text string, lang string"))
    assert one.predict("hello")[0] == "en"


def test_codewords_are_far_apart():
    for count in (2, 4, 6, 30):
        code = language.codewords(count)
        apart = [(code[i] != code[j]).sum() for i in range(count) for j in range(i)]
        assert min(apart) >= code.shape[1] // 4 and len(code) == count
