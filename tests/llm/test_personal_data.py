import hashlib
import os
import re

from starload.llm import personal_data as pd_
from starload.llm.queries import personal_data_spans

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    out = [(m.start(), i, m.end(), kind) for i, kind in enumerate(pd_.KINDS) for m in re.finditer(PLAIN[kind], text or "") if valid(kind, m.group())]
    return sorted(out)


# Texts made up for the test.
ODD = [None, "", "a@b.c%d@e.f x@y", "a.b@c@d.e.f.", "1.2.3.4.5.6.7.8 256.1.1.1 0001.002.3.255 1.2.3", "é🙂 4111 1111 1111 1111 4111-1111-1111-1112 5",
       "+1 (702) 555-8515, +49 30 1234567) +1 2 call (702) 555-8515", "a" * 3000 + "@" + "b." * 3000 + "c", "1" * 3000, "+1" + " " * 3000,
       "79927398713 0000000000000000", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7", "+12345678901234567", "x@a.b" * 300]


def test_base_spans_equal_plain_patterns(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(-i, t, 1) for i, t in enumerate(ODD, 1)], "doc_id long, text string, found int")
    for table in (docs, odd):
        texts = {r.doc_id: r.text for r in table.collect()}
        rows = pd_.find_personal_data(table).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert [tuple(s) for s in r.base] == expected(texts[r.doc_id])
            assert set(map(tuple, r.base)) <= set(map(tuple, r.spans))


def test_report_counts_and_prints_spans(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = sorted(str(r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    rows = personal_data_spans(spark, folder).collect()
    wanted = [expected(t) for t in texts]
    assert [sum(r[f"n_{k}"] for r in rows) for k in pd_.KINDS] == [sum(s[3] == k for w in wanted for s in w) for k in pd_.KINDS]
    digests = [hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in w).encode()).hexdigest() for w in wanted]
    assert sorted(r.base_sha256 for r in rows) == sorted(digests)


def test_very_long_texts(spark):
    texts = ["a" * 50000 + "@" + "b." * 50000 + "c", "1" * 200000, "+1" + " " * 100000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.base] for r in pd_.find_personal_data(docs).collect()}
    assert got == {0: [(0, 0, 150002, "email")], 1: [], 2: []}


def test_no_documents(spark):
    assert pd_.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_reliable_labelers_are_told_from_poor_ones(spark):
    """80 % of candidates are true; the format check is right on all of them, the gazetteer on half."""
    rows = [("card", [1, 1, 1, 0], 400), ("card", [1, 0, 0, 0], 400), ("card", [-1, 1, 0, -1], 100), ("card", [-1, 0, 0, -1], 100)]
    got = {tuple(r.votes): r.p for r in pd_.label_probabilities(spark.createDataFrame(rows, "kind string, votes array<int>, n long")).collect()}
    assert got[(1, 0, 0, 0)] > 0.9 and got[(-1, 1, 0, -1)] < 0.1


# Numbers and addresses made up for the test.
def test_classifier_adds_national_numbers_in_sentences(spark):
    yes = ["my phone is 212-555-0187", "call (415) 555-0133 after six", "Fax: 303.555.0199"]
    no = ["order 212-555-0187", "invoice no. 415-555-0133", "the ratio 303.555.0199 was", "card 4111 1111 1111 1112", "host 300.1.2.3"]
    made_up = spark.createDataFrame([(-i, t) for i, t in enumerate(yes + no, 1)], "doc_id long, text string")
    corpus = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text")
    for docs in (made_up, made_up.union(corpus)):
        got = {r.doc_id: r for r in pd_.find_personal_data(docs).collect()}
        assert [[s.kind for s in got[-i].spans] for i in range(1, len(yes + no) + 1)] == [["phone"]] * len(yes) + [[]] * len(no)
        assert sum(len(r.spans) > len(r.base) for i, r in got.items() if i >= 0) == 0


def test_valid_cards_among_many_plain_numbers_are_likely_true(spark):
    """As in ordinary text: most runs of digits are no cards, and many of them begin like one."""
    rows = [("card", [-1, 0, 0, 0], 50000), ("card", [-1, 1, 0, 0], 20000), ("card", [-1, 0, 0, -1], 900), ("card", [1, 1, 0, 0], 12), ("card", [1, 1, 1, 0], 7)]
    got = {tuple(r.votes): r.p for r in pd_.label_probabilities(spark.createDataFrame(rows, "kind string, votes array<int>, n long")).collect()}
    assert min(p for votes, p in got.items() if votes[0] == 1) > 0.9 and max(p for votes, p in got.items() if votes[0] == -1) < 0.1
