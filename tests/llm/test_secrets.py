import os
import random

from pyspark.sql import functions as F

from starload.llm import secrets


def test_planted_secrets_are_told_from_numbers(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rows = secrets.scan(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert rows and all(texts[r.doc_id][r.start:r.end] == r.value for r in rows)
    for r in rows:
        assert (r.score >= 0.5) == any(c.isalpha() for c in r.value)
    clean = secrets.redact(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert clean.filter(F.col("text").rlike("(token = \"|password=)[0-9a-f]{16}")).count() == 0
    assert clean.filter("n_chars <> length(text)").count() == 0
    same = clean.join(docs, ["doc_id", "text"]).count()
    assert same == docs.count() - len({r.doc_id for r in rows if r.score >= 0.5})


# Rows and credentials made up for the test.
def test_odd_rows(spark):
    key = "a1b2c3d4e5f6a7b8c9d0"
    rows = [(1, None), (1, ""), (None, f"é password={key} end {key}"), (2, f"token: {key}"), (2, f"token: {key}"), (3, "9" * 100000), (4, "no digits")]
    docs = spark.createDataFrame([(*r, 0, 5) for r in rows], "doc_id long, text string, start int, score int")
    got = [r.text for r in secrets.redact(docs).collect()]
    assert len(got) == 7 and sorted(t for t in got if t and "SECRET" in t)[:2] == ["token: [SECRET]"] * 2
    assert "9" * 100000 in got
    assert secrets.scan(docs.limit(0)).count() == 0


# Credentials made up for the test.
def test_values_assigned_to_a_secrets_name_are_found_whole(spark):
    cases = {
        "login password=hunter2024 now": "hunter2024", "password=p@ss!word1, user=bob": "p@ss!word1", "api_key: 'QwErTyUiOpAsDf'": "QwErTyUiOpAsDf",
        'é {"DB_PASSWORD": "two words; one"}': "two words; one", "(pwd = sunshine).": "sunshine", "?token=ab9&page=2": "ab9",
        "my_long_api_key_2_production=s3cr3t": "s3cr3t", "Authorization: Bearer ab.cd-9": "ab.cd-9", "password: token=x7y": "x7y",
        "password = it's4me": "it's4me", "secret=$ecret": "$ecret",
    }
    numbers = [(100 + i, f"call {10 ** 17 + i} now") for i in range(20)]
    harmless = ["author: Smith", "the secret: practice", "password = None", "token = self.next_token()", "password: ${DB_PASSWORD}", "max_tokens: many"]
    rows = [*enumerate(cases), *numbers, *((200 + i, t) for i, t in enumerate(harmless))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    secret = {(r.doc_id, r.value) for r in secrets.scan(docs).filter("score >= 0.5").collect()}
    assert {(i, v) for i, v in secret if "production" not in v} == set(enumerate(cases.values()))
    clean = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert clean[0] == "login password=[SECRET] now" and clean[1] == "password=[SECRET], user=bob"
    assert all(clean[200 + i] == t for i, t in enumerate(harmless))


# Texts and the key made up for the test.
def test_corpora_with_one_kind_of_finding_are_judged(spark):
    small = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    rows = secrets.scan(small).collect()
    assert rows and all((r.score >= 0.5) == any(c.isalpha() for c in r.value) for r in rows)
    texts = ["call 123456789012345678", "see https://example.org/2024/some-long-title-here", "use 7c1e94b0d2fa4836a5e7", "password=" + "a." * 50000 + "b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in secrets.redact(docs.filter("doc_id < 3")).orderBy("doc_id").collect()] == [*texts[:2], "use [SECRET]"]
    named = docs.filter("doc_id = 3").withColumn("text", F.concat("text", F.lit("7")))
    assert [r.text for r in secrets.redact(named).collect()] == ["password=[SECRET]"]


# Texts and credentials made up for the test; digests and keys are random digits.
def test_precision_and_recall_among_ordinary_text(spark):
    rng = random.Random(5)

    def digits(n, alphabet="0123456789abcdef"):
        return "".join(rng.choice(alphabet) for _ in range(n))

    mixed = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    clean = ["password: please contact us", "Your password: ask the front desk", "see https://example.org/a/2024/some-long-title-here-5"]
    clean += [f"{before}{digits(n)} today" for before, n in [("fixed in commit ", 40), ("sha256: ", 64), ('ETag: "', 32), ("md5 ", 32), ("merge ", 40)] for _ in range(8)]
    clean += [f"request {digits(8)}-{digits(4)}-{digits(4)}-{digits(4)}-{digits(12)} failed" for _ in range(8)]
    secret = [f"{before}{digits(n, mixed)} here" for before, n in [("password=", 12), ("api_key: ", 32), ("use ", 40), ('token = "', 24)] for _ in range(8)]
    secret += [f"api_key={digits(8)}-{digits(4)}-{digits(4)}-{digits(4)}-{digits(12)}", f"secret hash: {digits(40)}", "password: sunshine", "password: sunshine user: bob"]
    made_up = spark.createDataFrame([(-i, t) for i, t in enumerate(clean + secret, 1)], "doc_id long, text string")
    corpus = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text")
    for docs in (made_up, made_up.union(corpus)):
        masked = {r.doc_id for r in secrets.redact(docs).filter("doc_id < 0 and contains(text, '[SECRET]')").collect()}
        wrong, found = [t for i, t in enumerate(clean, 1) if -i in masked], [t for i, t in enumerate(secret, len(clean) + 1) if -i in masked]
        assert not wrong and len(found) == len(secret), (wrong, set(secret) - set(found))
