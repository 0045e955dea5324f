"""Find credentials in text and drop false positives with a random forest, with built-in functions only.

Every long run of key characters with a digit in it is a finding, and so is every value assigned to a
secret's name, whatever its length and characters. A random forest judges findings by length, changes
between character classes, how much of them common words cover, whether they are part of a path or an
address, whether they stand for a value rather than being one, and the words before them. It is trained
on labelled findings and a few fixed examples, so that it knows both kinds in every corpus.

Null texts count as empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.spans import matches, words_before
from starload.session import work_dir

FINDING = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+={0,2}"
#: A secret's name up to its value: password=, "api_key": ", Authorization: Bearer.
NAME = (r"(?:password|passwd|passphrase|pwd|secret|token|(?:api|access|private)[ ._-]?key|credentials?|authorization|bearer|(?<![a-z])(?:pass|auth))"
        r"(?:[_-][\w-]{0,16}+|[0-9]++|key|value|hash|code)?+[\"']?+[ \t]*+(?::=|=>|[=:])[ \t]*+")
ASSIGNMENT = rf"(?i){NAME}(?:(?:bearer|basic|token)[ \t]++)?+[\"']?+"
#: A quoted value goes on to its closing quote. Others end at a space, a quote after them, a tag or the next assignment, without closing punctuation.
VALUE = (r"(?:(?<=\")(?:[^\"\\\r\n]|\\.)++(?=\")|(?<=')(?:[^'\\\r\n]|\\.)++(?=')"
         r"|(?:(?![)\]}>]*+[&,;][\"']?+[\w.-]{1,64}+[\"']?+[=:]|</)[.,;:)\]}>&]*+(?:[^\s.,;:)\]}>&\"']|[\"'](?=\w)))++)")
ASSIGNED = rf"{ASSIGNMENT}(?!{NAME}){VALUE}"
#: Stands for a value: empty literals, types, variables, calls, templates and blanked-out text.
STAND_IN = (r"(?i)^(none|null|nil|true|false|undefined|str|string|bytes|text|required|optional|the|an?|is|your[_-]\w*|[*x.#_-]+|%[sd]"
            r"|<[^>]*>?|\$?\{.*|\$\(.*|(?-i:\$[A-Z_]+)|[a-z_]++(?:\.[a-z_]++)*+(?:[(\[][\w.,\"'()\[\]]*)|[a-z_]++(?:\.[a-z_]++)++)$")
SECRET_WORDS = r"(pass(word|wd|phrase)?|pwd|secret|token|api.?key|access.?key|auth|bearer|credential)"
COMMON_WORDS = "the|and|for|with|that|this|user|name|file|data|test|example|page|index|image|home|http|www|com|html|sample|version"
#: Before a plain word, these names are more often part of a sentence (The secret: practice).
PROSE = r"(?<![a-z_-])(secret|token|pass|auth|bearer|credentials?):\s+$"
#: After these names a plain word starts a sentence if another word follows (Password: please contact us).
SENTENCE = r"(password|passwd|passphrase|pwd|key):\s+$"
NEXT_WORD = r"^,?[\x20\t]+[A-Za-z']+(?![\w\"']*[ \t]*[=:])"
#: Names of content or records, which look like keys but open nothing.
IDENTIFIER = r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
IDENTIFIER_WORDS = r"(commit|revision|changeset|merge|parent|tree|blob|e-?tag|md5|sha-?[0-9]{0,3}|checksum|digest|fingerprint|integrity|hash|uuid|guid)(?:[ _-]?(?:id|sum|hash))?(?:\W|w/)*$"
MASK = "[SECRET]"
FEATURES = ("length", "class_changes", "distinct", "letters", "dictionary", "in_path", "secret_word", "assigned", "stands_in", "identifier")

#: Text before a value, the value, and 1 for a secret or 0. All credentials here are made up.
EXAMPLES = (
    ("password=", "hunter2024", 1), ("password: ", "tr0ub4dor&3", 1), ("db_password = '", "blue!Kite", 1), ("pwd=", "sunshine", 1),
    ("api_key = \"", "9f3ab27c61de4508b7aa", 1), ("secret_key: ", "wJq8/Zt5Rk+2LmVx7PdN", 1), ("authorization: bearer ", "kX93.mmQ2-aa71", 1),
    ("use ", "QZIA3X7YPLM2K9RT5WBN", 1), ("key ", "4be19c07fa6d83b25e90c1d7a8f36b42", 1), ("with ", "tk_live_8Hs2Kq9ZxW4mB7vR1nTc", 1),
    ("sent ", "Zm9vYmFyMTIzcXV4OTg3eHl6", 1), ("", "b7e2f90a1c6d4385e9f0a2b4c6d8e1f3a5b7c9d0", 1),
    ("call ", "100000000000000007", 0), ("number ", "4929123412341234", 0), ("", "20240115103000123", 0), ("id: ", "00000000000012345", 0),
    ("on ", "2024-01-15-10-30-00", 0), ("see ", "covid-19-vaccine-rollout-plan", 0), ("the ", "top-10-places-to-visit", 0),
    ("open ", "test_file_version_2", 0), ("https://example.com/", "news/2024/01/some-long-title", 0), ("/home/", "user/data/image_0001", 0),
    ("commit ", "3f9a7c21e5b84d06a1c2f7e89b0d4a6c5e3f1b27", 0), ("sha256:", "5e884898da28047151d0e56f8dc6292773603d0d6aabbdd62a11ef721d1542d8", 0),
    ("etag: \"", "33a64df551425fcc55e4d42a148795d9", 0), ("request ", "6fa459ea-ee8a-3ca4-894e-db77e160355e", 0), ("md5 ", "9e107d9d372bb6826bd81d3542a419d6", 0),
    ("password = ", "None", 0), ("token: ", "string", 0), ("token = ", "self.next_token(", 0), ("the secret: ", "practice", 0),
)


def findings_in(text: Column) -> Column:
    """Array of start, end, value, the lower-cased text before each finding and the text after it."""
    def value_of(m: Column) -> Column:
        value = F.regexp_replace(m["value"], f"^{ASSIGNMENT}", "")
        return F.struct((m["end"] - F.length(value)).alias("start"), m["end"].alias("end"), value.alias("value"))

    assigned = F.transform(matches(text, ASSIGNED, text.rlike(ASSIGNED)), value_of)
    runs = matches(text, FINDING, text.rlike("[0-9]"))
    others = F.filter(runs, lambda r: ~F.exists(assigned, lambda a: (a["start"] < r["end"]) & (r["start"] < a["end"])))
    return F.transform(F.concat(assigned, others), lambda m: F.struct(m["start"], m["end"], m["value"], words_before(text, m["start"]).alias("before"),
                                                                      F.substring(text, m["end"] + 1, F.lit(32)).alias("after")))


def with_features(findings: DataFrame) -> DataFrame:
    """Add the numeric features to findings (value, before and, if known, after)."""
    value, before, size = F.col("value"), F.col("before"), F.length("value")
    after = F.col("after") if "after" in findings.columns else F.lit("")
    in_sentence = before.rlike(PROSE) | (before.rlike(SENTENCE) & after.rlike(NEXT_WORD))
    names_secret = before.rlike(SECRET_WORDS)
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "l"), "[A-Z]+", "U"), "[0-9]+", "d")
    columns = {
        "length": F.least(size, F.lit(200)),
        "class_changes": F.length(classes) / size,
        "distinct": F.size(F.array_distinct(F.split(F.substring(value, 1, 64), ""))) / F.least(size, F.lit(64)),
        "letters": F.length(F.regexp_replace(value, "[^A-Za-z]", "")) / size,
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(value), COMMON_WORDS, "")) / size,
        "in_path": (before.rlike(r"(://|/|\\)[^\x20]*$") | (F.length(F.regexp_replace(value, "[^/]", "")) > 1)).cast("int"),
        "secret_word": names_secret.cast("int"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$").cast("int"),
        "stands_in": (value.rlike(STAND_IN) | (value.rlike("^[A-Za-z][a-z]*$") & in_sentence)).cast("int"),
        "identifier": (~names_secret & (value.rlike(IDENTIFIER) | (value.rlike("^[0-9A-Fa-f]+$") & before.rlike(IDENTIFIER_WORDS)))).cast("int"),
    }
    return findings.withColumns({k: c.cast("double") for k, c in columns.items()})


def evident_labels(findings: DataFrame) -> DataFrame:
    """Label the findings that are beyond doubt: 1 for values assigned to a secret's name, 0 for what stands for a value, plain numbers, paths and identifiers."""
    named = F.col("before").rlike(f"{ASSIGNMENT}$")
    harmless = ~F.col("value").rlike("[A-Za-z]") | ((F.col("in_path") == 1) & (F.col("secret_word") == 0)) | (F.col("identifier") == 1)
    return findings.withColumn("label", F.when(F.col("stands_in") == 1, 0.0).when(named, 1.0).when(harmless, 0.0)).filter("label is not null")


def examples(spark: SparkSession) -> DataFrame:
    """The fixed examples with features and label."""
    rows = F.array(*[F.struct(F.lit(b).alias("before"), F.lit(v).alias("value"), F.lit(float(y)).alias("label")) for b, v, y in EXAMPLES])
    return with_features(spark.range(1).select(F.inline(rows)))


def judge(findings: DataFrame, labelled: DataFrame, most: int = 20000, seed: int = 11) -> DataFrame:
    """Add ``score``, the forest's share of votes for a secret, to findings with features.

    At most about ``most`` labelled findings of each kind are used, picked by hash. The fixed examples are always among them and
    together weigh a fifth as much, so that kinds the corpus rarely has are still known.
    """
    columns = ["before", "value", "label", *FEATURES]
    fixed = examples(findings.sparkSession).select(*columns)
    labelled = labelled.select(*columns)
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, most / sizes.get(1.0, 1)).otherwise(most / sizes.get(0.0, 1))
    sample = labelled.filter(F.pmod(F.xxhash64("value", "before"), F.lit(1 << 20)) < share * (1 << 20)).withColumn("weight", F.lit(1.0))
    weight = max(1.0, sum(min(n, most) for n in sizes.values()) / (5 * len(EXAMPLES)))
    sample = sample.union(fixed.withColumn("weight", F.lit(weight)))
    inputs = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=20, maxDepth=5, seed=seed, labelCol="label", weightCol="weight")
    model = forest.fit(inputs.transform(sample).select("features", "label", "weight"))
    judged = model.transform(inputs.transform(findings))
    return judged.withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def scan(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """doc_id, text_hash, start, end, value and score of every finding in ``docs`` (doc_id, text; other columns are ignored).

    ``labelled`` has value, before and label (1 secret, 0 not); by default the evident findings of ``docs`` itself are used.
    """
    path = f"{work_dir(docs.sparkSession, 'secrets')}/findings"
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(findings_in(F.coalesce("text", F.lit("")))).alias("f"))
    with_features(found.select("doc_id", "text_hash", "f.*")).write.parquet(path)
    findings = docs.sparkSession.read.parquet(path)
    labelled = evident_labels(findings) if labelled is None else with_features(labelled)
    return judge(findings, labelled).select("doc_id", "text_hash", "start", "end", "value", "score")


def redact(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` with every secret in the text replaced by a mask. Only documents with findings are shuffled."""
    secrets = (scan(docs).filter(F.col("score") >= least).distinct().groupBy("doc_id", "text_hash")
               .agg(F.reverse(F.array_sort(F.collect_list(F.struct("start", "end")))).alias("spans")))
    suspect = F.coalesce((F.col("text").rlike("[0-9]") & F.col("text").rlike(FINDING)) | F.col("text").rlike(ASSIGNED), F.lit(False))
    some = docs.filter(suspect).alias("d").withColumn("_hash", F.xxhash64("text"))
    joined = some.join(secrets.alias("s"), F.col("_hash").eqNullSafe(F.col("s.text_hash")) & F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")), "left")
    masked = F.aggregate(F.coalesce("s.spans", F.array().cast("array<struct<start:int,end:int>>")), F.col("d.text"),
                         lambda t, s: F.overlay(t, F.lit(MASK), s["start"] + 1, s["end"] - s["start"]))
    kept = [F.col(f"d.{c}") if c not in ("text", "n_chars") else
            (masked if c == "text" else F.length(masked).cast(docs.schema[c].dataType)).alias(c) for c in docs.columns]
    return reduce(DataFrame.unionByName, [docs.filter(~suspect), joined.select(*kept)])
