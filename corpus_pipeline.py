"""Prepare a text corpus for training: keep known languages, drop near copies, mask secrets, mix sources, encode.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is written as Parquet and read
again as the next stage's ``docs``. All stages but the last return the columns they were given.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import bpe, language, mixing, secrets, set_join
from starload.llm.bloom import KeyFilter
from starload.llm.queries import MIX_WEIGHTS, is_held_out, word_vocabulary
from starload.session import intermediate_work, work_dir
from starload.sources.tables import scan_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text has no letter or no language with a majority. A corpus without labels keeps every text with a letter."""
    model = language.train(docs.filter(~is_held_out("doc_id")))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_language", model.column(F.col("text")))
    return found.filter((F.col("_language.lang") != language.UNKNOWN) & ~F.col("_language.ambiguous")).drop("_language")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones, once.

    Different texts may share an id or have none, so rows are told apart by id, source and text.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", F.coalesce("source", F.lit("")), F.coalesce("text", F.lit(""))))
    target = work_dir(spark, "near_copies")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{target}/{name}")
        return spark.read.parquet(f"{target}/{name}")

    with intermediate_work(spark):
        groups = set_join.jaccard_components(keyed.select(F.col("_key").alias("doc_id"), "text")).filter("doc_id <> component_id")
        members = stored(groups.select(F.explode(F.array("doc_id", "component_id")).alias("_key"), "component_id").distinct(), "members")
    named = members.join(keyed.select("_key", "doc_id", "source"), "_key")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "source", "_key")).alias("first"))
    copies = stored(members.join(first.select("first._key"), "_key", "left_anti").select("_key"), "copies")
    repeated = stored(keyed.groupBy("_key").count().filter("count > 1").select("_key"), "repeated")
    # Only texts that may be copies travel to the joins; the filter lets all others pass where they are.
    doubtful = KeyFilter.of(copies.union(repeated).select(F.col("_key").alias("h"))).may_contain(F.col("_key"))
    checked = keyed.filter(doubtful).join(copies, "_key", "left_anti")
    once = checked.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    kept = [keyed.filter(~doubtful), checked.join(repeated, "_key", "left_anti"), once]
    return reduce(DataFrame.unionByName, (rows.select(*docs.columns) for rows in kept))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mask."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Interleave the sources by target weight up to the word budget; a document can appear twice."""
    return mixing.mix(docs, MIX_WEIGHTS)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed for training loaders."""
    coded = bpe.encode(docs.select("doc_id", "source", "text"), word_vocabulary())
    return coded.select("doc_id", "source", bpe.token_count(F.col("tokens")).alias("n_tokens"), "tokens")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = scan_table(spark, sf_dir, "documents")
    target = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
