"""One function per corpus job, each taking ``(spark, folder)`` where the folder holds the input Parquet tables.

Every job reads its whole table. Vocabulary files are found in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import bpe, fingerprints, language, mixing, nearest, packing, personal_data, repeats, resampling, secrets, set_join, url_filter
from starload.sources.tables import scan_table

MIX_WEIGHTS = (5, 2, 1)
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
             ("block", "com/de/"))


def word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every crawled url by rules and by the list of mostly blocked hosts."""
    return url_filter.judge_urls(scan_table(spark, root, "pages"), URL_RULES)


def is_held_out(doc_id) -> F.Column:
    """A fixed quarter of the documents, by id, that language models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document from its text, with a held-out quarter to measure accuracy on."""
    docs = scan_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.filter(~is_held_out("doc_id")))
    found = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), model.column(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a 150 % mix of all sources takes."""
    docs = scan_table(spark, root, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.schedule(sized, MIX_WEIGHTS).select("doc_id", "size", "source_size", "target", "taken", "source")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode every text, decode it again, and give digests of both directions."""
    docs = scan_table(spark, root, "documents").select("doc_id", "text")
    coded = bpe.encode(docs, word_vocabulary(), read_back="decoded")
    return coded.select("doc_id", bpe.token_count(F.col("tokens")).alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document, an edited form of it, and compare both with the original and its neighbour."""
    docs = scan_table(spark, root, "documents").select("doc_id", "text")
    compared = fingerprints.compare_with_edits(docs, fingerprints.pair_costs(docs))
    return compared.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint",
                           "edited_fingerprint", "near_edited", "near_next")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose five-word shingles agree by at least 75 %."""
    return set_join.jaccard_components(scan_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Count and locate e-mail addresses, IP addresses, card and telephone numbers in every document."""
    found = personal_data.find_personal_data(scan_table(spark, root, "documents"))
    counts = [personal_data.count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.printed(F.col("base")), 256).alias("base_sha256"),
                        personal_data.printed(F.col("spans")).alias("spans"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every suspected credential in the documents, by position and digest, with the forest's verdict."""
    found = secrets.scan(scan_table(spark, root, "documents"))
    return found.select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), "score", (F.col("score") >= 0.5).alias("is_secret"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove every 400-byte string that occurs more than once from the documents; what is left, with its digest.

    Where a removal cuts a character in two, ``text`` shows a replacement character."""
    kept = repeats.remove_repeats(scan_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth vector."""
    return nearest.search(scan_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    cut = packing.token_pieces(scan_table(spark, root, "documents"), word_vocabulary())
    return packing.pack(cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by its likeness to the benchmark texts, and draw five in a hundred by these scores."""
    drawn = resampling.resample(scan_table(spark, root, "documents"), scan_table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
