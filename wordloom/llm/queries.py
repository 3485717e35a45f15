"""The package's operators applied to a folder of tables.

Each function takes ``(spark, folder)`` and returns one row per document, page
or conversation of the whole table; texts are reduced to counts and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import (
    byte_bpe,
    decontamination,
    html_extraction,
    jaccard_join,
    language_id,
    line_dedup,
    perplexity,
    simhash_join,
    toxicity,
    url_filter,
)
from wordloom.llm.tables import held_out, table

# Rules of the page filter: action, host and path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them:
    ``(doc_id, held_out, lang_pred, score)``."""
    docs = table(spark, folder, "documents")
    profiles = language_id.language_profiles(docs.filter(~held_out(F.col("doc_id"))))
    return language_id.identify_language(
        docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), profiles
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them:
    ``(doc_id, held_out, score, predicted)``."""
    docs = table(spark, folder, "documents")
    known = table(spark, folder, "labels").filter(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    model = toxicity.fit_model(
        docs.filter(~held_out(F.col("doc_id"))), known.filter("toxic = 1"), prior
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the rules keep it."""
    return perplexity.judge_quality(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "log_perplexity",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words that every document shares with benchmark items, and whether it is
    contaminated by them."""
    judged = decontamination.judge_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )
    return judged.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    return url_filter.judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE of every document, encoded and decoded again."""
    vocabulary = byte_bpe.read_vocabulary(byte_bpe.default_vocabulary())
    encoded = byte_bpe.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return byte_bpe.decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that every document loses because others repeat them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.kept_digests(line_dedup.with_bitmaps(docs, line_dedup.line_bitmaps(docs)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return html_extraction.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to: texts whose
    four-word shingles are at least 85 % alike."""
    docs = table(spark, folder, "documents")
    return jaccard_join.near_duplicate_classes(docs, size=4, threshold=85).drop("text_key")


def fingerprint_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and its class of near-duplicates by it."""
    return simhash_join.near_duplicate_classes(table(spark, folder, "documents")).drop("text_key")
