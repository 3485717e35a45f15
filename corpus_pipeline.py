"""Prepares a table of documents for language-model training.

Each stage takes the documents that the one before it kept. ``run`` writes every
stage's result to the session's shared folder and continues from there, so a
failure never goes back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import byte_bpe, decontamination, jaccard_join, line_dedup, perplexity
from wordloom.llm.tables import stored, table, without
from wordloom.sources.corpus import unique_rows


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and their language's perplexity band."""
    return without(docs, perplexity.judge_quality(docs).filter(~F.col("kept")))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that others repeat."""
    return line_dedup.drop_common_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each class of near-duplicates."""
    classes = jaccard_join.near_duplicate_classes(docs)
    copies = classes.filter(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    # Repeated rows have the same id, so the class alone doesn't separate them.
    return unique_rows(without(docs, copies), [F.xxhash64("doc_id", "text")])


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat benchmark items."""
    judged = decontamination.judge_contamination(docs, table(spark, folder, "benchmark"))
    return without(docs, judged.filter("contaminated"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    vocabulary = byte_bpe.read_vocabulary(byte_bpe.default_vocabulary())
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "lang", "source", "text", digest), vocabulary)
    return byte_bpe.decode_ids(encoded, vocabulary).select(
        "doc_id", "lang", "source", "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        (F.sha2("decoded", 256) == F.col("text_sha256")).alias("decodes_to_text"),
    )


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line removal", remove_shared_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
