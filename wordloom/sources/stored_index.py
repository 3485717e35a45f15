"""A stored TF-IDF index: weights and index as Parquet tables in one folder.

Layout of ``<root>``::

    weights/   (term, doc, wf)      intermediate output, kept for re-weighting
    index/     (term, doc, tfidf)   globally sorted by term, then doc

The index stage reads the stored weights, not the corpus, so the two stages
are separate jobs and the index never starts before the weights are complete.
Sorting by term gives every Parquet row group a narrow term range, so a
pushed-down ``term IN (...)`` filter reads only the row groups of those terms.
Partitioning the folder by term is avoided: vocabularies have millions of
terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.operators.counting import term_frequency
from wordloom.operators.weighting import index_from_stored_weights
from wordloom.sources import fs


def weights_path(root: str) -> str:
    return f"{root.rstrip('/')}/weights"


def index_path(root: str) -> str:
    return f"{root.rstrip('/')}/index"


def store_weights(counts: DataFrame, root: str) -> None:
    """Write the weight matrix of a count matrix below ``root``."""
    term_frequency(counts).write.mode("errorifexists").parquet(weights_path(root))


def store_index(
    spark: SparkSession, n_docs: DataFrame, root: str, division: str = "floor"
) -> None:
    """Weight the stored weights by IDF and write the index sorted by term."""
    weights = spark.read.parquet(weights_path(root))
    index = index_from_stored_weights(weights, n_docs, division)
    index.orderBy("term", "doc").write.mode("errorifexists").parquet(index_path(root))


def build_stored_index(
    spark: SparkSession,
    counts: DataFrame,
    n_docs: DataFrame,
    root: str,
    division: str = "floor",
) -> None:
    """Store weights, then the index, below a new folder ``root``."""
    fs.refuse_existing(spark, root)
    store_weights(counts, root)
    store_index(spark, n_docs, root, division)


def read_stored_weights(spark: SparkSession, root: str) -> DataFrame:
    """The stored weight matrix ``(term, doc, wf)``."""
    return spark.read.parquet(weights_path(root))


def read_stored_index(spark: SparkSession, root: str) -> DataFrame:
    """The stored index ``(term, doc, tfidf)``; refuses an unfinished one."""
    path = index_path(root)
    if not fs.is_complete(spark, path):
        raise FileNotFoundError(f"no complete index at {path}")
    return spark.read.parquet(path)
