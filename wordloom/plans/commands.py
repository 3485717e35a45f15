"""The four corpus commands over real text folders.

* ``word_count(paths, out)``: ``term#####doc<TAB>tf`` per term and document
* ``term_frequency(paths, out)``: ``term#####doc<TAB>wf``
* ``build_index(paths, weights_out, index_out)``: weights, then the TF-IDF index
* ``search(index_paths, out, words)``: ``doc<TAB>score`` per matching document

Input folders are read non-recursively; hidden files are skipped; a document is
a file's base name; every command refuses an output folder that exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.query import require_pieces
from wordloom.operators import counting, search as search_ops, weighting
from wordloom.operators.tokenize import tokenize
from wordloom.sources import corpus, fs, textfiles


def _counts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return counting.doc_word_count(tokenize(corpus.text_file_corpus(spark, paths)))


def word_count(spark: SparkSession, paths: Sequence[str], out: str) -> None:
    fs.refuse_existing(spark, out)
    counts = _counts(spark, paths).select("term", "doc", F.col("tf").alias("value"))
    textfiles.write_matrix_text(spark, counts, out)


def term_frequency(spark: SparkSession, paths: Sequence[str], out: str) -> None:
    fs.refuse_existing(spark, out)
    weights = counting.term_frequency(_counts(spark, paths))
    textfiles.publish_matrix_text(spark, weights.withColumnRenamed("wf", "value"), out)


def build_index(
    spark: SparkSession,
    paths: Sequence[str],
    weights_out: str,
    index_out: str,
    division: str = "floor",
    n_docs: int | None = None,
) -> None:
    """Store weights, then the index computed from the stored weights.

    Complete weights from a stopped run are reused. Both are written to staging
    folders and moved into place when complete. ``n_docs`` overrides
    the corpus size (by default the number of distinct visible file names).
    """
    fs.refuse_existing(spark, index_out)
    if not fs.is_complete(spark, weights_out):
        term_frequency(spark, paths, weights_out)
    weights = textfiles.read_matrix_text(spark, weights_out).withColumnRenamed("value", "wf")
    if n_docs is None:
        size = corpus.text_file_size(spark, paths)
    else:
        size = spark.createDataFrame([(int(n_docs),)], "n_docs bigint")
    index = weighting.index_from_stored_weights(weights, size, division)
    textfiles.publish_matrix_text(spark, index.withColumnRenamed("tfidf", "value"), index_out)


def search(spark: SparkSession, index_paths: Sequence[str], out: str, words: Sequence[str]) -> None:
    """Score documents of stored text indexes (read together) against words."""
    require_pieces(words)
    fs.refuse_existing(spark, out)
    index = textfiles.read_matrix_text(spark, list(index_paths)).withColumnRenamed("value", "tfidf")
    textfiles.write_scores_text(spark, search_ops.search(spark, index, words), out)
