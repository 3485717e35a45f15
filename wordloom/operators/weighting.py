"""Inverse document frequency, TF-IDF weights and posting lists.

Corpus size is carried as a one-row DataFrame and attached with a broadcast
cross join: its size is fixed at one row, and the plan stays lazy with no
driver round trip between the counting and the weighting stage.

The IDF of a term is ``log10(1 + N / df)``. The default division is integer
division (``floor``), so a term found in every document keeps weight
``log10(2)`` rather than 0; ``real`` uses the quotient as is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.operators.counting import document_frequency, term_frequency
from wordloom.operators.joins import small_side

DIVISIONS = ("floor", "real")


def _check_division(division: str) -> None:
    if division not in DIVISIONS:
        raise ValueError(f"division must be one of {DIVISIONS}, got {division!r}")


def idf_value(n_docs: str, df: str, division: str = "floor") -> Column:
    """IDF from two columns named ``n_docs`` and ``df``.

    ``floor`` truncates ``N / df`` to an integer with exact integer division;
    ``real`` keeps the fraction.
    """
    _check_division(division)
    if division == "floor":
        quotient = F.expr(f"`{n_docs}` div `{df}`")
    else:
        quotient = F.col(n_docs) / F.col(df)
    return F.log10(F.lit(1) + quotient)


def with_corpus_size(table: DataFrame, n_docs: DataFrame) -> DataFrame:
    """Attach the one-row corpus size ``(n_docs)`` to every row of ``table``."""
    return table.crossJoin(F.broadcast(n_docs.select("n_docs")))


def idf(doc_freq: DataFrame, n_docs: DataFrame, division: str = "floor") -> DataFrame:
    """``(term, df, idf)`` from document frequencies ``(term, df)`` and the corpus size."""
    return with_corpus_size(doc_freq, n_docs).select(
        "term", "df", idf_value("n_docs", "df", division).alias("idf")
    )


def tfidf(weights: DataFrame, idf_table: DataFrame) -> DataFrame:
    """``(term, doc, tfidf)`` with ``tfidf = wf * idf(term)``; no length normalisation.

    An equi-join on term: both sides are shuffled by term unless one is small
    enough at run time for adaptive execution to broadcast it. The partition of
    a very common term is split only if both sides are plain tables, as in
    :func:`index_from_stored_weights`.
    """
    return weights.join(idf_table.select("term", "idf"), "term").select(
        "term", "doc", (F.col("wf") * F.col("idf")).alias("tfidf")
    )


def index_from_weights(
    weights: DataFrame, n_docs: DataFrame, division: str = "floor"
) -> DataFrame:
    """TF-IDF index from a weight matrix ``(term, doc, wf)`` whose rows are
    the postings: df is the number of rows of a term."""
    return tfidf(weights, idf(document_frequency(weights, "wf"), n_docs, division))


def index_from_stored_weights(
    weights: DataFrame, n_docs: DataFrame, division: str = "floor"
) -> DataFrame:
    """Same index as :func:`index_from_weights`, for weights read from storage.

    The IDF table is stored first. It is broadcast if its measured size allows
    it; otherwise both join sides are plain shuffles, and adaptive execution
    splits the partition of a term that almost every document has.
    """
    idf_table = idf(document_frequency(weights, "wf"), n_docs, division).select("term", "idf")
    return tfidf(weights, small_side(idf_table, materialize=True))


def index_from_weights_window(
    weights: DataFrame, n_docs: DataFrame, division: str = "floor"
) -> DataFrame:
    """Same index as :func:`index_from_weights`, with df counted by a window
    over each term instead of an aggregate joined back.

    One shuffle by term serves both the count and the weighting. A window
    keeps all postings of a term in one task, though, and cannot be split
    when one term is in almost every document, so the join form is the
    default and this form suits inputs without such hot terms.
    """
    per_term = Window.partitionBy("term")
    counted = weights.withColumn("df", F.count(F.lit(1)).over(per_term))
    return with_corpus_size(counted, n_docs).select(
        "term", "doc", (F.col("wf") * idf_value("n_docs", "df", division)).alias("tfidf")
    )


def index_from_counts(
    counts: DataFrame, n_docs: DataFrame, division: str = "floor"
) -> DataFrame:
    """TF-IDF index ``(term, doc, tfidf)`` from a count matrix ``(term, doc, tf)``."""
    return index_from_weights(term_frequency(counts), n_docs, division)


def posting_lists(weights: DataFrame) -> DataFrame:
    """Inverted weight matrix: ``(term, df, postings)`` with ``postings`` an
    array of ``struct(doc, wf)`` ordered by doc.

    A posting list is one value, so it is built only where a caller needs the
    lists themselves; weighting never goes through it.
    """
    return weights.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"),
        F.array_sort(F.collect_list(F.struct("doc", "wf"))).alias("postings"),
    )
