"""Counting operators: term counts per document, weights, document frequency,
corpus size and vocabulary.

All are declarative aggregates, so Spark combines map-side before each shuffle:
even a term found in almost every document (``.``, ``the``) travels as one
partial count per task, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def log_weight(tf: Column) -> Column:
    """Log-scaled term frequency ``1 + log10(tf)``; 1.0 for a single occurrence."""
    return F.lit(1.0) + F.log10(tf)


def doc_word_count(tokens: DataFrame) -> DataFrame:
    """Occurrences of each term in each document: ``(term, doc, tf)``, tf >= 1.

    Pairs that do not occur have no row, so the matrix stays sparse.
    """
    return tokens.groupBy("term", "doc").agg(F.count(F.lit(1)).alias("tf"))


def term_frequency(counts: DataFrame) -> DataFrame:
    """Weight matrix ``(term, doc, wf)`` with ``wf = 1 + log10(tf)``."""
    return counts.select("term", "doc", log_weight(F.col("tf")).alias("wf"))


def document_frequency(matrix: DataFrame, value_col: str | None = None) -> DataFrame:
    """Documents containing each term: ``(term, df)``.

    ``matrix`` holds one row per (term, doc) pair (counts or weights), so a
    row count per term is the number of distinct documents. Counting the
    value column (never null) instead of rows keeps the value in the plan, so
    when the same matrix also feeds the weighting, both uses share one shuffle
    of the term counts instead of tokenizing the corpus twice.
    """
    counted = F.count(value_col) if value_col else F.count(F.lit(1))
    return matrix.groupBy("term").agg(counted.alias("df"))


def table_size(docs: DataFrame) -> DataFrame:
    """Corpus size of a table corpus: one row ``(n_docs)``.

    Every row is a document, including those whose text has no terms, so the
    count never looks at the text.
    """
    return docs.agg(F.count(F.lit(1)).cast("bigint").alias("n_docs"))


def vocabulary(counts: DataFrame) -> DataFrame:
    """Every term with its document frequency and collection frequency:
    ``(term, df, cf)``, where cf is the total number of occurrences."""
    return counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").cast("bigint").alias("cf")
    )
