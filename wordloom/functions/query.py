"""Query words to query terms.

Words are split at commas, empty pieces dropped and each piece lower-cased;
nothing else changes, so a piece with a space or punctuation only matches an
identical term. Repeated pieces are kept: each one adds its weight again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def raw_pieces(words: Sequence[str] | None) -> list[str]:
    """Non-empty comma pieces of ``words`` in order, not yet lower-cased."""
    if not words:
        return []
    return [p for w in words if w is not None for p in w.split(",") if p != ""]


def require_pieces(words: Sequence[str] | None) -> list[str]:
    """The pieces of a query, or ``ValueError`` when none remains.

    Called before any data is read, so an empty query never starts a job.
    """
    pieces = raw_pieces(words)
    if not pieces:
        raise ValueError("empty query: no word remains after splitting at commas")
    return pieces


def pieces_column(words: Column) -> Column:
    """Array of the lower-cased, non-empty comma pieces of an array of words.

    Null or empty arrays give an empty array.
    """
    split = F.flatten(
        F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.split(F.coalesce(w, F.lit("")), ",", -1))
    )
    return F.transform(F.filter(split, lambda p: p != ""), lambda p: F.lower(p))


def query_terms(spark: SparkSession, words: Sequence[str]) -> DataFrame:
    """Small DataFrame ``(pos, term)`` of a query's pieces, lower-cased by Spark
    with the same function that lower-cases indexed terms."""
    pieces = require_pieces(words)
    local = spark.createDataFrame(
        [(i + 1, p) for i, p in enumerate(pieces)], "pos int, piece string"
    )
    return local.select("pos", F.lower("piece").alias("term"))


def distinct_query_terms(spark: SparkSession, words: Sequence[str]) -> list[str]:
    """Distinct lower-cased pieces, for a pushed-down ``IN`` filter.

    The query is a local relation, so this is evaluated on the driver without
    launching a job or touching any data.
    """
    return sorted({r.term for r in query_terms(spark, words).select("term").collect()})
