"""Keyword search over a TF-IDF index.

A query is a bag of pieces; a document's score is the sum, over pieces, of its
index value for that piece, so a repeated piece counts again. Documents that
match no piece get no row. Results are not ranked.

The query side is tiny (its size is the number of query pieces), so it is
broadcast; the index side is filtered with an explicit ``IN`` list so the
filter reaches the Parquet scan and, on an index stored sorted by term, skips
every row group of other terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.query import distinct_query_terms, query_terms
from wordloom.operators.joins import BROADCAST_MAX_BYTES, materialized, measured_bytes

# Matches of queries and index rows that one task adds up.
TASK_MATCHES = 2_000_000


def term_lookup(
    spark: SparkSession,
    index: DataFrame,
    words: Sequence[str],
    value_col: str = "tfidf",
) -> DataFrame:
    """Index rows matching the query, once per matching query piece:
    ``(word, term, doc, <value_col>)``. A piece given twice returns its rows twice.
    """
    pieces = query_terms(spark, words)
    wanted = distinct_query_terms(spark, words)
    matched = index.filter(F.col("term").isin(wanted)).join(
        F.broadcast(pieces.select(F.col("term").alias("word"))),
        F.col("term") == F.col("word"),
    )
    return matched.select("word", "term", "doc", value_col)


def search(
    spark: SparkSession,
    index: DataFrame,
    words: Sequence[str],
    value_col: str = "tfidf",
) -> DataFrame:
    """Score documents against a query: ``(doc, score)``, one row per document
    matching any piece."""
    hits = term_lookup(spark, index, words, value_col)
    return hits.groupBy("doc").agg(F.sum(value_col).alias("score"))


def search_many(
    index: DataFrame, queries: DataFrame, on: list[str], value: Column, valid: Column | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """All matches of many queries: ``(query, doc, score)``.

    ``queries`` has ``query`` and ``index`` has ``doc``; rows that agree in the columns
    ``on`` and are ``valid`` add ``value`` to the query's score for the document.

    Queries with common terms match most documents, so there are far more matches than
    rows on either side. All rows of a document are therefore brought together first and
    meet the queries there: scores are added up where the matches arise, and only index
    rows are shuffled. Queries of more than ``max_bytes`` come in several broadcasts; -1 joins them
    without a broadcast.
    """
    max_bytes = BROADCAST_MAX_BYTES if max_bytes is None else max_bytes
    index, queries = materialized(index), materialized(queries)
    asked = queries.groupBy(*on).agg(F.count("*").alias("n_asked"))
    found = index.groupBy(*on).agg(F.count("*").alias("n_found"))
    matches = found.join(asked, on).agg(F.sum(F.col("n_asked") * F.col("n_found"))).first()[0] or 0
    shares = max(1, -(-measured_bytes(queries) // max_bytes)) if max_bytes > 0 else 1
    tasks = max(2 * index.sparkSession.sparkContext.defaultParallelism, -(-matches // (shares * TASK_MATCHES)))
    by_doc = index.repartition(tasks, "doc")

    def answered(share: int) -> DataFrame:
        own = queries.filter(F.pmod(F.xxhash64("query"), F.lit(shares)) == share)
        hits = by_doc.join(F.broadcast(own) if max_bytes > 0 else own, on)
        if valid is not None:
            hits = hits.filter(valid)
        return hits.groupBy("query", "doc").agg(F.sum(value).alias("score"))

    return reduce(DataFrame.unionByName, map(answered, range(shares)))
