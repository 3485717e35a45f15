"""TF-IDF over a table where several rows make one document: every turn of a
conversation contributes its lines to the conversation's document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import LINE_BREAK_PATTERN
from wordloom.operators import counting, weighting
from wordloom.operators.joins import materialized
from wordloom.plans import sql_parts
from wordloom.operators.tokenize import tokenize_text
from wordloom.sources import corpus


def grouped_corpus_index(
    rows: DataFrame, doc_col: str, text_col: str, division: str = "floor"
) -> DataFrame:
    """Index ``(term, doc, tfidf)`` of a table whose rows are parts of
    documents keyed by ``doc_col``. Rows identical in every column count once
    (found by document key and a hash of the whole row, then compared
    exactly); N counts every document key, with or without terms."""
    unique = corpus.unique_rows(
        rows, [F.col(doc_col), F.xxhash64(*[F.col(c) for c in rows.columns])]
    )
    counts = counting.doc_word_count(tokenize_text(unique, doc_col, text_col))
    n_docs = rows.agg(F.countDistinct(doc_col).cast("bigint").alias("n_docs"))
    return weighting.index_from_stored_weights(materialized(counting.term_frequency(counts)), n_docs, division)


def conversation_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF of the ``conversations`` table, one document per conversation."""
    rows = corpus.spread(corpus.read_table(spark, folder, "conversations"))
    return grouped_corpus_index(rows, "conv_id", "text")


# DuckDB statement stating what ``conversation_tfidf`` returns over a view
# named ``conversations``; tests compare the job with it.
CONVERSATION_INDEX_SQL = f"""
WITH rows_ AS (SELECT DISTINCT * FROM conversations),
lines AS (SELECT conv_id AS doc, unnest(regexp_split_to_array(text, '{LINE_BREAK_PATTERN}')) AS line
          FROM rows_ WHERE text IS NOT NULL),
{sql_parts.TOKENS},
counts AS (SELECT term, doc, count(*) AS tf FROM tokens GROUP BY term, doc),
n AS (SELECT count(DISTINCT conv_id) AS n_docs FROM conversations),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term)
SELECT c.term, c.doc, (1 + log10(c.tf)) * log10(1 + n.n_docs // d.df) AS tfidf
FROM counts c JOIN dfs d USING (term), n
"""
