"""Ready-made jobs over a folder of tables whose ``documents`` table holds one
text per row (``doc_id``, ``text``).

Each function takes the session and the folder and returns a lazy DataFrame.
The documents table is read with only the columns a job needs, so the scan
prunes every other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.ordering import global_top, ranked_top
from wordloom.functions.query import require_pieces
from wordloom.functions.text import LINE_BREAK_PATTERN, split_lines
from wordloom.operators import counting, search as search_ops, sketches, weighting
from wordloom.plans import sql_parts
from wordloom.operators.joins import materialized
from wordloom.operators.tokenize import tokenize_text
from wordloom.session import new_work_dir
from wordloom.sources import corpus, textfiles
from wordloom.sources.stored_index import build_stored_index, read_stored_index

# Example query of the documents corpus: mixed case, a repeat and a miss.
DEFAULT_QUERY = ["The", "des", "que", "the", "zzzznone"]


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.spread(corpus.read_table(spark, folder, "documents").select("doc_id", "text"))


def _counts(spark: SparkSession, folder: str, parts: int | None = None) -> DataFrame:
    """The counts of all terms; with ``parts``, texts are gathered by document in that
    many partitions first, so that their counts are complete where they are made."""
    docs = _docs(spark, folder)
    if parts:
        docs = docs.repartition(parts, "doc_id")
    return counting.doc_word_count(tokenize_text(docs))


def _gathered_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of all terms, with the rows of a document in one partition."""
    docs = corpus.read_table(spark, folder, "documents").select("doc_id", "text")
    return counting.doc_word_count(tokenize_text(corpus.gathered(docs, "doc_id")))


def _n_docs(spark: SparkSession, folder: str) -> DataFrame:
    return counting.table_size(corpus.read_table(spark, folder, "documents").select("doc_id"))


def _index(spark: SparkSession, folder: str, division: str = "floor") -> DataFrame:
    return weighting.index_from_counts(_counts(spark, folder), _n_docs(spark, folder), division)


def table_corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document: ``(doc, line_no, line)``."""
    return corpus.table_corpus_lines(_docs(spark, folder))


def doc_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts per document: ``(term, doc, tf)``."""
    return _counts(spark, folder)


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Log-scaled term weights per document: ``(term, doc, wf)``."""
    return counting.term_frequency(_counts(spark, folder))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Documents containing each term: ``(term, df)``."""
    return counting.document_frequency(_counts(spark, folder))


def corpus_size_table(spark: SparkSession, folder: str) -> DataFrame:
    """Number of documents, including those without terms: ``(n_docs)``."""
    return _n_docs(spark, folder)


def _idf(spark: SparkSession, folder: str, division: str) -> DataFrame:
    return weighting.idf(
        counting.document_frequency(_counts(spark, folder)), _n_docs(spark, folder), division
    )


def idf(spark: SparkSession, folder: str) -> DataFrame:
    """IDF with integer division of the corpus size: ``(term, df, idf)``."""
    return _idf(spark, folder, "floor")


def idf_real(spark: SparkSession, folder: str) -> DataFrame:
    """IDF with real division: ``(term, df, idf)``."""
    return _idf(spark, folder, "real")


def _whole_index(spark: SparkSession, folder: str, division: str) -> DataFrame:
    """The index of all terms, from weights that are stored first."""
    weights = materialized(counting.term_frequency(_gathered_counts(spark, folder)))
    return weighting.index_from_stored_weights(weights, _n_docs(spark, folder), division)


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weights with integer-division IDF: ``(term, doc, tfidf)``."""
    return _whole_index(spark, folder, "floor")


def tfidf_real(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weights with real-division IDF: ``(term, doc, tfidf)``."""
    return _whole_index(spark, folder, "real")


def posting_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per term, its documents and weights: ``(term, df, postings)``."""
    return weighting.posting_lists(counting.term_frequency(_counts(spark, folder)))


def idf_mode_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Terms whose IDF differs between the two divisions:
    ``(term, df, idf_floor, idf_real, gap)``; terms whose df divides N have none."""
    freq = counting.document_frequency(_counts(spark, folder))
    both = weighting.with_corpus_size(freq, _n_docs(spark, folder))
    return (
        both.filter(F.col("n_docs") % F.col("df") != 0)
        .select(
            "term",
            "df",
            weighting.idf_value("n_docs", "df", "floor").alias("idf_floor"),
            weighting.idf_value("n_docs", "df", "real").alias("idf_real"),
        )
        .withColumn("gap", F.col("idf_real") - F.col("idf_floor"))
    )


def search_one_shot(
    spark: SparkSession, folder: str, words=DEFAULT_QUERY, division: str = "floor"
) -> DataFrame:
    """Search the documents table without a stored index: ``(doc, score)``.

    The term filter is pushed below the weighting, so only tokens of query
    terms are counted and shuffled, while N and df still cover every document
    (df is grouped by term, so filtering on term first does not change it).
    """
    return search_ops.search(spark, _index(spark, folder, division), words)


def search_real_idf(spark: SparkSession, folder: str) -> DataFrame:
    """One-shot search with real-division IDF weights: ``(doc, score)``."""
    return search_one_shot(spark, folder, DEFAULT_QUERY, "real")


def corpus_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One row of corpus totals: documents, lines, tokens, distinct terms,
    index rows and the largest document frequency."""
    docs = _docs(spark, folder)
    counts = counting.doc_word_count(tokenize_text(docs))
    per_term = counting.vocabulary(counts)
    term_totals = per_term.agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.coalesce(F.sum("df"), F.lit(0)).cast("bigint").alias("n_index_rows"),
        F.coalesce(F.sum("cf"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce(F.max("df"), F.lit(0)).cast("bigint").alias("max_df"),
    )
    doc_totals = docs.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_docs"),
        F.coalesce(
            F.sum(F.size(split_lines(F.col("text")))), F.lit(0)
        ).cast("bigint").alias("n_lines"),
    )
    return doc_totals.crossJoin(term_totals).select(
        "n_docs", "n_lines", "n_tokens", "n_terms", "n_index_rows", "max_df"
    )


def top_terms(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` terms found in the most documents: ``(rank, term, df)``,
    ties broken by term in byte order."""
    freq = counting.document_frequency(_counts(spark, folder))
    return global_top(freq, "df", "term", k).select("rank", "term", "df")


def document_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each document's ``k`` highest TF-IDF terms: ``(doc, rank, term, tfidf)``."""
    index = _whole_index(spark, folder, "floor")
    return ranked_top(index, "doc", "tfidf", "term", k).select(
        "doc", "rank", "term", "tfidf"
    )


def approx_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated document frequency per term from one aggregation: ``(term, df)``."""
    return sketches.approx_document_frequency(tokenize_text(_docs(spark, folder)))


def build_index_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build and store the index of the documents table, keeping the weights
    as a second table; returns the stored index read back."""
    out = out or new_work_dir(spark, "documents-index")
    build_stored_index(
        spark, _counts(spark, folder), _n_docs(spark, folder), out, division="floor"
    )
    return read_stored_index(spark, out)


def search_stored_index(
    spark: SparkSession,
    folder: str,
    words=DEFAULT_QUERY,
    out: str | None = None,
    division: str = "floor",
) -> DataFrame:
    """Build the stored index of the documents table, then answer the query
    from the stored index alone: ``(doc, score)``."""
    require_pieces(words)
    out = out or new_work_dir(spark, "documents-index")
    build_stored_index(spark, _counts(spark, folder), _n_docs(spark, folder), out, division)
    return search_ops.search(spark, read_stored_index(spark, out), words)


def search_real_idf_stored(
    spark: SparkSession, folder: str, words=DEFAULT_QUERY, out: str | None = None
) -> DataFrame:
    """Like :func:`search_stored_index`, from an index with real-division IDF."""
    return search_stored_index(spark, folder, words, out, "real")


def weights_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the term counts as ``term#####doc<TAB>tf`` text in byte order of
    the packed key; returns the written lines read back as ``(seq, line)``.

    Terms are counted and sorted in as many partitions as the texts need, so what a
    task holds doesn't grow with the corpus."""
    out = out or new_work_dir(spark, "counts-export")
    parts = corpus.text_partitions(corpus.read_table(spark, folder, "documents"), "text")
    counts = _counts(spark, folder, parts).select(
        "term", F.col("doc").cast("string").alias("doc"), F.col("tf").alias("value")
    )
    textfiles.write_matrix_text(spark, counts, out, parts)
    return textfiles.read_numbered_lines(spark, out)


def scores_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write one-shot search scores as ``doc<TAB>score`` lines ordered by
    document name; returns ``(seq, doc, score)`` read back from the files."""
    out = out or new_work_dir(spark, "scores-export")
    scores = search_one_shot(spark, folder)
    textfiles.write_scores_text(spark, scores, out)
    return textfiles.read_scores_text(spark, out)


# --------------------------------------------------------------------------
# DuckDB statements stating what the jobs above return, over a view named
# ``documents``; tests compare the jobs with them.
# --------------------------------------------------------------------------

_COUNTS = ",\n".join(
    [
        sql_parts.DOCUMENT_LINES,
        sql_parts.TOKENS,
        "counts AS (SELECT term, doc, count(*) AS tf FROM tokens GROUP BY term, doc)",
        "n AS (SELECT count(*) AS n_docs FROM documents)",
        "dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term)",
        "idx AS (SELECT c.term, c.doc, (1 + log10(c.tf)) * log10(1 + n.n_docs // d.df) AS tfidf "
        "FROM counts c JOIN dfs d USING (term), n)",
        "idx_real AS (SELECT c.term, c.doc, (1 + log10(c.tf)) * log10(1 + n.n_docs / d.df) AS tfidf "
        "FROM counts c JOIN dfs d USING (term), n)",
    ]
)

TABLE_LINES_SQL = f"""
SELECT doc_id AS doc, CAST(generate_subscripts(arr, 1) AS BIGINT) AS line_no, unnest(arr) AS line
FROM (SELECT doc_id, regexp_split_to_array(text, '{LINE_BREAK_PATTERN}') AS arr
      FROM documents WHERE text IS NOT NULL)
"""
TERM_COUNTS_SQL = f"WITH {_COUNTS} SELECT term, doc, tf FROM counts"
TERM_WEIGHTS_SQL = f"WITH {_COUNTS} SELECT term, doc, 1 + log10(tf) AS wf FROM counts"
DOCUMENT_FREQUENCY_SQL = f"WITH {_COUNTS} SELECT term, df FROM dfs"
POSTINGS_SQL = f"""
WITH {_COUNTS}
SELECT term, count(*) AS df,
       list({{'doc': doc, 'wf': 1 + log10(tf)}} ORDER BY doc) AS postings
FROM counts GROUP BY term
"""
CORPUS_SIZE_SQL = "SELECT count(*) AS n_docs FROM documents"
IDF_FLOOR_SQL = f"WITH {_COUNTS} SELECT term, df, log10(1 + n_docs // df) AS idf FROM dfs, n"
IDF_REAL_SQL = f"WITH {_COUNTS} SELECT term, df, log10(1 + n_docs / df) AS idf FROM dfs, n"
TFIDF_FLOOR_SQL = f"WITH {_COUNTS} SELECT term, doc, tfidf FROM idx"
TFIDF_REAL_SQL = f"WITH {_COUNTS} SELECT term, doc, tfidf FROM idx_real"
IDF_GAP_SQL = f"""
WITH {_COUNTS}
SELECT term, df, log10(1 + n_docs // df) AS idf_floor, log10(1 + n_docs / df) AS idf_real,
       log10(1 + n_docs / df) - log10(1 + n_docs // df) AS gap
FROM dfs, n WHERE n_docs % df <> 0
"""
SEARCH_FLOOR_SQL = f"""
WITH {_COUNTS}, {sql_parts.query_pieces(DEFAULT_QUERY)}
SELECT doc, sum(tfidf) AS score FROM idx JOIN pieces USING (term) GROUP BY doc
"""
SEARCH_REAL_SQL = f"""
WITH {_COUNTS}, {sql_parts.query_pieces(DEFAULT_QUERY)}
SELECT doc, sum(tfidf) AS score FROM idx_real JOIN pieces USING (term) GROUP BY doc
"""
CORPUS_TOTALS_SQL = f"""
WITH {_COUNTS}
SELECT (SELECT count(*) FROM documents) AS n_docs, (SELECT count(*) FROM lines) AS n_lines,
       (SELECT count(*) FROM tokens) AS n_tokens, (SELECT count(*) FROM dfs) AS n_terms,
       (SELECT count(*) FROM counts) AS n_index_rows, (SELECT max(df) FROM dfs) AS max_df
"""
TOP_TERMS_SQL = f"""
WITH {_COUNTS}
SELECT CAST(row_number() OVER (ORDER BY df DESC, term) AS INTEGER) AS rank, term, df
FROM dfs ORDER BY df DESC, term LIMIT 100
"""
DOCUMENT_KEYWORDS_SQL = f"""
WITH {_COUNTS}
SELECT doc, rank, term, tfidf FROM (
  SELECT doc, CAST(row_number() OVER (PARTITION BY doc ORDER BY round(tfidf, 11 - CAST(floor(log10(abs(tfidf))) AS INTEGER)) DESC, term) AS INTEGER) AS rank,
         term, tfidf FROM idx) WHERE rank <= 10
"""
COUNT_LINES_SQL = f"""
WITH {_COUNTS}
SELECT row_number() OVER (ORDER BY term || '#####' || CAST(doc AS VARCHAR)) AS seq,
       term || '#####' || CAST(doc AS VARCHAR) || chr(9) || CAST(tf AS VARCHAR) AS line
FROM counts
"""
SCORE_LINES_SQL = f"""
WITH s AS ({SEARCH_FLOOR_SQL})
SELECT row_number() OVER (ORDER BY CAST(doc AS VARCHAR)) AS seq, CAST(doc AS VARCHAR) AS doc, score FROM s
"""
