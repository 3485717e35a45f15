"""Ready-made jobs over a file corpus described by two tables of a folder:
``corpus_files`` (one row per listed entry of the input folders) and
``file_lines`` (one row per line of a listed file, as a line reader returns it).

The corpus is every regular, visible file directly inside a ``/main`` or
``/extra`` input folder; a document is a base name, so files with the same
name in several folders feed one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import counting, search as search_ops, sketches, weighting
from wordloom.operators.joins import small_side
from wordloom.plans import sql_parts
from wordloom.operators.tokenize import tokenize as tokenize_lines
from wordloom.sources import corpus

# Example query of the file corpus: a repeat in two cases, a miss and a term
# that ends in punctuation.
LIVE_QUERY = ["The", "of", "the", "almanac", "zqnone", "c#"]


def files_table(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.read_table(spark, folder, "corpus_files")


def lines_table(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.spread(corpus.read_table(spark, folder, "file_lines"))


def scan(spark: SparkSession, folder: str) -> DataFrame:
    """Line corpus ``(doc, file_id, byte_offset, line)`` of the input folders."""
    return corpus.listing_corpus(files_table(spark, folder), lines_table(spark, folder))


def listing_counts(
    files: DataFrame,
    lines: DataFrame,
    folders=corpus.CORPUS_FOLDERS,
    file_lines: DataFrame | None = None,
) -> DataFrame:
    """Term counts ``(term, doc, tf)`` of the documents of a folder listing.

    Lines of other files are dropped first. The rest are gathered in pieces of files and
    counted there (see :func:`counts_by`). Files sharing a base name are then summed into
    one document. ``file_lines`` may pass in the result of
    :func:`corpus.listing_file_lines` when a job already has it.
    """
    entries = corpus.listing_entries(files, folders).select("file_id", "doc")
    return counts_by(entries, lines, ["doc"], file_lines)


def counts_by(
    entries: DataFrame, lines: DataFrame, keys: list[str], file_lines: DataFrame | None = None
) -> DataFrame:
    """``(term, *keys, tf)``: term counts of the files in ``entries``, added up by
    columns of that table.

    Both steps run in as many partitions as the text needs, so what a task holds doesn't
    grow with the corpus. A long file is counted in several pieces.
    """
    entries = small_side(entries)
    if file_lines is None:
        file_lines = corpus.listing_file_lines(corpus.lines_of(lines, entries))
    parts = corpus.text_partitions(lines, "line")
    piece = F.struct("file_id", F.floor(F.col("byte_offset") / corpus.PARTITION_BYTES).alias("piece"))
    pieces = file_lines.select(piece.alias("place"), "line").repartition(parts, "place")
    per_piece = counting.doc_word_count(tokenize_lines(pieces, doc_col="place"))
    return (
        per_piece.select("term", "tf", F.col("doc.file_id").alias("file_id"))
        .join(entries, "file_id")
        .repartition(parts, "term", *keys)
        .groupBy("term", *keys)
        .agg(F.sum("tf").cast("bigint").alias("tf"))
    )


def counts(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts ``(term, doc, tf)`` of the file corpus."""
    return listing_counts(files_table(spark, folder), lines_table(spark, folder))


def n_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus size from the listing, empty files included."""
    return corpus.listing_size(files_table(spark, folder))


def live_index(spark: SparkSession, folder: str, division: str = "floor") -> DataFrame:
    """TF-IDF index ``(term, doc, tfidf)`` of the current file corpus, computed
    on the fly."""
    return weighting.index_from_counts(counts(spark, folder), n_docs(spark, folder), division)


def corpus_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of the corpus with its document name."""
    return scan(spark, folder)


def corpus_size_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(n_docs)``: distinct document names, files without lines included."""
    return n_docs(spark, folder)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every term occurrence of the corpus: ``(doc, term)``."""
    return tokenize_lines(scan(spark, folder))


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Every term with its document and collection frequency: ``(term, df, cf)``."""
    return counting.vocabulary(counts(spark, folder))


def hapax_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Terms occurring exactly once in the corpus, with their document."""
    return (
        counts(spark, folder)
        .groupBy("term")
        .agg(F.sum("tf").alias("cf"), F.min("doc").alias("doc"))
        .filter(F.col("cf") == 1)
        .select("term", "doc")
    )


def doc_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: files, lines, tokens, distinct terms and largest term count.

    Documents without lines or terms get zeros. The per-document aggregates
    combine map-side, so one huge document costs one partial row per task.
    """
    files = files_table(spark, folder)
    entries = small_side(corpus.listing_entries(files).select("file_id", "doc"))
    docs = entries.groupBy("doc").agg(F.count(F.lit(1)).alias("n_files"))
    lines = lines_table(spark, folder)
    file_lines = corpus.listing_file_lines(corpus.lines_of(lines, entries))
    line_stats = (
        file_lines.groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(entries, "file_id")
        .groupBy("doc")
        .agg(F.sum("n").alias("n_lines"))
    )
    term_stats = listing_counts(files, lines, file_lines=file_lines).groupBy("doc").agg(
        F.sum("tf").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_terms"),
        F.max("tf").alias("max_tf"),
    )
    return (
        docs.join(line_stats, "doc", "left")
        .join(term_stats, "doc", "left")
        .select(
            "doc",
            F.col("n_files").cast("bigint").alias("n_files"),
            F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
            F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
            F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
            F.coalesce("max_tf", F.lit(0)).cast("bigint").alias("max_tf"),
        )
    )


def merged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents fed by two or more files: ``(doc, n_files, input_roots)``."""
    entries = corpus.listing_entries(files_table(spark, folder))
    return (
        entries.groupBy("doc")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_files"),
            F.array_sort(F.collect_set("input_root")).alias("input_roots"),
        )
        .filter(F.col("n_files") >= 2)
    )


def skipped_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of the input folders that a scan does not read, with the reason."""
    return corpus.skipped_entries(files_table(spark, folder))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """``(n_terms)``: estimated number of distinct terms."""
    return sketches.approx_vocabulary_size(tokenize_lines(scan(spark, folder)))


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most frequent terms: ``(rank, term, cf_estimate)``."""
    return sketches.approx_top_terms(tokenize_lines(scan(spark, folder)), 100)


def approx_doc_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99 and the maximum of document length in tokens."""
    lengths = doc_stats(spark, folder).select("n_tokens")
    return sketches.approx_quantiles(lengths, "n_tokens")


def live_search(spark: SparkSession, folder: str, words=LIVE_QUERY) -> DataFrame:
    """Answer a query against the current corpus with an index computed on the
    fly: ``(doc, score)``."""
    return search_ops.search(spark, live_index(spark, folder), words)


# --------------------------------------------------------------------------
# DuckDB statements stating what the jobs above return, over views named
# ``corpus_files`` and ``file_lines``; tests compare the jobs with them.
# --------------------------------------------------------------------------

_INDEX = sql_parts.FILE_INDEX

CORPUS_LINES_SQL = (
    f"WITH {sql_parts.CORPUS_ENTRIES}, {sql_parts.CORPUS_LINES} "
    "SELECT doc, file_id, byte_offset, line FROM scan"
)
FILE_CORPUS_SIZE_SQL = f"WITH {sql_parts.CORPUS_ENTRIES} SELECT count(DISTINCT doc) AS n_docs FROM entries"
FILE_TOKENS_SQL = f"WITH {_INDEX} SELECT doc, term FROM tokens"
FILE_VOCABULARY_SQL = (
    f"WITH {_INDEX} SELECT term, count(*) AS df, sum(tf)::BIGINT AS cf FROM counts GROUP BY term"
)
SINGLE_OCCURRENCE_SQL = (
    f"WITH {_INDEX} SELECT term, min(doc) AS doc FROM counts GROUP BY term HAVING sum(tf) = 1"
)
DOCUMENT_PROFILE_SQL = f"""
WITH {_INDEX},
docs AS (SELECT doc, count(*) AS n_files FROM entries GROUP BY doc),
ls AS (SELECT doc, count(*) AS n_lines FROM scan GROUP BY doc),
ts AS (SELECT doc, sum(tf) AS n_tokens, count(*) AS n_terms, max(tf) AS max_tf FROM counts GROUP BY doc)
SELECT doc, n_files, coalesce(n_lines, 0) AS n_lines, coalesce(n_tokens, 0)::BIGINT AS n_tokens,
       coalesce(n_terms, 0) AS n_terms, coalesce(max_tf, 0) AS max_tf
FROM docs LEFT JOIN ls USING (doc) LEFT JOIN ts USING (doc)
"""
SHARED_NAMES_SQL = f"""
WITH {sql_parts.CORPUS_ENTRIES}
SELECT doc, count(*) AS n_files, list(DISTINCT input_root ORDER BY input_root) AS input_roots
FROM entries GROUP BY doc HAVING count(*) >= 2
"""
UNREAD_ENTRIES_SQL = """
SELECT file_id, input_root, rel_path,
       CASE WHEN is_dir THEN 'folder' WHEN contains(rel_path, '/') THEN 'nested' ELSE 'hidden' END AS reason
FROM corpus_files
WHERE (ends_with(input_root, '/main') OR ends_with(input_root, '/extra'))
  AND (is_dir OR contains(rel_path, '/') OR starts_with(rel_path, '_') OR starts_with(rel_path, '.'))
"""
LIVE_SEARCH_SQL = f"""
WITH {_INDEX}, {sql_parts.query_pieces(LIVE_QUERY)}
SELECT doc, sum(tfidf) AS score FROM idx JOIN pieces USING (term) GROUP BY doc
"""
FILE_COUNTS_SQL = f"WITH {_INDEX} SELECT term, doc, tf FROM counts"
FILE_WEIGHTS_SQL = f"WITH {_INDEX} SELECT term, doc, 1 + log10(tf) AS wf FROM counts"
FILE_TFIDF_SQL = f"WITH {_INDEX} SELECT term, doc, tfidf FROM idx"
