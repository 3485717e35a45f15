"""Jobs over the search log ``search_requests``: query normalisation, batch
answering of every logged request against the index it names, top-k display
lists and diagnostics.

A request names its index: null or ``live`` is the index of the current file
corpus, an export name of kind ``index`` in the catalog is that stored export,
anything else answers nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.query import pieces_column
from wordloom.functions.records import parse_records
from wordloom.operators import counting, weighting
from wordloom.operators.best_matches import best_matches
from wordloom.operators.joins import BROADCAST_MAX_BYTES, materialized, small_side
from wordloom.operators.search import search_many
from wordloom.plans import exports as export_plans, files as file_plans, sql_parts
from wordloom.sources import corpus

LIVE = "live"


def requests_table(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.read_table(spark, folder, "search_requests")


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request id. A request logged twice is an identical copy, so
    a whole-row ``distinct`` suffices; unlike keeping the first row per id it
    is deterministic, which lets plans that read the log several times share
    one shuffle."""
    return requests.distinct()


def with_index_key(requests: DataFrame) -> DataFrame:
    return requests.withColumn("index_key", F.coalesce(F.col("index_name"), F.lit(LIVE)))


def request_pieces(requests: DataFrame) -> DataFrame:
    """``(request_id, index_key, pos, term)``: each request's normalised pieces."""
    return with_index_key(requests).select(
        "request_id",
        "index_key",
        F.posexplode(pieces_column(F.col("words"))).alias("pos0", "term"),
    ).select("request_id", "index_key", (F.col("pos0") + 1).cast("int").alias("pos"), "term")


def request_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised query terms of every logged request: ``(request_id, pos, term)``."""
    pieces = request_pieces(unique_requests(requests_table(spark, folder)))
    return pieces.select("request_id", "pos", "term")


def query_word_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per query term: uses, requests asking for it and distinct clients:
    ``(term, n_uses, n_requests, n_clients)``."""
    requests = unique_requests(requests_table(spark, folder))
    pieces = with_index_key(requests).select(
        "request_id", "user_ref", F.explode(pieces_column(F.col("words"))).alias("term")
    )
    per_request = pieces.groupBy("term", "request_id").agg(
        F.count(F.lit(1)).alias("uses"), F.first("user_ref").alias("user_ref")
    )
    return per_request.groupBy("term").agg(
        F.sum("uses").cast("bigint").alias("n_uses"),
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.countDistinct("user_ref").cast("bigint").alias("n_clients"),
    )


def searchable_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Names a request may search: ``live`` and every export of kind ``index``."""
    exported = (
        export_plans.catalog_table(spark, folder)
        .filter(F.col("kind") == "index")
        .select(F.col("export_name").alias("index_key"))
    )
    return exported.union(spark.createDataFrame([(LIVE,)], "index_key string"))


def _live_index_for(spark: SparkSession, folder: str, wanted_terms: DataFrame) -> DataFrame:
    """Live index rows of the requested terms only. tf and df of a term do not
    depend on other terms, so keeping only requested terms right after the
    (map-side combined) counting is exact; the semi-join on term shuffles the
    counts by term, which is the partitioning the weighting join needs too."""
    counts = file_plans.counts(spark, folder).join(wanted_terms, "term", "left_semi")
    index = weighting.index_from_counts(counts, file_plans.n_docs(spark, folder))
    return index.select(F.lit(LIVE).alias("index_key"), "term", "doc", F.col("tfidf").alias("value"))


def _export_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Good records of every export of kind ``index``; malformed records are ignored and
    backup copies count like any part file."""
    names = (
        export_plans.catalog_table(spark, folder)
        .filter(F.col("kind") == "index")
        .select("export_name")
    )
    records = export_plans.exports_table(spark, folder).join(
        F.broadcast(names), "export_name", "left_semi"
    )
    parsed = parse_records(records).filter(F.col("status") == "ok")
    return parsed.select(F.col("export_name").alias("index_key"), "term", "doc", "value")


def _export_indexes_for(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """Rows of the exported indexes for the requested terms."""
    return _export_indexes(spark, folder).join(wanted, ["index_key", "term"], "left_semi")


def searchable_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every index a request may name, as one table
    ``(index_key, term, doc, value)``: the live index of the file corpus and
    the good records of every export of kind ``index``."""
    weights = materialized(counting.term_frequency(file_plans.counts(spark, folder)))
    live = weighting.index_from_stored_weights(weights, file_plans.n_docs(spark, folder)).select(
        F.lit(LIVE).alias("index_key"), "term", "doc", F.col("tfidf").alias("value")
    )
    names = (
        export_plans.catalog_table(spark, folder)
        .filter(F.col("kind") == "index")
        .select("export_name")
    )
    records = export_plans.exports_table(spark, folder).join(
        F.broadcast(names), "export_name", "left_semi"
    )
    stored = parse_records(records).filter(F.col("status") == "ok")
    return live.unionByName(
        stored.select(F.col("export_name").alias("index_key"), "term", "doc", "value")
    )


def distinct_queries(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(request_id, query)`` and ``(query, index_key, term)``: requests that ask one
    index for the same pieces, in any order, share a query number."""
    asked = materialized(
        with_index_key(requests)
        .select("request_id", "index_key", F.array_sort(pieces_column(F.col("words"))).alias("terms"))
        .filter(F.size("terms") > 0)
    )
    # Numbers are given once and stored with the queries.
    queries = small_side(
        asked.select("index_key", "terms").distinct().withColumn("query", F.monotonically_increasing_id()),
        materialize=True,
    )
    asking = asked.join(queries, ["index_key", "terms"]).select("request_id", "query")
    return asking, queries.select("query", "index_key", F.explode("terms").alias("term"))


def score_queries(spark: SparkSession, folder: str, queries: DataFrame) -> DataFrame:
    """``(query, doc, score)``: the sum of the named index's values over a query's
    pieces, repeats counted."""
    # The pieces are stored once: they feed the term filter and the search.
    pieces = materialized(queries)
    wanted = small_side(pieces.select("index_key", "term").distinct(), materialize=True)
    live_terms = small_side(wanted.filter(F.col("index_key") == LIVE).select("term"))
    index = _live_index_for(spark, folder, live_terms).unionByName(
        _export_indexes_for(spark, folder, wanted)
    )
    return search_many(index, pieces, ["index_key", "term"], F.col("value"), max_bytes=BROADCAST_MAX_BYTES)


def batch_search(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every logged request: ``(request_id, doc, score)``. Each distinct query
    is scored once."""
    asking, queries = distinct_queries(unique_requests(requests_table(spark, folder)))
    scores = score_queries(spark, folder, queries)
    return scores.join(small_side(asking), "query").select("request_id", "doc", "score")


def query_term_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per searchable index and query term asked of it: how many requests ask
    for the term and how many documents of that index contain it (0 when the
    index lacks the term): ``(index_name, term, n_requests, df)``. Terms with
    many requests and df 0 are where index coverage or query handling fails.
    """
    pieces = request_pieces(unique_requests(requests_table(spark, folder)))
    known = small_side(searchable_indexes(spark, folder))
    asked = (
        pieces.join(known, "index_key", "left_semi")
        .select("index_key", "term", "request_id")
        .distinct()
        .groupBy("index_key", "term")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_requests"))
    )
    wanted = small_side(asked.select("index_key", "term"), materialize=True)
    live_terms = small_side(wanted.filter(F.col("index_key") == LIVE).select("term"))
    postings = _live_index_for(spark, folder, live_terms).unionByName(
        _export_indexes_for(spark, folder, wanted)
    )
    doc_freq = (
        postings.select("index_key", "term", "doc")
        .distinct()
        .groupBy("index_key", "term")
        .agg(F.count(F.lit(1)).cast("bigint").alias("df"))
    )
    return asked.join(doc_freq, ["index_key", "term"], "left").select(
        F.col("index_key").alias("index_name"),
        "term",
        "n_requests",
        F.coalesce("df", F.lit(0)).cast("bigint").alias("df"),
    )


def search_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each request's ``k`` best documents: ``(request_id, rank, doc, score)``."""
    asking, queries = distinct_queries(unique_requests(requests_table(spark, folder)))
    wanted = small_side(queries.select("index_key", "term").distinct(), materialize=True)
    live_terms = small_side(wanted.filter(F.col("index_key") == LIVE).select("term"))
    index = _live_index_for(spark, folder, live_terms).unionByName(_export_indexes_for(spark, folder, wanted))
    live_docs = corpus.listing_documents(file_plans.files_table(spark, folder))
    docs = live_docs.union(_export_indexes(spark, folder).select("doc")).distinct()
    best = best_matches(
        index.select(F.col("index_key").alias("space"), "term", F.col("doc").alias("item"), "value"),
        queries.withColumnRenamed("index_key", "space"),
        docs.withColumnRenamed("doc", "item"),
        k,
    )
    return best.join(small_side(asking), "query").select("request_id", "rank", F.col("item").alias("doc"), "score")


def found_terms(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """Those of the wanted ``(index_key, term)`` that occur in their index."""
    live_terms = small_side(wanted.filter(F.col("index_key") == LIVE).select("term"))
    live = file_plans.counts(spark, folder).join(live_terms, "term", "left_semi")
    return (
        live.select(F.lit(LIVE).alias("index_key"), "term")
        .unionByName(_export_indexes_for(spark, folder, wanted).select("index_key", "term"))
        .distinct()
    )


def zero_result_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that answer nothing, with the reason: ``empty_query``,
    ``unknown_index`` or ``no_match``."""
    requests = with_index_key(unique_requests(requests_table(spark, folder)))
    pieces = materialized(request_pieces(unique_requests(requests_table(spark, folder))))
    wanted = small_side(pieces.select("index_key", "term").distinct(), materialize=True)
    answered = pieces.join(found_terms(spark, folder, wanted), ["index_key", "term"], "left_semi")
    answered = answered.select("request_id").distinct()
    known = searchable_indexes(spark, folder).withColumn("known", F.lit(True))
    unanswered = requests.join(answered, "request_id", "left_anti").join(
        F.broadcast(known), "index_key", "left"
    )
    reason = (
        F.when(F.size(pieces_column(F.col("words"))) == 0, "empty_query")
        .when(F.col("known").isNull(), "unknown_index")
        .otherwise("no_match")
    )
    return unanswered.select("request_id", reason.alias("reason"))


# --------------------------------------------------------------------------
# DuckDB statements stating what the jobs above return, over views of the
# folder's tables; tests compare the jobs with them.
# --------------------------------------------------------------------------

PIECES = (
    "req AS (SELECT DISTINCT ON (request_id) * FROM search_requests),\n"
    "arr AS (SELECT request_id, user_ref, coalesce(index_name, 'live') AS index_key, "
    "list_filter(flatten(list_transform(coalesce(words, []::VARCHAR[]), "
    "lambda w: string_split(coalesce(w, ''), ','))), lambda x: x <> '') AS ps FROM req),\n"
    "rp AS (SELECT request_id, user_ref, index_key, CAST(generate_subscripts(ps, 1) AS INTEGER) AS pos, "
    + sql_parts.lower_term("unnest(ps)")
    + " AS term FROM arr)"
)

NORMALISED_TERMS_SQL = f"WITH {PIECES} SELECT request_id, pos, term FROM rp"
TERM_USAGE_SQL = f"""
WITH {PIECES}
SELECT term, count(*) AS n_uses, count(DISTINCT request_id) AS n_requests,
       count(DISTINCT user_ref) AS n_clients
FROM rp GROUP BY term
"""
_ANSWERS = f"""{sql_parts.FILE_INDEX},
{sql_parts.parsed_records("index_exports")},
{PIECES},
all_idx AS (SELECT 'live' AS index_key, term, doc, tfidf AS value FROM idx
            UNION ALL
            SELECT p.export_name, p.p_term, p.p_doc, p.p_value FROM parsed p
            JOIN index_catalog c ON c.export_name = p.export_name AND c.kind = 'index'
            WHERE p.status = 'ok'),
answers AS (SELECT rp.request_id, a.doc, sum(a.value) AS score
            FROM rp JOIN all_idx a ON a.index_key = rp.index_key AND a.term = rp.term
            GROUP BY rp.request_id, a.doc)"""

REQUEST_ANSWERS_SQL = f"WITH {_ANSWERS} SELECT request_id, doc, score FROM answers"
REQUEST_TOP_SQL = f"""
WITH {_ANSWERS}
SELECT request_id, rank, doc, score FROM (
  SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(score, 11 - CAST(floor(log10(abs(score))) AS INTEGER)) DESC, doc) AS INTEGER) AS rank,
         doc, score FROM answers) WHERE rank <= 10
"""
TERM_COVERAGE_SQL = f"""
WITH {_ANSWERS},
asked AS (SELECT index_key, term, count(DISTINCT request_id) AS n_requests FROM rp
          WHERE index_key = 'live' OR index_key IN
                (SELECT export_name FROM index_catalog WHERE kind = 'index')
          GROUP BY ALL),
index_df AS (SELECT index_key, term, count(DISTINCT doc) AS df FROM all_idx GROUP BY ALL)
SELECT a.index_key AS index_name, a.term, a.n_requests, coalesce(d.df, 0) AS df
FROM asked a LEFT JOIN index_df d USING (index_key, term)
"""
UNANSWERED_SQL = f"""
WITH {_ANSWERS}
SELECT request_id,
       CASE WHEN len(ps) = 0 THEN 'empty_query'
            WHEN index_key <> 'live' AND index_key NOT IN
                 (SELECT export_name FROM index_catalog WHERE kind = 'index') THEN 'unknown_index'
            ELSE 'no_match' END AS reason
FROM arr WHERE request_id NOT IN (SELECT request_id FROM answers)
"""
