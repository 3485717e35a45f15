"""Jobs that learn from the search log: corrections of misspelled query terms, phrases,
wildcards, the answers that clients saw at the time, and how they repaired failed searches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions.query import pieces_column
from wordloom.functions.text import PLAIN_TERM_PATTERN, line_terms
from wordloom.operators import corrections, counting, phrases, wildcards
from wordloom.operators.joins import materialized, small_side
from wordloom.operators.search import search_many
from wordloom.operators.tokenize import tokenize
from wordloom.operators.weighting import idf_value, with_corpus_size
from wordloom.plans import files as file_plans, requests as request_plans, sql_parts
from wordloom.sources import corpus

# Longest pause between two requests of one session.
SESSION_GAP_SECONDS = 30 * 60


def live_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The logged requests for the current corpus, one row each."""
    requests = request_plans.unique_requests(request_plans.requests_table(spark, folder))
    return requests.filter(F.coalesce("index_name", F.lit(request_plans.LIVE)) == request_plans.LIVE)


def _vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, df)`` of the file corpus, stored for several uses."""
    return materialized(counting.document_frequency(file_plans.counts(spark, folder)))


def query_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent corpus term one edit away from each query term that the corpus
    lacks: ``(term, suggestion, df, n_requests)``."""
    known = _vocabulary(spark, folder)
    asked = (
        live_requests(spark, folder)
        .select("request_id", F.explode(F.array_distinct(pieces_column(F.col("words")))).alias("term"))
        .groupBy("term").agg(F.count("*").alias("n_requests"))
    )
    unknown = materialized(asked.join(known, "term", "left_anti"))
    found = corrections.one_edit_matches(unknown, known.withColumnRenamed("term", "candidate"))
    rated = found.join(known.withColumnRenamed("term", "candidate"), "candidate")
    best = rated.groupBy("term").agg(F.min(F.struct((-F.col("df")).alias("less"), "candidate")).alias("b"))
    return best.join(unknown, "term").select(
        "term", F.col("b.candidate").alias("suggestion"), (-F.col("b.less")).alias("df"), "n_requests"
    )


def phrase_search(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the phrases that clients asked for, weighted like terms:
    ``(phrase, doc, tf, tfidf)``."""
    asked = live_requests(spark, folder).select(F.explode(pieces_column(F.col("words"))).alias("piece")).distinct()
    wanted = asked.select(line_terms(F.col("piece")).alias("terms")).filter(F.size("terms") > 1).distinct()
    # Different terms may read alike once they are joined, so they are kept as they are.
    places = phrases.phrase_occurrences(
        file_plans.scan(spark, folder), wanted.withColumn("phrase", F.col("terms")), ["doc"]
    )
    counts = materialized(places.groupBy("phrase", "doc").agg(F.count("*").alias("tf")))
    spread = with_corpus_size(counts.groupBy("phrase").agg(F.count("*").alias("df")), file_plans.n_docs(spark, folder))
    return counts.join(small_side(spread), "phrase").select(
        F.array_join("phrase", " ").alias("phrase"), "doc", "tf",
        (counting.log_weight(F.col("tf")) * idf_value("n_docs", "df")).alias("tfidf"),
    )


def wildcard_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus terms that the log's wildcard patterns stand for: ``(pattern, term, df)``.

    A query term without ``*`` of five or more characters gives the pattern of its first
    and last two, which shows what a client would find who knows only these.
    """
    requests = request_plans.unique_requests(request_plans.requests_table(spark, folder))
    term = F.col("term")
    pattern = F.when(F.contains(term, F.lit("*")), term).when(
        F.length(term) >= 5, F.concat(F.substring(term, 1, 2), F.lit("*"), F.right(term, F.lit(2)))
    )
    asked = requests.select(F.explode(pieces_column(F.col("words"))).alias("term")).select(pattern.alias("pattern"))
    patterns = asked.filter("pattern IS NOT NULL").distinct()
    return wildcards.expand_patterns(patterns, _vocabulary(spark, folder)).select("pattern", "term", "df")


def request_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's requests in sessions, failed ones with the next that found something:
    ``(request_id, user_ref, session_start, session_end, failed, retry_id)``."""
    requests = request_plans.unique_requests(request_plans.requests_table(spark, folder))
    sent = materialized(
        requests.filter("user_ref IS NOT NULL")
        .join(request_plans.zero_result_requests(spark, folder).withColumn("failed", F.lit(True)), "request_id", "left")
        .select(
            "request_id", "user_ref", "submitted_at", F.coalesce("failed", F.lit(False)).alias("failed"),
            F.to_date("submitted_at").alias("day"),
        )
    )
    # A client may send most requests, so windows cover one day, and what lies before a
    # day comes from the client's other days.
    client = Window.partitionBy("user_ref").orderBy("day")
    days = sent.groupBy("user_ref", "day").agg(F.max("submitted_at").alias("latest"))
    days = days.withColumn("earlier", F.lag("latest").over(client)).drop("latest")
    today = Window.partitionBy("user_ref", "day").orderBy("submitted_at", "request_id")
    gap = F.unix_micros("submitted_at") - F.unix_micros("previous")
    marked = materialized(
        sent.join(days, ["user_ref", "day"])
        .withColumn("previous", F.coalesce(F.lag("submitted_at").over(today), "earlier"))
        .withColumn("opens", F.when(F.coalesce(gap > SESSION_GAP_SECONDS * 1_000_000, F.lit(True)), F.col("submitted_at")))
        .withColumn("opened", F.max("opens").over(today.rowsBetween(Window.unboundedPreceding, 0)))
    )
    carried = marked.groupBy("user_ref", "day").agg(F.max("opened").alias("opened_last"))
    before = client.rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.withColumn("opened_before", F.max("opened_last").over(before)).drop("opened_last")
    placed = marked.join(carried, ["user_ref", "day"]).withColumn("session_start", F.coalesce("opened", "opened_before"))
    own = Window.partitionBy("user_ref", "session_start")
    # From the latest request back, so that later ones are already known.
    later = own.orderBy(-F.unix_micros("submitted_at")).rangeBetween(Window.unboundedPreceding, -1)
    answered = F.when(~F.col("failed"), F.struct("submitted_at", "request_id"))
    return placed.withColumns(
        {"session_end": F.max("submitted_at").over(own), "retry": F.min(answered).over(later)}
    ).select(
        "request_id", "user_ref", "session_start", "session_end", "failed",
        F.when(F.col("failed"), F.col("retry.request_id")).alias("retry_id"),
    )


# --------------------------------------------------------------------------
# DuckDB statements stating what the jobs above return; tests compare the jobs with them.
# --------------------------------------------------------------------------

_LIVE_PIECES = f"{request_plans.PIECES},\nlive AS (SELECT * FROM rp WHERE index_key = 'live')"

CORRECTIONS_SQL = f"""
WITH {sql_parts.FILE_INDEX}, {_LIVE_PIECES},
asked AS (SELECT term, count(DISTINCT request_id) AS n_requests FROM live
          WHERE term NOT IN (SELECT term FROM dfs) GROUP BY term),
pairs AS (SELECT a.term, n_requests, d.term AS other, d.df,
                 CASE WHEN length(a.term) > length(d.term) THEN a.term ELSE d.term END AS x,
                 CASE WHEN length(a.term) > length(d.term) THEN d.term ELSE a.term END AS y
          FROM asked a JOIN dfs d ON abs(length(a.term) - length(d.term)) <= 1),
near AS (SELECT * FROM pairs WHERE CASE WHEN length(x) > length(y)
  THEN len(list_filter(range(1, length(x) + 1), lambda i: substr(x, 1, i - 1) || substr(x, i + 1) = y)) > 0
  ELSE len(list_filter(range(1, length(x) + 1), lambda i: substr(x, i, 1) <> substr(y, i, 1))) = 1
    OR len(list_filter(range(1, length(x)), lambda i:
        substr(x, 1, i - 1) || substr(x, i + 1, 1) || substr(x, i, 1) || substr(x, i + 2) = y)) > 0 END)
SELECT DISTINCT ON (term) term, other AS suggestion, df, n_requests FROM near ORDER BY term, df DESC, other
"""

AS_OF_SQL = f"""
WITH {sql_parts.CORPUS_ENTRIES}, {sql_parts.CORPUS_LINES},
lines AS (SELECT file_id AS doc, line FROM scan), {sql_parts.TOKENS}, {_LIVE_PIECES},
listed AS (SELECT e.file_id, e.doc, f.listed_at FROM entries e JOIN corpus_files f USING (file_id)),
occurring AS (SELECT term, doc AS file_id, count(*) AS n FROM tokens GROUP BY ALL),
sent AS (SELECT request_id, submitted_at,
                (SELECT count(DISTINCT doc) FROM listed WHERE listed_at <= submitted_at) AS n_docs FROM req),
asked AS (SELECT request_id, submitted_at, n_docs, term, count(*) AS times FROM live JOIN sent USING (request_id) GROUP BY ALL),
tfs AS (SELECT request_id, n_docs, term, times, doc, sum(n) AS tf
        FROM asked JOIN occurring USING (term) JOIN listed USING (file_id) WHERE listed_at <= submitted_at GROUP BY ALL),
rated AS (SELECT *, count(*) OVER (PARTITION BY request_id, term) AS df FROM tfs)
SELECT request_id, doc, sum(times * (1 + log10(tf)) * log10(1 + n_docs // df)) AS score FROM rated GROUP BY ALL
"""

PHRASES_SQL = f"""
WITH {sql_parts.FILE_INDEX}, {_LIVE_PIECES},
asked AS (SELECT DISTINCT list_transform(regexp_extract_all(term, '{PLAIN_TERM_PATTERN}'), lambda t: {sql_parts.lower_term("t")}) AS ts FROM live),
cut AS (SELECT doc, list_transform(regexp_extract_all(line, '{PLAIN_TERM_PATTERN}'), lambda t: {sql_parts.lower_term("t")}) AS own FROM scan),
found AS (SELECT ts, doc, sum(len(list_filter(range(1, len(own) - len(ts) + 2), lambda i: own[i : i + len(ts) - 1] = ts))) AS tf
          FROM asked JOIN cut ON len(ts) > 1 AND list_has_all(own, ts) GROUP BY ALL),
counted AS (SELECT *, count(*) OVER (PARTITION BY ts) AS df FROM found WHERE tf > 0)
SELECT array_to_string(ts, ' ') AS phrase, doc, tf, (1 + log10(tf)) * log10(1 + n_docs // df) AS tfidf FROM counted, n
"""

SNIPPETS_SQL = f"""
WITH top AS ({request_plans.REQUEST_TOP_SQL}), {sql_parts.CORPUS_ENTRIES}, {sql_parts.CORPUS_LINES}, {_LIVE_PIECES},
cut AS (SELECT *, list_transform(regexp_extract_all(line, '{PLAIN_TERM_PATTERN}'), lambda t: {sql_parts.lower_term("t")}) AS own FROM scan),
asked AS (SELECT request_id, list(DISTINCT term) AS terms FROM live GROUP BY ALL)
SELECT DISTINCT ON (request_id, rank) request_id, rank, doc, score, file_id, byte_offset, line,
       len(list_intersect(terms, own)) AS n_terms
FROM top JOIN asked USING (request_id) JOIN cut USING (doc)
ORDER BY request_id, rank, n_terms DESC, file_id, byte_offset
"""

WILDCARDS_SQL = f"""
WITH {sql_parts.FILE_INDEX}, {request_plans.PIECES},
asked AS (SELECT DISTINCT CASE WHEN contains(term, '*') THEN term WHEN length(term) >= 5
          THEN substr(term, 1, 2) || '*' || substr(term, length(term) - 1) END AS pattern FROM rp)
SELECT pattern, term, df FROM asked JOIN dfs ON term LIKE
  replace(replace(replace(replace(pattern, '!', '!!'), '%', '!%'), '_', '!_'), '*', '%') ESCAPE '!'
"""

SESSIONS_SQL = f"""
WITH unanswered AS ({request_plans.UNANSWERED_SQL}),
sent AS (SELECT r.request_id, user_ref, submitted_at, u.request_id IS NOT NULL AS failed
         FROM (SELECT DISTINCT ON (request_id) * FROM search_requests) r LEFT JOIN unanswered u USING (request_id) WHERE user_ref IS NOT NULL),
opened AS (SELECT *, coalesce(submitted_at - lag(submitted_at) OVER c > INTERVAL {SESSION_GAP_SECONDS} SECOND, true) AS opens
           FROM sent WINDOW c AS (PARTITION BY user_ref ORDER BY submitted_at, request_id)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_ref ORDER BY submitted_at, request_id) AS k FROM opened)
SELECT request_id, user_ref, CAST(min(submitted_at) OVER s AS TIMESTAMP) AS session_start,
       CAST(max(submitted_at) OVER s AS TIMESTAMP) AS session_end, failed,
       CASE WHEN failed THEN (SELECT arg_min(o.request_id, (o.submitted_at, o.request_id)) FROM numbered o
            WHERE o.user_ref = n.user_ref AND o.k = n.k AND NOT o.failed AND o.submitted_at > n.submitted_at) END AS retry_id
FROM numbered n WINDOW s AS (PARTITION BY user_ref, k)
"""
