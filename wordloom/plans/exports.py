"""Jobs over stored text exports of earlier runs, given as two tables of a folder:
``index_exports`` (one row per line of a part file of an export) and
``index_catalog`` (one row per export with its kind and corpus size).

Records are ``term#####doc<TAB>value``; see :mod:`wordloom.functions.records`
for the parsing rules. The catalog has one row per export, so it is always
small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.query import require_pieces
from wordloom.functions.records import KEY_DELIMITER, parse_records
from wordloom.operators import search as search_ops, weighting
from wordloom.operators.counting import log_weight
from wordloom.operators.joins import materialized
from wordloom.plans import sql_parts
from wordloom.session import new_work_dir
from wordloom.sources import corpus, fs, textfiles
from wordloom.sources.partitions import read_partitions, replace_partitions

# Default exports of the example archive.
WEIGHTS_EXPORT = "weights_2026_10"
COUNTS_EXPORT = "counts_2026_10"
OLD_INDEX_EXPORT = "index_2026_10"
NEW_INDEX_EXPORT = "index_2026_11"
LOOKUP_QUERY = ["The", "of,and", "the", "zqnone", "C#", ""]
SEARCH_QUERY = ["The", "of,and", "the", "zqnone", "Run fast", "spark!"]
MULTI_INDEX_QUERY = ["the", "Of", "and,des", "zqnone"]
SEVERAL_INDEXES_QUERY = ["Of", "the,in", "OF", "c#", "zqnone", "Run fast"]

# Relative difference above which two stored values count as changed.
CHANGE_TOLERANCE = 1e-9


def exports_table(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.read_table(spark, folder, "index_exports")


def catalog_table(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.read_table(spark, folder, "index_catalog")


def export_records(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Raw records of the named exports; the name filter reaches the scan."""
    return exports_table(spark, folder).filter(F.col("export_name").isin(list(names)))


def load_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Parsed records ``(term, doc, value)`` of one export; fails on a malformed
    non-empty record and skips empty ones. Repeated records are kept."""
    return parse_records(export_records(spark, folder, [name]), strict=True).select(
        "term", "doc", "value"
    )


def catalog_size(spark: SparkSession, folder: str, name: str) -> int:
    """Documents of the corpus behind an export; fails if the catalog lacks it."""
    listed = catalog_table(spark, folder).filter(F.col("export_name") == name).select("n_docs").first()
    if listed is None:
        raise LookupError(f"export {name} is not in the catalog")
    return int(listed.n_docs)


def weights_load(spark: SparkSession, folder: str, name: str = WEIGHTS_EXPORT) -> DataFrame:
    """Load one stored matrix as ``(term, doc, value)``."""
    return load_export(spark, folder, name)


def weights_from_counts(spark: SparkSession, folder: str, name: str = COUNTS_EXPORT) -> DataFrame:
    """Log-scale a stored count export: ``(term, doc, wf)``."""
    loaded = load_export(spark, folder, name)
    return loaded.select("term", "doc", log_weight(F.col("value")).alias("wf"))


def index_from_weights(
    spark: SparkSession, folder: str, name: str = WEIGHTS_EXPORT, division: str = "floor"
) -> DataFrame:
    """Second index stage over a stored weight export, with the corpus size
    taken from the catalog: ``(term, doc, tfidf)``. The catalog (one row per
    export) is checked first, so a missing export fails before any record is
    read."""
    n_docs = catalog_size(spark, folder, name)
    weights = materialized(load_export(spark, folder, name).withColumnRenamed("value", "wf"))
    size = spark.createDataFrame([(n_docs,)], "n_docs bigint")
    return weighting.index_from_stored_weights(weights, size, division)


def validate(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty record with its status and parsed fields."""
    parsed = parse_records(exports_table(spark, folder))
    return parsed.select("export_name", "part_file", "line_no", "status", "term", "doc", "value")


def export_validation(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Check all records; write malformed ones with their reason to a
    quarantine table and return the check of every non-empty record."""
    quarantine = quarantine or new_work_dir(spark, "export-quarantine")
    checked = validate(spark, folder)
    write_quarantine(spark, folder, quarantine)
    return checked


def write_quarantine(spark: SparkSession, folder: str, path: str) -> None:
    """Write malformed records ``(export_name, part_file, line_no, status, record)``."""
    parsed = parse_records(exports_table(spark, folder))
    (
        parsed.filter(F.col("status") != "ok")
        .select("export_name", "part_file", "line_no", "status", "record")
        .write.mode("errorifexists")
        .parquet(path)
    )


def exports_to_table(
    spark: SparkSession, folder: str, table: str | None = None, names: Sequence[str] | None = None
) -> DataFrame:
    """Load exports into one typed table partitioned by export name.

    Only the partitions of the loaded exports are replaced, so loading an export
    again never duplicates it and leaves no record of its earlier state. Malformed
    records go to ``<table>_quarantine``. Returns the table read back.
    """
    table = table or new_work_dir(spark, "exports-table")
    source = exports_table(spark, folder)
    if names:
        source = source.filter(F.col("export_name").isin(list(names)))
    parsed = parse_records(source)
    kinds = catalog_table(spark, folder).select("export_name", "kind")
    good = (
        parsed.filter(F.col("status") == "ok")
        .join(F.broadcast(kinds), "export_name", "left")
        .select("part_file", "line_no", "kind", "term", "doc", "value", "export_name")
    )
    malformed = parsed.filter(F.col("status") != "ok").select(
        "part_file", "line_no", "status", "record", "export_name"
    )
    loaded = source.select("export_name")
    if names:
        loaded = spark.createDataFrame([(name,) for name in names], "export_name string")
    replace_partitions(good, loaded, table, "export_name")
    replace_partitions(malformed, loaded, table.rstrip("/") + "_quarantine", "export_name")
    return read_partitions(spark, table, "term").select(
        "export_name", "part_file", "line_no", "kind", "term", "doc", "value"
    )


def export_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One row per export in the records or the catalog: record counts, empty
    and malformed lines, distinct terms and documents of good records, pairs
    held by several good records, and whether the catalog lists it."""
    exports = exports_table(spark, folder)
    parsed = parse_records(exports)
    names = (
        exports.select("export_name")
        .union(catalog_table(spark, folder).select("export_name"))
        .distinct()
    )
    lines = exports.groupBy("export_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("record") == "", 1)).alias("n_empty"),
    )
    malformed = parsed.groupBy("export_name").agg(
        F.count(F.when(F.col("status") != "ok", 1)).alias("n_malformed")
    )
    ok = parsed.filter(F.col("status") == "ok")
    terms = ok.select("export_name", "term").distinct().groupBy("export_name").agg(
        F.count(F.lit(1)).alias("n_terms")
    )
    docs = ok.select("export_name", "doc").distinct().groupBy("export_name").agg(
        F.count(F.lit(1)).alias("n_docs")
    )
    dup_pairs = (
        ok.groupBy("export_name", "term", "doc")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .groupBy("export_name")
        .agg(F.count(F.lit(1)).alias("n_duplicate_pairs"))
    )
    listed = catalog_table(spark, folder).select(
        "export_name", F.lit(True).alias("in_catalog")
    )
    out = names
    for part in (lines, malformed, terms, docs, dup_pairs):
        out = out.join(part, "export_name", "left")
    out = out.join(F.broadcast(listed), "export_name", "left")
    zero = F.lit(0)
    return out.select(
        "export_name",
        *[
            F.coalesce(c, zero).cast("bigint").alias(c)
            for c in ("n_records", "n_empty", "n_malformed", "n_terms", "n_docs", "n_duplicate_pairs")
        ],
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
    )


def index_diff(
    spark: SparkSession, folder: str, old: str = OLD_INDEX_EXPORT, new: str = NEW_INDEX_EXPORT
) -> DataFrame:
    """Pairs added, removed or changed between two stored indexes:
    ``(term, doc, status, old_value, new_value)``. Repeated records of a pair
    within one export are summed first."""
    def summed(name: str, alias: str) -> DataFrame:
        return load_export(spark, folder, name).groupBy("term", "doc").agg(
            F.sum("value").alias(alias)
        )

    both = summed(old, "old_value").join(summed(new, "new_value"), ["term", "doc"], "full_outer")
    old_v, new_v = F.col("old_value"), F.col("new_value")
    changed = F.abs(old_v - new_v) > F.lit(CHANGE_TOLERANCE) * F.greatest(F.abs(old_v), F.abs(new_v))
    status = (
        F.when(old_v.isNull(), "added")
        .when(new_v.isNull(), "removed")
        .when(changed, "changed")
    )
    return both.select("term", "doc", status.alias("status"), "old_value", "new_value").filter(
        F.col("status").isNotNull()
    )


def term_lookup(
    spark: SparkSession, folder: str, name: str = OLD_INDEX_EXPORT, words=LOOKUP_QUERY
) -> DataFrame:
    """Stored index rows matching a query, once per matching piece:
    ``(word, term, doc, tfidf)``."""
    require_pieces(words)
    index = load_export(spark, folder, name).withColumnRenamed("value", "tfidf")
    return search_ops.term_lookup(spark, index, words, "tfidf")


def search_job(
    spark: SparkSession,
    folder: str,
    name: str = NEW_INDEX_EXPORT,
    words=SEARCH_QUERY,
    out: str | None = None,
) -> DataFrame:
    """Score the documents of one stored text index and write ``doc<TAB>score``
    lines ordered by document name; returns ``(doc, score)`` read back.

    An empty query fails before anything is read, and a malformed record of
    the index fails the job."""
    require_pieces(words)
    out = out or new_work_dir(spark, "search-output")
    fs.refuse_existing(spark, out)
    index = load_export(spark, folder, name).withColumnRenamed("value", "tfidf")
    textfiles.write_scores_text(spark, search_ops.search(spark, index, words), out)
    return textfiles.read_scores_text(spark, out).select("doc", "score")


def multi_index_search(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] = (OLD_INDEX_EXPORT, NEW_INDEX_EXPORT),
    words=MULTI_INDEX_QUERY,
) -> DataFrame:
    """Search several stored indexes read as one input, adding a document's
    values from all of them: ``(doc, score)``."""
    require_pieces(words)
    index = parse_records(export_records(spark, folder, names), strict=True).select(
        "term", "doc", F.col("value").alias("tfidf")
    )
    return search_ops.search(spark, index, words)


def multi_index_search_job(
    spark: SparkSession,
    folder: str,
    names: str = f"{OLD_INDEX_EXPORT},{NEW_INDEX_EXPORT}",
    words=SEVERAL_INDEXES_QUERY,
    out: str | None = None,
) -> DataFrame:
    """Search the stored text indexes of a comma-separated list as one input and write
    ``doc<TAB>score`` lines ordered by document name; returns ``(doc, score)`` read back.

    An empty query fails before anything is read. An index that doesn't exist or has
    a malformed record fails the job."""
    require_pieces(words)
    out = out or new_work_dir(spark, "search-output")
    fs.refuse_existing(spark, out)
    wanted = sorted({name for name in names.split(",") if name})
    known = export_records(spark, folder, wanted).select("export_name").union(
        catalog_table(spark, folder).select("export_name")
    )
    missing = set(wanted) - {r.export_name for r in known.filter(F.col("export_name").isin(wanted)).distinct().collect()}
    if missing or not wanted:
        raise LookupError(f"no such index: {', '.join(sorted(missing)) or names!r}")
    textfiles.write_scores_text(spark, multi_index_search(spark, folder, wanted, words), out)
    return textfiles.read_scores_text(spark, out).select("doc", "score")


def export_round_trip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every export again from its parsed records and compare the files with the
    source: ``(export_name, part_file, line_no, status, written)``.

    ``status`` is ``same``, ``changed`` or, for records that can't be parsed and aren't
    written, ``malformed``. Each export gets a folder of its own below ``out``. Counts
    are written as whole numbers if they are, all other values as Java prints doubles.
    Records are sorted once and stored; the files keep that order, so a line and its
    record have the same number.
    """
    out = out or new_work_dir(spark, "exports-again")
    fs.refuse_existing(spark, out)
    kinds = catalog_table(spark, folder).select("export_name", "kind")
    parsed = parse_records(exports_table(spark, folder)).join(F.broadcast(kinds), "export_name", "left")
    value = F.col("value")
    whole = (F.col("kind") == "counts") & (value == F.floor(value))
    text = F.when(whole, value.cast("bigint").cast("string")).otherwise(value.cast("string"))
    key = ["export_name", "part_file", "line_no"]
    line = F.concat("term", F.lit(KEY_DELIMITER), "doc", F.lit(textfiles.VALUE_SEPARATOR), text)
    good = parsed.filter(F.col("status") == "ok").select(*key, "record", line.alias("line"))
    ordered = materialized(good.orderBy(*key))
    result = parsed.filter(F.col("status") != "ok").select(
        *key, F.lit("malformed").alias("status"), F.lit(None).cast("string").alias("written")
    )
    # One row per export folder, as in the catalog.
    for row in ordered.select("export_name").distinct().orderBy("export_name").collect():
        records = ordered.filter(F.col("export_name") == row.export_name)
        path = f"{out.rstrip('/')}/{row.export_name}"
        records.select("line").write.mode("errorifexists").text(path)
        written = textfiles.read_numbered_lines(spark, path).withColumnRenamed("line", "written")
        status = F.when(F.col("written").eqNullSafe(F.col("record")), "same").otherwise("changed")
        compared = textfiles.numbered(records).join(written, "seq", "left")
        result = result.unionByName(compared.select(*key, status.alias("status"), "written"))
    return result


# --------------------------------------------------------------------------
# DuckDB statements stating what the jobs above return, over views named
# ``index_exports`` and ``index_catalog``; tests compare the jobs with them.
# --------------------------------------------------------------------------

_PARSED = sql_parts.parsed_records("index_exports")


def _export_rows(name: str) -> str:
    return f"SELECT p_term AS term, p_doc AS doc, p_value AS value FROM parsed WHERE export_name = '{name}' AND status = 'ok'"


LOADED_WEIGHTS_SQL = f"WITH {_PARSED} {_export_rows(WEIGHTS_EXPORT)}"
COUNT_WEIGHTS_SQL = (
    f"WITH {_PARSED} SELECT term, doc, 1 + log10(value) AS wf FROM ({_export_rows(COUNTS_EXPORT)})"
)
WEIGHTS_TO_INDEX_SQL = f"""
WITH {_PARSED}, w AS ({_export_rows(WEIGHTS_EXPORT)}),
dfs AS (SELECT term, count(*) AS df FROM w GROUP BY term),
n AS (SELECT n_docs FROM index_catalog WHERE export_name = '{WEIGHTS_EXPORT}')
SELECT w.term, w.doc, w.value * log10(1 + n.n_docs // d.df) AS tfidf FROM w JOIN dfs d USING (term), n
"""
RECORD_CHECK_SQL = f"""
WITH {_PARSED}
SELECT export_name, part_file, line_no, status,
       CASE WHEN status = 'ok' THEN p_term END AS term,
       CASE WHEN status = 'ok' THEN p_doc END AS doc,
       CASE WHEN status = 'ok' THEN p_value END AS value
FROM parsed
"""
TYPED_EXPORTS_SQL = f"""
WITH {_PARSED}
SELECT export_name, part_file, line_no, c.kind, p_term AS term, p_doc AS doc, p_value AS value
FROM parsed LEFT JOIN index_catalog c USING (export_name) WHERE status = 'ok'
"""
EXPORT_SUMMARY_SQL = f"""
WITH {_PARSED},
names AS (SELECT export_name FROM index_exports UNION SELECT export_name FROM index_catalog),
rec AS (SELECT export_name, count(*) AS n_records, count(*) FILTER (WHERE record = '') AS n_empty
        FROM index_exports GROUP BY export_name),
bad AS (SELECT export_name, count(*) FILTER (WHERE status <> 'ok') AS n_malformed,
               count(DISTINCT p_term) FILTER (WHERE status = 'ok') AS n_terms,
               count(DISTINCT p_doc) FILTER (WHERE status = 'ok') AS n_docs
        FROM parsed GROUP BY export_name),
dup AS (SELECT export_name, count(*) AS n_duplicate_pairs FROM
        (SELECT export_name, p_term, p_doc FROM parsed WHERE status = 'ok'
         GROUP BY ALL HAVING count(*) > 1) GROUP BY export_name)
SELECT export_name, coalesce(n_records, 0) AS n_records, coalesce(n_empty, 0) AS n_empty,
       coalesce(n_malformed, 0) AS n_malformed, coalesce(n_terms, 0) AS n_terms,
       coalesce(n_docs, 0) AS n_docs, coalesce(n_duplicate_pairs, 0) AS n_duplicate_pairs,
       export_name IN (SELECT export_name FROM index_catalog) AS in_catalog
FROM names LEFT JOIN rec USING (export_name) LEFT JOIN bad USING (export_name)
     LEFT JOIN dup USING (export_name)
"""
INDEX_CHANGES_SQL = f"""
WITH {_PARSED},
o AS (SELECT term, doc, sum(value) AS old_value FROM ({_export_rows(OLD_INDEX_EXPORT)}) GROUP BY ALL),
nw AS (SELECT term, doc, sum(value) AS new_value FROM ({_export_rows(NEW_INDEX_EXPORT)}) GROUP BY ALL)
SELECT * FROM (
  SELECT coalesce(o.term, nw.term) AS term, coalesce(o.doc, nw.doc) AS doc,
         CASE WHEN o.term IS NULL THEN 'added' WHEN nw.term IS NULL THEN 'removed'
              WHEN abs(old_value - new_value) > 1e-9 * greatest(abs(old_value), abs(new_value))
              THEN 'changed' END AS status, old_value, new_value
  FROM o FULL OUTER JOIN nw ON o.term = nw.term AND o.doc = nw.doc) WHERE status IS NOT NULL
"""
MATCHED_RECORDS_SQL = f"""
WITH {_PARSED}, {sql_parts.query_pieces(LOOKUP_QUERY)}
SELECT pieces.term AS word, r.term, r.doc, r.value AS tfidf
FROM ({_export_rows(OLD_INDEX_EXPORT)}) r JOIN pieces ON r.term = pieces.term
"""
STORED_SEARCH_SQL = f"""
WITH {_PARSED}, {sql_parts.query_pieces(SEARCH_QUERY)}
SELECT r.doc, sum(r.value) AS score
FROM ({_export_rows(NEW_INDEX_EXPORT)}) r JOIN pieces ON r.term = pieces.term GROUP BY r.doc
"""
def _two_index_search(words: list[str]) -> str:
    return f"""
WITH {_PARSED}, {sql_parts.query_pieces(words)}
SELECT p.p_doc AS doc, sum(p.p_value) AS score
FROM parsed p JOIN pieces ON p.p_term = pieces.term
WHERE p.export_name IN ('{OLD_INDEX_EXPORT}', '{NEW_INDEX_EXPORT}') AND p.status = 'ok'
GROUP BY p.p_doc
"""


TWO_INDEX_SEARCH_SQL = _two_index_search(MULTI_INDEX_QUERY)
STORED_TWO_INDEX_SEARCH_SQL = _two_index_search(SEVERAL_INDEXES_QUERY)
