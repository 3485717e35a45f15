"""Shared pieces of the DuckDB statements that state what the ready-made jobs
return. Each job module keeps its full statements next to its code; tests run
them over the same Parquet tables and compare.

DuckDB's ``lower`` uses simple case mapping, while Spark applies the full
Unicode mapping (a final capital sigma becomes ``ς``, a dotted capital I
becomes ``i`` plus a combining dot); ``lower_term`` spells out those two rules.
"""

from __future__ import annotations

from wordloom.functions.text import LINE_BREAK_PATTERN, PLAIN_TERM_PATTERN


def lower_term(expr: str) -> str:
    """DuckDB expression lower-casing ``expr`` as Spark does."""
    return (
        "lower(replace(regexp_replace("
        f"{expr}, '(\\p{{L}}\\p{{Mn}}*)Σ(\\P{{L}}|$)', '\\1ς\\2', 'g'), 'İ', 'i' || chr(775)))"
    )


# Terms of every line of ``lines(doc, line)``.
TOKENS = (
    "tokens AS (SELECT doc, " + lower_term("t") + " AS term FROM "
    f"(SELECT doc, unnest(regexp_extract_all(line, '{PLAIN_TERM_PATTERN}')) AS t FROM lines))"
)

# Lines of the documents table.
DOCUMENT_LINES = (
    "lines AS (SELECT doc_id AS doc, unnest(regexp_split_to_array(text, "
    f"'{LINE_BREAK_PATTERN}')) AS line FROM documents WHERE text IS NOT NULL)"
)

# Entries of the corpus folders and of the delivery folders.
def entries(suffixes: tuple[str, ...], name: str) -> str:
    roots = " OR ".join(f"ends_with(input_root, '{s}')" for s in suffixes)
    return (
        f"{name} AS (SELECT file_id, input_root, rel_path AS doc FROM corpus_files "
        f"WHERE NOT is_dir AND ({roots}) AND NOT contains(rel_path, '/') "
        "AND NOT starts_with(rel_path, '_') AND NOT starts_with(rel_path, '.'))"
    )


def scanned_lines(entries_name: str, name: str) -> str:
    return (
        f"{name} AS (SELECT DISTINCT ON (l.file_id, l.byte_offset) e.doc, l.file_id, l.byte_offset, "
        "CASE WHEN l.byte_offset = 0 AND starts_with(coalesce(l.line, ''), chr(65279)) "
        "THEN substr(l.line, 2) ELSE coalesce(l.line, '') END AS line "
        f"FROM file_lines l JOIN {entries_name} e USING (file_id))"
    )


CORPUS_ENTRIES = entries(("/main", "/extra"), "entries")
DELIVERY_ENTRIES = entries(("/updates",), "delivered_entries")
CORPUS_LINES = scanned_lines("entries", "scan")
DELIVERY_LINES = scanned_lines("delivered_entries", "delivered_scan")

# Counts, N and the floor-division index of the file corpus.
FILE_INDEX = ",\n".join(
    [
        CORPUS_ENTRIES,
        CORPUS_LINES,
        "lines AS (SELECT doc, line FROM scan)",
        TOKENS,
        "counts AS (SELECT term, doc, count(*) AS tf FROM tokens GROUP BY term, doc)",
        "n AS (SELECT count(DISTINCT doc) AS n_docs FROM entries)",
        "dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term)",
        "idx AS (SELECT c.term, c.doc, (1 + log10(c.tf)) * log10(1 + n.n_docs // d.df) AS tfidf "
        "FROM counts c JOIN dfs d USING (term), n)",
    ]
)


def query_pieces(words: list[str]) -> str:
    """A ``pieces(term)`` relation of a fixed query, one row per piece."""
    pieces = [p for w in words for p in w.split(",") if p != ""]
    values = ", ".join("('" + p.replace("'", "''") + "')" for p in pieces)
    return "pieces AS (SELECT " + lower_term("p") + f" AS term FROM (VALUES {values}) v(p))"


def parsed_records(source: str, name: str = "parsed") -> str:
    """Records of ``source`` with status and fields, empty records dropped."""
    return (
        f"{name} AS (SELECT *, CASE WHEN NOT contains(record, chr(9)) THEN 'no_tab' "
        "WHEN NOT contains(k, '#####') THEN 'no_delimiter' "
        "WHEN try_cast(v AS DOUBLE) IS NULL THEN 'bad_value' ELSE 'ok' END AS status, "
        "regexp_extract(k, '(?s)^(.*)#####(.*)$', 1) AS p_term, "
        "regexp_extract(k, '(?s)^(.*)#####(.*)$', 2) AS p_doc, try_cast(v AS DOUBLE) AS p_value "
        "FROM (SELECT *, regexp_extract(record, '(?s)^(.*)\\t([^\\t]*)$', 1) AS k, "
        "regexp_extract(record, '(?s)^(.*)\\t([^\\t]*)$', 2) AS v "
        f"FROM {source} WHERE record <> ''))"
    )
