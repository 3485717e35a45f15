"""Tokenizer: line corpus or text table to a multiset of ``(doc, term)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import TERM_PATTERN, split_lines


def tokenize(lines: DataFrame, doc_col: str = "doc", line_col: str = "line") -> DataFrame:
    """One row per term occurrence of every line: ``(doc, term)``.

    Terms never span lines; an empty line yields none and a whitespace-only
    line yields one term. The output is a multiset (repeats kept). The pieces
    are generated first and lower-cased as a column afterwards, which keeps
    the whole step in generated code (no per-element lambda evaluation).
    """
    pieces = lines.select(
        F.col(doc_col).alias("doc"),
        F.explode(
            F.regexp_extract_all(F.coalesce(F.col(line_col), F.lit("")), F.lit(TERM_PATTERN), 0)
        ).alias("piece"),
    )
    return pieces.select("doc", F.lower("piece").alias("term"))


def tokenize_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of a table with one multi-line text per row: ``(doc, term)``.

    Texts are cut into lines (null text has none), then each line is
    tokenized; the line rows exist only inside the generated pipeline.
    """
    lines = docs.select(
        F.col(id_col).alias("doc"), F.explode(split_lines(F.col(text_col))).alias("line")
    )
    return tokenize(lines)
