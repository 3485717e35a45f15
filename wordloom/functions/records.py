"""Parsing of stored text records ``term#####doc<TAB>value``.

The value is the text after the last tab; the key before it is split at the
last ``#####``. Splitting at the last delimiter keeps terms that end in ``#``
(``c######a.txt`` is term ``c#``, document ``a.txt``) and the term ``#####``
itself, and names with spaces or ``=`` stay whole.

A record is ``ok`` when it parses; otherwise its status names the first check
that fails, in this order: ``no_tab``, ``no_delimiter`` (no ``#####`` before the
last tab), ``bad_value`` (the value is not a number). Empty records are not
records at all and are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separator between term and document inside the key of a stored record.
KEY_DELIMITER = "#####"

# A value is a decimal number; names such as NaN and type suffixes are none.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

STATUSES = ("ok", "no_tab", "no_delimiter", "bad_value")


def record_fields(record: Column) -> dict[str, Column]:
    """Columns ``status``, ``term``, ``doc`` and ``value`` parsed from ``record``;
    the last three are null unless the status is ``ok``.

    Plain string functions find the last tab and the last delimiter
    (``substring_index`` with a negative count searches from the right), so
    parsing stays in generated code; only the value is held against a pattern.
    """
    value_text = F.substring_index(record, "\t", -1)
    key = record.substr(F.lit(1), F.length(record) - F.length(value_text) - 1)
    doc = F.substring_index(key, KEY_DELIMITER, -1)
    term = key.substr(F.lit(1), F.length(key) - F.length(doc) - len(KEY_DELIMITER))
    number = F.when(value_text.rlike(NUMBER_PATTERN), value_text.try_cast("double"))
    status = (
        F.when(~record.contains("\t"), "no_tab")
        .when(~key.contains(KEY_DELIMITER), "no_delimiter")
        .when(number.isNull(), "bad_value")
        .otherwise("ok")
    )
    ok = status == "ok"
    return {
        "status": status,
        "term": F.when(ok, term),
        "doc": F.when(ok, doc),
        "value": F.when(ok, number),
    }


def parse_records(records: DataFrame, strict: bool = False, record_col: str = "record") -> DataFrame:
    """Add ``status, term, doc, value`` to a table of records, dropping empty ones.

    With ``strict`` the result is only the parsed rows, and any malformed
    non-empty record fails the job with its text; the check is a filter, so it
    runs even when later steps read no parsed column.
    """
    non_empty = records.filter(F.col(record_col).isNotNull() & (F.col(record_col) != ""))
    fields = record_fields(F.col(record_col))
    parsed = non_empty.select("*", *[c.alias(n) for n, c in fields.items()])
    if not strict:
        return parsed
    check = F.when(F.col("status") == "ok", F.lit(True)).otherwise(
        F.raise_error(
            F.concat(F.lit("malformed record ("), F.col("status"), F.lit("): "), F.col(record_col))
        ).cast("boolean")
    )
    return parsed.filter(check)
