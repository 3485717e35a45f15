"""Column expressions that turn raw text into lines and terms.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors; no Python code touches the text.

Term rule: a line is cut at every match of ``\\s*\\b\\s*`` and the non-empty
pieces are lower-cased. Word characters are Unicode letters, decimal digits,
combining marks that follow them, and underscore; ``\\s`` is space, tab,
vertical tab, form feed (line breaks never occur inside a line). The text
between two words is therefore a term as well, whitespace is removed only where
it touches a word, and a line without any word is a single term.

Instead of splitting on the zero-width boundary pattern (whose meaning of
``\\b`` differs between JVM versions), ``TERM_PATTERN`` matches the pieces
directly. Its five alternatives are: a word run; a whole line without word
characters; a leading non-word run; a trailing non-word run; and a non-word run
between two words, each trimmed of whitespace on the side that touches a word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks of a text column: CRLF, lone CR or lone LF.
LINE_BREAK_PATTERN = r"\r\n|\r|\n"

# The pieces of one line, as described in the module docstring. The first two
# alternatives never need to give characters back, so their quantifiers are
# possessive, which saves the regex engine backtracking work on every word.
TERM_PATTERN = (
    r"(?:[\p{L}\p{Nd}]\p{Mn}*+|_)++"
    r"|\A[^\p{L}\p{Nd}_]++\z"
    r"|\A[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_ \t\x0B\f]"
    r"|[^\p{L}\p{Nd}_ \t\x0B\f][^\p{L}\p{Nd}_]*\z"
    r"|[^\p{L}\p{Nd}_ \t\x0B\f](?:[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_ \t\x0B\f])?"
)

# The same pattern with ordinary quantifiers, for engines without possessive
# ones; it matches the same pieces.
PLAIN_TERM_PATTERN = TERM_PATTERN.replace("*+", "*").replace("++", "+")

# Byte-order mark that some files start with; a line reader keeps it.
BOM = "\ufeff"


def split_lines(text: Column) -> Column:
    """Array of the lines of ``text``; null text gives an empty array.

    A trailing break yields an empty last line and consecutive breaks yield
    empty lines, exactly as a split at every break does.
    """
    return F.when(text.isNull(), F.array().cast("array<string>")).otherwise(
        F.split(text, LINE_BREAK_PATTERN, -1)
    )


def line_terms(line: Column) -> Column:
    """Array of the lower-cased terms of one line, in order, repeats kept."""
    return F.transform(
        F.regexp_extract_all(F.coalesce(line, F.lit("")), F.lit(TERM_PATTERN), 0),
        lambda piece: F.lower(piece),
    )


def strip_leading_bom(line: Column, is_first_line: Column) -> Column:
    """Drop a byte-order mark at the start of a file's first line."""
    return F.when(
        is_first_line & line.startswith(BOM), F.substring(line, 2, 2147483647)
    ).otherwise(line)
