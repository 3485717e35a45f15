"""Phrase search: runs of consecutive terms, found by their first two.

A pair of neighbouring terms is much rarer than the terms alone. Where the first two
terms of a phrase stand together, the terms that follow in the line are compared with the
rest of the phrase, so an occurrence is settled where its line was read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import line_terms
from wordloom.operators.joins import small_side


def term_pairs(terms: Column) -> Column:
    """Array of ``struct(first, second)`` of neighbouring terms, in order."""
    n = F.greatest(F.size(terms) - 1, F.lit(0))
    return F.zip_with(F.slice(terms, F.lit(1), n), F.slice(terms, F.lit(2), n), lambda a, b: F.struct(a.alias("first"), b.alias("second")))


def phrase_occurrences(lines: DataFrame, phrases: DataFrame, where: list[str]) -> DataFrame:
    """``(phrase, *where, start)``: every place in ``lines.line`` where a phrase begins.

    ``phrases`` has ``(phrase, terms)`` with two terms or more, and ``where`` names the
    columns that go with each place. Occurrences may overlap; none spans lines.
    """
    wanted = small_side(
        phrases.select("phrase", F.col("terms").alias("_terms"), F.get("terms", F.lit(0)).alias("first"), F.get("terms", F.lit(1)).alias("second")),
        materialize=True,
    )
    longest = wanted.agg(F.max(F.size("_terms"))).first()[0] or 0
    cut = lines.select(*where, line_terms(F.col("line")).alias("_own"))
    placed = cut.select(*where, "_own", F.posexplode("_own").alias("start", "first")).select(
        *where, "start", "first",
        F.get("_own", F.col("start") + 1).alias("second"),
        F.slice("_own", F.col("start") + 1, F.lit(longest)).alias("_next"),
    )
    return (
        placed.join(wanted, ["first", "second"])
        .filter(F.slice("_next", F.lit(1), F.size("_terms")) == F.col("_terms"))
        .select("phrase", *where, "start")
    )
