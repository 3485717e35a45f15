"""Collocations: neighbouring words that occur together more often than chance explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import line_terms
from wordloom.operators.joins import materialized, small_side
from wordloom.operators.phrases import term_pairs

# First characters of terms that are words and not punctuation.
WORD_START = r"^[\p{L}\p{Nd}_]"

# The log-likelihood ratio that independent words exceed once in a thousand pairs.
LEAST_SCORE = 10.83


def _surprise(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)


def collocations(lines: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``(first, second, n, score)`` of the pairs of words in ``lines.line`` whose
    log-likelihood ratio is at least ``least_score``.

    Punctuation between two words, or a line end, keeps them apart. Occurrences are
    combined where the lines are read; only counts of distinct pairs are shuffled.
    """
    pairs = (
        lines.select(F.explode(term_pairs(line_terms(F.col("line")))).alias("pair"))
        .select("pair.*")
        .filter(F.col("first").rlike(WORD_START) & F.col("second").rlike(WORD_START))
    )
    counts = materialized(pairs.groupBy("first", "second").agg(F.count("*").alias("n")))
    firsts = counts.groupBy("first").agg(F.sum("n").cast("double").alias("a"))
    seconds = counts.groupBy("second").agg(F.sum("n").cast("double").alias("b"))
    total = F.lit(float(counts.agg(F.sum("n")).first()[0] or 0))
    n, a, b = F.col("n").cast("double"), F.col("a"), F.col("b")
    score = 2 * (
        _surprise(n, a * b / total)
        + _surprise(a - n, a * (total - b) / total)
        + _surprise(b - n, (total - a) * b / total)
        + _surprise(total - a - b + n, (total - a) * (total - b) / total)
    )
    return (
        counts.join(small_side(firsts, materialize=True), "first")
        .join(small_side(seconds, materialize=True), "second")
        .filter(n > a * b / total)
        .select("first", "second", "n", score.alias("score"))
        .filter(F.col("score") >= least_score)
    )
