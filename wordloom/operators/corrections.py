"""Spelling corrections: known words that one edit turns a misspelled word into.

An edit inserts, deletes or replaces one character, or swaps two neighbours. Two words
that are one edit apart become equal when at most one character is deleted from each.
Both sides are therefore expanded into these shorter forms and meet in an equi-join on
their hashes, so no word is compared with the whole vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.operators.joins import small_side


def _without(word: Column, at: Column) -> Column:
    """``word`` without its character ``at`` (from 1); 0 leaves it whole."""
    whole = F.length(word)
    return F.when(at == 0, word).otherwise(
        F.concat(F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, whole))
    )


def _shorter_forms(words: DataFrame, word: str, at: str) -> DataFrame:
    """Every word whole and without each of its characters, as a hash."""
    return words.withColumn(at, F.explode(F.sequence(F.lit(0), F.length(word)))).withColumn(
        "form", F.xxhash64(_without(F.col(word), F.col(at)))
    )


def one_edit_matches(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """``(term, candidate)`` for every ``wanted.term`` and ``known.candidate`` that are one
    edit apart. Both columns hold distinct words; characters are code points."""
    lengths = wanted.select(F.explode(F.array(*(F.length("term") + d for d in (-1, 0, 1)))).alias("_length")).distinct()
    # A known word is expanded only if its length fits some wanted one.
    known = known.join(small_side(lengths), F.length("candidate") == F.col("_length"), "left_semi")
    left = small_side(_shorter_forms(wanted.select("term"), "term", "i"), materialize=True)
    met = _shorter_forms(known.select("candidate"), "candidate", "j").join(left, "form")
    longer = F.length("candidate") - F.length("term")
    i, j = F.col("i"), F.col("j")
    one = F.lit(1)
    moved = (F.abs(i - j) == 1) & (F.substring("term", i, one) == F.substring("candidate", j, one))
    edit = (
        # A character was replaced, or it changed places with the next one.
        F.when(longer == 0, (i > 0) & (j > 0) & ((i == j) | moved))
        .when(longer == 1, (i == 0) & (j > 0))
        .when(longer == -1, (i > 0) & (j == 0))
        .otherwise(False)
    )
    same = _without(F.col("term"), i) == _without(F.col("candidate"), j)
    return met.filter((F.col("term") != F.col("candidate")) & edit & same).select("term", "candidate").distinct()
