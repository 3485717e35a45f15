"""Wildcard patterns expanded into the terms they stand for.

``*`` stands for any run of characters. What a pattern says literally is cut into short
character runs, with marks for the beginning and the end of a term. Every match has all
of them, so a pattern meets only the terms that have its rarest one, in an equi-join, and
is verified there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.operators.joins import materialized, small_side

RUN = 3

# Marks that are put around patterns and terms. Text that has them itself only gives
# more terms to verify.
BEGIN, END = "\x02", "\x03"


def _runs(text: Column, size: int) -> Column:
    """All runs of ``size`` characters of ``text``."""
    last = F.length(text) - size + 1
    return F.when(last >= 1, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.substring(text, i, F.lit(size)))).otherwise(
        F.array().cast("array<string>")
    )


def _marked(text: Column) -> Column:
    return F.concat(F.lit(BEGIN), text, F.lit(END))


def expand_patterns(patterns: DataFrame, terms: DataFrame) -> DataFrame:
    """``terms`` with ``pattern``, one row for each distinct pattern that covers a term.

    ``patterns`` has the column ``pattern`` and ``terms`` the column ``term``, both
    without repeats. All characters but ``*`` stand for themselves.
    """
    literal = F.split(_marked(F.col("pattern")), r"\*")
    short = F.transform(literal, lambda part: F.when(F.length(part) < RUN, F.array(part)).otherwise(_runs(part, RUN)))
    said = materialized(
        patterns.select("pattern", F.explode(F.array_distinct(F.flatten(short))).alias("run")).filter("run != ''")
    )
    wanted = small_side(said.select("run").distinct(), materialize=True)
    own = F.array_distinct(F.concat(*(_runs(_marked(F.col("term")), size) for size in range(1, RUN + 1))))
    index = materialized(terms.select("term", F.explode(own).alias("run")).join(wanted, "run", "left_semi"))
    held = said.join(index.groupBy("run").count(), "run", "left")
    rarest = held.groupBy("pattern").agg(F.min_by("run", F.coalesce("count", F.lit(0))).alias("run"))
    like = F.replace(F.regexp_replace("pattern", r"([\\%_])", r"\\$1"), F.lit("*"), F.lit("%"))
    met = index.join(small_side(rarest.withColumn("_like", like), materialize=True), "run")
    return terms.join(met.filter("term LIKE _like").select("pattern", "term"), "term")
