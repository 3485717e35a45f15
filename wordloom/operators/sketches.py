"""Estimates in a single aggregation pass with bounded memory per group.

* document frequency: an HLL sketch of the documents of each term. Sketches
  start as exact coupon lists, so rare terms (most of the vocabulary) stay
  exact and small, and only common terms grow to the fixed-size register form.
* vocabulary size: HyperLogLog++ over all terms; register maxima merge in any
  order, so the estimate does not depend on how the input is split.
* top terms: per-term counts combine map-side, so each task ships one partial
  count per distinct term, and the final top-k merges at most k rows per task.
* length quantiles: Greenwald-Khanna summaries merged across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.ordering import global_top

# log2 of the number of HLL registers for per-term document frequency:
# relative standard error about 1.04 / sqrt(2**14) = 0.8%.
DF_SKETCH_LG_K = 14
# Relative standard deviation of the vocabulary-size estimate.
VOCABULARY_RSD = 0.01
# Rank accuracy of the length quantiles: error at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10000
DEFAULT_QUANTILES = (0.5, 0.9, 0.99, 1.0)


def approx_document_frequency(tokens: DataFrame, lg_k: int = DF_SKETCH_LG_K) -> DataFrame:
    """``(term, df)`` with df an estimate of the documents containing the term.

    Reads the tokens once with a single shuffle on term; no (term, doc) table
    is built. The set of terms is exact and every estimate is at least 1.
    """
    return tokens.groupBy("term").agg(
        F.greatest(
            F.hll_sketch_estimate(F.hll_sketch_agg("doc", lg_k)).cast("double"), F.lit(1.0)
        ).alias("df")
    )


def approx_vocabulary_size(tokens: DataFrame, rsd: float = VOCABULARY_RSD) -> DataFrame:
    """One row ``(n_terms)``: the estimated number of distinct terms."""
    return tokens.agg(F.approx_count_distinct("term", rsd).cast("double").alias("n_terms"))


def approx_top_terms(tokens: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent terms: ``(rank, term, cf_estimate)``.

    The counts are combined map-side, so the estimate is in fact exact; ranks
    follow the estimate descending, then term.
    """
    counts = tokens.groupBy("term").agg(F.count(F.lit(1)).cast("double").alias("cf_estimate"))
    return global_top(counts, "cf_estimate", "term", k).select("rank", "term", "cf_estimate")


def approx_quantiles(
    values: DataFrame,
    column: str,
    quantiles: Sequence[float] = DEFAULT_QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """``(q, value)`` per requested quantile of ``column``; q = 1.0 is the exact maximum."""
    inner = [q for q in quantiles if q < 1.0]
    aggs = [F.max(column).alias("top")]
    if inner:
        aggs.append(F.percentile_approx(column, list(inner), accuracy).alias("qs"))
    summary = values.agg(*aggs)
    rows = []
    for i, q in enumerate(quantiles):
        value = F.col("top") if q >= 1.0 else F.col("qs")[inner.index(q)]
        rows.append(F.struct(F.lit(float(q)).alias("q"), value.cast("bigint").alias("value")))
    return summary.select(F.explode(F.array(*rows)).alias("r")).select("r.q", "r.value")
