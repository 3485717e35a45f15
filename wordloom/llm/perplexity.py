"""Quality rules: simple text statistics and n-gram perplexity bands.

The language model is a modified Kneser-Ney model of word pairs, without regard to
the case of A-Z (see ``ngram_model``). It counts all texts, and each half of them is
scored by the other one.

Each language gets a lower and an upper bound of log perplexity, in robust
standard deviations from its median over all documents that pass the base
rules. A document outside its language's band is rejected: repeated
filler lies below, symbol noise above.

Edge cases: a null or empty text has no words and fails the base rules; a null
``lang`` is a language of its own; repeated rows are scored alike; texts of
a single word have no perplexity; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.ngram_model import log_perplexities
from wordloom.llm.tables import small_batches, text_key
from wordloom.llm.words import Words, runs, windows, words
from wordloom.operators.joins import materialized, small_side

MIN_WORDS = 50
MAX_REPEATED = 0.5
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

# How far a language's band reaches below and above its median, in robust standard
# deviations, and the least standard deviation that is believed. Above, two in a
# thousand clean documents may be lost. The lower bound is far away because near
# copies of clean texts are very easy to predict.
BAND_BELOW = 13.5
BAND_ABOVE = 3.0
LEAST_DEVIATION = 0.02


def _repeated_words(found: Words) -> np.ndarray:
    """Words of each document inside word windows that occur twice or more in it."""
    hashes, first = windows(found, REPEAT_WINDOW)
    covered = np.zeros(len(first) - 1, dtype=np.int64)
    for i in range(len(covered)):
        own = hashes[first[i] : first[i + 1]]
        ordered = np.sort(own)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(again):
            starts = np.flatnonzero(np.isin(own, again))
            inside = np.zeros(len(own) + REPEAT_WINDOW - 1, dtype=bool)
            for k in range(REPEAT_WINDOW):
                inside[starts + k] = True
            covered[i] = inside.sum()
    return covered


def _repeated_lines(text: bytes) -> int:
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    seen, again = set(), 0
    for line in lines:
        if line in seen and line.strip(b" \t\r\x0b\x0c"):
            again += 1
        seen.add(line)
    return again


_STATISTICS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint"
)


def _statistics():
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    is_space = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
    starts_char = (np.arange(256) & 0xC0) != 0x80

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for run in runs(batch.column(at)):
                found = words(run, lower=False)
                columns = {
                    "n_words": found.counts(),
                    "word_chars": run.per_document((starts_char & ~is_space)[run.data]),
                    "n_symbols": run.per_document(is_symbol[run.data]),
                    "n_dup_lines": np.array([_repeated_lines(run.text(i)) for i in range(len(run))]),
                    "n_repeat_words": _repeated_words(found),
                }
                rest = batch.slice(run.row, len(run)).drop_columns(["text"])
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, *map(pa.array, columns.values())], names=[*rest.schema.names, *columns]
                )

    return measure


def text_statistics(docs: DataFrame) -> DataFrame:
    """``(doc_id, lang, text_key, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, log_perplexity, base_failed)`` of every document.

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words or with over
    half of their words in repeated windows.
    """
    small_batches(docs.sparkSession)
    scores = small_side(log_perplexities(docs), materialize=True)
    return (
        docs.select(
            "doc_id", "lang", text_key(F.col("text")).alias("text_key"), F.col("text").cast("binary").alias("text")
        )
        .mapInArrow(_statistics(), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang string, text_key bigint, {_STATISTICS}")
        .join(scores, "text_key", "left")
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")),
        )
    )


def perplexity_bands(
    statistics: DataFrame, below: float = BAND_BELOW, above: float = BAND_ABOVE
) -> DataFrame:
    """``(lang, low, high)``: bounds of log perplexity for every language."""
    quarter = F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000)
    deviation = F.greatest((F.col("q")[2] - F.col("q")[0]) / 1.349, F.lit(LEAST_DEVIATION))
    return (
        statistics.filter(~F.col("base_failed"))
        .groupBy("lang")
        .agg(quarter.alias("q"))
        .select(
            F.col("lang"),
            (F.col("q")[1] - below * deviation).alias("low"),
            (F.col("q")[1] + above * deviation).alias("high"),
        )
    )


def judge_quality(docs: DataFrame, below: float = BAND_BELOW, above: float = BAND_ABOVE) -> DataFrame:
    """The statistics of every document with ``kept``: false if the base rules
    or its language's perplexity band reject it."""
    statistics = materialized(text_statistics(docs))
    bands = perplexity_bands(statistics, below, above).withColumnRenamed("lang", "_lang")
    # A language's band is one short row, but nothing bounds the languages: the
    # measured size decides how this joins.
    judged = statistics.join(bands, F.col("lang").eqNullSafe(F.col("_lang")), "left").drop("_lang")
    inside = F.coalesce(F.col("log_perplexity").between(F.col("low"), F.col("high")), F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & inside)
