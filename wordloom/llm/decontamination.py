"""Removal of documents that repeat benchmark items.

Words are runs of digits, a-z (A-Z lower-cased) and non-ASCII characters. A
window is ``WINDOW`` consecutive words of a benchmark item, or the whole item if
it is shorter. Document words inside any occurrence of a window are hit, and a
document is contaminated once a twentieth of its words are.

Looking up every window of every document is not needed. Of each document only
the word groups at every seventh word are hashed: any occurrence of a window
contains exactly one of them whole. The groups meet the hashes of all groups of
the items, a table that is broadcast after its size is measured. A match is
then verified word by word and extended to both sides; it counts if the common
run is as long as a window. Shorter items are found in the same way with
smaller groups. Only built-in Spark functions are used, and texts stay where
they are read.

Edge cases: null texts and texts without words have no hits; items without words
have no windows; repeated items count once per ``item_id`` and repeated
documents are judged alike; an empty benchmark leaves every document clean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.tables import text_key
from wordloom.llm.url_filter import LOWER, UPPER
from wordloom.operators.joins import BROADCAST_MAX_BYTES, materialized, measured_bytes

WINDOW = 13

# A document is contaminated if this many times its hits reach its words.
HIT_FACTOR = 20

_BETWEEN_WORDS = r"[\x00-/:-`{-\x7F]+"


def text_words(text: Column) -> Column:
    """The words of a text, in order."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _group(length: int) -> tuple[int, int]:
    """Words in a group, and the distance between the groups of a document, for
    windows of ``length``: every window holds exactly one of them."""
    size = (length + 1) // 2
    return size, length - size + 1


def item_groups(items: DataFrame, length: int) -> DataFrame:
    """Every word group of the items whose windows have ``length`` words, with
    the words before it (nearest first) and after it that a window may hold. An item
    that repeats itself has few different ones."""
    size, reach = _group(length)
    n = F.size("item_words")
    fits = n >= length if length == WINDOW else n == length
    around = reach - 1
    at = F.col("at")
    return (
        items.filter(fits)
        .select("item_id", "item_words", F.explode(F.sequence(F.lit(0), n - size)).alias("at"))
        .select(
            "item_id",
            F.slice("item_words", at + 1, size).alias("group"),
            F.reverse(F.slice("item_words", F.greatest(at - around, F.lit(0)) + 1, F.least(at, F.lit(around)))).alias("before"),
            F.slice("item_words", at + size + 1, around).alias("after"),
        )
        .distinct()
        .withColumn("hash", F.xxhash64("group"))
    )


def _common(words: Column, step: int, start: Column, other: Column, most: int) -> Column:
    """How many words from ``start`` on, going by ``step``, equal ``other``'s."""
    same = [
        F.coalesce(F.get(words, start + step * k) == F.get(other, F.lit(k)), F.lit(False)) for k in range(most)
    ]
    count = F.lit(most)
    for k in reversed(range(most)):
        count = F.when(~same[k], k).otherwise(count)
    return count


def _hits(words: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """``(doc_id, text_key, item_id, start, end)`` of common word runs of at
    least ``length`` words around a shared group."""
    size, reach = _group(length)
    groups = materialized(item_groups(items, length))
    n = F.size("doc_words")
    starts = F.when(n >= size, F.sequence(F.lit(0), n - size, F.lit(reach)))
    around = reach - 1
    placed = words.select("doc_id", "text_key", "doc_words", F.explode(starts).alias("at"))
    placed = placed.withColumn("hash", F.xxhash64(F.slice("doc_words", F.col("at") + 1, size)))
    if measured_bytes(groups) <= BROADCAST_MAX_BYTES:
        groups = F.broadcast(groups)
        first = F.col("at")
    else:
        # The sides are shuffled, so each group takes only its surroundings along.
        low = F.greatest(F.col("at") - around, F.lit(0))
        placed = placed.withColumn("shift", low).withColumn(
            "doc_words", F.slice("doc_words", low + 1, size + 2 * around)
        )
        first = F.col("at") - F.col("shift")
    left = _common(F.col("doc_words"), -1, first - 1, F.col("before"), around)
    right = _common(F.col("doc_words"), 1, first + size, F.col("after"), around)
    return (
        placed.join(groups, "hash")
        .filter(F.slice("doc_words", first + 1, size) == F.col("group"))
        .withColumns({"left": left, "right": right})
        .filter(F.col("left") + F.col("right") + size >= length)
        .select(
            "doc_id", "text_key", "item_id",
            (F.col("at") - F.col("left")).alias("start"),
            (F.col("at") + size + F.col("right")).alias("end"),
        )
    )


def _covered(spans: Column) -> Column:
    """Words inside the union of sorted ``struct(start, end)`` spans."""
    state = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(
        spans,
        state,
        lambda s, span: F.struct(
            F.greatest(s["end"], span["end"]).alias("end"),
            (s["n"] + F.greatest(span["end"] - F.greatest(span["start"], s["end"]), F.lit(0))).alias("n"),
        ),
        lambda s: s["n"],
    )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents with hits: ``(doc_id, text_key, spans, n_hit, items)``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``.
    ``spans`` are the hit word ranges and ``items`` the ids of the items they
    come from, sorted as strings.
    """
    words = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), text_words(F.col("text")).alias("doc_words"))
    items = materialized(benchmark.select("item_id", text_words(F.col("text")).alias("item_words")))
    # At most WINDOW different numbers reach the driver.
    lengths = items.select(F.least(F.size("item_words"), F.lit(WINDOW)).alias("n")).distinct().collect()
    found = [_hits(words, items, r.n) for r in lengths if r.n > 0]
    if not found:
        found = [_hits(words, items, WINDOW)]
    return (
        reduce(DataFrame.unionAll, found)
        .groupBy("doc_id", "text_key")
        .agg(
            F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
        )
        .withColumn("n_hit", _covered(F.col("spans")).cast("bigint"))
    )


def judge_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, text_key, n_words, n_hit, items, contaminated)`` of every
    document row."""
    hits = benchmark_hits(docs, benchmark).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"), "n_hit", "items"
    )
    every = docs.select(
        "doc_id", text_key(F.col("text")).alias("text_key"),
        F.size(text_words(F.col("text"))).cast("bigint").alias("n_words"),
    )
    judged = every.join(
        hits, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key")), "left"
    ).select(
        "doc_id", "text_key", "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
    return judged.withColumn(
        "contaminated", (F.col("n_hit") > 0) & (HIT_FACTOR * F.col("n_hit") >= F.col("n_words"))
    )
