"""Groups spelling variants: words that one edit turns into a much more frequent word.

An edit inserts, deletes or replaces one character (a code point). Of two words that
are one edit apart, either the first or the second half is the same in both. Words
therefore meet in groups by length and by one half, and every group is searched as a
sorted list. The rows of the edit matrix belong to prefixes, so words next to each
other in the list share the rows of their common prefix. Only three cells of a row can
matter for one edit. Once all of them exceed it, no word with that prefix is near, and
the whole range of the list is skipped. All words of a group are looked up together,
which makes one step of the search a few array operations.

Large groups are cut into blocks that meet in pairs, so no task holds more than two.

Edge cases: null and empty texts have no words; equal counts are told apart by the
order of code points; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.packing import first_of_each
from wordloom.llm.tables import small_batches, stored
from wordloom.operators.joins import materialized

MIN_LENGTH = 6
MIN_COUNT = 5

# A variant's form is at least this many times as frequent.
FORM_FACTOR = 5

# Words in one block of a group, words of all groups that are searched at a time, and
# the distinct words that a task counts at a time.
BLOCK = 4096
BUCKET_WORDS = 30_000
COUNTED_WORDS = 500_000

_RUN = re.compile("[a-zÀ-ÿ]+")


def count_words(texts: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``(word, n)``: how often each word of at least ``min_length`` characters occurs
    in the column ``text``. Words are runs of Latin letters, A-Z lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    found.update(w for w in _RUN.findall(text.lower().decode()) if len(w) >= min_length)
                if len(found) >= COUNTED_WORDS:
                    yield counted_batch(found)
                    found.clear()
        yield counted_batch(found)

    return texts.select(F.col("text").cast("binary")).mapInArrow(count, "word string, n bigint").groupBy("word").agg(
        F.sum("n").alias("n")
    )


def counted_batch(found: dict[str, int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"]
    )


def _characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, one row each and padded with zeros, and the lengths."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    table = np.zeros((len(words), int(lengths.max(initial=0)) + 2), dtype=np.uint32)
    table[np.arange(table.shape[1]) < lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    return table, lengths


def one_edit_apart(words: list[str], group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes ``(a, b)`` of all pairs of words in the same group that are exactly one
    edit apart, in both directions. ``group`` numbers the groups from zero on; the words
    of each are distinct and sorted."""
    table, length = _characters(words)
    n = len(words)
    same = table[1:] == table[:-1]
    # How many characters each word shares with the one before it.
    shared = np.concatenate([[-1], np.argmin(same, axis=1)]) if n else np.zeros(0, np.int64)
    starts = first_of_each(group)
    shared[starts] = -1
    # Every word starts at its group's root, the empty prefix, with the first row of its matrix.
    query, node = np.arange(n), group
    low = np.full(n, 2, dtype=np.int8)
    middle, high = np.zeros(n, dtype=np.int8), np.ones(n, dtype=np.int8)
    found = []
    for depth in range(1, table.shape[1] - 1):
        # The prefixes of this length, and those that continue each shorter prefix.
        longer = np.flatnonzero((shared < depth) & (length >= depth))
        children = np.searchsorted(longer, np.append(starts, n))
        width = np.diff(children)[node]
        at = np.repeat(np.arange(len(query)), width)
        child = np.arange(len(at)) - np.repeat(np.cumsum(width) - width, width) + children[node[at]]
        query = query[at]
        letter = table[longer[child], depth - 1]
        before = table[query, depth - 2] if depth > 1 else np.zeros(len(query), dtype=np.uint32)
        new_low = np.minimum(low[at] + (letter != before), middle[at] + 1)
        new_middle = np.minimum(np.minimum(middle[at] + (letter != table[query, depth - 1]), high[at] + 1), new_low + 1)
        new_high = np.minimum(high[at] + (letter != table[query, depth]), new_middle + 1)
        near = np.minimum(np.minimum(new_low, new_middle), new_high) <= 1
        query, node = query[near], child[near]
        low, middle, high = (np.minimum(x[near], 2).astype(np.int8) for x in (new_low, new_middle, new_high))
        starts = longer
        # The first word of a range may end here; the cell of the other's length decides.
        word = starts[node]
        gap = length[query] - depth
        distance = np.select([gap == -1, gap == 0, gap == 1], [low, middle, high], 2)
        ends = (length[word] == depth) & (distance == 1)
        found.append((query[ends], word[ends]))
    return tuple(np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in (0, 1))


def _groups(words: DataFrame) -> DataFrame:
    """Every word in the groups of its halves. A group has the words of ``size`` and of
    ``size + 1`` characters that begin (or, reversed, end) with the same half."""
    length = F.length("word")

    def half(size: Column, backward: bool) -> Column:
        text = F.reverse("word") if backward else F.col("word")
        return F.struct(
            size.alias("size"), F.lit(backward).alias("backward"), F.substring(text, F.lit(1), F.floor(size / 2).cast("int")).alias("half")
        )

    keys = [half(size, backward) for size in (length, length - 1) for backward in (False, True)]
    return words.select("word", "n", F.explode(F.array(*keys)).alias("key")).select("word", "n", "key.*")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, best_n, best)`` of every word in ``(word, n)`` that is one edit
    away from others: how many they are, and the most frequent of them."""
    key = ["size", "backward", "half"]
    grouped = _groups(words)
    blocks = grouped.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("members"))
    # Block i meets block j under both numbers, smaller one first. A task gets many
    # small groups at a time.
    buckets = -(-4 * words.count() // BUCKET_WORDS) or 1
    placed = (
        grouped.join(blocks.filter("members > 1"), key)
        .withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("across", F.col("own") != F.col("other"))
        .withColumn("spot", F.xxhash64(*key, F.least("own", "other"), F.greatest("own", "other")))
        .select(F.pmod("spot", F.lit(buckets)).alias("bucket"), "spot", "size", "backward", "across", "own", "word", "n")
    )

    def search(group: pa.Table) -> pa.Table:
        spot, size, backward, own, n = (
            group.column(c).to_numpy() for c in ("spot", "size", "backward", "own", "n")
        )
        words = group.column("word").to_pylist()
        texts = [w[::-1] if back else w for w, back in zip(words, backward.tolist())]
        order = np.array(sorted(range(len(words)), key=list(zip(spot.tolist(), texts)).__getitem__))
        a, b = one_edit_apart([texts[k] for k in order], np.unique(spot, return_inverse=True)[1][order])
        a, b = order[a], order[b]
        # Each pair counts once: in the group of the shorter word's size, by the first
        # halves if they are equal, and across blocks where two meet.
        length = np.array([len(w) for w in words])
        across = group.column("across").to_numpy()
        counts = (np.minimum(length[a], length[b]) == size[a]) & (~across[a] | (own[a] != own[b]))
        a, b = a[counts], b[counts]
        again = [back and words[x][:h] == words[y][:h] for x, y, h, back in zip(a, b, size[a] // 2, backward[a])]
        counts = ~np.array(again, dtype=bool)
        a, b = a[counts], b[counts]
        rank = np.empty(len(words), dtype=np.int64)
        rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        best_first = np.lexsort((rank[b], -n[b], a))
        a, b = a[best_first], b[best_first]
        first = first_of_each(a)
        return pa.table(
            {
                "word": group.column("word").take(pa.array(a[first])),
                "n_near": np.diff(np.append(first, len(a))),
                "best_n": n[b[first]],
                "best": group.column("word").take(pa.array(b[first])),
            }
        )

    found = placed.groupBy("bucket").applyInArrow(search, "word string, n_near bigint, best_n bigint, best string")
    # The largest count comes first, then the smallest word.
    best = F.min(F.struct((-F.col("best_n")).alias("less"), "best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", (-F.col("b.less")).alias("best_n"), F.col("b.best").alias("best")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last word that the forms of ``(word, form)`` lead to. Each
    round doubles the steps, and counts grow with every step, so there are few."""
    roots = materialized(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialized(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = longer.drop("moved")
        if not longer.filter("moved").limit(1).count():
            return roots


def group_variants(
    counts: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, factor: int = FORM_FACTOR
) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every frequent word in ``(word, n)``.

    ``form`` is the most frequent word one edit away, if it is ``factor`` times as
    frequent, and ``root`` the word that forms finally lead to.
    """
    small_batches(counts.sparkSession)
    words = stored(counts.filter((F.length("word") >= min_length) & (F.col("n") >= min_count)), "frequent-words")
    near = near_words(words)
    likely = F.col("best_n") >= factor * F.col("n")
    judged = stored(
        words.join(near, "word", "left").select(
            "word", F.when(likely, F.col("best")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(likely, F.col("best_n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(judged.filter("form IS NOT NULL").select("word", "form"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
