"""Language identification by rank-order profiles.

A profile lists the most frequent letter n-grams (one to three characters, a
space at word ends included) of a language or a document. A document gets the
language whose profile is nearest in out-of-place distance: the sum, over the
document's n-grams, of how far each stands from its place in the language's
profile, or the length of the profile where it is missing.

Spark counts the n-grams of every training text per language, each task adding
up its own first; the profiles that documents are compared with hold
``PROFILE_SIZE`` n-grams per language.

Edge cases: a text that is null, empty or without letters is ``und`` with score
0; rows without ``lang`` are never learned from; without any training row
every document is ``und``; equal counts rank by n-gram and equal distances by
language name.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.tables import small_batches
from wordloom.llm.words import Run, runs

PROFILE_SIZE = 400
UNDETERMINED = "und"

_CHAR_BITS = 21


def letter_table() -> np.ndarray:
    """Lower-case code point of every letter, 0 for all other characters."""
    table = np.zeros(0x110000, dtype=np.uint64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def ngrams(run: Run, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams of a run in document order, and every document's first one."""
    texts = [run.text(i).decode("utf-8", "replace") for i in range(len(run))]
    codes = np.frombuffer((" " + "  ".join(texts) + "  ").encode("utf-32-le", "replace"), dtype=np.uint32)
    letters = table[codes]
    # A document's n-grams start at the space before it and end before its last space.
    starts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 2 for t in texts], out=starts[1:])
    one, two, three = letters[:-2], letters[1:-1], letters[2:]
    shift = np.uint64(_CHAR_BITS)
    pair = one | (two << shift)
    triple = pair | (three << (shift + shift))
    grams = np.stack([one, pair, triple], axis=1)
    used = np.stack([one > 0, (one > 0) | (two > 0), two > 0], axis=1)
    used[:, 1] &= (one > 0) | (two > 0)
    used[:, 2] &= (one > 0) | (three > 0)
    ends = np.zeros(len(used) + 1, dtype=np.int64)
    np.cumsum(used.sum(axis=1), out=ends[1:])
    return grams[used], ends[np.minimum(starts, len(used))]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = letter_table()
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        langs = batch.column(0).to_pylist()
        for run in runs(batch.column(1)):
            keys, first = ngrams(run, table)
            parts = defaultdict(list)
            for i in range(len(run)):
                parts[langs[run.row + i]].append(keys[first[i] : first[i + 1]])
            for lang, found in parts.items():
                new, counts = np.unique(np.concatenate(found), return_counts=True)
                if lang in totals:
                    old, before = totals[lang]
                    new, place = np.unique(np.concatenate([old, new]), return_inverse=True)
                    counts = np.bincount(place, weights=np.concatenate([before, counts]))
                totals[lang] = new, counts.astype(np.int64)
    for lang, (keys, counts) in totals.items():
        for at in range(0, len(keys), 100_000):
            part = keys[at : at + 100_000].view(np.int64)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(part), pa.string()), "gram": part, "n": counts[at : at + 100_000]}
            )


def language_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """``(lang, gram, place)``: the most frequent n-grams of each language in
    ``labelled`` (``text``, ``lang``), counted from place 0."""
    counts = (
        labelled.filter(F.col("lang").isNotNull())
        .select("lang", F.col("text").cast("binary"))
        .mapInArrow(_count_ngrams, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (
        counts.withColumn("place", F.row_number().over(by_count) - 1)
        .filter(F.col("place") < size)
        .select("lang", "gram", "place")
    )


def _places(profiles: list[tuple[str, int, int]], size: int):
    """The profiles as one table: languages, sorted n-grams, and for every
    n-gram its place in each language."""
    langs = sorted({lang for lang, _, _ in profiles})
    grams = np.unique(np.array([gram for _, gram, _ in profiles], dtype=np.int64).view(np.uint64))
    places = np.full((len(grams) + 1, len(langs)), -1, dtype=np.int32)
    for lang, gram, place in profiles:
        at = np.searchsorted(grams, np.uint64(gram & (2**64 - 1)))
        places[at, langs.index(lang)] = place
    return langs, grams, places


def identify_language(docs: DataFrame, profiles: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """All columns of ``docs`` but ``text``, with ``lang_pred`` and ``score``,
    which replace columns of these names.

    The score is the runner-up's share of the two best distances, from 0.5 for
    a tie to 1 for a perfect match; with one known language it is the part of
    the largest possible distance that is left.
    """
    small_batches(docs.sparkSession)
    # At most ``size`` n-grams for every language reach the driver.
    langs, grams, places = _places([tuple(r) for r in profiles.collect()], size)
    rest = [f for f in docs.schema.fields if f.name not in ("text", "lang_pred", "score")]

    def nearest(keys: np.ndarray) -> tuple[str, float]:
        if not len(keys) or not langs:
            return UNDETERMINED, 0.0
        keys = np.sort(keys)
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        counts = np.diff(np.append(new, len(keys)))
        if len(new) > size:
            # Of equal counts at the end of the profile, the smaller n-grams stay.
            limit = np.partition(counts, len(counts) - size)[len(counts) - size]
            above, equal = np.flatnonzero(counts > limit), np.flatnonzero(counts == limit)
            chosen = np.sort(np.concatenate([above, equal[: size - len(above)]]))
            new, counts = new[chosen], counts[chosen]
        own = keys[new[np.argsort(-counts, kind="stable")]]
        at = np.searchsorted(grams, own)
        at[(at < len(grams)) & (grams[np.minimum(at, len(grams) - 1)] != own)] = len(grams)
        there = places[at]
        away = np.abs(there - np.arange(len(own))[:, None])
        distance = np.where(there < 0, size, away).sum(axis=0)
        best = int(np.argmin(distance))
        if len(langs) == 1:
            return langs[0], 1 - float(distance[0]) / (size * len(own))
        second = float(np.partition(distance, 1)[1])
        return langs[best], second / max(second + float(distance[best]), 1.0)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letter_table()
        for batch in batches:
            found = []
            for run in runs(batch.column(len(rest))):
                keys, first = ngrams(run, table)
                found += [nearest(keys[first[i] : first[i + 1]]) for i in range(len(run))]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-1],
                    pa.array([lang for lang, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                ],
                names=[*(f.name for f in rest), "lang_pred", "score"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest)
    return docs.select(*(F.col(f"`{f.name}`") for f in rest), F.col("text").cast("binary")).mapInArrow(
        predict, f"{schema}, lang_pred string, score double"
    )
