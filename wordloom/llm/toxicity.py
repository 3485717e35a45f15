"""Toxicity scores from non-negative positive-unlabelled learning.

Only documents confirmed as toxic carry a label; every other text may or may
not be toxic. The classifier is linear in the presence of words and word
beginnings. It minimises the class-prior-corrected risk: the toxic examples
give the positive part, the unlabelled ones the negative part after the share
that toxic texts contribute to it is taken off, and that difference is kept
from falling below zero, so the model can't fit the toxic texts hidden among
the unlabelled ones.

Training takes a bounded sample (``MAX_TOXIC`` confirmed and ``MAX_UNLABELLED``
other documents, those with the smallest hash of their id) on the driver; all
texts are scored whole where they are read.

Edge cases: a null or empty text scores like a text without any known word;
repeated rows score alike; without a confirmed example every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.tables import small_batches
from wordloom.llm.words import Run, mixed, runs, words

MAX_TOXIC = 6_000
MAX_UNLABELLED = 18_000
THRESHOLD = 0.7

# Features are hashed into this many places, of which training keeps the most telling.
FEATURE_BITS = 22
KEPT_FEATURES = 500
PREFIXES = (4, 5, 6)
LEAST_EXAMPLES = 8

STEPS = 400
RATE = 0.05
DECAY = 1e-4


def features(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words of a run, one row per word: the whole word
    and its first bytes; and the index of every document's first word."""
    found = words(run)
    kinds = [found.hashes]
    data = np.concatenate([run.data, np.zeros(max(PREFIXES), dtype=np.uint8)])
    upper = (data >= ord("A")) & (data <= ord("Z"))
    data = np.where(upper, data + 32, data).astype(np.uint64)
    for length in PREFIXES:
        joined = np.full(len(found.starts), length, dtype=np.uint64)
        for k in range(length):
            byte = np.where(found.starts + k < found.ends, data[found.starts + k], 0).astype(np.uint64)
            joined = (joined << np.uint64(8)) | byte
        kinds.append(mixed(joined))
    return (np.stack(kinds, axis=1) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), found.first


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in runs(batch.column(1)):
            found, first = features(run)
            own = [np.unique(found[first[i] : first[i + 1]]) for i in range(len(run))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(run.row, len(run)),
                    pa.array([x.tobytes() for x in own], pa.binary()),
                ],
                names=["toxic", "features"],
            )


def training_sample(docs: DataFrame, toxic_ids: DataFrame) -> DataFrame:
    """``(toxic, features)`` of the sampled documents.

    ``toxic_ids`` has the ``doc_id`` of every confirmed document.
    """
    by_hash = F.xxhash64("doc_id")
    confirmed = toxic_ids.select("doc_id").distinct().orderBy(by_hash, "doc_id").limit(MAX_TOXIC)
    others = docs.select("doc_id").distinct().orderBy(by_hash, "doc_id").limit(MAX_UNLABELLED)
    chosen = confirmed.withColumn("toxic", F.lit(True)).unionAll(others.withColumn("toxic", F.lit(False)))
    return (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .select("toxic", "text")
        .mapInArrow(_distinct_features, "toxic boolean, features binary")
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _telling(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> np.ndarray:
    """Features that toxic documents have more often than others, by how
    surprising their count would be at the others' rate."""
    expected = (other + 1) * n_toxic / n_other
    surprise = toxic * np.log(np.maximum(toxic, 1) / expected) - (toxic - expected)
    surprise[(toxic < LEAST_EXAMPLES) | (toxic <= expected)] = 0
    best = np.argsort(-surprise, kind="stable")[:KEPT_FEATURES]
    return np.sort(best[surprise[best] > 0])


def fit(toxic: list[np.ndarray], other: list[np.ndarray], prior: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Kept features, their weights and the bias.

    ``prior`` is the share of toxic documents among the unlabelled ones.
    """
    size = 1 << FEATURE_BITS
    count = lambda group: np.bincount(np.concatenate(group), minlength=size)
    kept = _telling(count(toxic), count(other), len(toxic), len(other))
    place = np.full(size, -1, dtype=np.int32)
    place[kept] = np.arange(len(kept))

    def sparse(group):
        rows = np.repeat(np.arange(len(group)), [len(x) for x in group])
        columns = place[np.concatenate(group)]
        return rows[columns >= 0], columns[columns >= 0], len(group)

    positive, unlabelled = sparse(toxic), sparse(other)
    weights, bias = np.zeros(len(kept)), 0.0
    mean, square = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)

    def outputs(data):
        rows, columns, n = data
        return np.bincount(rows, weights=weights[columns], minlength=n) + bias

    def gradient(data, slope):
        rows, columns, n = data
        return np.append(np.bincount(columns, weights=slope[rows], minlength=len(kept)), slope.sum()) / n

    for step in range(1, STEPS + 1):
        p, u = _sigmoid(outputs(positive)), _sigmoid(outputs(unlabelled))
        # Logistic losses: -log p for a toxic label, -log(1 - p) for a clean one.
        negative_risk = -np.log(1 - u + 1e-12).mean() + prior * np.log(1 - p + 1e-12).mean()
        clean = gradient(unlabelled, u) - prior * gradient(positive, p)
        if negative_risk >= 0:
            change = prior * gradient(positive, p - 1) + clean
        else:
            change = -clean
        change[:-1] += DECAY * weights
        mean = 0.9 * mean + 0.1 * change
        square = 0.999 * square + 0.001 * change**2
        move = RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights -= move[:-1]
        bias -= move[-1]
    return kept.astype(np.int32), weights, float(bias)


def fit_model(docs: DataFrame, toxic_ids: DataFrame, prior: float):
    """Train on the documents of ``docs``; None without a confirmed example."""
    sample = training_sample(docs, toxic_ids).toArrow()
    flags = sample.column("toxic").to_pylist()
    sets = [np.frombuffer(x, dtype=np.int32) for x in sample.column("features").to_pylist()]
    toxic = [x for x, flag in zip(sets, flags) if flag]
    other = [x for x, flag in zip(sets, flags) if not flag]
    if not toxic or not other:
        return None
    return fit(toxic, other, min(max(prior, 0.001), 0.9))


def score_toxicity(docs: DataFrame, model) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``, from 0 to 1."""
    small_batches(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.full(1 << FEATURE_BITS, np.nan, dtype=np.float32)
        if model:
            table[model[0]] = model[1]
        for batch in batches:
            scores = []
            for run in runs(batch.column(1)):
                if not model:
                    scores.append(np.zeros(len(run)))
                    continue
                found, first = features(run)
                document = np.repeat(np.arange(len(run)), np.diff(first))
                known = ~np.isnan(table[found])
                pairs = (document[:, None].astype(np.int64) << FEATURE_BITS) | found
                pairs = np.unique(pairs[known])
                sums = np.bincount(
                    pairs >> FEATURE_BITS, weights=table[pairs & ((1 << FEATURE_BITS) - 1)], minlength=len(run)
                )
                scores.append(_sigmoid(sums + model[2]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                names=["doc_id", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(score, f"doc_id {kind}, score double")
