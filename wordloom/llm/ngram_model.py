"""Word-pair language model: modified Kneser-Ney, counted by Spark.

The vocabulary is every word that makes up at least ``SHARE`` of all words, so it
has at most ``1 / SHARE`` entries. A rarer word stands for its shape, the kinds of
characters that it has, and costs as much more as there are such words to choose from.
So does every word with a symbol: otherwise noise that a corpus has often enough would
look as familiar as prose.
What is known of single words is therefore bounded and goes to every task. The pairs
of neighbouring words grow with the corpus. They are kept as sorted arrays of hashes
with their counts, one row for each range of hashes.

A pair's hash can be turned back into its two words, so nothing else is stored. To
score texts, tasks send the hashes of a block of documents to the ranges, and the
ranges return sums of log probabilities. Pairs that make up at least ``SHARE`` of
all are looked up where the texts are, so a pair that every document has sends
nothing.

A text that helped to build a model looks familiar to it, however odd it is. Texts
are therefore halved, and each half is scored by the counts of the other one. The
smallest hash of a text's word pairs decides its half, so copies are always
together and near copies mostly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.packing import first_of_each, key_ranges, packed, packed_keys, unpacked, unpacked_keys
from wordloom.llm.tables import stored, text_key
from wordloom.llm.words import Run, Words, mixed, runs, windows, words

# The least share of all words that makes a word, or a pair, a frequent one.
SHARE = 1e-6

# Words that a task looks at together, and that one range of hashes may stand for.
BLOCK_WORDS = 600_000
RANGE_WORDS = 1_000_000

# Bits of a word's number in the counts; the lowest six are its shape.
WORD_BITS = 48

# Tokens whose statistics travel in one row, and pairs that are rated together.
CHUNK = 1 << 16

# Kinds of characters that tell the shapes of rare words apart.
_KINDS = np.full(256, 32, dtype=np.uint8)
_KINDS[:0x80] = 16
_KINDS[ord("a") : ord("z") + 1] = _KINDS[ord("A") : ord("Z") + 1] = 1
_KINDS[ord("0") : ord("9") + 1] = 2
_KINDS[list(b"#*$%&|<>")] = 4
_KINDS[list(b".,;:!?'\"()-")] = 8
_KINDS[[0x20, *range(0x09, 0x0E)]] = 0
SHAPES = 64
_SYMBOL = 4

# Multiplying by an odd number modulo a power of two spreads pairs and can be undone.
_SPREAD = 0x9E3779B97F4A7C15


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with the sum of each one's rows of ``counts``."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = first_of_each(keys)
    return keys[starts], np.add.reduceat(counts, starts, axis=0)


def halves(found: Words) -> np.ndarray:
    """0 or 1 for every document of a run."""
    hashes, first = windows(found, 2)
    filled = np.diff(first) > 0
    half = np.zeros(len(filled), dtype=np.int64)
    if len(hashes):
        half[filled] = mixed(np.minimum.reduceat(hashes, first[:-1][filled])) & np.uint64(1)
    return half


Keys = Callable[[Run], tuple[np.ndarray, np.ndarray]]


def count_keys(texts: DataFrame, keys_of: Keys, bits: int, parts: int, label: str) -> DataFrame:
    """``(part, keys, n0, n1, total)``: how often every key occurs in the texts of
    half 1 and of half 0, which score the other half.

    ``keys_of`` gives the keys of a run and the half that each belongs to.
    """

    def row(part: int, keys: np.ndarray, counts: np.ndarray) -> dict:
        return {
            "part": part, "keys": packed_keys(keys), "n0": packed(counts[:, 0], 5), "n1": packed(counts[:, 1], 5),
            "total": int(counts.sum()),
        }

    kinds = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("keys", "n0", "n1")), ("total", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(held: list) -> pa.RecordBatch:
            half = np.concatenate([h for _, h in held])
            keys, counts = summed(np.concatenate([k for k, _ in held]), np.stack([half, 1 - half], axis=1))
            rows = [row(part, keys[at], counts[at]) for part, at in key_ranges(keys, bits, parts)]
            return pa.RecordBatch.from_pylist(rows, schema=kinds)

        held, n = [], 0
        for batch in batches:
            for run in runs(batch.column("text")):
                held.append(keys_of(run))
                n += len(held[-1][0])
                if n >= BLOCK_WORDS:
                    yield block(held)
                    held, n = [], 0
        if n:
            yield block(held)

    def merge(group: pa.Table) -> pa.Table:
        keys = np.concatenate([unpacked_keys(x) for x in group.column("keys").to_pylist()])
        counts = [np.concatenate([unpacked(x, 5) for x in group.column(c).to_pylist()]) for c in ("n0", "n1")]
        keys, counts = summed(keys, np.stack(counts, axis=1).astype(np.int64))
        return pa.Table.from_pylist([row(group.column("part")[0].as_py(), keys, counts)], schema=kinds)

    kind = "part int, keys binary, n0 binary, n1 binary, total bigint"
    return stored(texts.select("text").mapInArrow(count, kind).groupBy("part").applyInArrow(merge, kind), label)


def _decoded(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for keys, *counts in zip(*(batch.column(c).to_pylist() for c in ("keys", "n0", "n1"))):
        yield unpacked_keys(keys), np.stack([unpacked(x, 5) for x in counts], axis=1).astype(np.int64)


def frequent_keys(counted: DataFrame, share: float) -> tuple[np.ndarray, np.ndarray]:
    """The keys that make up at least ``share`` of all, in order, with both counts.
    There are at most ``1 / share`` of them."""
    least = share * (counted.agg(F.sum("total")).first()[0] or 0)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in _decoded(batch):
                many = counts.sum(axis=1) >= least
                yield pa.RecordBatch.from_pydict(
                    {"key": keys[many].view(np.int64), "n0": counts[many, 0], "n1": counts[many, 1]}
                )

    found = counted.mapInArrow(select, "key bigint, n0 bigint, n1 bigint").toArrow()
    key = found.column("key").to_numpy().view(np.uint64)
    order = np.argsort(key)
    return key[order], np.stack([found.column(c).to_numpy() for c in ("n0", "n1")], axis=1)[order]


def word_keys(run: Run, found: Words) -> np.ndarray:
    """A number for every word, made of its hash and its shape."""
    if not len(found.hashes):
        return found.hashes
    shape = np.bitwise_or.reduceat(_KINDS[run.data], found.starts)
    return found.hashes >> np.uint64(64 - WORD_BITS) & ~np.uint64(SHAPES - 1) | shape.astype(np.uint64)


def shape_sizes(counted: DataFrame) -> np.ndarray:
    """How many different words have each shape."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(SHAPES, dtype=np.int64)
        for batch in batches:
            for keys, _ in _decoded(batch):
                sizes += np.bincount((keys & np.uint64(SHAPES - 1)).astype(np.int64), minlength=SHAPES)
        yield pa.RecordBatch.from_pydict({"shape": np.arange(SHAPES), "n": sizes})

    rows = counted.mapInArrow(count, "shape bigint, n bigint").groupBy("shape").agg(F.sum("n")).collect()
    sizes = np.zeros(SHAPES, dtype=np.int64)
    for shape, n in rows:
        sizes[shape] = n
    return sizes


@dataclass
class Vocabulary:
    """The frequent words, as sorted numbers. Tokens are their places, followed by
    the shapes of all others. ``cost`` is what spelling a token adds to its negative
    log probability."""

    keys: np.ndarray
    cost: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, sizes: np.ndarray) -> Vocabulary:
        keys = keys[keys & np.uint64(_SYMBOL) == 0]
        return cls(keys, np.concatenate([np.zeros(len(keys)), np.log(np.maximum(sizes, 1))]).astype(np.float32))

    def __len__(self) -> int:
        return len(self.cost)

    @property
    def token_bits(self) -> int:
        return len(self).bit_length()

    def tokens(self, run: Run, found: Words) -> np.ndarray:
        keys = word_keys(run, found)
        rare = np.uint64(len(self.keys)) + (keys & np.uint64(SHAPES - 1))
        if not len(self.keys):
            return rare
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at.astype(np.uint64), rare)

    def pairs(self, run: Run, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all pairs of neighbouring words, and the document of each."""
        tokens = self.tokens(run, found)
        owner = np.repeat(np.arange(len(run)), found.counts())
        inside = owner[1:] == owner[:-1]
        codes = (tokens[:-1] << np.uint64(self.token_bits)) | tokens[1:]
        return (codes[inside] * np.uint64(_SPREAD)) & np.uint64(4**self.token_bits - 1), owner[1:][inside]

    def both(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and second tokens of hashed pairs."""
        codes = (pairs * np.uint64(pow(_SPREAD, -1, 2**64))) & np.uint64(4**self.token_bits - 1)
        first = codes >> np.uint64(self.token_bits)
        return first.astype(np.int64), (codes & np.uint64(2**self.token_bits - 1)).astype(np.int64)


def discounts(rare: np.ndarray) -> np.ndarray:
    """What is taken from grams seen once, twice and more often, from how many grams
    occur once to four times."""
    n1, n2, n3, n4 = np.maximum(rare, 1)
    y = n1 / (n1 + 2 * n2)
    found = np.array([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    # Few grams can give discounts out of range; some mass always goes to unseen words.
    return np.clip(found, 0.1, 0.9 * np.arange(1, 4))


def _taken(n: np.ndarray, discount: np.ndarray) -> np.ndarray:
    return np.concatenate([[0.0], discount])[np.minimum(n, 3)]


@dataclass
class HalfModel:
    """What the texts of one half say about single tokens."""

    discount: np.ndarray
    total: np.ndarray
    left: np.ndarray
    after_any: np.ndarray

    @classmethod
    def of(cls, statistics: np.ndarray, rare: np.ndarray) -> HalfModel:
        """``statistics``: for every token, its pairs as first word, how many different
        ones occur once, twice and more often, and the different words before it."""
        total, once, twice, more, before = statistics
        discount = discounts(rare)
        lowest = discounts(np.bincount(np.minimum(before, 5), minlength=6)[1:5])
        taken = _taken(before, lowest)
        after_any = (before - taken + taken.sum() / len(before)) / max(before.sum(), 1)
        if not before.sum():
            after_any = np.full(len(before), 1 / len(before))
        left = discount[0] * once + discount[1] * twice + discount[2] * more
        return cls(discount, total.astype(np.float32), left.astype(np.float32), after_any.astype(np.float32))

    def log_probability(self, first: np.ndarray, second: np.ndarray, n: np.ndarray) -> np.ndarray:
        total, lower = self.total[first].astype(np.float64), self.after_any[second].astype(np.float64)
        known = (n - _taken(n, self.discount) + self.left[first] * lower) / np.maximum(total, 1)
        return np.log(np.where(total > 0, known, lower))


def half_models(pairs: DataFrame, vocabulary: Vocabulary) -> list[HalfModel]:
    """Sums over all pairs for every token; a task sends its sums once."""
    size = len(vocabulary)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 6, size), dtype=np.int64)
        for batch in batches:
            for keys, counts in _decoded(batch):
                first, second = vocabulary.both(keys)
                for half in (0, 1):
                    n = counts[:, half]
                    sums[half, 0] += np.bincount(first, weights=n, minlength=size).astype(np.int64)
                    for k, chosen in enumerate((n == 1, n == 2, n > 2), 1):
                        sums[half, k] += np.bincount(first[chosen], minlength=size)
                    sums[half, 4] += np.bincount(second[n > 0], minlength=size)
                    sums[half, 5, :4] += np.bincount(np.minimum(n, 5), minlength=6)[1:5]
        for low in range(0, size, CHUNK):
            part = sums[:, :, low : low + CHUNK]
            yield pa.RecordBatch.from_pydict({"low": pa.array([low], pa.int64()), "sums": [packed(part.ravel(), 8)]})

    def join(group: pa.Table) -> pa.Table:
        total = sum(unpacked(x, 8) for x in group.column("sums").to_pylist())
        return pa.table({"low": group.column("low")[:1], "sums": [packed(total, 8)]})

    kind = "low bigint, sums binary"
    rows = pairs.mapInArrow(add, kind).groupBy("low").applyInArrow(join, kind).toArrow().sort_by("low")
    parts = [unpacked(x, 8).astype(np.int64).reshape(2, 6, -1) for x in rows.column("sums").to_pylist()]
    sums = np.concatenate(parts, axis=2) if parts else np.zeros((2, 6, size), dtype=np.int64)
    return [HalfModel.of(half[:5], half[5, :4]) for half in sums]


def _score(pairs: DataFrame, texts: DataFrame, vocabulary: Vocabulary, share: float, parts: int) -> DataFrame:
    models = half_models(pairs, vocabulary)
    known, known_counts = frequent_keys(pairs, share)
    bits = 2 * vocabulary.token_bits

    def log_sums(keys: np.ndarray, owner: np.ndarray, keyed: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum of log probabilities for each owner. The last bit of an owner's
        number is its half; ``keyed`` and ``counts`` are known pairs."""
        sums = np.zeros(int(owner.max(initial=0)) + 1)
        # In pieces, so that the temporary arrays stay small.
        for low in range(0, len(keys), CHUNK):
            some, of = keys[low : low + CHUNK], owner[low : low + CHUNK]
            n = np.zeros((len(some), 2), dtype=np.int64)
            if len(keyed):
                at = np.minimum(np.searchsorted(keyed, some), len(keyed) - 1)
                n = np.where((keyed[at] == some)[:, None], counts[at], 0)
            first, second = vocabulary.both(some)
            logs = np.zeros(len(some))
            for half, model in enumerate(models):
                own = of & 1 == half
                logs[own] = model.log_probability(first[own], second[own], n[own, half]) - vocabulary.cost[second[own]]
            sums += np.bincount(of, weights=logs, minlength=len(sums))
        return sums

    ask = "part int, block bigint, keys binary, owners binary, texts binary, sums binary, sizes binary"
    columns = [x.split()[0] for x in ask.split(", ")]
    asked = pa.schema([("part", pa.int32()), ("block", pa.int64()), *((c, pa.binary()) for c in columns[2:])])

    def request(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(held: list, number: int) -> pa.RecordBatch:
            """One row for each range with the pairs to look up there. One more has
            the documents with what is known of them already."""
            sizes = np.concatenate([s for *_, s in held])
            starts = np.cumsum([0, *(len(s) for *_, s in held)])
            half = np.concatenate([h for _, _, _, h, _ in held])
            keys = np.concatenate([k for _, k, *_ in held])
            owner = np.concatenate([o + start for (_, _, o, *_), start in zip(held, starts)])
            owner = 2 * owner + half[owner]
            order = np.argsort(keys)
            keys, owner = keys[order], owner[order]
            # Both are sorted, so no table of them is needed.
            here = known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys if len(known) else np.zeros(len(keys), dtype=bool)
            sums = np.zeros(2 * len(sizes) + 2)
            found = log_sums(keys[here], owner[here], known, known_counts)
            sums[: len(found)] = found
            place = TaskContext.get().partitionId() << 32 | number
            rows = [
                {
                    "part": place % parts, "block": place, "sizes": packed(sizes, 5),
                    "texts": np.concatenate([t for t, *_ in held]).tobytes(),
                    "sums": sums[2 * np.arange(len(sizes)) + half].tobytes(),
                }
            ]
            keys, owner = keys[~here], owner[~here]
            for part, at in key_ranges(keys, bits, parts):
                rows.append({"part": part, "block": place, "keys": packed_keys(keys[at]), "owners": packed(owner[at], 4)})
            return pa.RecordBatch.from_pylist(rows, schema=asked)

        held, n, number = [], 0, 0
        for batch in batches:
            text_keys = batch.column("text_key").to_numpy()
            for run in runs(batch.column("text")):
                found = words(run)
                keys, owner = vocabulary.pairs(run, found)
                sizes = np.bincount(owner, minlength=len(run))
                held.append((text_keys[run.row : run.row + len(run)], keys, owner, halves(found), sizes))
                n += len(keys) + len(run)
                if n >= BLOCK_WORDS:
                    yield block(held, number)
                    held, n, number = [], 0, number + 1
        if held:
            yield block(held, number)

    def answer(requests: pa.Table, counted: pa.Table) -> pa.Table:
        found = [x for batch in counted.to_batches() for x in _decoded(batch)]
        keyed, counts = found[0] if found else (np.zeros(0, np.uint64), np.zeros((0, 2), np.int64))
        rows = []
        for row in requests.to_pylist():
            if row["keys"] is not None:
                owner = unpacked(row["owners"], 4).astype(np.int64)
                sums = log_sums(unpacked_keys(row["keys"]), owner, keyed, counts)
                own = np.flatnonzero(sums)
                row |= {"keys": None, "owners": packed(own // 2, 4), "sums": sums[own].astype(np.float32).tobytes()}
            rows.append(row)
        return pa.Table.from_pylist(rows, schema=asked)

    def finish(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        own = next(row for row in rows if row["texts"] is not None)
        sums, sizes = np.frombuffer(own["sums"]).copy(), unpacked(own["sizes"], 5)
        for row in rows:
            if row["texts"] is None:
                sums[unpacked(row["owners"], 4).astype(np.int64)] += np.frombuffer(row["sums"], dtype=np.float32)
        filled = sizes > 0
        return pa.table(
            {
                "text_key": np.frombuffer(own["texts"], dtype=np.int64)[filled],
                "log_perplexity": -sums[filled] / sizes[filled],
            }
        )

    return (
        texts.mapInArrow(request, ask)
        .groupBy("part")
        .cogroup(pairs.groupBy("part"))
        .applyInArrow(answer, ask)
        .groupBy("block")
        .applyInArrow(finish, "text_key bigint, log_perplexity double")
    )


def log_perplexities(docs: DataFrame, share: float = SHARE) -> DataFrame:
    """``(text_key, log_perplexity)`` of every different text of two words or more."""
    texts = docs.select(text_key(F.col("text")).alias("text_key"), F.col("text").cast("binary").alias("text"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def every_word(run: Run) -> tuple[np.ndarray, np.ndarray]:
        keys = word_keys(run, words(run))
        return keys, np.zeros(len(keys), dtype=np.int64)

    counted = count_keys(texts, every_word, WORD_BITS, tasks, "word-counts")
    vocabulary = Vocabulary.of(frequent_keys(counted, share)[0], shape_sizes(counted))
    n_words = counted.agg(F.sum("total")).first()[0] or 0
    parts = max(tasks, -(-n_words // RANGE_WORDS))

    def pair_keys(run: Run) -> tuple[np.ndarray, np.ndarray]:
        found = words(run)
        keys, owner = vocabulary.pairs(run, found)
        return keys, halves(found)[owner]

    pairs = count_keys(texts, pair_keys, 2 * vocabulary.token_bits, parts, "pair-counts")
    return _score(pairs, texts, vocabulary, share, parts).groupBy("text_key").agg(
        F.first("log_perplexity").alias("log_perplexity")
    )
