"""Near-duplicates by SimHash: texts whose fingerprints differ in few bits.

A fingerprint has a bit set if more than half of the text's word shingles have it set in
their XXH64 hash. Fingerprints link at up to ``MAX_BITS`` differing bits, and linked ones
form classes.

Cut into ``MAX_BITS + 2`` pieces, two linked fingerprints agree in two of them. So there
is one order for every two pieces: they come first, and the fingerprints are sorted by the
Gray rank of their bits in that order, which puts those with few differences next to each
other. Spark sorts all orders into ranges. Within a range, those that agree in the leading
pieces are searched by an index of ``FANOUT`` nodes under each node. A node keeps the bits
that all fingerprints below it share, without those that its parent has already. On the
way down the differences add up, and a whole group is left out once they exceed the limit.

Groups that don't fit one index, or that lie on the border of two ranges, are searched
across indexes too. Only fingerprints outside the group's largest class so far are looked
up there, since links within a class add nothing.

Edge cases: a text of fewer words than a shingle is one shingle; null texts and texts
without words have the fingerprint zero, which links like any other; a class is named by
its smallest ``doc_id``; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.components import connected_components
from wordloom.llm.packing import first_of_each
from wordloom.llm.tables import small_batches, stored, text_key
from wordloom.llm.words import runs
from wordloom.operators.joins import materialized, small_side

SHINGLE_WORDS = 3
MAX_BITS = 3

# Fingerprints in one index, nodes below a node, and the comparisons made at a time.
INDEX_SIZE = 2048
FANOUT = 16
AT_ONCE = 2_000_000

_SEED = 42


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - size + 1, 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[min(size, len(words)) - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in spans], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for low in range(0, n, 1 << 16):
        part = hashes[low : low + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * counts > n).tolist())


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, text_key, fingerprint)`` of every document, as a signed whole number."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(2)):
                found = np.array([fingerprint(run.text(i), size) for i in range(len(run))], dtype=np.uint64)
                rows = batch.slice(run.row, len(run)).columns[:2]
                yield pa.RecordBatch.from_arrays(
                    [*rows, pa.array(found.view(np.int64))], names=["doc_id", "text_key", "fingerprint"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key(F.col("text")), F.col("text").cast("binary")).mapInArrow(
        describe, f"doc_id {kind}, text_key bigint, fingerprint bigint"
    )


def _orders(max_bits: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """For every two pieces: how many bits they have, and all pieces with these first,
    each as its lowest bit and its width."""
    borders = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    pieces = [(a, b - a) for a, b in zip(borders, borders[1:])]
    return [
        (a[1] + b[1], [a, b, *(x for x in pieces if x not in (a, b))]) for a, b in combinations(pieces, 2)
    ]


def _arranged(values: np.ndarray, order: list[tuple[int, int]]) -> np.ndarray:
    """The bits of ``values`` with the pieces in the given order, highest first."""
    out = np.zeros_like(values)
    for low, width in order:
        out = out << np.uint64(width) | values >> np.uint64(low) & np.uint64((1 << width) - 1)
    return out


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Places of the values in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ values >> np.uint64(shift)
    return values


class GrayIndex:
    """Sorted fingerprints in groups, below nodes that hold what each group shares."""

    def __init__(self, values: np.ndarray, group: np.ndarray) -> None:
        """``group`` numbers the groups from zero on, in the order of ``values``."""
        self.values = values
        first = first_of_each(group)
        place = np.arange(len(values)) - first[group]
        masks, patterns, starts = [np.full(len(values), ~np.uint64(0))], [values], [np.arange(len(values))]
        step = 1
        while len(starts[-1]) > len(first):
            step *= FANOUT
            begins = np.flatnonzero((place % step == 0))
            every, some = np.bitwise_and.reduceat(values, begins), np.bitwise_or.reduceat(values, begins)
            masks.append(~(every ^ some))
            patterns.append(every)
            starts.append(begins)
        self.levels = []
        above = None
        for mask, pattern, begins in reversed(list(zip(masks, patterns, starts))):
            residual = mask if above is None else mask & ~masks_above[np.searchsorted(above, begins, side="right") - 1]
            self.levels.append((residual, pattern, begins))
            above, masks_above = begins, mask

    def near(self, queries: np.ndarray, group: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of places in ``queries`` and in the index with at most ``max_bits`` differences, for
        queries that belong to the given groups."""
        sizes = np.diff(np.append(self.levels[0][2], len(self.values)))[group]
        slices = np.cumsum(sizes) // AT_ONCE
        borders = first_of_each(slices)
        for low, high in zip(borders, [*borders[1:], len(queries)]):
            query, node = np.arange(low, high), group[low:high]
            differing = np.zeros(high - low, dtype=np.uint8)
            for depth, (mask, pattern, begins) in enumerate(self.levels):
                if depth:
                    above = np.append(self.levels[depth - 1][2], len(self.values))
                    children = np.searchsorted(begins, above)
                    width = np.diff(children)[node]
                    at = np.repeat(np.arange(len(query)), width)
                    node = np.arange(len(at)) - np.repeat(np.cumsum(width) - width, width) + children[node[at]]
                    query, differing = query[at], differing[at]
                differing = differing + np.bitwise_count((queries[query] ^ pattern[node]) & mask[node])
                kept = differing <= max_bits
                query, node, differing = query[kept], node[kept], differing[kept]
            yield query, node


def _hooked(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the classes of each ``a`` and ``b``; a label is a member's index."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            return label
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]


def _linked(index: GrayIndex, queries: np.ndarray, group: np.ndarray, max_bits: int) -> np.ndarray:
    """For every fingerprint of an index that ``queries`` repeats, the first one of its class."""
    label = np.arange(len(queries))
    for a, b in index.near(queries, group, max_bits):
        label = _hooked(label, a, b)
    return label


_FOUND = "a bigint, b bigint, place int, head bigint, part bigint"


def _sorted_orders(values: DataFrame, orders: list) -> DataFrame:
    """``(place, rank, a)``: every fingerprint ``a`` in all orders, each sorted by Gray
    rank over the tasks."""

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for place, (_, order) in enumerate(orders):
                # Spark sorts signed numbers.
                rank = gray_rank(_arranged(own.view(np.uint64), order)) ^ np.uint64(1 << 63)
                yield pa.RecordBatch.from_pydict(
                    {"place": np.full(len(own), place, dtype=np.int32), "rank": rank.view(np.int64), "a": own}
                )

    arranged = values.mapInArrow(arrange, "place int, rank bigint, a bigint")
    return arranged.repartitionByRange("place", "rank").sortWithinPartitions("place", "rank")


def _search_ranges(arranged: DataFrame, orders: list, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that span the classes within each index, and, with ``place``,
    ``head`` and ``part``, the members of groups that another index may continue."""
    head_bits = np.array([bits for bits, _ in orders], dtype=np.uint64)

    def search(place: np.ndarray, rank: np.ndarray, own: np.ndarray, part: int) -> Iterator[pa.RecordBatch]:
        rank = rank.view(np.uint64) ^ np.uint64(1 << 63)
        values = rank ^ rank >> np.uint64(1)
        head = values >> (np.uint64(64) - head_bits[place])
        new = np.ones(len(values), dtype=bool)
        new[1:] = (head[1:] != head[:-1]) | (place[1:] != place[:-1])
        group = np.cumsum(new) - 1
        several = np.flatnonzero(np.bincount(group)[group] > 1)
        if len(several):
            groups = np.unique(group[several], return_inverse=True)[1]
            label = _linked(GrayIndex(values[several], groups), values[several], groups, max_bits)
            linked = np.flatnonzero(label != np.arange(len(label)))
            yield _rows(a=own[several[linked]], b=own[several[label[linked]]])
        edge = np.flatnonzero((group == 0) | (group == group[-1]))
        yield _rows(a=own[edge], place=place[edge], head=head[edge].view(np.int64), part=np.full(len(edge), part))

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, n = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            while n >= INDEX_SIZE:
                rows = pa.Table.from_batches(held)
                yield from search(*(c.to_numpy() for c in rows[:INDEX_SIZE].columns), part)
                held, n, part = rows[INDEX_SIZE:].to_batches(), n - INDEX_SIZE, part + 1
        if n:
            yield from search(*(c.to_numpy() for c in pa.Table.from_batches(held).columns), part)

    return arranged.mapInArrow(stream, _FOUND)


def _rows(**columns: np.ndarray) -> pa.RecordBatch:
    kinds = {"a": pa.int64(), "b": pa.int64(), "place": pa.int32(), "head": pa.int64(), "part": pa.int64()}
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[c], k) if c in columns else pa.nulls(len(columns["a"]), k) for c, k in kinds.items()],
        names=list(kinds),
    )


def _search_across(edges: DataFrame, classes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between different indexes of the same group, for fingerprints
    outside the group's largest class."""
    key = ["place", "head"]
    split = edges.groupBy(*key).agg(F.min("part").alias("first"), F.max("part").alias("last")).filter("first < last")
    members = edges.join(small_side(split.select(*key), materialize=True), key)
    members = stored(
        members.join(classes.withColumnRenamed("node", "a"), "a", "left").withColumn("component", F.coalesce("component", "a")),
        "split-groups",
    )
    main = (
        members.groupBy(*key, "component").count()
        .groupBy(*key).agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    )
    open_ones = members.join(main, key).filter("component != main").select(*key, F.col("part").alias("asking"), "a")
    parts = members.select(*key, "part").distinct()
    # An index and the open fingerprints of one other index make a group.
    pairs = materialized(open_ones.select(*key, "asking").distinct().join(parts, key).filter("asking != part"))
    columns = [*key, "asking", "part", "a", "query"]
    asked = open_ones.join(pairs, [*key, "asking"]).withColumn("query", F.lit(True)).select(columns)
    known = members.select(*key, "part", "a").join(pairs, [*key, "part"]).withColumn("query", F.lit(False)).select(columns)

    def compare(group: pa.Table) -> pa.Table:
        is_query = group.column("query").to_numpy()
        own = group.column("a").to_numpy().view(np.uint64)
        queries, values = own[is_query], own[~is_query]
        values = values[np.argsort(gray_rank(values))]
        found = [(queries[:0], values[:0])]
        if len(values):
            index = GrayIndex(values, np.zeros(len(values), dtype=np.int64))
            for a, b in index.near(queries, np.zeros(len(queries), dtype=np.int64), max_bits):
                found.append((queries[a], values[b]))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
        return pa.table({"a": a, "b": b})

    return asked.unionAll(known).groupBy(*key, "asking", "part").applyInArrow(compare, "a bigint, b bigint")


def near_duplicate_classes(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, text_key, fingerprint, component_id)`` of every row of ``docs``; the
    fingerprint is written as 16 hex digits."""
    small_batches(docs.sparkSession)
    nodes = stored(fingerprints(docs, size), "fingerprints")
    named = materialized(nodes.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    orders = _orders(max_bits)
    found = stored(_search_ranges(_sorted_orders(named.select("fingerprint"), orders), orders, max_bits), "fingerprint-links")
    classes = materialized(connected_components(found.filter("b IS NOT NULL").select("a", "b")))
    across = materialized(_search_across(found.filter("b IS NULL").drop("b"), classes, max_bits).distinct())
    if across.limit(1).count():
        links = across.unionAll(classes.select(F.col("node").alias("a"), F.col("component").alias("b")))
        classes = materialized(connected_components(links))
    classes = classes.select(F.col("node").alias("fingerprint"), "component")
    joined = named.join(small_side(classes), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    by_fingerprint = small_side(joined.join(least, "component").select("fingerprint", "component_id"), materialize=True)
    return nodes.join(by_fingerprint, "fingerprint").select(
        "doc_id", "text_key",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
