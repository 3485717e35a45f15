"""Near-duplicate documents: an exact Jaccard join in metric space.

A document is the set of its distinct word shingles (A-Z lower-cased; a shorter
text is one shingle). Two documents link if their sets' Jaccard similarity is at
least ``THRESHOLD``, and linked documents form classes. Jaccard distance is a
metric, and the join uses it on three levels:

1. Single shingles are the first pivots. A document is nearer to a set of one of
   its own shingles than to any other, so it belongs to its shingles' regions;
   the boundary that exactness needs is its rarest ``n - ceil(t n) + 1`` shingles
   for a threshold ``t``, since two linked documents share one of those. Regions
   that share a document join up. Equal sets are one node from here on.
2. A region of more than ``LEAF`` documents is split: some of its documents become
   pivots, and every document joins the Voronoi cell of the nearest one. What links
   to a pivot is in its class. Only documents outside the region's main class are
   still open; the triangle inequality says which other cells can hold a link of
   theirs, and they are copied to those. Cells are split again in the same way.
3. Small regions compare all their sets and return links that span each class.

Rare means in few documents, counted exactly, so passages that many documents
share don't bring them together. Shingles that are common within single tasks
are counted there first; the most common (at most ``MAX_COMMON``) stand at the end
of the order and don't travel. Which ones these are only affects speed.

Edge cases: documents without words have no shingles and link with nothing, not
even each other; a class is named by its smallest ``doc_id``; repeated rows are
linked; rows without an id take part and are named by the others of their class.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.components import connected_components
from wordloom.llm.packing import first_of_each, key_ranges, packed, packed_keys, unpacked, unpacked_keys
from wordloom.llm.tables import small_batches, stored, text_key
from wordloom.llm.words import Run, mixed, runs, windows, words
from wordloom.operators.joins import small_side

SHINGLE_WORDS = 5

# Similarity in hundredths, so that set sizes are compared as whole numbers.
THRESHOLD = 80

# Documents that one task compares with each other, and pivots of a larger region.
LEAF = 256
PIVOTS = 32

# Shingles in one range of hashes, which is in memory at a time, and the bits of a
# shingle's hash that travel.
RANGE_SHINGLES = 3_000_000
KEY_BITS = 44

# Shingles that a task looks at together when it counts common ones, how often
# one must occur among them, and how many of all are kept.
COUNT_BLOCK = 1_000_000
LEAST_COMMON = 3
MAX_COMMON = 300_000


def shingle_lists(run: Run, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shingles of a run's documents, repeats included, and the index of
    every document's first one."""
    found = words(run)
    hashes, first = windows(found, size)
    counts = found.counts()
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = np.empty(len(short), dtype=np.uint64)
        for k, i in enumerate(short):
            own = found.hashes[found.first[i] : found.first[i + 1]]
            whole[k] = xxhash.xxh3_64_intdigest(own.tobytes())
        hashes = np.insert(hashes, first[short], mixed(whole))
        extra = np.zeros(len(first), dtype=np.int64)
        extra[short + 1] = 1
        first = first + np.cumsum(extra)
    return hashes, first


def _count_common(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def common(parts: list[np.ndarray]) -> pa.RecordBatch:
            block = np.sort(np.concatenate(parts))
            starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
            counts = np.diff(np.append(starts, len(block)))
            many = counts >= LEAST_COMMON
            return pa.RecordBatch.from_pydict({"shingle": block[starts[many]].view(np.int64), "n": counts[many]})

        parts, held = [], 0
        for batch in batches:
            for run in runs(batch.column(0)):
                parts.append(shingle_lists(run, size)[0])
                held += len(parts[-1])
                if held >= COUNT_BLOCK:
                    yield common(parts)
                    parts, held = [], 0
        if held:
            yield common(parts)

    return count


def common_shingles(docs: DataFrame, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles in order, and their counts."""
    counts = (
        docs.select(F.col("text").cast("binary"))
        .mapInArrow(_count_common(size), "shingle bigint, n bigint")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle")
        .limit(MAX_COMMON)
        .toArrow()
    )
    shingles = counts.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], counts.column("n").to_numpy()[order]


def _without_common(own: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A set's other shingles, and its common ones from the rarest on."""
    shingles, counts = common
    if not len(shingles):
        return own, own[:0]
    at = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
    known = shingles[at] == own
    there = own[known]
    return own[~known], there[np.lexsort((there, counts[at[known]]))]


def _boundary(n: int, threshold: int) -> int:
    """How many of its first shingles, in one order for all documents, a set of
    ``n`` must share one of with every set that it links to."""
    return n - -(-threshold * n // 100) + 1


def _keys(shingles: np.ndarray) -> np.ndarray:
    """The distinct short hashes of sorted shingles."""
    keys = shingles >> np.uint64(64 - KEY_BITS)
    return keys[first_of_each(keys)]


def _node(own: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(own.tobytes()) - 2**63


def document_nodes(docs: DataFrame, common: tuple, size: int, threshold: int) -> DataFrame:
    """``(doc_id, text_key, n_shingles, node, slack, tail)``: the hash of every
    document's set, null for an empty one, how many other shingles than the common
    ones lie outside its boundary, and the common ones inside."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(2)):
                hashes, first = shingle_lists(run, size)
                own = [np.unique(hashes[first[i] : first[i + 1]]) for i in range(len(run))]
                tails, slack = [], np.zeros(len(own), dtype=np.int64)
                for i, x in enumerate(own):
                    others, there = _without_common(x, common)
                    keys = _keys(others)
                    # Shingles with equal short hashes count once, so the boundary is as much wider.
                    slack[i] = len(keys) - _boundary(len(x), threshold) - (len(others) - len(keys))
                    tails.append(there[: max(-slack[i], 0)])
                ends = np.cumsum([0, *map(len, tails)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.slice(run.row, len(run)).columns[:2],
                        pa.array([len(x) for x in own], pa.int64()),
                        pa.array([_node(x) if len(x) else None for x in own], pa.int64()),
                        pa.array(slack),
                        pa.ListArray.from_arrays(ends, np.concatenate(tails).view(np.int64)),
                    ],
                    names=["doc_id", "text_key", "n_shingles", "node", "slack", "tail"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key(F.col("text")), F.col("text").cast("binary")).mapInArrow(
        describe,
        f"doc_id {kind}, text_key bigint, n_shingles bigint, node bigint, slack bigint, tail array<bigint>",
    )


def rare_shingles(docs: DataFrame, nodes: DataFrame, common: tuple, size: int) -> DataFrame:
    """``(node, shingle)``: shingles in the boundary of a node that other nodes have.

    Every shingle that isn't common is counted exactly. Tasks send the sets of a
    block of documents as packed arrays, one row for each range of hashes, and these
    ranges return what several nodes share, packed by node. Shingles of one node
    alone fill its boundary first: a document with many of them can't link to any
    other.
    """
    node_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shingles = nodes.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(node_parts, -(-n_shingles // RANGE_SHINGLES))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pack(held: dict[int, np.ndarray]) -> pa.RecordBatch:
            keys = np.concatenate(list(held.values()))
            owner = np.repeat(np.array(list(held), dtype=np.int64), [len(x) for x in held.values()])
            order = np.argsort(keys, kind="stable")
            keys, owner = keys[order], owner[order]
            rows = []
            for part, at in key_ranges(keys, KEY_BITS, parts):
                own, place = np.unique(owner[at], return_inverse=True)
                rows.append({"part": part, "keys": packed_keys(keys[at]), "nodes": own.tobytes(), "owners": packed(place, 4)})
            return pa.RecordBatch.from_pylist(rows, schema=sent)

        held, n = {}, 0
        for batch in batches:
            for run in runs(batch.column(0)):
                hashes, first = shingle_lists(run, size)
                for i in range(len(run)):
                    own = np.unique(hashes[first[i] : first[i + 1]])
                    node = _node(own)
                    if len(own) and node not in held:
                        held[node] = _keys(_without_common(own, common)[0])
                        n += len(held[node])
                if n >= COUNT_BLOCK:
                    yield pack(held)
                    held, n = {}, 0
        if n:
            yield pack(held)

    def share(group: pa.Table) -> pa.Table:
        keys = np.concatenate([unpacked_keys(x) for x in group.column("keys").to_pylist()])
        node = np.concatenate(
            [
                np.frombuffer(own, dtype=np.int64)[unpacked(place, 4).astype(np.int64)]
                for own, place in zip(group.column("nodes").to_pylist(), group.column("owners").to_pylist())
            ]
        )
        order = np.argsort(keys)
        keys, node = keys[order], node[order]
        several = np.zeros(len(keys), dtype=bool)
        same = keys[1:] == keys[:-1]
        several[1:] |= same
        several[:-1] |= same
        keys, node = keys[several], node[several]
        # Tasks may have sent equal sets, which are one node.
        order = np.lexsort((node, keys))
        keys, node = keys[order], node[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (node[1:] != node[:-1])
        keys, node = keys[new], node[new]
        counts = np.diff(np.append(first_of_each(keys), len(keys)))
        held = np.repeat(counts, counts)
        keys, node, held = keys[held > 1], node[held > 1], held[held > 1]
        target = node % node_parts
        order = np.lexsort((node, target))
        keys, node, held, target = keys[order], node[order], held[order], target[order]
        rows, starts = [], first_of_each(target)
        for low, high in zip(starts, [*starts[1:], len(target)]):
            first = first_of_each(node[low:high])
            rows.append(
                {
                    "part": int(target[low]), "keys": packed(keys[low:high], 6), "held": packed(held[low:high], 5),
                    "nodes": node[low:high][first].tobytes(), "sizes": packed(np.diff(np.append(first, high - low)), 4),
                }
            )
        return pa.Table.from_pylist(rows, schema=shared)

    def choose(group: pa.Table, known: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        if not rows:
            return pa.table({"node": pa.array([], pa.int64()), "shingle": pa.array([], pa.int64())})
        keys = np.concatenate([unpacked(x["keys"], 6) for x in rows]).astype(np.int64)
        held = np.concatenate([unpacked(x["held"], 5) for x in rows])
        node = np.concatenate(
            [np.repeat(np.frombuffer(x["nodes"], dtype=np.int64), unpacked(x["sizes"], 4).astype(np.int64)) for x in rows]
        )
        order = np.lexsort((keys, held, node))
        keys, node = keys[order], node[order]
        starts = first_of_each(node)
        counts = np.diff(np.append(starts, len(node)))
        place = np.arange(len(node)) - np.repeat(starts, counts)
        all_nodes = known.column("node").to_numpy()
        sorted_nodes = np.argsort(all_nodes)
        slack = known.column("slack").to_numpy()[sorted_nodes[np.searchsorted(all_nodes, node[starts], sorter=sorted_nodes)]]
        kept = place < np.repeat(counts - slack, counts)
        return pa.table({"node": node[kept], "shingle": keys[kept]})

    sent = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("keys", "nodes", "owners"))])
    shared = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("keys", "held", "nodes", "sizes"))])
    slacks = nodes.filter("node IS NOT NULL").groupBy("node").agg(F.first("slack").alias("slack"))
    return (
        docs.select(F.col("text").cast("binary"))
        .mapInArrow(collect, "part int, keys binary, nodes binary, owners binary")
        .groupBy("part")
        .applyInArrow(share, "part int, keys binary, held binary, nodes binary, sizes binary")
        .groupBy("part")
        .cogroup(slacks.withColumn("part", F.pmod("node", F.lit(node_parts)).cast("int")).groupBy("part"))
        .applyInArrow(choose, "node bigint, shingle bigint")
    )


def shared_regions(held: DataFrame) -> DataFrame:
    """``(node, region)`` of all nodes that share a shingle of their boundaries,
    from ``(node, shingle)``."""
    shared = small_side(
        held.groupBy("shingle")
        .agg(F.min("node").alias("least"), F.max("node").alias("most"))
        .filter("least < most")
        .select("shingle", "least"),
        materialize=True,
    )
    links = held.join(shared, "shingle").filter("node != least").select(F.col("node").alias("a"), F.col("least").alias("b"))
    return connected_components(links).withColumnRenamed("component", "region")


def member_sets(docs: DataFrame, nodes: DataFrame, regions: DataFrame, size: int) -> DataFrame:
    """``(region, node, shingles)``: the set of every node in a region, from one
    document that has it, as bytes of sorted 64-bit hashes."""
    chosen = small_side(
        nodes.join(regions, "node")
        .groupBy("node", "region")
        .agg(F.min(F.struct("doc_id")).alias("first"))
        .select("node", "region", F.col("first.doc_id").alias("_doc_id")),
        materialize=True,
    )

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(2)):
                hashes, first = shingle_lists(run, size)
                own = [np.unique(hashes[first[i] : first[i + 1]]) for i in range(len(run))]
                rows = batch.slice(run.row, len(run))
                # Documents that share an id may have other texts.
                same = pa.array([_node(x) == node for x, node in zip(own, rows.column(1).to_pylist())], pa.bool_())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array([x.tobytes() for x in own], pa.binary())],
                    names=["region", "node", "shingles"],
                ).filter(same)

    return (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(chosen, F.col("doc_id").eqNullSafe(F.col("_doc_id")))
        .select("region", "node", "text")
        .mapInArrow(collect, "region bigint, node bigint, shingles binary")
    )


def intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set on the left shares with each on the right."""
    every = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    element = np.cumsum(np.concatenate([[False], every[1:] != every[:-1]]))
    # Elements that only one set holds can't be shared.
    several = np.bincount(element)[element] > 1
    element, owner = element[several], owner[several]
    element = np.cumsum(np.concatenate([[False], element[1:] != element[:-1]])) if len(element) else element
    shared = np.zeros((len(left), len(right)), dtype=np.float32)
    step = 4096
    for low in range(0, int(element[-1]) + 1 if len(element) else 0, step):
        a, b = np.searchsorted(element, [low, low + step])
        holds = np.zeros((len(left) + len(right), step), dtype=np.float32)
        holds[owner[a:b], element[a:b] - low] = 1
        shared += holds[: len(left)] @ holds[len(left) :].T
    return shared.astype(np.int64)


def spanning(pairs: np.ndarray) -> list[tuple[int, int]]:
    """Enough of the given links to keep all of their components together."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for a, b in pairs.tolist():
        x, y = root(a), root(b)
        if x != y:
            parent[x] = y
            kept.append((a, b))
    return kept


def _sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype=np.uint64) for x in column.to_pylist()]


def _similar(shared: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: int) -> np.ndarray:
    return 100 * shared >= threshold * (left[:, None] + right[None, :] - shared)


def compare_all(members: DataFrame, threshold: int) -> DataFrame:
    """Links ``(a, b)`` that span the classes inside every region.

    Regions of more than ``LEAF`` documents are compared block by block.
    """
    sizes = small_side(
        members.groupBy("region").agg(F.ceil(F.count("*") / LEAF).cast("int").alias("blocks")), materialize=True
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # Block i meets block j in the group of both numbers, smaller one first.
    grouped = (
        members.join(sizes, "region")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("region", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "shingles")
    )

    def compare(group: pa.Table) -> pa.Table:
        nodes, sets = group.column("node").to_numpy(), _sets(group.column("shingles"))
        sizes = np.array([len(x) for x in sets])
        a, b = np.nonzero(np.triu(_similar(intersections(sets, sets), sizes, sizes, threshold), 1))
        links = spanning(np.stack([nodes[a], nodes[b]], axis=1))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return grouped.groupBy("region", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def _to_pivots(members: DataFrame, sizes: DataFrame, threshold: int) -> DataFrame:
    """``(region, node, pivots, distances, links)`` of every member: its distance
    to the region's pivots, and the pivots that it links to."""
    by_hash = Window.partitionBy("region").orderBy(F.xxhash64("node"), "node")
    large = members.join(sizes, "region")
    pivots = (
        large.withColumn("k", F.row_number().over(by_hash))
        .filter(F.col("k") <= PIVOTS)
        .select("region", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "node", "shingles", F.lit(True).alias("pivot"))
    )
    spread = large.select(
        "region", F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts")).cast("int").alias("part"),
        "node", "shingles", F.lit(False).alias("pivot"),
    )

    def measure(group: pa.Table) -> pa.Table:
        is_pivot = group.column("pivot").to_numpy()
        nodes, sets = group.column("node").to_numpy(), _sets(group.column("shingles"))
        at, rest = np.flatnonzero(is_pivot), np.flatnonzero(~is_pivot)
        at = at[np.argsort(nodes[at])]
        sizes = np.array([len(x) for x in sets])
        shared = intersections([sets[i] for i in rest], [sets[i] for i in at]) if len(rest) else np.zeros((0, len(at)), int)
        distance = 1 - shared / (sizes[rest][:, None] + sizes[at][None, :] - shared)
        linked = _similar(shared, sizes[rest], sizes[at], threshold)
        return pa.table(
            {
                "region": group.column("region").take(pa.array(rest)),
                "node": pa.array(nodes[rest], pa.int64()),
                "pivots": pa.array([nodes[at].tolist()] * len(rest), pa.list_(pa.int64())),
                "distances": pa.array(distance.tolist(), pa.list_(pa.float64())),
                "links": pa.array([nodes[at][row].tolist() for row in linked], pa.list_(pa.int64())),
            }
        )

    return spread.unionAll(pivots).groupBy("region", "part").applyInArrow(
        measure, "region bigint, node bigint, pivots array<bigint>, distances array<double>, links array<bigint>"
    )


def split_regions(members: DataFrame, sizes: DataFrame, threshold: int) -> tuple[DataFrame, DataFrame]:
    """Links to the pivots of large regions, and the Voronoi cells in which
    links may still be missing, as new regions."""
    measured = stored(_to_pivots(members, sizes, threshold), "pivot-distances")
    links = measured.select(F.col("node").alias("a"), F.explode("links").alias("b")).filter("a != b")
    classes = small_side(connected_components(links), materialize=True)
    placed = measured.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    nearest = F.array_min("distances")
    placed = placed.withColumns(
        {"away": nearest, "home": F.element_at("pivots", F.array_position("distances", nearest).cast("int"))}
    )
    main = (
        placed.groupBy("region", "component").count()
        .groupBy("region").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    )
    placed = stored(placed.join(main, "region").withColumn("open", F.col("component") != F.col("main")), "cells")
    radius = placed.groupBy("region", "home").agg(F.max("away").alias("radius"))
    # A link of an open document is at most 1 - threshold away from it, so it can
    # only be in a cell that reaches that near.
    reach = 1 - threshold / 100 + 1e-9
    visits = (
        placed.filter("open")
        .select("region", "node", F.explode(F.arrays_zip("pivots", "distances")).alias("to"))
        .select("region", "node", F.col("to.pivots").alias("home"), F.col("to.distances").alias("away"))
        .join(radius, ["region", "home"])
        .filter(F.col("away") <= F.col("radius") + reach)
        .select("region", "home", "node")
    )
    needed = visits.select("region", "home").distinct()
    cells = placed.select("region", "home", "node").join(needed, ["region", "home"]).unionAll(visits).distinct()
    cells = cells.select(F.col("region").alias("_region"), F.col("node").alias("_node"), F.xxhash64("region", "home").alias("cell"))
    inside = members.join(cells, (F.col("region") == F.col("_region")) & (F.col("node") == F.col("_node")))
    return links, inside.select(F.col("cell").alias("region"), "node", "shingles")


def near_duplicate_links(members: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Links ``(a, b)`` that span all classes of the given regions.

    Large regions are split until a split no longer pays: if the cells together
    would have as many documents as their regions, the regions are compared whole.
    """
    links, gains = [], True
    while gains:
        sizes = members.groupBy("region").agg(F.count("*").alias("n"))
        large = small_side(
            sizes.filter(F.col("n") > LEAF).select("region", "n", F.ceil(F.col("n") / LEAF).cast("int").alias("parts")),
            materialize=True,
        )
        before = large.agg(F.sum("n")).first()[0] or 0
        if not before:
            break
        links.append(compare_all(members.join(large, "region", "left_anti"), threshold))
        members = members.join(large, "region", "left_semi")
        found, cells = split_regions(members, large.drop("n"), threshold)
        cells = stored(cells, "cell-sets")
        gains = cells.count() < before
        if gains:
            links.append(found)
            members = cells
    links.append(compare_all(members, threshold))
    return reduce(DataFrame.unionAll, links)


def near_duplicate_classes(
    docs: DataFrame, size: int = SHINGLE_WORDS, threshold: int = THRESHOLD
) -> DataFrame:
    """``(doc_id, text_key, n_shingles, component_id)`` of every row of ``docs``."""
    small_batches(docs.sparkSession)
    common = common_shingles(docs, size)
    nodes = stored(document_nodes(docs, common, size, threshold), "shingle-sets")
    tails = nodes.filter("node IS NOT NULL").select("node", F.explode("tail").alias("shingle"))
    held = stored(rare_shingles(docs, nodes, common, size).unionAll(tails), "rare-shingles")
    regions = small_side(shared_regions(held), materialize=True)
    members = stored(member_sets(docs, nodes, regions, size).dropDuplicates(["region", "node"]), "member-sets")
    classes = small_side(connected_components(near_duplicate_links(members, threshold)), materialize=True)
    named = nodes.filter("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("least"))
    named = named.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Sets in a class with others get the smallest id of all of them.
    joint = small_side(
        named.join(classes.select("component").distinct(), "component", "left_semi")
        .groupBy("component").agg(F.min("least").alias("joint")),
        materialize=True,
    )
    named = named.join(joint, "component", "left").select("node", F.coalesce("joint", "least").alias("component_id"))
    return nodes.drop("tail", "slack").join(named, "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
