"""Merkle manifest of a dataset: one digest for all documents, and a proof for each.

The documents of a source are the leaves of its tree, in the order of their ids. Up to
``ARITY`` consecutive nodes become one, until one is left; the last ones of the sources
are joined in the same way. Any change of any document changes the root, and a document
can be checked with the few digests next to its path.

Builders work on aligned runs of ``BLOCK`` leaves, so their subtrees are whole nodes of
the tree. Each appends its nodes to a log at the moment they are complete, children
before parents. The place of any node in the log follows from the sizes of the subtrees
before it, so nothing but the digests is stored, and proofs read their siblings by place.
The roots of the blocks are the leaves of the next tier, as often as needed.

Digests are SHA-256 over the joined parts, in lower-case hex, and so is what they join.

Edge cases: null values are told apart from empty ones; documents without a source have
a tree of their own, which comes first; documents with equal ids stand in the order of
their digests; a lone document is its source's root; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.tables import small_batches, stored
from wordloom.operators.joins import materialized, small_side

ARITY = 3
BLOCK_LEVELS = 7
BLOCK = ARITY**BLOCK_LEVELS


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def record_digest(*columns: str | Column) -> Column:
    """Digest of a row: every value with its length before it, so that no two rows read alike."""

    def part(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes over ``leaves`` up to ``levels``, in the order in which they are complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def append(node: str, level: int) -> None:
        log.append(node)
        waiting[level].append(node)

    def join(level: int) -> None:
        node = digest("".join(waiting[level]))
        waiting[level].clear()
        append(node, level + 1)

    for leaf in leaves:
        append(leaf, 0)
        level = 0
        while level < levels and len(waiting[level]) == ARITY:
            join(level)
            level += 1
    for level in range(levels):
        if waiting[level]:
            join(level)
    return log


def log_place(level: int, index: int, n_leaves: int, levels: int) -> int:
    """Where the log of ``n_leaves`` has the node ``index`` of ``level``."""

    def parents(leaves: int) -> int:
        return sum(leaves // ARITY**k for k in range(1, levels + 1))

    width = ARITY**level
    last = (index + 1) * width - 1
    if last < n_leaves:
        return last + parents(last) + level
    # An unfilled node is complete only after all filled ones and those below it.
    return n_leaves + parents(n_leaves) + sum(n_leaves % ARITY**k != 0 for k in range(1, level))


def tree_levels(n_leaves: int) -> int:
    levels = 0
    while ARITY**levels < n_leaves:
        levels += 1
    return levels


def sibling_path(log: str, index: int, n_leaves: int, levels: int) -> list[tuple[int, str]]:
    """For every level from the leaf up: how many siblings stand before the node, and
    the digests of all its siblings. ``log`` has 64 characters for each node."""
    path = []
    for level in range(levels):
        width = -(-n_leaves // ARITY**level)
        first = index - index % ARITY
        siblings = [k for k in range(first, min(first + ARITY, width)) if k != index]
        places = [64 * log_place(level, k, n_leaves, levels) for k in siblings]
        path.append((index - first, "".join(log[p : p + 64] for p in places)))
        index //= ARITY
    return path


def fold(node: str, path: list[tuple[int, str]]) -> str:
    """The root that ``node`` and its siblings lead to."""
    for before, siblings in path:
        node = digest(siblings[: 64 * before] + node + siblings[64 * before :])
    return node


def _ranked(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, their place within their tree, and ``n``, the tree's size.

    Rows are sorted into ranges, and a range only needs to know how many rows of its
    trees the ranges before it have. So a tree may be spread over any number of tasks.
    """
    sorted_rows = stored(
        rows.repartitionByRange(tree, *order)
        .sortWithinPartitions(tree, *order)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_range", F.spark_partition_id()),
        "sorted-leaves",
    )
    own = Window.partitionBy("_tree")
    ranges = (
        sorted_rows.groupBy(F.col(tree).alias("_tree"), F.col("_range").alias("_part"))
        .agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
        .withColumn("n", F.sum("_rows").over(own))
        .withColumn("_before", F.sum("_rows").over(own.orderBy("_part")) - F.col("_rows"))
    )
    here = sorted_rows[tree].eqNullSafe(F.col("_tree")) & (F.col("_range") == F.col("_part"))
    return (
        sorted_rows.join(small_side(ranges, materialize=True), here)
        .withColumn("at", F.col("_row") - F.col("_first") + F.col("_before"))
        .select(*rows.columns, "at", "n")
    )


_TIER = "tree string, n bigint, block bigint, log string, ids array<string>, root string"


def _tier(leaves: DataFrame) -> DataFrame:
    """One row for each aligned block of ``(tree, n, at, node, id)``, with its log."""

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        n = group.column("n")[0].as_py()
        levels = BLOCK_LEVELS if n > BLOCK else tree_levels(n)
        log = append_log(group.column("node").to_pylist(), levels)
        return pa.table(
            {
                "tree": group.column("tree")[:1],
                "n": pa.array([n], pa.int64()),
                "block": pa.array([group.column("at")[0].as_py() // BLOCK], pa.int64()),
                "log": ["".join(log)],
                "ids": pa.array([group.column("id").to_pylist()], pa.list_(pa.string())),
                "root": [log[-1]],
            }
        )

    placed = leaves.withColumn("block", F.floor(F.col("at") / BLOCK))
    return placed.groupBy("tree", "block").applyInArrow(build, _TIER)


def _tiers(leaves: DataFrame, label: str) -> list[DataFrame]:
    """Tiers of blocks up to the one where every tree has a single block."""
    tiers = [stored(_tier(leaves), label)]
    while tiers[-1].filter(F.col("n") > BLOCK).limit(1).count():
        below = tiers[-1].filter(F.col("n") > BLOCK)
        roots = below.select(
            "tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("at"), F.col("root").alias("node"), F.lit(None).cast("string").alias("id")
        )
        tiers.append(stored(_tier(roots), label))
    return tiers


_PATH = "array<struct<before:int,siblings:string>>"


def _block_paths(batch: pa.RecordBatch) -> Iterator[tuple[dict, int, str, list]]:
    """Every leaf of every block: the row, the leaf's place, its digest and its whole path."""
    for row in batch.to_pylist():
        first = row["block"] * BLOCK
        n = min(row["n"] - first, BLOCK)
        levels = BLOCK_LEVELS if row["n"] > BLOCK else tree_levels(n)
        above = [(x["before"], x["siblings"]) for x in row["above"] or []]
        for k in range(n):
            start = 64 * log_place(0, k, n, levels)
            yield row, k, row["log"][start : start + 64], sibling_path(row["log"], k, n, levels) + above


def _paths(tier: DataFrame) -> DataFrame:
    """``(tree, at, id, path)`` of every leaf of a tier whose blocks have ``above``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema(
            [
                ("_tree", pa.string()), ("_at", pa.int64()), ("_id", pa.string()),
                ("_above", pa.list_(pa.struct([("before", pa.int32()), ("siblings", pa.string())]))),
            ]
        )
        for batch in batches:
            rows = [
                {
                    "_tree": row["tree"], "_at": row["block"] * BLOCK + k, "_id": row["ids"][k],
                    "_above": [{"before": b, "siblings": s} for b, s in path],
                }
                for row, k, _, path in _block_paths(batch)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    return tier.mapInArrow(extract, f"_tree string, _at bigint, _id string, _above {_PATH}")


def _topmost(tiers: list[DataFrame], above: DataFrame | None) -> DataFrame:
    """The lowest tier with ``above``, what lies over each block, from the top down.
    ``above`` has that of whole trees."""
    down = None
    for tier in reversed(tiers):
        single = tier.filter(F.col("n") <= BLOCK)
        if above is None:
            single = single.withColumn("above", F.lit(None).cast(_PATH))
        else:
            single = single.join(above, F.col("tree").eqNullSafe(F.col("_tree"))).withColumn("above", F.col("_above"))
        columns = [*tier.columns, "above"]
        joined = single.select(columns)
        if down is not None:
            inner = tier.filter(F.col("n") > BLOCK).join(
                small_side(_paths(down), materialize=True), F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_at"))
            )
            joined = joined.unionAll(inner.withColumn("above", F.col("_above")).select(columns))
        down = joined
    return down


def _folded(batch: pa.RecordBatch) -> Iterator[tuple]:
    """``(id, leaf, subroot, root, proof, folded_root)`` of every document of the blocks.
    Each is folded along its own path, changed or not; ``root`` is that of the built tree."""
    for row, k, leaf, path in _block_paths(batch):
        found, has_id, doc_id = row["ids"][k].partition("/")
        proof = digest("".join(siblings for _, siblings in path))
        yield doc_id if has_id else None, leaf, row["subroot"], row["manifest_root"], proof, fold(found or leaf, path)


def check_documents(leaves: DataFrame) -> DataFrame:
    """Builds the manifest of ``(source, doc_id, leaf, found)`` and checks ``found``, the
    digest that each document has now, against it.

    Returns ``(doc_id, leaf, subroot, root, proof, folded_root, verified)``: ``proof`` is
    the digest of all siblings up to the root, and ``folded_root`` what they make of
    ``found``.
    """
    small_batches(leaves.sparkSession)
    kind = leaves.schema["doc_id"].dataType.simpleString()
    ranked = _ranked(leaves.select("source", "doc_id", "leaf", "found"), "source", ["doc_id", "leaf"])
    # What a document has now travels with its id, but only if it has changed.
    changed = F.when(F.col("found") != F.col("leaf"), F.col("found")).otherwise("")
    carried = F.concat_ws("/", changed, F.col("doc_id").cast("string"))
    tiers = _tiers(ranked.select(F.col("source").alias("tree"), "n", "at", F.col("leaf").alias("node"), carried.alias("id")), "document-tiers")
    subroots = tiers[0].filter(F.col("n") <= BLOCK).select("tree", "root")
    for tier in tiers[1:]:
        subroots = subroots.unionAll(tier.filter(F.col("n") <= BLOCK).select("tree", "root"))
    # A tree may be null, so the sources are kept by a name that is not.
    named = materialized(subroots.select("tree", "root", F.lit("").alias("all")))
    sources = _ranked(named, "all", ["tree"]).select(
        F.col("all").alias("tree"), "n", "at", F.col("root").alias("node"), F.col("tree").alias("id")
    )
    source_tiers = _tiers(sources, "source-tiers")
    source_paths = _paths(_topmost(source_tiers, None)).select(F.col("_id").alias("_tree"), "_above")
    lowest = _topmost(tiers, small_side(source_paths, materialize=True))
    whole = small_side(named.select(F.col("tree").alias("_tree"), F.col("root").alias("subroot")), materialize=True)
    lowest = lowest.join(whole, F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree", "root")
    # The last tier over the sources is one block, whose root is that of the manifest.
    lowest = lowest.crossJoin(F.broadcast(source_tiers[-1].select(F.col("root").alias("manifest_root"))))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "leaf", "subroot", "root", "proof", "folded_root"]
        for batch in batches:
            rows = list(_folded(batch))
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names=names)

    checked = lowest.mapInArrow(check, "id string, leaf string, subroot string, root string, proof string, folded_root string")
    return checked.select(
        F.col("id").cast(kind).alias("doc_id"), "leaf", "subroot", "root", "proof", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
