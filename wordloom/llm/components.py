"""Connected components of a graph given as links between 64-bit node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.joins import materialized


def _stars(links: DataFrame) -> DataFrame:
    """One round: every node's larger neighbours, then its smaller ones, are
    linked to the smallest node next to it. Links go from ``a`` down to ``b``."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    large = (
        both.filter("b > a")
        .join(least, "a")
        .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        .distinct()
    )
    below = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(below, "a")
    return (
        small.filter("b != m")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .unionAll(below.select("a", F.col("m").alias("b")))
        .distinct()
    )


def _settled(links: DataFrame) -> bool:
    """True if every node has one link, to a node that has none further down."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionAll(
        links.select(F.col("b").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up"))
    )
    open_nodes = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).filter("down + up > 1")
    return open_nodes.agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every linked node; a component is named by its
    smallest node. ``links`` has the columns ``a`` and ``b``.

    Links are drawn to the smallest neighbour until each component is a star
    around its smallest node, which takes few rounds even for long chains. A node with very many neighbours
    costs one partial minimum per task and an equi-join that can be split.
    Every round is written to the checkpoint folder.
    """
    links = materialized(
        links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while not _settled(links):
        links = materialized(_stars(links))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
