"""Versioned tables published whole.

A snapshot root holds one folder per version plus a small commit log::

    <root>/v=00000000000000000003/   the table of version 3
    <root>/_commits/                 (version, path) rows, appended after a
                                     version's write job has finished

A version becomes visible only when its commit row exists, and the commit row
is written after the table itself, so readers see either the previous or the
new version and never a partly written one. Writing a version again (a retry
of the same refresh) goes to its own folder; readers then take one of the
complete copies of that version, which hold the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.sources import fs


def _commits(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version, or None for an empty root."""
    if not fs.exists(spark, _commits(root)):
        return None
    row = spark.read.parquet(_commits(root)).agg(F.max("version").alias("v")).first()
    return None if row is None or row.v is None else int(row.v)


def publish(spark: SparkSession, table: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``table`` as a new version below ``root`` and commit it."""
    if version is None:
        current = latest_version(spark, root)
        version = 0 if current is None else current + 1
    path = f"{root.rstrip('/')}/v={version:020d}-{uuid.uuid4().hex[:8]}"
    table.write.mode("errorifexists").parquet(path)
    spark.createDataFrame([(version, path)], "version bigint, path string").write.mode(
        "append"
    ).parquet(_commits(root))
    return version


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The table of ``version`` (default: the latest committed one)."""
    if not fs.exists(spark, _commits(root)):
        raise FileNotFoundError(f"nothing published below {root}")
    commits = spark.read.parquet(_commits(root))
    if version is None:
        version = latest_version(spark, root)
    row = (
        commits.filter(F.col("version") == version)
        .orderBy("path")
        .select("path")
        .first()
    )
    if row is None:
        raise FileNotFoundError(f"version {version} is not published below {root}")
    return spark.read.parquet(row.path)


def version_rows(spark: SparkSession, root: str) -> DataFrame:
    """``(version, n_rows)`` of every committed version, as its readers find it."""
    if not fs.exists(spark, _commits(root)):
        return spark.createDataFrame([], "version bigint, n_rows bigint")
    copies = spark.read.parquet(_commits(root)).groupBy("version").agg(F.min("path").alias("path"))
    counted = [(r.version, spark.read.parquet(r.path).count()) for r in copies.collect()]
    return spark.createDataFrame(counted, "version bigint, n_rows bigint")
