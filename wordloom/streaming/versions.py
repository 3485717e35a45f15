"""Publish the index of a growing corpus once per calendar month.

Input is a stream of listing rows in the order of ``listed_at``, as in
:mod:`wordloom.streaming.corpus`. Each micro-batch appends the counts and the
document names of its files, by month. A month ends when any row of a later month
arrives; then its version is published: the index of all files listed up to its end.
Months without a file have no version.

A file that arrives after its month was published belongs to the month that is open.
Which months are closed follows from the batches before, so a batch that runs again
after a stop files its rows alike, and publishes only the versions that are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordloom.operators import counting, weighting
from wordloom.operators.joins import materialized
from wordloom.plans.files import counts_by
from wordloom.sources import corpus, fs, snapshots
from wordloom.sources.partitions import write_batch

COUNTS_SCHEMA = "term string, doc string, month date, tf bigint, batch_id bigint"
NAMES_SCHEMA = "doc string, month date, batch_id bigint"
CLOCK_SCHEMA = "month date, batch_id bigint"


def _part(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _read(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    path = _part(root, name)
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _open_month(spark: SparkSession, root: str, before: int | None = None):
    """The latest month that any listing row has reached, in batches before ``before``."""
    clock = _read(spark, root, "clock", CLOCK_SCHEMA)
    if before is not None:
        clock = clock.filter(F.col("batch_id") < before)
    return clock.agg(F.max("month").alias("m")).first().m


def _months(spark: SparkSession, root: str) -> DataFrame:
    """``(version, month, n_docs)`` of all closed months in which files were listed."""
    first_seen = _read(spark, root, "names", NAMES_SCHEMA)
    listed = first_seen.select("month").distinct()
    new_docs = first_seen.groupBy("doc").agg(F.min("month").alias("month")).groupBy("month").agg(F.count("*").alias("n"))
    # One row per calendar month, so one task can number them.
    in_order = Window.orderBy("month")
    numbered = listed.join(new_docs, "month", "left").select(
        F.row_number().over(in_order).cast("bigint").alias("version"),
        "month",
        F.coalesce(F.sum("n").over(in_order), F.lit(0)).cast("bigint").alias("n_docs"),
    )
    return numbered.filter(F.col("month") < F.lit(_open_month(spark, root)).cast("date"))


def _publish_closed(spark: SparkSession, root: str) -> None:
    index_root = _part(root, "index")
    done = snapshots.latest_version(spark, index_root) or 0
    for row in _months(spark, root).filter(F.col("version") > done).orderBy("version").collect():
        counts = (
            _read(spark, root, "counts", COUNTS_SCHEMA)
            .filter(F.col("month") <= F.lit(row.month))
            .groupBy("term", "doc")
            .agg(F.sum("tf").alias("tf"))
        )
        size = spark.createDataFrame([(row.n_docs,)], "n_docs bigint")
        index = weighting.index_from_stored_weights(materialized(counting.term_frequency(counts)), size)
        snapshots.publish(spark, index.orderBy("term", "doc"), index_root, row.version)


def _step(lines: DataFrame, root: str):
    def step(listing: DataFrame, batch_id: int) -> None:
        spark = listing.sparkSession
        month = F.trunc("listed_at", "month")
        closed_before = F.lit(_open_month(spark, root, before=batch_id)).cast("date")
        months = listing.select("file_id", F.greatest(month, closed_before).alias("month"))
        entries = corpus.listing_entries(listing).select("file_id", "doc").join(months, "file_id")
        write_batch(counts_by(entries, lines, ["doc", "month"]), _part(root, "counts"), batch_id)
        write_batch(entries.select("doc", "month").distinct(), _part(root, "names"), batch_id)
        write_batch(listing.agg(F.max(month).alias("month")), _part(root, "clock"), batch_id)
        _publish_closed(spark, root)

    return step


def start_monthly_versions(
    listing: DataFrame, lines: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the stream; versions, numbered from 1, accumulate below ``root``."""
    writer = listing.writeStream.foreachBatch(_step(lines, root)).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_index(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The index ``(term, doc, tfidf)`` of a version, by default the latest."""
    return snapshots.read_version(spark, _part(root, "index"), version)


def published_versions(spark: SparkSession, root: str) -> DataFrame:
    """``(version, month, n_docs, n_rows)`` of every version that readers can open;
    ``n_rows`` counts the rows that they find."""
    rows = snapshots.version_rows(spark, _part(root, "index"))
    return _months(spark, root).join(rows, "version").select("version", "month", "n_docs", "n_rows")
