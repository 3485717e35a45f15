"""Keep term counts and the TF-IDF index current while files arrive.

Input is a stream of listing rows (``corpus_files`` schema: one row per entry
as it appears in an input folder) plus the table of file lines. Each
micro-batch:

1. keeps the entries a corpus scan reads (visible regular files directly in a
   ``/main`` or ``/extra`` folder) and takes only those files' lines;
2. appends the batch's partial term counts and its document names to two
   delta tables, each write replacing only the partition of that batch id;
3. for the index, publishes a refreshed index built from all deltas so far as
   a new snapshot version (see :mod:`wordloom.sources.snapshots`).

Progress lives in the streaming checkpoint. A batch that is replayed after a
stop rewrites exactly its own partition, so no file is lost or counted twice.
Counts of a document fed by several files add up, because the current counts
are the sum of all deltas. No state store is needed: the deltas are ordinary
Parquet tables that any batch job can read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordloom.operators import counting, weighting
from wordloom.operators.joins import materialized
from wordloom.plans.files import listing_counts
from wordloom.sources import corpus, fs, snapshots
from wordloom.sources.partitions import write_batch


# The first batches may hold no terms or no documents, so the readers state the columns.
COUNTS_SCHEMA = "term string, doc string, tf bigint, batch_id bigint"
NAMES_SCHEMA = "doc string, batch_id bigint"


def counts_path(root: str) -> str:
    return f"{root.rstrip('/')}/count_deltas"


def names_path(root: str) -> str:
    return f"{root.rstrip('/')}/document_names"


def index_root(root: str) -> str:
    return f"{root.rstrip('/')}/index"


def _delta_step(lines: DataFrame, root: str):
    def step(entries: DataFrame, batch_id: int) -> None:
        chosen = corpus.listing_entries(entries)
        write_batch(listing_counts(entries, lines), counts_path(root), batch_id)
        write_batch(chosen.select("doc").distinct(), names_path(root), batch_id)

    return step


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """Term counts ``(term, doc, tf)`` of every entry received so far."""
    if not fs.exists(spark, counts_path(root)):
        return spark.createDataFrame([], "term string, doc string, tf bigint")
    deltas = spark.read.schema(COUNTS_SCHEMA).parquet(counts_path(root))
    return deltas.groupBy("term", "doc").agg(F.sum("tf").cast("bigint").alias("tf"))


def received_size(spark: SparkSession, root: str) -> DataFrame:
    """``(n_docs)``: distinct document names received so far, empty files included."""
    if not fs.exists(spark, names_path(root)):
        return spark.createDataFrame([(0,)], "n_docs bigint")
    names = spark.read.schema(NAMES_SCHEMA).parquet(names_path(root))
    return names.agg(F.countDistinct("doc").cast("bigint").alias("n_docs"))


def start_word_count(
    entries: DataFrame, lines: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the counting stream; results accumulate below ``root``."""
    writer = entries.writeStream.foreachBatch(_delta_step(lines, root)).option(
        "checkpointLocation", checkpoint
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _index_step(lines: DataFrame, root: str):
    deltas = _delta_step(lines, root)

    def step(entries: DataFrame, batch_id: int) -> None:
        deltas(entries, batch_id)
        spark = entries.sparkSession
        weights = materialized(counting.term_frequency(current_counts(spark, root)))
        index = weighting.index_from_stored_weights(weights, received_size(spark, root))
        snapshots.publish(spark, index.orderBy("term", "doc"), index_root(root), batch_id)

    return step


def start_index_build(
    entries: DataFrame, lines: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the indexing stream; every batch publishes a whole new index."""
    writer = entries.writeStream.foreachBatch(_index_step(lines, root)).option(
        "checkpointLocation", checkpoint
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def current_index(spark: SparkSession, root: str) -> DataFrame:
    """The latest published index ``(term, doc, tfidf)``."""
    return snapshots.read_version(spark, index_root(root))
