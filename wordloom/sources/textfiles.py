"""Plain-text interchange: matrices as ``term#####doc<TAB>value`` lines and
search results as ``doc<TAB>score`` lines.

Writers sort globally (a range shuffle, then a sort within each range), so the
part files read in name order are in byte order of the key, and they refuse an
output folder that already exists. Doubles are printed as Java prints them
(``1.0``, ``0.3010299956639812``, ``2.5E-4``), which is what Spark's string cast
of a double produces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions.records import KEY_DELIMITER, parse_records
from wordloom.sources import fs

# Separator between key and value of a stored record.
VALUE_SEPARATOR = "\t"


def _value_text(value: Column, data_type: str) -> Column:
    if data_type in ("bigint", "int", "smallint", "tinyint"):
        return value.cast("bigint").cast("string")
    return value.cast("double").cast("string")


def checked_doc_name(doc: Column) -> Column:
    """The document name, or a task error for a name that a stored record could
    not carry unambiguously: a leading ``#``, an embedded ``#####``, a tab or a
    line break."""
    bad = (
        doc.startswith("#")
        | doc.contains(KEY_DELIMITER)
        | doc.contains("\t")
        | doc.contains("\n")
        | doc.contains("\r")
    )
    return F.when(
        bad, F.raise_error(F.concat(F.lit("document name cannot be stored: "), doc))
    ).otherwise(doc)


def matrix_records(matrix: DataFrame) -> DataFrame:
    """``(key, value)`` of the text records of a ``(term, doc, value)`` matrix."""
    value_type = dict(matrix.dtypes)["value"]
    doc = checked_doc_name(F.col("doc").cast("string"))
    key = F.concat(F.col("term"), F.lit(KEY_DELIMITER), doc)
    return matrix.select(key.alias("key"), _value_text(F.col("value"), value_type).alias("value"))


def write_matrix_text(
    spark: SparkSession, matrix: DataFrame, out: str, parts: int | None = None
) -> None:
    """Write ``(term, doc, value)`` as text records in byte order of
    ``term#####doc``; refuses an existing folder.

    Lines are put together after sorting, so that no key is shuffled twice. ``parts``
    sets how many ranges of keys are sorted, each into its own file; by default the
    session's settings do."""
    records = matrix_records(matrix)
    if parts:
        records = records.repartitionByRange(parts, "key").sortWithinPartitions("key")
    else:
        records = records.orderBy("key")
    line = F.concat("key", F.lit(VALUE_SEPARATOR), "value")
    records.select(line.alias("line")).write.mode("errorifexists").text(out)


def publish_matrix_text(spark: SparkSession, matrix: DataFrame, out: str) -> None:
    """Write like :func:`write_matrix_text`, but give the folder its name only when
    it is complete, so that a stopped job leaves nothing under that name."""
    fs.refuse_existing(spark, out)
    staging = f"{out.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    write_matrix_text(spark, matrix, staging)
    fs.rename(spark, staging, out)


def write_scores_text(spark: SparkSession, scores: DataFrame, out: str) -> None:
    """Write ``(doc, score)`` as ``doc<TAB>score`` lines ordered by the document
    name's bytes (not by score); refuses an existing folder."""
    doc = F.col("doc").cast("string")
    line = F.concat(doc, F.lit(VALUE_SEPARATOR), F.col("score").cast("double").cast("string"))
    (
        scores.select(doc.alias("key"), line.alias("line"))
        .orderBy("key")
        .select("line")
        .write.mode("errorifexists")
        .text(out)
    )


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with their 1-based position ``seq`` in partition order, which is also
    the order of the files that writing them gives. They must be stored, so that each
    run finds the same partitions."""
    marked = rows.withColumn("_id", F.monotonically_increasing_id()).withColumn("_part", F.spark_partition_id())
    parts = marked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", "_first", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_start"))
    seq = (F.col("_start") + F.col("_id") - F.col("_first") + 1).cast("bigint")
    return marked.join(F.broadcast(starts), "_part").select(*rows.columns, seq.alias("seq"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with their 1-based position
    ``seq`` when the files are read in name order: ``(seq, line)``.

    Within one input split, rows keep file order and get increasing ids. A
    small table with one row per split gives each split its starting position
    (a running total over splits in file and offset order); the lines then add
    their offset inside the split. Nothing but that per-split table is ordered
    globally or sent to other tasks, so large files are numbered where they are read.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("rid").alias("first_rid")
    )
    running = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        "file",
        "block",
        "first_rid",
        F.coalesce(F.sum("n").over(running), F.lit(0)).alias("start"),
    )
    return raw.join(F.broadcast(starts), ["file", "block"]).select(
        (F.col("start") + F.col("rid") - F.col("first_rid") + 1).cast("bigint").alias("seq"),
        "line",
    )


def read_matrix_text(spark: SparkSession, paths) -> DataFrame:
    """Parse stored matrix files into ``(term, doc, value)``; fails on a
    malformed non-empty record and skips empty ones."""
    raw = spark.read.text(paths).select(F.col("value").alias("record"))
    return parse_records(raw, strict=True).select("term", "doc", "value")


def read_scores_text(spark: SparkSession, path: str) -> DataFrame:
    """Read stored ``doc<TAB>score`` lines back as ``(seq, doc, score)``."""
    lines = read_numbered_lines(spark, path)
    line = F.col("line")
    value = F.substring_index(line, VALUE_SEPARATOR, -1)
    doc = line.substr(F.lit(1), F.length(line) - F.length(value) - 1)
    return lines.select("seq", doc.alias("doc"), value.cast("double").alias("score"))
