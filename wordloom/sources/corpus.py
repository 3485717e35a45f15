"""Corpus readers: from a table with a text column, from a folder listing with
its file lines, or from text files on disk.

All three produce line corpora that the tokenizer reads: ``(doc, line)`` plus
whatever position columns the source has.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import split_lines, strip_leading_bom
from wordloom.operators.joins import small_side
from wordloom.sources import fs

# Input folders whose files make up the corpus, and the folder of deliveries
# that replace or add documents later.
CORPUS_FOLDERS = ("/main", "/extra")
DELIVERY_FOLDERS = ("/updates",)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a narrow input over the cluster before heavy per-row work.

    A small table with long texts may be one Parquet row group and thus one
    task, leaving tokenizing to a single core. When the scan has fewer
    partitions than the cluster has cores, rows are dealt round-robin over
    twice that many partitions (long and short texts then even out). Inputs
    with at least one split per core pass through without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(min_partitions or 2 * cores)


# Text of which one partition's terms are counted. Counts take several times that memory.
PARTITION_BYTES = 8 * 1024 * 1024


def text_partitions(df: DataFrame, column: str) -> int:
    """How many partitions the texts in ``column`` need to be counted in."""
    size = df.agg(F.sum(F.octet_length(column).cast("bigint"))).first()[0] or 0
    return max(2 * df.sparkSession.sparkContext.defaultParallelism, -(-size // PARTITION_BYTES))


# Partitions that one input split of texts is dealt over before its terms are counted.
# A split holds up to 128 MB of compressed text, whose counts take far more memory.
PARTS_PER_SPLIT = 16


def gathered(df: DataFrame, key: str) -> DataFrame:
    """``df`` with the rows of each ``key`` in one partition.

    Counting terms per document then needs no further shuffle, and whole texts are a
    fraction of the size of their counts. The number of partitions follows the input, so
    that the counts of one partition stay small.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(2 * cores, PARTS_PER_SPLIT * df.rdd.getNumPartitions()), key)


# --------------------------------------------------------------------------
# Table corpus: one row per document with a text column.
# --------------------------------------------------------------------------

def table_corpus_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per line of each document: ``(doc, line_no, line)``.

    Text is cut at every CRLF, CR or LF; ``line_no`` is 1-based; null text
    gives no line (the document still counts towards the corpus size).
    """
    return docs.select(
        F.col(id_col).alias("doc"),
        F.posexplode(split_lines(F.col(text_col))).alias("pos", "line"),
    ).select("doc", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


# --------------------------------------------------------------------------
# Folder listing corpus: a listing of input folders plus the lines of each file.
# --------------------------------------------------------------------------

def _root_in(folders: Iterable[str]) -> Column:
    cond = F.lit(False)
    for suffix in folders:
        cond = cond | F.col("input_root").endswith(suffix)
    return cond


def _is_visible_top_level_file() -> Column:
    rel = F.col("rel_path")
    return (
        ~F.col("is_dir")
        & ~rel.contains("/")
        & ~rel.startswith("_")
        & ~rel.startswith(".")
    )


def listing_entries(
    files: DataFrame, folders: Sequence[str] = CORPUS_FOLDERS
) -> DataFrame:
    """Entries a corpus scan reads: regular, visible files directly inside one
    of ``folders``. Returns ``(file_id, input_root, doc)`` where the document
    name is the file's base name exactly as listed; equal names in different
    folders are one document.
    """
    return files.filter(_root_in(folders) & _is_visible_top_level_file()).select(
        "file_id", "input_root", F.col("rel_path").alias("doc")
    )


def skipped_entries(
    files: DataFrame, folders: Sequence[str] = CORPUS_FOLDERS
) -> DataFrame:
    """Entries of the input folders that a scan does not read, with the reason:
    ``folder``, then ``nested`` (inside a subfolder), then ``hidden``
    (name starts with ``_`` or ``.``)."""
    rel = F.col("rel_path")
    reason = (
        F.when(F.col("is_dir"), "folder")
        .when(rel.contains("/"), "nested")
        .when(rel.startswith("_") | rel.startswith("."), "hidden")
    )
    return (
        files.filter(_root_in(folders))
        .select("file_id", "input_root", "rel_path", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def clean_line(line: Column, byte_offset: Column) -> Column:
    """The text of a stored line: null becomes empty, and a byte-order mark at
    the start of a file is removed."""
    return strip_leading_bom(F.coalesce(line, F.lit("")), byte_offset == 0)


def unique_rows(rows: DataFrame, key: Sequence[Column]) -> DataFrame:
    """``rows`` with exact duplicate rows removed, shuffling only ``key``.

    ``key`` must be equal for rows that are copies of each other (a row's ids,
    or ids plus a hash of its text). Only the key is shuffled to find values
    held by more than one row; rows with a unique key stay where the scan
    read them, and an exact ``distinct`` runs only over the rows whose key
    repeats, so a hash collision can never merge two different rows. The
    repeated keys are written to the checkpoint folder and counted; when they
    are few they are broadcast and the row text never crosses the network,
    otherwise the joins are shuffle joins with the same result.
    """
    names = [f"_key{i}" for i in range(len(key))]
    keyed = rows.select("*", *[k.alias(n) for k, n in zip(key, names)])
    repeated = small_side(
        keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(*names),
        materialize=True,
    )
    single = keyed.join(repeated, names, "left_anti")
    copies = keyed.join(repeated, names, "left_semi").drop(*names).distinct()
    return single.drop(*names).unionByName(copies)


def unique_lines(lines: DataFrame) -> DataFrame:
    """Line rows with repeated copies removed, one per ``(file_id, byte_offset)``;
    copies repeat the whole row, so the position is the key (see
    :func:`unique_rows`)."""
    return unique_rows(lines, [F.col("file_id"), F.col("byte_offset")])


def lines_of(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Only the lines of the files in ``entries``, before any work on their text."""
    return lines.join(entries.select("file_id"), "file_id", "left_semi")


def listing_corpus(
    files: DataFrame,
    lines: DataFrame,
    folders: Sequence[str] = CORPUS_FOLDERS,
) -> DataFrame:
    """Line corpus of a folder listing: ``(doc, file_id, byte_offset, line)``.

    Only lines of the entries chosen by :func:`listing_entries` appear, once
    per position (see :func:`unique_lines`). The entry table has one row per
    file; it is broadcast when its row count is small enough and otherwise
    joined by a shuffle.
    """
    entries = small_side(listing_entries(files, folders).select("file_id", "doc"))
    return (
        unique_lines(lines_of(lines, entries))
        .join(entries, "file_id")
        .select(
            "doc",
            "file_id",
            "byte_offset",
            clean_line(F.col("line"), F.col("byte_offset")).alias("line"),
        )
    )


def listing_file_lines(lines: DataFrame) -> DataFrame:
    """Unique, cleaned lines keyed by file: ``(file_id, byte_offset, line)``,
    for work that is done per file before document names are attached."""
    return unique_lines(lines).select(
        "file_id", "byte_offset", clean_line(F.col("line"), F.col("byte_offset")).alias("line")
    )


def listing_documents(
    files: DataFrame, folders: Sequence[str] = CORPUS_FOLDERS
) -> DataFrame:
    """Distinct document names of a listing, empty files included: ``(doc)``."""
    return listing_entries(files, folders).select("doc").distinct()


def listing_size(files: DataFrame, folders: Sequence[str] = CORPUS_FOLDERS) -> DataFrame:
    """Corpus size of a listing: one row ``(n_docs)``, counting every distinct
    visible name, with or without lines."""
    return listing_entries(files, folders).agg(
        F.countDistinct("doc").cast("bigint").alias("n_docs")
    )


# --------------------------------------------------------------------------
# Text files on disk.
# --------------------------------------------------------------------------

def _decoded_file_name() -> Column:
    # The metadata name is URL-encoded; a literal '+' must survive decoding.
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def _one_slash(uri: str) -> str:
    """A URI with one slash after a scheme without host, as both spellings occur."""
    return re.sub(r"^([a-z][a-z0-9+.-]*):/{3}", r"\1:/", uri)


def _read_text_files(spark: SparkSession, paths: str | Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Lines of all files at or below ``paths``, and the places that these name.

    Subfolders are read as well and filtered by the callers: otherwise a
    subfolder named like ``lang=en`` would count as a table partition and hide
    the files next to it.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.option("recursiveFileLookup", "true").text(paths)
    return lines, [_one_slash(p) for p in fs.input_places(spark, paths)]


def text_file_corpus(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files (folders, globs, compressed files) into ``(doc, line)``.

    Hidden files (``_`` or ``.``) and files in subfolders are skipped; the
    document is the file's base name, so equal names from several folders form
    one document. Invalid UTF-8 bytes become U+FFFD and a leading byte-order
    mark is dropped.
    """
    lines, places = _read_text_files(spark, paths)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(path, "^([a-z][a-z0-9+.-]*):/{3}", "$1:/")
    top_level = path.isin(places) | F.regexp_replace(path, "/[^/]*$", "").isin(places)
    # The line reader already drops a byte-order mark at the start of a file.
    return lines.filter(top_level).select(_decoded_file_name().alias("doc"), F.col("value").alias("line"))


def text_file_documents(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Distinct visible base names of the files under ``paths``, empty files
    included: ``(doc)``.

    Empty files produce no line, so the names come from the reader's file
    listing, which Spark builds on the driver anyway when it plans the scan.
    """
    lines, places = _read_text_files(spark, paths)
    listed = [_one_slash(unquote(f)) for f in lines.inputFiles()]
    names = sorted({f.rsplit("/", 1)[-1] for f in listed if f in places or f.rsplit("/", 1)[0] in places})
    return spark.createDataFrame([(n,) for n in names], "doc string")


def text_file_size(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Corpus size of a set of text folders: one row ``(n_docs)``."""
    return text_file_documents(spark, paths).agg(F.count("*").cast("bigint").alias("n_docs"))
