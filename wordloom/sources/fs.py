"""Small file-system checks through the Hadoop FileSystem of the session.

They work for every scheme the cluster can read (HDFS, object stores, local)
because they go through the same Hadoop configuration as Spark's readers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(hadoop_conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` (file or folder) exists."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def input_places(spark: SparkSession, paths: list[str]) -> list[str]:
    """Qualified names of the folders and files that ``paths`` (or globs) name."""
    places = []
    for path in paths:
        fs, jpath = _fs_and_path(spark, path)
        found = fs.globStatus(jpath)
        if not found:
            raise FileNotFoundError(f"no such input: {path}")
        places += [fs.makeQualified(status.getPath()).toString() for status in found]
    return places


def is_complete(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a folder whose Spark write job finished (``_SUCCESS``)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; on HDFS this publishes a folder atomically."""
    fs, jsrc = _fs_and_path(spark, src)
    _, jdst = _fs_and_path(spark, dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not move {src} to {dst}")


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise if an output folder already exists, as every export job does."""
    if exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
