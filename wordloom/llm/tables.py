"""Reading tables and storing intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.joins import small_side
from wordloom.session import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Let Python workers get few rows at a time, since texts can be long.

    Spark's default of 10,000 rows a batch takes tens of megabytes in both the
    JVM and the worker for every running task.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the session's shared folder and read from there.

    Later jobs read the files, so neither a second use nor a lost executor
    computes the rows again.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """Tells texts apart that share a document id; null and empty differ."""
    return F.xxhash64(text, text.isNull())


def held_out(doc_id: Column) -> Column:
    """True for the third of documents whose labels no model may learn from.

    A row without an id is not held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ones, given as ``(doc_id, text_key)``.

    Only these keys are shuffled or, if they are few, broadcast; the texts stay
    where they are read.
    """
    keys = small_side(
        rejected.select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key")).distinct(),
        materialize=True,
    )
    same = docs["doc_id"].eqNullSafe(F.col("_doc_id")) & (text_key(docs["text"]) == F.col("_text_key"))
    return docs.join(keys, same, "left_anti")
