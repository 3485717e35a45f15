"""Size-checked broadcast for the small side of a join.

A side is broadcast only after its bytes are measured: up to ``max_bytes`` it
is marked for broadcast, so the large side is joined where it was read without
a shuffle; beyond that the join stays a shuffle join and adaptive execution
handles skew. Measuring sends one number per task to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.session import shared_dir

# Measured size of a side that may be broadcast. Its hash table takes a few
# times that in every executor, well below the limits of Spark's broadcasts.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# What a row of a hash table takes besides its values.
_ROW_BYTES = 16


def small_side(
    df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES, materialize: bool = False
) -> DataFrame:
    """``df`` marked for broadcast if its values take at most ``max_bytes``.

    With ``materialize`` the side is first written to the checkpoint folder,
    so the measurement and every later use read the stored rows instead of
    computing them again.
    """
    if materialize:
        df = materialized(df)
    if measured_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and read from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def measured_bytes(df: DataFrame) -> int:
    """Bytes of all values of ``df``; nested values count as their text form."""
    size = F.lit(_ROW_BYTES)
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size = size + F.coalesce(F.octet_length(value), F.lit(0))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            size = size + F.coalesce(F.octet_length(value.cast("string")), F.lit(0))
        else:
            size = size + F.lit(8)
    return df.agg(F.sum(size.cast("bigint"))).first()[0] or 0
