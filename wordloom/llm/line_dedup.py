"""Removal of lines that many documents share.

A line's key is the line without white space at its ends and with A-Z
lower-cased. A key of at least ``min_chars`` code points that occurs in at
least ``min_docs`` documents loses all its lines except those in the document
with the largest id. Every other line stays.

Only 64-bit hashes of keys travel. Each task first settles what it can decide
alone: of a key that it has seen in ``min_docs`` documents, only the largest
document can keep its lines, so one document's rows go on and a very common
line sends a few rows per task, not one per document. The remaining hashes are
range-partitioned and sorted by document, largest first, and position; a
stream over them marks every later document's lines. The operator returns one
compressed bitmap per changed document, and texts are cut where they are read.

Edge cases: a null or empty text is one empty line; rows without an id count
as one document with the smallest id; repeated rows of a document lose the same
lines; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.tables import small_batches, stored, text_key
from wordloom.operators.joins import small_side

MIN_CHARS = 20
MIN_DOCS = 3

# Lines that a task holds before it settles them among themselves.
BLOCK_LINES = 1_000_000

_NO_ID = -(2**63)

# The bitmap column that documents get for the time of the cut.
KEEP = "_kept_lines"
_LINE = "key bigint, doc bigint, text_key bigint, pos int, common boolean, dropped boolean"


def line_key(line: bytes) -> bytes:
    """What two lines must share to count as the same line."""
    return line.strip(b" \t\n\r\x0b\x0c").lower()


def _settle(rows: dict[str, np.ndarray], min_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by key and falling document: which ones are dropped, and
    which keys are now known to be common."""
    key, doc = rows["key"], rows["doc"]
    new_key = np.ones(len(key), dtype=bool)
    new_key[1:] = key[1:] != key[:-1]
    new_doc = new_key.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    group = np.cumsum(new_key) - 1
    docs = np.bincount(group, weights=new_doc)
    common = (docs >= min_docs) | (np.bincount(group, weights=rows["common"]) > 0)
    seen = np.cumsum(new_doc)
    later = seen > seen[new_key][group]
    return later & common[group], common[group]


def _sorted(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    order = np.lexsort((rows["pos"], -rows["doc"], rows["key"]))
    return {name: values[order] for name, values in rows.items()}


def _line_rows(min_chars: int, min_docs: int):
    def settle(parts: list[tuple]) -> pa.RecordBatch:
        rows = _sorted(
            {
                name: np.concatenate([p[i] for p in parts])
                for i, name in enumerate(("key", "doc", "text_key", "pos"))
            }
        )
        rows["common"] = np.zeros(len(rows["key"]), dtype=bool)
        rows["dropped"], rows["common"] = _settle(rows, min_docs)
        return pa.RecordBatch.from_pydict(rows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            text_keys = batch.column(1).to_numpy(zero_copy_only=False)
            for i, text in enumerate(batch.column(2)):
                raw = text.as_py() or b""
                keys, places = [], []
                for pos, line in enumerate(raw.split(b"\n")):
                    key = line_key(line)
                    if len(key) >= min_chars and (
                        len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars
                    ):
                        keys.append(xxhash.xxh3_64_intdigest(key))
                        places.append(pos)
                if keys:
                    n = len(keys)
                    parts.append(
                        (
                            np.array(keys, dtype=np.uint64).view(np.int64),
                            np.full(n, ids[i], dtype=np.int64),
                            np.full(n, text_keys[i], dtype=np.int64),
                            np.array(places, dtype=np.int32),
                        )
                    )
                    held += n
                if held >= BLOCK_LINES:
                    yield settle(parts)
                    parts, held = [], 0
        if parts:
            yield settle(parts)

    return scan


def _later_documents(min_docs: int):
    """Stream over rows sorted by key and falling document: the dropped lines.

    The last key of a batch waits for the next one. It has the rows of at most
    ``min_docs`` documents from each task and block of the scan.
    """
    names = ("key", "doc", "text_key", "pos", "common")

    def decide(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
        dropped, _ = _settle(rows, min_docs)
        return pa.RecordBatch.from_pydict(
            {name: rows[name][dropped] for name in ("doc", "text_key", "pos")}
        )

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, np.ndarray] | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in names}
            if waiting:
                rows = {n: np.concatenate([waiting[n], rows[n]]) for n in names}
            last = int(np.searchsorted(rows["key"], rows["key"][-1]))
            waiting = {n: rows[n][last:] for n in names}
            yield decide({n: rows[n][:last] for n in names})
        if waiting:
            yield decide(waiting)

    return stream


def _bitmap(positions: list[int]) -> bytes:
    # Whole bytes, so that the last one is not filled up with dropped lines.
    keep = np.ones(max(positions) // 8 * 8 + 8, dtype=bool)
    keep[list(positions)] = False
    return zlib.compress(np.packbits(keep).tobytes())


def kept_lines(lines: list[bytes], bitmap: bytes | None) -> list[bytes]:
    """The lines that a bitmap keeps; lines beyond its end stay."""
    if bitmap is None:
        return lines
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8))
    return [line for i, line in enumerate(lines) if i >= len(bits) or bits[i]]


def line_bitmaps(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Documents that lose lines: ``(doc, text_key, _kept_lines)``.

    ``docs`` has ``doc_id`` and ``text``. ``_kept_lines`` is a zlib-compressed bitmap
    with one bit per line, 1 where the line stays; lines beyond its end stay.
    """
    small_batches(docs.sparkSession)
    lines = stored(
        docs.select(
            F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"),
            text_key(F.col("text")).alias("text_key"),
            F.col("text").cast("binary").alias("text"),
        ).mapInArrow(_line_rows(min_chars, min_docs), _LINE),
        "line-keys",
    )
    across = (
        lines.filter("not dropped")
        .select("key", "doc", "text_key", "pos", "common")
        .repartitionByRange(F.col("key"))
        .sortWithinPartitions("key", F.desc("doc"), "pos")
        .mapInArrow(_later_documents(min_docs), "doc bigint, text_key bigint, pos int")
    )
    dropped = lines.filter("dropped").select("doc", "text_key", "pos").unionAll(across)
    bitmap = F.udf(lambda positions: _bitmap(positions), "binary")
    return (
        dropped.groupBy("doc", "text_key")
        .agg(F.collect_set("pos").alias("dropped"))
        .select("doc", "text_key", bitmap("dropped").alias(KEEP))
    )


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with the column ``_kept_lines``, null where every line stays.

    The bitmaps go to the texts while their measured size allows it; beyond
    that the two sides are shuffled by document.
    """
    side = small_side(
        bitmaps.select(
            F.col("doc").alias("_doc"), F.col("text_key").alias("_text_key"), KEEP
        ),
        materialize=True,
    )
    return docs.join(
        side,
        (F.coalesce(docs["doc_id"], F.lit(_NO_ID)) == F.col("_doc"))
        & (text_key(docs["text"]) == F.col("_text_key")),
        "left",
    ).drop("_doc", "_text_key")


def _cut(text: bytes | None, keep: bytes | None) -> tuple[bytes, int, int]:
    """What is left of a text, its number of lines and how many were dropped."""
    lines = (text or b"").split(b"\n")
    kept = kept_lines(lines, keep)
    return b"\n".join(kept), len(lines), len(lines) - len(kept)


def kept_digests(marked: DataFrame) -> DataFrame:
    """``(doc_id, n_lines, n_dropped, kept_sha256)`` of documents with bitmaps."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [_cut(text.as_py(), keep.as_py()) for text, keep in zip(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([n for _, n, _ in cut], pa.int64()),
                    pa.array([n for _, _, n in cut], pa.int64()),
                    pa.array([hashlib.sha256(left).hexdigest() for left, _, _ in cut], pa.string()),
                ],
                names=["doc_id", "n_lines", "n_dropped", "kept_sha256"],
            )

    kind = marked.schema["doc_id"].dataType.simpleString()
    return marked.select("doc_id", F.col("text").cast("binary"), KEEP).mapInArrow(
        digest, f"doc_id {kind}, n_lines bigint, n_dropped bigint, kept_sha256 string"
    )


def drop_common_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """``docs`` with the common lines cut from ``text``; all columns stay.

    A text that loses every line becomes empty; a null text stays null.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [
                _cut(text.as_py(), keep.as_py())[0].decode() if text.is_valid else None
                for text, keep in zip(batch.column(at), batch.column(KEEP))
            ]
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns([KEEP])

    marked = with_bitmaps(docs, line_bitmaps(docs.select("doc_id", "text"), min_chars, min_docs))
    return marked.withColumn("text", F.col("text").cast("binary")).mapInArrow(cut, docs.schema)
