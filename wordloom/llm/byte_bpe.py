"""Byte-level BPE encoding and decoding with a sentencepiece model.

A vocabulary of byte strings with ranks becomes a sentencepiece BPE model,
serialised here directly: every byte is written as one character from U+0100 on,
a piece's score is its negative rank, and the normaliser leaves text alone. The
lowest rank then merges first, as byte-level BPE asks. Texts are cut by the
vocabulary's split pattern and each part is encoded by itself; decoding maps
pieces back to their bytes, so any text comes back exactly.

The driver reads the rank file (about 1 MB) and ships it with the job. Workers
remember the parts that they have encoded, up to ``REMEMBERED_PARTS``.

Edge cases: a null or empty text has no tokens and decodes to an empty text;
strings that look like special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
import struct
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.tables import small_batches
from wordloom.llm.words import runs

VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The split pattern that the vocabulary was made with. White space is Unicode's,
# which \s adds four control characters to in Python.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""".replace(
    r"\s", r"\p{White_Space}"
).replace(r"\S", r"\P{White_Space}")

_CLASSES = (r"\p{L}", r"\p{N}", r"\p{White_Space}")

REMEMBERED_PARTS = 150_000

_BYTE_CHARS = "".join(chr(0x100 + b) for b in range(256))


def read_vocabulary(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64 string and rank per line), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protobuf field: a variable-length integer, a float or bytes."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes(out) + bytes([n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def as_characters(data: bytes) -> str:
    """Bytes as the characters that stand for them in the model."""
    return codecs.charmap_decode(data, "strict", _BYTE_CHARS)[0]


def sentencepiece_model(vocabulary: Sequence[bytes]) -> bytes:
    """A serialised sentencepiece model whose ids are the vocabulary's ranks;
    the unknown piece that the format demands comes last."""
    unknown = len(vocabulary)
    pieces = [
        _field(1, _field(1, as_characters(token).encode()) + _field(2, -float(rank)) + _field(3, 1))
        for rank, token in enumerate(vocabulary)
    ]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)))
    no_id = 2**64 - 1  # -1 as a protobuf integer
    trainer = (
        _field(3, 2) + _field(4, len(pieces)) + _field(40, unknown)
        + _field(41, no_id) + _field(42, no_id) + _field(43, no_id)
    )
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


def _splitter() -> Callable[[str], list[str]]:
    """Cuts a text by the split pattern.

    Python's own expressions take less than half the time but know no character
    classes by name, so these are spelled out as ranges. That pays for characters
    of up to 16 bits only; texts with others are cut by the pattern as it stands.
    """
    short = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    pattern = SPLIT_PATTERN.replace(r"\P{White_Space}", r"[^\p{White_Space}]")
    for name in _CLASSES:
        # No text has the surrogates that a range over their gap would add.
        ranges = "".join(f"\\u{ord(r[0]):04x}-\\u{ord(r[-1]):04x}" for r in regex.findall(f"{name}+", short))
        inside = rf"(\[\^[^\]]*){re.escape(name)}"
        pattern = re.sub(inside, lambda m: m[1] + ranges, pattern).replace(name, f"[{ranges}]")
    split, split_any = re.compile(pattern).findall, regex.compile(SPLIT_PATTERN).findall
    has_long = re.compile("[\U00010000-\U0010ffff]").search
    return lambda text: split_any(text) if has_long(text) else split(text)


class Codec:
    """Encodes texts to ids."""

    def __init__(self, vocabulary: Sequence[bytes]):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(vocabulary))
        self.split = _splitter()
        # A part that is a token itself is that token, whatever merges lead to.
        self.whole = {}
        for rank, token in enumerate(vocabulary):
            try:
                self.whole[token.decode()] = array("i", [rank]).tobytes()
            except UnicodeDecodeError:
                continue
        self.known = dict(self.whole)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text; parts new to all of them are encoded together."""
        cut = [self.split(text) for text in texts]
        new = self._unknown(cut)
        if new:
            if len(self.known) + len(new) > REMEMBERED_PARTS:
                self.known = dict(self.whole)
                new = self._unknown(cut)
            found = self.pieces.encode([as_characters(p.encode()) for p in new], num_threads=1)
            self.known.update((part, array("i", ids).tobytes()) for part, ids in zip(new, found))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, parts)), dtype=np.int32) for parts in cut]

    def _unknown(self, cut: list[list[str]]) -> list[str]:
        return list(set().union(*cut).difference(self.known))


@lru_cache(maxsize=1)
def worker_codec(vocabulary: tuple[bytes, ...]) -> Codec:
    """The codec that a Python worker keeps for all of its tasks."""
    return Codec(vocabulary)


def _columns(docs: DataFrame, without: str) -> str:
    return "".join(
        f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema.fields if f.name != without
    )


def encode_texts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """All columns of ``docs`` with ``text`` replaced by ``ids``; a column ``ids`` of its
    own is dropped."""
    small_batches(docs.sparkSession)
    docs = docs.drop("ids")
    vocabulary = tuple(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(vocabulary)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for run in runs(batch.column(at)):
                ids = codec.encode([run.text(i).decode("utf-8", "replace") for i in range(len(run))])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                rest = batch.slice(run.row, len(run)).drop_columns(["text"])
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, pa.ListArray.from_arrays(ends, np.concatenate(ids))],
                    names=[*rest.schema.names, "ids"],
                )

    return docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        encode, _columns(docs, "text") + "ids array<int>"
    )


def decode_ids(encoded: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that ``ids`` stand for. It
    replaces a column of that name."""
    encoded = encoded.drop("decoded")

    def as_bytes(ids: np.ndarray) -> bytes:
        return b"".join(map(vocabulary.__getitem__, ids.tolist()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = pc.fill_null(batch.column("ids"), [])
            ends, ids = lists.offsets.to_numpy(), lists.values.to_numpy()
            decoded = [as_bytes(ids[a:b]) for a, b in zip(ends, ends[1:])]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    return encoded.mapInArrow(decode, _columns(encoded, "") + "decoded binary")
