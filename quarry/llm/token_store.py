"""Token ids in a compact binary table whose document boundaries are Elias-Fano encoded.

A store is a parquet folder with one row per segment: the ids of a run of documents back to back,
and two Elias-Fano sequences, one with the document ids and one with the document ends. An
Elias-Fano sequence of n values below u takes about ``2 + log2(u / n)`` bits a value, and its
select samples reach any value without decoding those before it.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tokens import shared_encoder, widened

SEGMENT_BYTES = 4 << 20
SELECT_EVERY = 256
STORE_SCHEMA = ("part int, part_offset long, tokens long, width int, null_ids int, first_id long, "
                "doc_ids binary, doc_ends binary, ids binary")


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space."""

    _HEAD = struct.Struct("<QQB")

    def __init__(self, packed: bytes):
        self.packed = packed
        self.size, high_bytes, self.low_bits = self._HEAD.unpack_from(packed)
        at = self._HEAD.size
        self._high = np.frombuffer(packed, np.uint8, high_bytes, at)
        at += high_bytes
        samples = -(-self.size // SELECT_EVERY)
        self._samples = np.frombuffer(packed, "<u8", samples, at)
        self._low = np.frombuffer(packed, np.uint8, offset=at + 8 * samples)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        v = np.asarray(values, dtype=np.uint64)
        n = len(v)
        low_bits = max(0, (int(v[-1]) // n).bit_length() - 1) if n else 0
        ones = (v >> np.uint64(low_bits)) + np.arange(n, dtype=np.uint64)
        unary = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        unary[ones.astype(np.int64)] = 1
        high = np.packbits(unary, bitorder="little")
        low = (v[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        return cls(cls._HEAD.pack(n, len(high), low_bits) + high.tobytes()
                   + ones[::SELECT_EVERY].astype("<u8").tobytes()
                   + np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes())

    def __len__(self) -> int:
        return self.size

    def select(self, i: int) -> int:
        """Value number ``i``, read from the nearest sample onwards."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        start = int(self._samples[i // SELECT_EVERY])
        wanted, byte, skip = i % SELECT_EVERY, start // 8, start % 8
        while True:
            window = np.unpackbits(self._high[byte:byte + 64], bitorder="little")[skip:]
            ones = np.flatnonzero(window)
            if wanted < len(ones):
                high = byte * 8 + skip + int(ones[wanted]) - i
                break
            wanted, byte, skip = wanted - len(ones), byte + 64, 0
        first = i * self.low_bits
        bits = np.unpackbits(self._low[first // 8:(first + self.low_bits) // 8 + 1], bitorder="little")
        bits = bits[first % 8:first % 8 + self.low_bits].astype(object)
        return (high << self.low_bits) | sum(int(b) << k for k, b in enumerate(bits))

    def values(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[:self.size].astype(np.uint64)
        high = ones - np.arange(self.size, dtype=np.uint64)
        bits = np.unpackbits(self._low, count=self.size * self.low_bits, bitorder="little")
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        low = (bits.reshape(self.size, self.low_bits).astype(np.uint64) * weights).sum(axis=1, dtype=np.uint64)
        return (high << np.uint64(self.low_bits)) | low


def _segments(batches: Iterator[pd.DataFrame], tokenizer_file: str, end_id: int) -> Iterator[pd.DataFrame]:
    encoder = shared_encoder(tokenizer_file)
    end = encoder.pack([end_id])
    part, offset = TaskContext.get().partitionId(), 0
    keys: list[int | None] = []
    pieces: list[bytes] = []
    held = 0

    def segment() -> pd.DataFrame:
        known = np.array([k for k in keys if k is not None], dtype=np.int64)
        first = int(known[0]) if len(known) else 0
        ends = np.cumsum([len(p) // encoder.width for p in pieces])
        return pd.DataFrame({
            "part": [part], "part_offset": [offset], "tokens": [int(ends[-1])], "width": [encoder.width],
            "null_ids": [len(keys) - len(known)], "first_id": [first],
            "doc_ids": [EliasFano.encode(known.astype(np.uint64) - np.uint64(first % (1 << 64))).packed],
            "doc_ends": [EliasFano.encode(ends).packed], "ids": [b"".join(pieces)]})

    for batch in batches:
        for key, ids in zip(batch["doc_id"], encoder.encode(pa.array(batch["text"], pa.string())), strict=True):
            keys.append(None if pd.isna(key) else int(key))
            pieces.append(ids + end)
            held += len(pieces[-1])
            if held >= SEGMENT_BYTES:
                yield segment()
                offset += held // encoder.width
                keys, pieces, held = [], [], 0
    if keys:
        yield segment()


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the ids in ascending doc_id order.

    Null texts count as empty, so such a document holds only ``end_id``. Null ids come first, and
    rows that share an id stand in the order of their texts. Other columns are ignored. A table
    without rows gives a store without segments.
    """
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInPandas(lambda batches: _segments(batches, tokenizer_file, end_id), STORE_SCHEMA).write.parquet(path)


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            ends = EliasFano(row.doc_ends).values().astype(np.int64)
            starts = np.concatenate([[0], ends[:-1]])
            known = (EliasFano(row.doc_ids).values() + np.uint64(row.first_id % (1 << 64))).astype(np.int64)
            yield pd.DataFrame({
                "doc_id": pd.array([None] * row.null_ids + known.tolist(), dtype="Int64"),
                "start": starts + row.start, "n_tokens": ends - starts,
                "ids": [widened(row.ids[a * row.width:b * row.width], row.width)
                        for a, b in zip(starts, ends, strict=True)]})


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: doc_id, start (ids of all documents before it), n_tokens, and the ids
    as little-endian unsigned 32-bit integers.

    Only the totals of the writing tasks, one row each, are summed in order and broadcast.
    """
    segments = spark.read.schema(STORE_SCHEMA).parquet(path)
    totals = segments.groupBy("part").agg(F.sum("tokens").alias("part_tokens"))
    before = totals.selectExpr("part", "sum(part_tokens) OVER (ORDER BY part) - part_tokens AS part_start")
    placed = (segments.join(F.broadcast(before), "part")
              .withColumn("start", F.col("part_start") + F.col("part_offset")))
    return placed.select("null_ids", "first_id", "doc_ids", "doc_ends", "ids", "width", "start").mapInPandas(
        _documents, "doc_id long, start long, n_tokens long, ids binary")
