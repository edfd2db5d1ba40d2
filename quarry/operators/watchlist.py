"""Which entry of a long, ordered watch list a line contains first.

A list may have hundreds of thousands of entries, far too many to try on every line. So each part of a line
that is as long as some entry is hashed, and a table of marks with a fixed size tells which of them may be
entries. Only those few parts leave the scan, without their line, and are looked up in the list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import checkpoint_root

#: Marks are bits of a table with 2 ** MARK_BITS of them; each entry sets one for each multiplier.
MARK_BITS = 26
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
BASE = 0xD6E8FEB86659FD93
BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
LINES_AT_ONCE = 1000


class PartHashes:
    """Hashes of any parts of ``text``, each from two running sums."""

    def __init__(self, text: bytes):
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.append(np.uint64(1), np.full(len(text), base, np.uint64)), dtype=np.uint64)

        values = BYTE_VALUES[np.frombuffer(text, np.uint8)] * powers(BASE)[:-1]
        self._sums = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
        self._shifts = powers(pow(BASE, -1, 1 << 64))

    def marks(self, starts: np.ndarray, lengths: np.ndarray | int) -> Iterator[np.ndarray]:
        """For each multiplier, the numbers of the bits that stand for the parts."""
        hashes = (self._sums[starts + lengths] - self._sums[starts]) * self._shifts[starts]
        hashes ^= hashes >> np.uint64(32)
        for multiplier in MULTIPLIERS:
            yield (hashes * np.uint64(multiplier)) >> np.uint64(64 - MARK_BITS)


def _marks_of(entries: DataFrame) -> np.ndarray:
    """The table of marks, as bytes of eight bits."""
    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("part").to_pylist()
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            bits = np.concatenate([*PartHashes(b"".join(texts)).marks(np.cumsum(lengths) - lengths, lengths)]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bits >> 6), pa.array(np.int64(1) << (bits & 63))], ["word", "bits"])

    words = entries.select("part").mapInArrow(marks, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (MARK_BITS - 6), "<i8")
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint8)


def possible_entries(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """``(file_name, line_no, part)``: the parts of each line that may be one of ``entries`` (part), and hardly any others."""
    lengths = sorted(r[0] for r in entries.select(F.octet_length("part")).distinct().collect())
    table = _marks_of(entries)

    def found(texts: list[bytes]) -> set[tuple[int, bytes]]:
        text, sizes = b"".join(texts), np.fromiter(map(len, texts), np.int64, len(texts))
        hashes, places = PartHashes(text), np.repeat(np.arange(len(texts)), sizes)
        starts, room = np.arange(len(text)), np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))
        parts = set()
        for length in lengths:
            fits = room >= length
            starts, room = starts[fits], room[fits]
            if not len(starts):
                break
            marked = np.ones(len(starts), bool)
            for bits in hashes.marks(starts, length):
                marked &= (table[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1
            parts.update((places[at], text[at:at + length]) for at in starts[marked].tolist())
        return parts

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, LINES_AT_ONCE):
                batch = whole.slice(first, LINES_AT_ONCE)
                parts = [*found(batch.column("text").to_pylist())]
                of = pa.array([line for line, _ in parts], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("file_name").take(of), batch.column("line_no").take(of),
                                                  pa.array([part for _, part in parts], pa.binary())], ["file_name", "line_no", "part"])

    texts = lines.select("file_name", "line_no", F.coalesce("value", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(scan, T.StructType([*texts.schema.fields[:2], T.StructField("part", T.BinaryType())]))


def first_entries(lines: DataFrame, watch_list: DataFrame) -> DataFrame:
    """``(file_name, line_no, entry)``: one row per line, with the first entry that it contains, or null.

    ``watch_list`` has entry and place; the least place comes first, and an entry that is listed again
    counts where it stands first. Entries are compared exactly, anywhere in the line. Lines equal in
    file_name and line_no count once.
    """
    checkpoint_root(lines.sparkSession)
    entries = watch_list.where(F.length("entry") > 0).groupBy("entry").agg(F.min("place").alias("place")).select(
        F.col("entry").cast("binary").alias("part"), F.struct("place", "entry").alias("held")).checkpoint()
    held = possible_entries(lines, entries).join(entries, "part").select("file_name", "line_no", "held")
    every_line = lines.select("file_name", "line_no", F.lit(None).cast(entries.schema["held"].dataType).alias("held"))
    return held.unionByName(every_line).groupBy("file_name", "line_no").agg(F.min("held").alias("first")).select(
        "file_name", "line_no", F.col("first.entry").alias("entry"))
