"""Exact de-duplication against a minimal perfect hash of the text digests seen so far.

The index is a parquet folder with one row per shard of the digest space. A shard maps its n
distinct digests to the slots 0..n-1 without gaps or collisions: at each level a digest sets one
bit of a bit array, digests that meet there go on to the next level, and the rank of the bit is the
slot. A slot holds the full digest, so a lookup compares all bytes and cannot mistake a new text for
an old one, and a locator: the id of the row that stays and the number of copies.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.work import stored

DIGEST_BYTES = 32
DIGESTS_PER_SHARD = 200_000
BITS_PER_KEY = 2
INDEX_SCHEMA = "shard long, shards long, levels binary, slots binary"
SLOT = np.dtype([("digest", "S32"), ("keep_id", "<i8"), ("has_id", "?"), ("copies", "<i8")])


def _spread(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """A bit position below ``size`` for each digest, another one at each level."""
    x = words[:, 1] + words[:, 2] * np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return (x % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Minimal perfect hash over distinct 32-byte digests."""

    def __init__(self, packed: bytes):
        self.packed = packed
        self._levels: list[np.ndarray] = []
        self._before: list[np.ndarray] = []
        at = total = 0
        while at < len(packed):
            size, = struct.unpack_from("<Q", packed, at)
            bits = np.unpackbits(np.frombuffer(packed, np.uint8, -(-size // 8), at + 8), count=size, bitorder="little")
            at += 8 + -(-size // 8)
            ranks = total + np.cumsum(bits, dtype=np.int64) - 1
            total = int(ranks[-1]) + 1
            self._levels.append(bits)
            self._before.append(ranks)

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        words, packed, level = _words(digests), b"", 0
        while len(words):
            size = BITS_PER_KEY * len(words) + 1
            at = _spread(words, level, size)
            alone = np.bincount(at, minlength=size) == 1
            packed += struct.pack("<Q", size) + np.packbits(alone, bitorder="little").tobytes()
            words, level = words[~alone[at]], level + 1
        return cls(packed)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; one that was not built in gets any slot, or -1."""
        words = _words(digests)
        found, left = np.full(len(words), -1, np.int64), np.arange(len(words))
        for level, (bits, ranks) in enumerate(zip(self._levels, self._before, strict=True)):
            at = _spread(words[left], level, len(bits))
            hit = bits[at] == 1
            found[left[hit]] = ranks[at[hit]]
            left = left[~hit]
        return found


def _words(digests: np.ndarray) -> np.ndarray:
    return np.frombuffer(digests.tobytes(), "<u8").reshape(-1, DIGEST_BYTES // 8)


def _packed_digests(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), f"S{DIGEST_BYTES}")


def _raw(digests: np.ndarray) -> np.ndarray:
    """All 32 bytes of each digest, so that closing zero bytes count in comparisons."""
    return np.frombuffer(digests.tobytes(), np.uint8).reshape(-1, DIGEST_BYTES)


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 of each whole text as 32 bytes; null counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)).alias("digest"))


def _distinct(digests: DataFrame) -> DataFrame:
    """One row per digest with the largest id and the number of copies; combined before the shuffle."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def _shard(shards: int) -> Column:
    return F.crc32("digest") % shards


def build_index(digests: DataFrame, per_shard: int = DIGESTS_PER_SHARD) -> DataFrame:
    """Index over the distinct digests of ``digests`` (doc_id, digest).

    The number of shards follows the number of distinct digests, so a shard always fits a task.
    """
    distinct = stored(_distinct(digests), "distinct-digests")
    shards = max(1, -(-distinct.count() // per_shard))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        keys = _packed_digests(group["digest"])
        hashed = PerfectHash.build(keys)
        slots = np.zeros(len(keys), SLOT)
        at = hashed.slots(keys)
        slots["digest"][at] = keys
        slots["has_id"][at] = group["keep_id"].notna()
        slots["keep_id"][at] = group["keep_id"].fillna(0).astype("int64")
        slots["copies"][at] = group["copies"]
        return pd.DataFrame({"shard": [group["shard"].iloc[0]], "shards": [shards], "levels": [hashed.packed], "slots": [slots.tobytes()]})

    index = (distinct.select("digest", F.col("keep_id"), "copies", _shard(shards).alias("shard"))
             .groupBy("shard").applyInPandas(build, INDEX_SCHEMA))
    return stored(index, "digest-index")


def lookup(index: DataFrame, digests: DataFrame, per_task: int = DIGESTS_PER_SHARD) -> DataFrame:
    """The members of ``index`` among the distinct ``digests``: digest, keep_id, copies.

    Where many digests meet a small index, each shard goes to several tasks, about ``per_task`` digests each.
    """
    shards = index.agg(F.max("shards")).first()[0] or 1
    parts = max(1, -(-digests.count() // (shards * per_task)))

    def find(probes: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if probes.empty or shard.empty:
            return pd.DataFrame({"digest": [], "keep_id": pd.array([], "Int64"), "copies": pd.array([], "int64")})
        keys = _packed_digests(probes["digest"])
        slots = np.frombuffer(shard["slots"].iloc[0], SLOT)
        found = slots[PerfectHash(shard["levels"].iloc[0]).slots(keys)]
        same = (_raw(found["digest"]) == _raw(keys)).all(axis=1)
        found = found[same]
        return pd.DataFrame({"digest": probes["digest"][same], "copies": found["copies"],
                             "keep_id": pd.array(found["keep_id"], "Int64")}).assign(
            keep_id=lambda d: d["keep_id"].where(found["has_id"]))

    probes = digests.select("digest").distinct().select(
        "digest", _shard(shards).alias("shard"), F.pmod(F.xxhash64("digest"), F.lit(parts)).alias("part"))
    copies = index.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    return (probes.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part"))
            .applyInPandas(find, "digest binary, keep_id long, copies long"))


def exact_duplicates(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) the row that stays of all rows with equal text.

    ``history`` is an index from ``build_index``. The group of a text found there counts the copies
    in both, and the largest id of both stays; texts that are not found group among themselves.
    Without a history, the rows of ``docs`` are indexed first and so all found. Returns doc_id, keep_id, group_size, kept and text_sha256. Null text equals empty text. Where ids are null, a null
    stays only if no other id shares the text; rows that share both id and text are all kept or all dropped.
    """
    digests = stored(text_digests(docs), "text-digests")
    if history is None:
        groups = lookup(build_index(digests), digests)
    else:
        found = lookup(history, digests).select(
            "digest", F.struct("keep_id", "copies").alias("old"))
        groups = _distinct(digests).join(found, "digest", "left").select(
            "digest", F.greatest("keep_id", "old.keep_id").alias("keep_id"),
            (F.col("copies") + F.coalesce("old.copies", F.lit(0))).alias("copies"))
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
