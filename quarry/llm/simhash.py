"""SimHash fingerprints of word shingles, and documents linked by a small bit distance.

Two fingerprints that differ in at most ``distance`` of their 64 bits agree in all of at least two
of ``distance + 2`` blocks. All fingerprints that share two given blocks form a run. A run is
sorted by Gray rank, so that neighbours share most bits, and indexed: a node knows the bits on
which all its members agree. Nodes are compared from the top down, and a pair of nodes whose shared
bits already differ too often is dropped with everything below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import component_roots
from quarry.llm.work import stored

BITS = 64
SEED = 42
FANOUT = 16
PAIRS_A_STEP = 1 << 20


def simhash(text: str | None, shingle: int) -> int:
    """Bit i is 1 if it is set in more than half of the hashes of all word shingles, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    first, last = starts[:max(1, len(words) - shingle + 1)].tolist(), ends[min(shingle, len(words)) - 1:].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first, last, strict=True)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and the signed 64-bit fingerprint of each whole text; null counts as empty."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([simhash(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": found.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        compute, "doc_id long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the Gray sequence, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchical index over codes in Gray order."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes))]
        self.levels = [(np.full(len(codes), ~np.uint64(0)), self.codes)]
        while len(self.levels[-1][0]) > 1:
            shared, pattern = self.levels[-1]
            cuts = np.arange(0, len(shared), FANOUT)
            agree = np.bitwise_and.reduceat(shared & pattern, cuts) | np.bitwise_and.reduceat(shared & ~pattern, cuts)
            self.levels.append((agree, pattern[cuts] & agree))

    def close_pairs(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions i < j of codes that differ in at most ``distance`` bits, in blocks of bounded size."""
        top = len(self.levels) - 1
        work = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while work:
            level, a, b = work.pop()
            if level == 0:
                yield a[a < b], b[a < b]
                continue
            shared, pattern = self.levels[level - 1]
            for i in range(0, len(a), PAIRS_A_STEP // FANOUT ** 2):
                part = slice(i, i + PAIRS_A_STEP // FANOUT ** 2)
                left = (a[part, None, None] * FANOUT + np.arange(FANOUT)[:, None])
                right = (b[part, None, None] * FANOUT + np.arange(FANOUT)[None, :])
                left, right = (x.ravel() for x in np.broadcast_arrays(left, right))
                real = (left <= right) & (right < len(shared))
                left, right = left[real], right[real]
                differ = (pattern[left] ^ pattern[right]) & shared[left] & shared[right]
                near = np.bitwise_count(differ) <= distance
                if near.any():
                    work.append((level - 1, left[near], right[near]))


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of all pairs (a, b); ``root`` names the smallest position of each group."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root = root[root]


def run_links(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per code that together connect all codes of a run within ``distance``."""
    index = GrayIndex(codes)
    root = np.arange(len(codes))
    for a, b in index.close_pairs(distance):
        root = _merge(root, a, b)
    hung = root != np.arange(len(codes))
    return index.codes[hung], index.codes[root[hung]]


def _blocks(distance: int) -> list[int]:
    """Masks that each cover two of the blocks of a fingerprint."""
    cuts = np.linspace(0, BITS, distance + 3).astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def close_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links (high, low) that connect all distinct ``fingerprint`` values within ``distance`` bits."""
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("shared"))
                     for i, m in enumerate(_blocks(distance))])
    runs = (codes.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
            .repartition("mask", "shared").sortWithinPartitions("mask", "shared"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def close(rows: pd.DataFrame) -> pd.DataFrame:
            """Links of whole runs."""
            starts = np.flatnonzero((rows["mask"].diff() != 0) | (rows["shared"] != rows["shared"].shift()))
            codes = rows["fingerprint"].to_numpy().view(np.uint64)
            ends = np.append(starts[1:], len(codes))
            several = ends - starts > 1
            found = [run_links(codes[a:b], distance) for a, b in zip(starts[several], ends[several], strict=True)]
            a, b = (np.concatenate([f[i] for f in found] or [np.array([], np.uint64)]).view(np.int64) for i in (0, 1))
            return pd.DataFrame({"high": np.maximum(a, b), "low": np.minimum(a, b)})

        for batch in batches:
            last = batch.iloc[-1]
            open_run = (batch["mask"] == last["mask"]) & (batch["shared"] == last["shared"])
            if not open_run.all() or held and (held[-1]["shared"].iloc[-1], held[-1]["mask"].iloc[-1]) != (last["shared"], last["mask"]):
                yield close(pd.concat([*held, batch[~open_run]], ignore_index=True))
                held = []
            held.append(batch[open_run])
        if held:
            yield close(pd.concat(held, ignore_index=True))

    return runs.mapInPandas(link, "high long, low long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Fingerprint and group of each of ``docs`` (doc_id, text): doc_id, fingerprint, component_id.

    Documents link when their fingerprints differ in at most ``distance`` bits; component_id is the
    smallest doc_id that links lead to, the document's own included, and null only where all ids of
    a group are null. Texts without words have fingerprint zero and link like any other. Equal
    fingerprints are compared once, however many documents share them.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    codes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = component_roots(close_links(codes, distance))
    members = codes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = members.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
