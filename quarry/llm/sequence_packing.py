"""Pack documents into token sequences of one length by cutting-stock column generation.

A document fills as many whole sequences as it can. What is left, its rest, is shorter than a
sequence, and rests are combined. Which sizes go together is a linear program over the histogram of
rest lengths in ``CLASSES`` size classes: a column is a pattern of classes that fill one sequence, and
a knapsack dynamic program finds the pattern worth most at the current prices. The patterns are
rounded to whole numbers of sequences, given exact lengths that fill a sequence to the last token, and
dealt to the documents by their rank among all rests of the same length. The few rests that no full
pattern takes are laid end to end and cut where a sequence ends.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import shared_encoder, widened
from quarry.llm.work import stored

SEQUENCE = 1024
CLASSES = 64
GAP = 0.001
ROUNDS = 4


def _knapsack(prices: np.ndarray, lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Best value of a pattern within each room up to ``room``, and the length index it adds last (-1: none)."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    for c in range(1, room + 1):
        value[c], last[c] = value[c - 1], -1
        fits = np.searchsorted(lengths, c, side="right")
        if fits:
            worth = prices[:fits] + value[c - lengths[:fits]]
            best = int(worth.argmax())
            if worth[best] > value[c]:
                value[c], last[c] = worth[best], best
    return value, last


def _pattern(last: np.ndarray, lengths: np.ndarray, room: int, first: int) -> np.ndarray:
    """Counts per length of the best pattern that holds length number ``first``."""
    counts = np.zeros(len(lengths))
    counts[first] = 1
    room -= lengths[first]
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= lengths[last[room]]
    return counts


def cutting_patterns(lengths: np.ndarray, demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows: counts per length) and how often to use each, in fractions, so that all demand is met.

    Column generation with a dense basis inverse; it ends when no pattern is worth more than ``1 + GAP``
    sequences, which bounds the distance to the optimum by the same share.
    """
    patterns = np.diag(room // lengths).astype(float)
    inverse, amounts = np.diag(1 / patterns.diagonal()), demand / patterns.diagonal()
    prices = inverse.sum(axis=0)
    while True:
        value, last = _knapsack(prices, lengths, room)
        worth = prices + value[room - lengths]
        tempting = [i for i in np.argsort(-worth)[:64] if worth[i] > 1 + GAP]
        if not tempting:
            return patterns, amounts
        pool = np.unique([_pattern(last, lengths, room, i) for i in tempting], axis=0)
        while (pool @ prices).max() > 1 + GAP:
            column = pool[int((pool @ prices).argmax())]
            change = inverse @ column
            with np.errstate(divide="ignore", invalid="ignore"):
                leave = int(np.where(change > 1e-9, amounts / change, np.inf).argmin())
            step = amounts[leave] / change[leave]
            amounts = np.maximum(amounts - step * change, 0)
            amounts[leave] = step
            row = inverse[leave] / change[leave]
            inverse -= np.outer(change, row)
            inverse[leave] = row
            patterns[leave] = column
            prices = inverse.sum(axis=0)


def _exact_lengths(sizes: list[np.ndarray], left: np.ndarray, room: int) -> np.ndarray | None:
    """One length from each of ``sizes`` so that they fill ``room`` exactly, of those left most often; None if none do."""
    plenty, chosen = np.full(room + 1, -1), []
    plenty[0] = np.iinfo(np.int64).max
    for lengths in sizes:
        reached, took = np.full(room + 1, -1), np.zeros(room + 1, np.int64)
        for x in lengths[left[lengths] > 0].tolist():
            worth = np.minimum(plenty[:room + 1 - x], left[x])
            better = np.flatnonzero(worth > reached[x:]) + x
            reached[better], took[better] = worth[better - x], x
        plenty = reached
        chosen.append(took)
    if plenty[room] <= 0:
        return None
    found, at = [], room
    for took in reversed(chosen):
        found.append(int(took[at]))
        at -= found[-1]
    return np.array(found)


def packing_plan(histogram: dict[int, int], room: int = SEQUENCE) -> tuple[pd.DataFrame, int]:
    """Where the rests of each length go, by rank, and the number of sequences that takes.

    One row says: rests ``first`` to ``end`` of ``length`` stand ``each`` to a sequence from sequence
    ``sequence`` on, the first at ``offset``; ``each`` 0 marks rests that are laid end to end from there.
    """
    left = np.zeros(room, np.int64)
    for length, rests in histogram.items():
        left[length] = rests
    given, rows, sequence = np.zeros_like(left), [], 0
    size = np.maximum(1, (2 * np.arange(room) * CLASSES + room) // (2 * room))
    members = [np.flatnonzero((size == k) & (np.arange(room) > 0)) for k in range(CLASSES + 1)]
    for _ in range(ROUNDS):
        demand = np.bincount(size, left, CLASSES + 1)
        classes = np.flatnonzero(demand)
        if not len(classes):
            break
        patterns, amounts = cutting_patterns(classes, demand[classes], CLASSES)
        for p in np.argsort(-amounts):
            wanted = int(np.ceil(amounts[p] - 1e-6))
            parts = [members[k] for k, n in zip(classes, patterns[p].round().astype(int), strict=True) for _ in range(n)]
            while wanted > 0 and (found := _exact_lengths(parts, left, room)) is not None:
                lengths, each = np.unique(found, return_counts=True)
                times = min(wanted, int((left[lengths] // each).min()))
                if not times:
                    break
                offset = 0
                for x, n in zip(lengths.tolist(), each.tolist(), strict=True):
                    rows.append((x, int(given[x]), int(given[x]) + n * times, n, sequence, offset))
                    offset += n * x
                given[lengths] += each * times
                left[lengths] -= each * times
                sequence += times
                wanted -= times
    at = 0
    for x in np.flatnonzero(left).tolist():
        rows.append((x, int(given[x]), int(given[x] + left[x]), 0, sequence + at // room, at % room))
        at += int(left[x]) * x
    plan = pd.DataFrame(rows, columns=["length", "first", "end", "each", "sequence", "offset"])
    return plan, sequence + -(-at // room)


def _encode(batches: Iterator[pd.DataFrame], tokenizer_file: str, end_id: int, room: int) -> Iterator[pd.DataFrame]:
    """Per document: its tokens, checksums of its full sequences, and its rest with its rank in this task."""
    encoder, part = shared_encoder(tokenizer_file), TaskContext.get().partitionId()
    seen: Counter[int] = Counter()
    end, full = encoder.pack([end_id]), 0
    for batch in batches:
        rows = []
        for key, packed in zip(batch["doc_id"], encoder.encode(pa.array(batch["text"], pa.string())), strict=True):
            ids = widened(packed + end, encoder.width)
            tokens, size = len(ids) // 4, 4 * room
            cut = tokens // room * size
            rest = tokens % room
            rows.append((key, part, tokens, full, [zlib.crc32(ids[i:i + size]) for i in range(0, cut, size)],
                         rest, seen[rest], (packed + end)[cut // 4 * encoder.width:], encoder.width))
            seen[rest] += 1
            full += tokens // room
        frame = pd.DataFrame(rows, columns=["doc_id", "part", "tokens", "full_before", "full_crcs", "rest", "rank", "rest_ids", "width"])
        yield frame.assign(doc_id=frame["doc_id"].astype("Int64"))


def _place(batches: Iterator[pd.DataFrame], plan: pd.DataFrame, first_full: int, room: int) -> Iterator[pd.DataFrame]:
    """The pieces of each document."""
    rules = {length: (rows["first"].to_numpy(), rows.to_numpy().tolist())
             for length, rows in plan.sort_values(["length", "first"]).groupby("length")}
    for batch in batches:
        pieces = []
        for doc in batch.itertuples(index=False):
            key = None if pd.isna(doc.doc_id) else int(doc.doc_id)
            for k, crc in enumerate(doc.full_crcs):
                pieces.append((key, k * room, room, crc, doc.tokens, first_full + doc.full_before + k, 0))
            if not doc.rest:
                continue
            firsts, rows = rules[doc.rest]
            _, first, _, each, sequence, offset = rows[int(np.searchsorted(firsts, doc.rank, side="right")) - 1]
            nth = doc.rank - first
            at = (sequence + nth // each) * room + offset + nth % each * doc.rest if each else \
                sequence * room + offset + nth * doc.rest
            ids, done, start = widened(doc.rest_ids, doc.width), 0, doc.tokens - doc.rest
            while done < doc.rest:
                length = min(doc.rest - done, room - at % room)
                pieces.append((key, start + done, length, zlib.crc32(ids[4 * done:4 * (done + length)]), doc.tokens,
                               at // room, at % room))
                done, at = done + length, at + length
        frame = pd.DataFrame(pieces, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
        yield frame.assign(doc_id=frame["doc_id"].astype("Int64"))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, room: int = SEQUENCE) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) in sequences of ``room`` tokens, each id in exactly one piece.

    Returns doc_id, start (ids of the document before the piece), length, ids_crc32, doc_tokens,
    sequence_id and offset. Null text counts as empty, and every document ends with ``end_id``, so
    each has a piece. Rows that share an id are packed one by one. Only the histogram of rest
    lengths, at most ``room`` rows, and the plan made from it pass through the driver.
    """
    encoded = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                     .mapInPandas(lambda b: _encode(b, tokenizer_file, end_id, room),
                                  "doc_id long, part int, tokens long, full_before long, full_crcs array<long>, "
                                  "rest int, rank long, rest_ids binary, width int"), "encoded")
    counts = stored(encoded.groupBy("part", "rest").agg(
        F.count("*").alias("rests"), F.sum(F.size("full_crcs")).alias("full")), "rest-counts")
    histogram = {r["rest"]: r["n"] for r in counts.where("rest > 0").groupBy("rest").agg(F.sum("rests").alias("n")).collect()}
    plan, sequences = packing_plan(histogram, room)
    parts = counts.groupBy("part").agg(F.sum("full").alias("full")).selectExpr(
        "part", "sum(full) OVER (ORDER BY part) - full AS full_start")
    starts = counts.selectExpr("part", "rest", "sum(rests) OVER (PARTITION BY rest ORDER BY part) - rests AS rank_start")
    placed = encoded.join(starts.join(parts, "part"), ["part", "rest"]).select(
        "doc_id", "tokens", (F.col("full_before") + F.col("full_start")).alias("full_before"), "full_crcs", "rest",
        (F.col("rank") + F.col("rank_start")).alias("rank"), "rest_ids", "width")
    return placed.mapInPandas(lambda b: _place(b, plan, sequences, room),
                              "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                              "sequence_id long, offset long")
