"""Hard negatives: the vectors of another label that come closest to an anchor without outdoing its positives.

Scores are exact integer inner products. A block of candidates is packed once: for each component, one
wide integer holds that component of all of them in separate fields, shifted so that none is negative.
Multiplying the wide integers by the components of an anchor and adding them up gives the scores with
all candidates in the fields of one number, from which they are read back.

Anchors meet all candidates, in blocks: each group of anchors is paired with every block of candidates, and
only the few best of each block go on. Both are read from storage where they are paired, so the pairs, whose
number grows with the square of the vectors, are neither shuffled nor sent anywhere whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.work import stored

SCALE = 256
BLOCK = 4096
GROUP = 256


def field_bytes(largest: int, components: int) -> int:
    """Bytes of a field that holds any inner product of vectors with components up to ``largest``, shifted ones included."""
    bits = (4 * components * (largest + 1) ** 2).bit_length() + 1
    if bits > 64:
        raise ValueError(f"scores of {components} components up to {largest} do not fit 64 bits")
    return 4 if bits <= 32 else 8


def pack_candidates(vectors: np.ndarray, largest: int, width: int) -> bytes:
    """A wide integer for each component, back to back, with a field for each of ``vectors``."""
    return (vectors.T + largest).astype(f"<u{width}").tobytes()


def packed_scores(packed: bytes, candidates: int, anchors: np.ndarray, largest: int, width: int) -> Iterator[np.ndarray]:
    """Exact inner products of each anchor with all packed candidates."""
    size = candidates * width
    wide = [int.from_bytes(packed[i:i + size], "little") for i in range(0, len(packed), size)]
    half = 1 << (8 * width - 1)
    halves = int.from_bytes(half.to_bytes(width, "little") * candidates, "little")
    for anchor in anchors.tolist():
        total = halves
        for component, candidate_fields in zip(anchor, wide, strict=True):
            total += component * candidate_fields
        fields = np.frombuffer(total.to_bytes(size, "little"), f"<u{width}").astype(np.int64 if width == 4 else np.uint64)
        shift = half + largest * sum(anchor)
        yield fields - shift if width == 4 else (fields - np.uint64(shift)).view(np.int64)


def best(scores: np.ndarray, eligible: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest eligible scores, earlier positions first among equal ones."""
    at = np.flatnonzero(eligible)
    if len(at) > n:
        at = at[scores[at] >= np.partition(scores[at], len(at) - n)[len(at) - n]]
    return at[np.argsort(-scores[at], kind="stable")][:n]


def _first(rows: DataFrame, group: list[str], score: str, other: str, n: int) -> DataFrame:
    """The ``n`` rows of each group with the highest scores, ties by the smaller id, ranked from 1."""
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and embedding; rows for which ``anchors`` holds are the anchors, and other
    columns are ignored. Components count in steps of 1 / ``SCALE``, rounded down. The positives of an
    anchor are the highest scores among other rows of its label; the negatives of each positive are the
    highest scores among rows of other labels from ``low`` to ``high`` percent of the positive's score.
    Equal scores are taken in the order of vec_id.

    Rows without an id, a label or a vector, or with a component that is null or not finite, take no part.
    Of rows that share an id, the one with the least label and vector counts. Shorter vectors count as
    zero where longer ones go on. No rows give no result. Scores beyond 64 bits are an error.
    """
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * SCALE))
    finite = F.forall(F.col("embedding").cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), steps.alias("steps")).alias("row"),
        anchors.alias("anchor"))
    rows = stored(rows.groupBy("vec_id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select(
        "vec_id", "row.*", "anchor"), "integer-vectors")
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("steps")).alias("components"), F.count_if("anchor").alias("anchors"),
                    F.coalesce(F.max(F.greatest(F.array_max("steps"), -F.array_min("steps"))), F.lit(0)).alias("largest")).first()
    components, largest = max(size["components"] or 0, 1), size["largest"]
    width = field_bytes(largest, components)
    blocks, groups = -(-size["n"] // BLOCK) or 1, -(-size["anchors"] // GROUP) or 1

    def matrix(steps: pd.Series) -> np.ndarray:
        out = np.zeros((len(steps), components), np.int64)
        for i, s in enumerate(steps):
            out[i, :len(s)] = s
        return out

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("vec_id")
        return pd.DataFrame({"block": block["block"].iloc[:1], "ids": [block["vec_id"].to_numpy().tobytes()],
                             "labels": [block["label"].to_numpy().tobytes()],
                             "packed": [pack_candidates(matrix(block["steps"]), largest, width)]})

    candidates = stored(rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).select(
        "block", "vec_id", "label", "steps").groupBy("block").applyInPandas(
        pack, "block long, ids binary, labels binary, packed binary"), "packed-vectors")

    def compared(asking: DataFrame, choose: Callable, schema: str) -> DataFrame:
        """What ``choose`` takes for each of ``asking`` from each block of candidates."""
        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    ids, labels = np.frombuffer(row.ids, np.int64), np.frombuffer(row.labels, np.int64)
                    asked = pd.DataFrame([a.asDict() if hasattr(a, "asDict") else a for a in row.asking])
                    scores = packed_scores(row.packed, len(ids), matrix(asked["steps"]), largest, width)
                    found = [choose(a, ids, labels, s) for a, s in zip(asked.itertuples(index=False), scores, strict=True)]
                    yield pd.concat(found)

        groups_of = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups))
        grouped = stored(asking.groupBy(groups_of).agg(F.collect_list(F.struct(*asking.columns)).alias("asking")).select("asking"), "anchors")
        pairs = candidates.select("ids", "labels", "packed").crossJoin(grouped.hint("shuffle_replicate_nl"))
        return pairs.mapInPandas(score, schema)

    def same_label(a, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> pd.DataFrame:
        at = best(scores, (labels == a.label) & (ids != a.vec_id), positives)
        return pd.DataFrame({"anchor_id": a.vec_id, "positive_id": ids[at], "positive_score": scores[at]})

    def other_label(a, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> pd.DataFrame:
        found = []
        for p in a.positives:
            wanted = p["positive_score"]
            near = (labels != a.label) & (100 * scores >= low * wanted) & (100 * scores <= high * wanted)
            at = best(scores, near, negatives)
            found.append(pd.DataFrame({"anchor_id": a.vec_id, "positive_id": p["positive_id"], "negative_id": ids[at],
                                       "positive_score": wanted, "negative_score": scores[at]}))
        return pd.concat(found)

    asking = rows.where("anchor").select("vec_id", "label", "steps")
    closest = _first(compared(asking, same_label, "anchor_id long, positive_id long, positive_score long"),
                     ["anchor_id"], "positive_score", "positive_id", positives)
    closest = closest.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = compared(asking.join(closest, "vec_id"), other_label,
                     "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
