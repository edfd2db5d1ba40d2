"""Products of large sparse matrices, tile by tile.

A matrix is a table of entries. For the product with its transpose, rows are cut into bands and columns into
groups; two bands of the same group are multiplied as small dense matrices, and each task adds up
its products before it hands them on. Neither a whole row nor a whole column ever has to fit a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAND = 1024
ENTRIES_A_GROUP = 200_000
GROUPS_A_TASK = 10
HELD_PRODUCTS = 8


def _multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: dict[tuple[int, int], np.ndarray] = {}

    def entries() -> Iterator[pd.DataFrame]:
        for (a, b), product in held.items():
            i, j = np.nonzero(product)
            found = pd.DataFrame({"i": i + a * BAND, "j": j + b * BAND, "value": product[i, j]})
            yield found
            if a != b:
                yield found.rename(columns={"i": "j", "j": "i"})
        held.clear()

    for batch in batches:
        for t in batch.itertuples(index=False):
            columns, place = np.unique(np.concatenate([t.columns, t.other_columns]), return_inverse=True)
            left, right = np.zeros((BAND, len(columns))), np.zeros((BAND, len(columns)))
            left[t.rows, place[:len(t.columns)]] = t.values
            right[t.other_rows, place[len(t.columns):]] = t.other_values
            key = (t.band, t.other_band)
            held[key] = held.get(key, 0) + left @ right.T
            if len(held) > HELD_PRODUCTS:
                yield from entries()
    yield from entries()


def times_transpose(entries: DataFrame) -> DataFrame:
    """``(i, j, value)``: the non-zero entries of the matrix times its transpose.

    ``entries`` (i, k, value) has row numbers from 0, any whole numbers as columns, and each pair at most
    once. Whole numbers stay exact as long as no result exceeds 2**53. A larger matrix is spread over more
    tasks, so that each holds about ``GROUPS_A_TASK`` groups, whatever the size.
    """
    groups = max(1, -(-entries.count() // ENTRIES_A_GROUP))
    tasks = max(entries.sparkSession.sparkContext.defaultParallelism, -(-groups // GROUPS_A_TASK))
    cut = entries.select(F.expr(f"i div {BAND}").alias("band"), F.pmod(F.xxhash64("k"), F.lit(groups)).alias("group"),
                         F.struct((F.col("i") % BAND).cast("int").alias("row"), F.col("k").cast("long").alias("k"),
                                  F.col("value").cast("double").alias("value")).alias("e"))
    # Entries move before they are collected, so that no task gathers tiles of all groups from its part of the input.
    tiles = cut.repartition(tasks, "band", "group").groupBy("band", "group").agg(F.collect_list("e").alias("e")).select(
        "band", "group", F.col("e.row").alias("rows"), F.col("e.k").alias("columns"), F.col("e.value").alias("values")).repartition(tasks, "group")
    others = tiles.select("group", *[F.col(c).alias(f"other_{c}") for c in ("band", "rows", "columns", "values")])
    products = tiles.join(others, "group").where("band <= other_band").drop("group").mapInPandas(_multiply, "i long, j long, value double")
    return products.groupBy("i", "j").agg(F.sum("value").alias("value")).where("value <> 0")
