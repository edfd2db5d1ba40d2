"""Looking back along an ordered sequence without putting a whole sequence into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_latest(rows: DataFrame, key: str, position: str, mark: Column, name: str, block: int,
                strictly: bool = False) -> DataFrame:
    """Add ``name``: the greatest ``mark`` of the same ``key`` up to the row's ``position``.

    ``mark`` is null on rows that set none, and must order as ``position`` does (a struct that starts
    with it, for one). ``strictly`` leaves out marks at the row's own position. Positions are whole
    numbers from 0 and are cut into blocks of ``block``: rows meet only those of their own block, and
    marks of earlier blocks arrive as one row per block. Rows without a key or a position are dropped.
    """
    rows = rows.withColumn("_mark", mark).withColumn("_block", F.expr(f"`{position}` div {block}"))
    here = Window.partitionBy(key, "_block").orderBy(position).rangeBetween(
        Window.unboundedPreceding, -1 if strictly else Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(key, "_block").agg(F.max("_mark").alias("_last")).select(
        key, "_block", F.max("_last").over(earlier).alias("_carried"))
    return (rows.withColumn("_here", F.max("_mark").over(here)).join(carried, [key, "_block"])
            .withColumn(name, F.coalesce("_here", "_carried")).drop("_mark", "_block", "_here", "_carried"))
