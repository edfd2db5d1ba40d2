"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.work import stored


def _star_step(links: DataFrame) -> DataFrame:
    """Hang every node on the smallest node it can see, first from above, then from below."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    least = least.select(F.col("high").alias("at"), F.least("high", "least").alias("least"))
    upper = (both.where("low > high").join(least, F.col("high") == F.col("at"))
             .select(F.col("low").alias("high"), F.col("least").alias("low")).where("high > low").distinct())
    least = upper.groupBy(F.col("high").alias("at")).agg(F.min("low").alias("least"))
    lower = upper.join(least, F.col("high") == F.col("at"))
    return lower.select(F.explode(F.array(
        F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
        F.struct("high", F.col("least").alias("low")))).alias("l")).select("l.*").where("high > low").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """node and root (the smallest node of its component) for all linked nodes but the roots.

    ``links`` has two integer columns, high and low, with high > low. Only counts reach the driver,
    and each round is written to the shared work folder.
    """
    links = stored(links, "links")
    while True:
        ends = links.select(F.explode(F.array(F.struct(F.col("high").alias("node"), F.lit(1).alias("up")),
                                              F.struct(F.col("low").alias("node"), F.lit(0).alias("up")))).alias("e"))
        seen = ends.groupBy("e.node").agg(F.sum("e.up").alias("up"), F.count("*").alias("all"))
        if seen.where("up > 1 OR (up = 1 AND all > 1)").isEmpty():
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        links = stored(_star_step(links), "links")
