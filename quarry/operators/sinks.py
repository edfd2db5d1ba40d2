"""Writers for reports, records and tables.

Reports are small (one row per metric or name) and are written as one sorted
text file; record and table outputs are written in parallel, one file per
task. Text sinks spell a null as ``null``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_spelled(c: str) -> F.Column:
    """Column as text with null spelled ``null``."""
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def write_single_sorted_text(lines: DataFrame, path: str, sort_cols: list) -> None:
    """Write a small report as one text file, sorted by ``sort_cols``.

    The report is moved into one partition and sorted there: no range
    sampling pass over the upstream plan, and the work before the final
    exchange stays parallel. Only for outputs bounded by a number of names.
    """
    (lines.repartition(1).sortWithinPartitions(*sort_cols).select("value")
     .write.mode("overwrite").text(path))


def write_metrics_tsv(metrics: DataFrame, path: str) -> None:
    """``metric<TAB>value`` lines in one file sorted by metric."""
    lines = metrics.select("metric", F.concat_ws("\t", "metric", F.col("value").cast("string")).alias("value"))
    write_single_sorted_text(lines, path, ["metric"])


def read_metrics_tsv(spark, path: str) -> DataFrame:
    """Read a ``metric<TAB>value`` report back as ``(metric, value)`` rows."""
    parts = F.split(F.col("value"), "\t")
    return spark.read.text(path).select(F.get(parts, 0).alias("metric"), F.get(parts, 1).cast("bigint").alias("value"))


def write_metric_tuples(metrics: DataFrame, path: str) -> None:
    """``(metric,value)`` lines in one file sorted by metric."""
    lines = metrics.select("metric", F.format_string("(%s,%d)", F.col("metric"), F.col("value")).alias("value"))
    write_single_sorted_text(lines, path, ["metric"])


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """One text line per row, written in parallel."""
    df.select(F.col(column).cast("string").alias("value")).write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a parquet table, replacing what was there."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay untouched."""
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set(key, before)
