"""Named exception-mining queries over a data folder holding ``server_log`` and ``job_settings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import exceptions as E
from quarry.operators import sinks
from quarry.operators.logentries import log_entries
from quarry.session import new_work_dir, table_path
from quarry.sources.settings import load_settings
from quarry.sources.tables import read_lines, read_table


def _lines_and_categories(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "server_log"), load_settings(spark, data_dir).categories


def run_extraction(spark: SparkSession, server_log_path: str, categories, out_dir: str,
                   input_format: str = "parquet") -> DataFrame:
    """The extraction job: write the records file (text) and the records table; return the records."""
    lines = read_lines(spark, server_log_path, input_format)
    records = E.extract_records(lines, categories)
    sinks.write_table(records, f"{out_dir}/records_table")
    written = spark.read.parquet(f"{out_dir}/records_table")
    E.record_lines(written).write.mode("overwrite").text(f"{out_dir}/records")
    return written


def run_count_report(spark: SparkSession, records_path: str, out_path: str) -> DataFrame:
    """The count job: read the records text file, count per name plus Total, write one sorted file."""
    names = E.names_from_record_lines(spark.read.text(records_path, lineSep="\n"))
    counts = E.counts_with_total(names)
    lines = E.sorted_report(counts.repartition(1)).select(
        F.concat_ws("\t", "exception", F.col("n").cast("string")).alias("value"))
    lines.write.mode("overwrite").text(out_path)
    return counts


def exception_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structured exception records of SEVERE lines, also written as the records file."""
    categories = load_settings(spark, data_dir).categories
    return run_extraction(spark, table_path(data_dir, "server_log"), categories,
                          new_work_dir(spark, "exception_records"))


def exception_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per exception name plus Total, counted from the written records file."""
    categories = load_settings(spark, data_dir).categories
    out = new_work_dir(spark, "exception_count_report")
    run_extraction(spark, table_path(data_dir, "server_log"), categories, out)
    run_count_report(spark, f"{out}/records", f"{out}/report")
    lines = spark.read.text(f"{out}/report", lineSep="\n")
    parts = F.split(F.col("value"), "\t")
    return lines.select(F.get(parts, 0).alias("exception"), F.get(parts, 1).cast("bigint").alias("n"))


def exception_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, the summary of a complete record for the first category, else null."""
    lines, categories = _lines_and_categories(spark, data_dir)
    return E.summaries(lines, categories[0] if categories else None)


def exception_counts_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (server, exception)."""
    lines, categories = _lines_and_categories(spark, data_dir)
    return E.counts_by(E.extract_records(lines, categories), ["server_name", "exception"])


def exception_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (hour of the line's own time stamp, exception)."""
    lines, categories = _lines_and_categories(spark, data_dir)
    lines = lines.withColumn("log_hour", E.log_hour(F.col("value")))
    recs = E.with_record(lines.where(F.col("value").contains("SEVERE")), categories)
    recs = recs.where(F.col("record").isNotNull()).select("log_hour", F.col("record.exception").alias("exception"))
    return E.counts_by(recs, ["log_hour", "exception"])


def exception_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (day of the line's own time stamp, exception), the daily trend of each failure."""
    lines, categories = _lines_and_categories(spark, data_dir)
    lines = lines.withColumn("log_date", E.log_date(F.col("value")))
    recs = E.with_record(lines.where(F.col("value").contains("SEVERE")), categories)
    recs = recs.where(F.col("record").isNotNull()).select("log_date", F.col("record.exception").alias("exception"))
    return E.counts_by(recs, ["log_date", "exception"])


def exception_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (exception, type)."""
    lines, categories = _lines_and_categories(spark, data_dir)
    return E.counts_by(E.extract_records(lines, categories), ["exception", "type"])


def server_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each time-stamped line with the stack-trace lines after it, and its root cause."""
    return log_entries(read_table(spark, data_dir, "server_log"))


def severe_lines_without_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """SEVERE lines that yield no record, quarantined for inspection."""
    lines, categories = _lines_and_categories(spark, data_dir)
    return E.severe_without_record(lines, categories)
