"""Exception mining over application-server log lines.

Extraction is a narrow projection (no shuffle) of native expressions over the
raw lines; counting is one aggregation with map-side partial counts, so a
dominant exception name never concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import exceptions as X

TOTAL = "Total"


def with_record(lines: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Add a ``record`` struct column (null when the line yields no record)."""
    return lines.withColumn("record", F.expr(X.record_sql("value", categories)))


def extract_records(lines: DataFrame, categories: Sequence[str]) -> DataFrame:
    """One record per SEVERE line that yields one, identified by file and line."""
    severe = lines.where(F.col("value").contains(X.SEVERE))
    found = F.array_compact(F.array(F.expr(X.record_sql("value", categories))))
    return severe.select("file_name", "line_no", F.inline(found))


def severe_without_record(lines: DataFrame, categories: Sequence[str]) -> DataFrame:
    """SEVERE lines that yield no record, with their raw text."""
    severe = lines.where(F.col("value").contains(X.SEVERE))
    return with_record(severe, categories).where(F.col("record").isNull()).select("file_name", "line_no", "value")


def complete_records(records: DataFrame) -> DataFrame:
    """Records with all six detail fields present."""
    return records.dropna(subset=X.DETAIL_FIELDS)


def record_lines(records: DataFrame) -> DataFrame:
    """Records as ``exception<TAB>type, error_time, class, method, description, server`` text."""
    spelled = [F.coalesce(F.col(k), F.lit("null")) for k in X.DETAIL_FIELDS]
    return records.select(F.concat(F.coalesce(F.col("exception"), F.lit("null")), F.lit("\t"),
                                   F.concat_ws(", ", *spelled)).alias("value"))


def names_from_record_lines(text_lines: DataFrame) -> DataFrame:
    """The exception name of each records-file line: the text before the first tab."""
    return text_lines.select(F.substring_index(F.col("value"), "\t", 1).alias("exception"))


def with_total(counts: DataFrame) -> DataFrame:
    """``(exception, n)`` counts plus a ``Total`` row summing them (0 when there are none)."""
    total = counts.agg(F.lit(TOTAL).alias("exception"),
                       F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))
    return counts.unionByName(total)


def counts_with_total(names: DataFrame) -> DataFrame:
    """Records per exception name plus a ``Total`` row (0 on empty input)."""
    return with_total(names.groupBy("exception").agg(F.count("*").cast("bigint").alias("n")))


def sorted_report(counts: DataFrame) -> DataFrame:
    """Counts sorted by name with the Total row last, within each partition (use on one partition)."""
    is_total = (F.col("exception") == TOTAL).cast("int")
    return counts.sortWithinPartitions(is_total, "exception")


def counts_by(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Records per key combination (null keys form their own groups)."""
    return records.groupBy(*keys).agg(F.count("*").cast("bigint").alias("n"))


def log_hour(value: F.Column) -> F.Column:
    """The line's leading ``YYYY-MM-DD HH`` as a timestamp without zone; null if there is no such hour."""
    head = F.substring(value, 1, 13)
    hour = F.substring(value, 12, 2).try_cast("int")
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}$"),
                  F.timestamp_add("HOUR", F.when(hour < 24, hour), F.try_to_date(F.substring(value, 1, 10), "yyyy-MM-dd").cast("timestamp_ntz")))


def log_date(value: F.Column) -> F.Column:
    """The line's leading ``YYYY-MM-DD`` as a date."""
    head = F.substring(value, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def register_summary_function(spark: SparkSession, category: str | None,
                              name: str = "exception_summary") -> str:
    """Register ``name(line STRING)`` as a temporary SQL function returning the line's summary."""
    body = X.summary_sql("line", category)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(line STRING) RETURNS STRING RETURN {body}")
    return name


def summaries(lines: DataFrame, category: str | None) -> DataFrame:
    """Per line, the summary of a complete record for ``category`` (or a positional one), else null."""
    return lines.select("file_name", "line_no", F.expr(X.summary_sql("value", category)).alias("summary"))
