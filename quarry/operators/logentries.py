"""Server-log entries: a time-stamped line with the stack-trace lines that follow it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.servicelog import strip_ws
from quarry.operators.ordered import with_latest

TIME_STAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} "
CAUSE = r"(?s)^[ \t]*Caused by:(.*)"
LINES_PER_BLOCK = 100_000


def log_entries(lines: DataFrame, block: int = LINES_PER_BLOCK) -> DataFrame:
    """One row per entry, with its whole text and the last ``Caused by:`` of its stack trace.

    Lines ahead of a file's first time stamp form an entry without time and level. An impossible date
    or time gives a null ``logged_at``. Lines delivered again count once.
    """
    value = F.coalesce("value", F.lit(""))
    once = lines.select("file_name", "line_no", value.alias("value")).dropDuplicates(["file_name", "line_no"])
    heads = once.withColumn("is_head", F.col("value").rlike(TIME_STAMP))
    placed = with_latest(heads, "file_name", "line_no", F.when(F.col("is_head"), F.col("line_no")), "head", block)
    cause = F.when(F.col("value").rlike(CAUSE), F.struct(
        "line_no", strip_ws(F.regexp_extract("value", CAUSE, 1)).alias("text")))
    entries = placed.groupBy("file_name", "head").agg(
        F.min("line_no").alias("line_no"), F.count("*").alias("n_lines"), F.max(cause)["text"].alias("root_cause"),
        F.max(F.when(F.col("is_head"), F.col("value"))).alias("first"),
        F.array_join(F.array_sort(F.collect_list(F.struct("line_no", "value")))["value"], "\n").alias("text"))
    at = F.replace(F.substring("first", 1, 23), F.lit(","), F.lit(".")).try_cast("timestamp_ntz")
    level = F.substring_index(F.substring(F.col("first"), F.lit(25), F.length("first")), " ", 1)
    return entries.select("file_name", "line_no", at.alias("logged_at"), level.alias("level"), "n_lines", "root_cause", "text")
