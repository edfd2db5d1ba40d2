"""Distinct users of any period of days, from stored daily summaries.

A summary has one row per day and user. Loads only add rows: what a late or repeated line says about a user
and a day is joined when summaries are read, so no earlier line is ever read again.

A user counts in a period if they were there on one of its days. To count each of them once, they are counted
on their first day within the period, which is a day whose previous one lies before the period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "user_id string, ok boolean, fail boolean, event_date date"
MEASURES = {"users": "true", "success_users": "ok", "failure_users": "fail"}


def daily_users(lines: DataFrame) -> DataFrame:
    """Per day and user, whether they succeeded and failed, from flagged lines with a real date."""
    text = F.col("event_date")
    day = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
    rows = lines.select("user_id", "is_success", day.alias("event_date")).where("event_date IS NOT NULL")
    return rows.groupBy("user_id", "event_date").agg(
        F.bool_or("is_success").alias("ok"), F.bool_or(~F.col("is_success")).alias("fail"))


def add_daily_users(lines: DataFrame, path: str) -> None:
    """Add what ``lines`` say to the summaries in ``path``; adding the same lines again changes no result."""
    daily_users(lines).select("user_id", "ok", "fail", "event_date").repartition("event_date", F.pmod(F.xxhash64("user_id"), F.lit(16))).write.mode(
        "append").partitionBy("event_date").parquet(path)


def read_daily_users(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries, one row per day and user."""
    rows = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    return rows.groupBy("event_date", "user_id").agg(F.bool_or("ok").alias("ok"), F.bool_or("fail").alias("fail"))


def users_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """One row: distinct users from ``first`` to ``last``, both included; only these days are read."""
    users = summaries.where(F.col("event_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).groupBy("user_id").agg(
        F.bool_or("ok").alias("ok"), F.bool_or("fail").alias("fail"))
    return users.agg(*[F.count_if(F.expr(present)).alias(name) for name, present in MEASURES.items()])


def users_of_all_periods(summaries: DataFrame) -> DataFrame:
    """Distinct users for every pair of days that have any."""
    there = F.filter(F.array(*[F.when(F.expr(present), F.lit(name)) for name, present in MEASURES.items()]), lambda m: m.isNotNull())
    rows = summaries.select("event_date", "user_id", F.explode(there).alias("measure"))
    by_user = Window.partitionBy("measure", "user_id").orderBy("event_date")
    links = rows.withColumn("previous", F.lag("event_date").over(by_user)).groupBy("measure", "previous", "event_date").agg(
        F.count("*").alias("n"))

    days = summaries.agg(F.collect_set("event_date").alias("days"))
    pairs = days.select("days", F.explode("days").alias("from_date")).select("from_date", F.explode("days").alias("event_date")).where(
        "from_date <= event_date").select(F.explode(F.array(*map(F.lit, MEASURES))).alias("measure"), "from_date", "event_date")
    # Users whose first day from from_date on is event_date: those whose previous day comes before from_date.
    marks = pairs.select("measure", "event_date", "from_date", F.col("from_date").alias("at"), F.lit(0).alias("turn"), F.lit(0).cast("long").alias("n"))
    counts = links.select("measure", "event_date", F.lit(None).cast("date").alias("from_date"), F.col("previous").alias("at"), F.lit(1).alias("turn"), "n")
    before = Window.partitionBy("measure", "event_date").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_days = marks.unionByName(counts).withColumn("n", F.sum("n").over(before)).where("from_date IS NOT NULL")
    until = Window.partitionBy("measure", "from_date").orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = first_days.withColumn("n", F.sum("n").over(until))
    return totals.groupBy("from_date", F.col("event_date").alias("to_date")).agg(
        *[F.max(F.when(F.col("measure") == name, F.col("n"))).cast("bigint").alias(name) for name in MEASURES])
