"""What users do over time: recovery attempts in sessions, and moves from device to device.

One user may hold a large share of all lines, so lines are first combined per user and time, and a
user's history is then read from one row per stretch of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import servicelog as S
from quarry.operators import servicelog as SL
from quarry.operators.ordered import with_latest

SESSION_GAP = 1_800_000
HOUR = 3_600_000
DAY = 86_400_000


def timed_lines(lines: DataFrame) -> DataFrame:
    """Each delivered line once, with ``millis``; lines without a user or a whole-number time are left out."""
    timed = lines.withColumn("millis", S.millis_or_null(F.col("event_millis")))
    return timed.where((F.length("user_id") > 0) & F.col("millis").isNotNull()).dropDuplicates(["file_name", "line_no"])


def recovery_sessions(recover: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Attempts of a user no more than ``gap`` milliseconds apart, as one row per session.

    Attempts in one stretch of ``gap`` milliseconds always share a session, so each stretch becomes one
    row before sessions are put together.
    """
    ok = F.col("is_success")
    moments = timed_lines(recover).groupBy("user_id", "millis").agg(
        F.count("*").alias("attempts"), F.count_if(~ok).alias("failures"), F.bool_or(ok).alias("ok"))
    moments = moments.withColumn("stretch", F.expr(f"millis div {gap}"))
    success = F.min(F.when(F.col("ok"), F.col("millis"))).over(Window.partitionBy("user_id", "stretch"))
    stretches = moments.withColumn("success", success).groupBy("user_id", "stretch").agg(
        F.min("millis").alias("first"), F.max("millis").alias("last"), F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"), F.min("success").alias("success"),
        F.coalesce(F.sum(F.when(F.col("millis") < F.col("success"), F.col("failures"))), F.lit(0)).alias("before"))

    history = Window.partitionBy("user_id").orderBy("stretch")
    starts = F.coalesce(F.col("first") - F.lag("last").over(history) > gap, F.lit(True))
    stretches = stretches.withColumn("starts", starts).withColumn("session", F.count_if("starts").over(history))
    # Failures of the session in earlier stretches count towards the first success too.
    so_far = F.sum("failures").over(Window.partitionBy("user_id", "session").orderBy("stretch")) - F.col("failures")
    stretches = stretches.withColumn("before", so_far + F.col("before"))
    return stretches.groupBy("user_id", "session").agg(
        F.min("first").alias("started_millis"), F.max("last").alias("ended_millis"),
        F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures"),
        F.max("success").isNotNull().alias("recovered"),
        F.min(F.when(F.col("success").isNotNull(), F.struct("success", "before")))["before"].alias("failures_before_success"),
    ).drop("session")


def device_moves(successes: DataFrame) -> DataFrame:
    """Recoveries by the device generation enrolled last before them and the one recovered on.

    ``successes`` are valid successful lines. Of enrolments in the same millisecond, the one with the
    greatest file name and line number counts.
    """
    lines = SL.with_os_details(SL.with_client_parts(timed_lines(successes)))
    enrolment = F.when(F.col("is_enroll"), F.struct("millis", "file_name", "line_no", "generation"))
    moments = lines.groupBy("user_id", "millis", "generation").agg(
        F.count_if("is_recover").alias("recoveries"), F.max(enrolment).alias("enrolment"))
    moves = with_latest(moments, "user_id", "millis", F.col("enrolment"), "enrolled", HOUR, strictly=True)
    moves = moves.where((F.col("recoveries") > 0) & F.col("enrolled").isNotNull()).select(
        "user_id", "recoveries", F.col("enrolled.generation").alias("enrolled_generation"),
        F.col("generation").alias("recovered_generation"),
        ((F.col("millis") - F.col("enrolled.millis")).cast("double") * F.col("recoveries") / DAY).alias("days"))
    pair = ["enrolled_generation", "recovered_generation"]
    per_user = moves.groupBy(*pair, "user_id").agg(F.sum("recoveries").alias("recoveries"), F.sum("days").alias("days"))
    return per_user.groupBy(*pair).agg(
        F.sum("recoveries").alias("recoveries"), F.count("*").alias("users"),
        (F.sum("days") / F.sum("recoveries")).alias("mean_days"))
