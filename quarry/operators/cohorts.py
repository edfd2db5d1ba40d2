"""Users who come back to recover, by the day they enrolled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrolment_cohorts(valid: DataFrame) -> DataFrame:
    """Per day of enrolment and days since: users enrolled, users who came back, and those who succeeded.

    ``valid`` are flagged valid lines. A user's attempts are first reduced to the latest of each day, which is all
    it takes to tell whether one came after the enrolment, so a very busy user is a few rows in the join.
    """
    millis = F.when(F.col("event_millis").rlike(r"^[0-9]{1,13}\z"), F.col("event_millis").cast("bigint"))
    lines = valid.where("user_id <> ''").withColumn("millis", millis).where("millis IS NOT NULL").withColumn(
        "day", F.expr("date_add(DATE'1970-01-01', int(millis div 86400000))"))
    enrolled = lines.where("is_enroll AND is_success").groupBy("user_id").agg(F.min("millis").alias("enrolled_at")).withColumn(
        "enrolled_on", F.expr("date_add(DATE'1970-01-01', int(enrolled_at div 86400000))"))
    attempts = lines.where("is_recover").groupBy("user_id", "day").agg(
        F.max("millis").alias("latest"), F.max(F.when(F.col("is_success"), F.col("millis"))).alias("latest_success"))
    back = attempts.join(enrolled, "user_id").where("latest > enrolled_at").groupBy(
        "enrolled_on", F.date_diff("day", "enrolled_on").alias("days_later")).agg(
        F.count("*").alias("returned_users"), F.count_if(F.col("latest_success") > F.col("enrolled_at")).alias("recovered_users"))
    sizes = enrolled.groupBy("enrolled_on").agg(F.count("*").alias("enrolled_users"))
    return back.join(sizes, "enrolled_on").select("enrolled_on", "days_later", "enrolled_users", "returned_users", "recovered_users")
