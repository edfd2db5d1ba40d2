"""Wall-clock time handling must not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions.timestamps import minute_of, utc_hour_of_millis
from quarry.operators.exceptions import log_hour


def test_truncation_inside_a_daylight_saving_gap(spark):
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    spark.conf.set(key, "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2026-03-08 02:30:40,123 SEVERE x",)], "value string").select(
            "value", F.lit("2026-03-08 02:30:40").cast("timestamp_ntz").alias("ts"),
            F.lit(1772937000000).cast("bigint").alias("ms"))
        r = df.select(minute_of(F.col("ts")).alias("m"), log_hour(F.col("value")).alias("h"),
                      utc_hour_of_millis(F.col("ms")).alias("u")).first()
    finally:
        spark.conf.set(key, before)
    assert r["m"] == dt.datetime(2026, 3, 8, 2, 30)
    assert r["h"] == dt.datetime(2026, 3, 8, 2, 0)
    assert r["u"] == dt.datetime(2026, 3, 8, 2, 0)
