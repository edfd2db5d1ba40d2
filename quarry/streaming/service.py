"""Streaming service-log jobs: the live service report, live RECOVER totals and hourly RECOVER counts.

All keep their state with the checkpoint and publish the full current result
after each batch as a snapshot. Neither uses a watermark: lines may arrive days
late and must still count. The report and the totals keep one row per user and label;
the hourly counts keep one row per hour.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.functions import servicelog as S
from quarry.functions.timestamps import utc_hour_of_millis
from quarry.operators import kpis as K
from quarry.operators import servicelog as SL
from quarry.session import new_work_dir
from quarry.sources.settings import JobSettings, load_settings
from quarry.sources.tables import with_line_numbers
from quarry.streaming import common as C
from quarry.streaming.runs import BatchRuns

METRIC_SCHEMA = T.StructType([T.StructField("metric", T.StringType()), T.StructField("value", T.LongType())])
HOURLY_SCHEMA = T.StructType([
    T.StructField("event_hour", T.TimestampNTZType()),
    T.StructField("lines", T.LongType()),
    T.StructField("requests", T.LongType()),
    T.StructField("successes", T.LongType()),
    T.StructField("failures", T.LongType()),
])


def _running_metrics(folder: str, prefix: str) -> Callable[[DataFrame, int], DataFrame]:
    """A function that takes the ``counted_metrics`` of a batch and returns the metrics of all batches up to it.

    ``folder`` holds in which metrics each user has counted so far, and by how much each batch raised the
    metrics. So a batch looks up only its own users and adds what is new to the sums; others are not counted again.
    """
    users = BatchRuns(f"{folder}/users", K.merged_counted_metrics)
    metrics = BatchRuns(f"{folder}/metrics", K.summed_metrics)

    def add(counted: DataFrame, batch_id: int) -> DataFrame:
        now, before = users.add_and_match(counted, batch_id, "user_id")
        return metrics.add(K.metric_changes(now, before, prefix), batch_id)
    return add


def start_recover_totals_stream(lines: DataFrame, settings: JobSettings, out_dir: str,
                                checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the live RECOVER totals over a stream of request-log lines.

    Each batch is folded to one row per (user, label) and stored beside the checkpoint, where rows of
    earlier batches are merged as they grow in number; the totals over all of them are written as a
    snapshot under ``out_dir``. A replayed batch writes the same folders again, so no line counts twice,
    and every line is read once.
    """
    recover = K.recover_lines(SL.parse_service_log(lines), settings.label_marker, settings.error_code)
    metrics = _running_metrics(f"{checkpoint}/recover-state", settings.metric_prefix)

    def add(batch: DataFrame, batch_id: int) -> None:
        C.snapshot_writer(out_dir)(metrics(K.counted_metrics(batch, settings.metric_prefix), batch_id), batch_id)

    return C.apply_trigger(recover.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add), trigger).start()


def start_service_report_stream(lines: DataFrame, settings: JobSettings, out_dir: str, checkpoint: str,
                                trigger: dict | None = None, numbers_lines: bool = False) -> StreamingQuery:
    """Keep the whole filtered service report current over a stream of request-log lines.

    After each batch the report over all lines so far is written as a snapshot under ``out_dir/report``,
    and the batch's lines with fewer than ten fields to ``out_dir/quarantine``, with their file and
    line number; ``numbers_lines`` works these out for raw text files. What the report counts is kept per metric, user and label as in the live totals.
    """
    prefix = settings.metric_prefix
    metrics = _running_metrics(f"{checkpoint}/report-state", prefix)
    dims = F.concat(K.os_metric_names(prefix), K.device_metric_names(prefix))

    def add(batch: DataFrame, batch_id: int) -> None:
        placed = with_line_numbers(batch, only=S.is_short_line(F.col("value"))) if numbers_lines else batch
        C.snapshot_writer(f"{out_dir}/quarantine")(SL.quarantined_lines(SL.parse_service_log(placed)), batch_id)
        valid = K.report_lines(SL.parse_service_log(batch), settings.label_marker, settings.error_code)
        report = K.filtered_report(metrics(K.counted_metrics(valid, prefix, dims), batch_id), settings.least_dim_fact)
        C.snapshot_writer(f"{out_dir}/report")(report, batch_id)

    return C.apply_trigger(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add), trigger).start()


def recover_kpi_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live totals over the whole request log and return the final snapshot."""
    work = new_work_dir(spark, "recover_kpi_totals_stream")
    q = start_recover_totals_stream(C.read_stream(spark, data_dir, "request_log"),
                                    load_settings(spark, data_dir), f"{work}/out", f"{work}/checkpoint")
    C.run_to_completion(q)
    return C.read_latest_snapshot(spark, f"{work}/out", METRIC_SCHEMA)


def start_hourly_recover_stream(lines: DataFrame, settings: JobSettings, out_dir: str,
                                checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start hourly RECOVER line, request and outcome counts by event time, no lateness cut-off."""
    recover = K.recover_lines(SL.parse_service_log(lines), settings.label_marker, settings.error_code)
    millis = S.millis_or_null(F.col("event_millis"))
    hour = utc_hour_of_millis(millis)
    ok = F.col("is_success")
    hourly = (recover.where(millis.isNotNull()).groupBy(hour.alias("event_hour")).agg(
        F.count("*").cast("bigint").alias("lines"), F.sum("weight").cast("bigint").alias("requests"),
        F.count_if(ok).cast("bigint").alias("successes"), F.count_if(~ok).cast("bigint").alias("failures")))
    writer = (hourly.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(C.snapshot_writer(out_dir)))
    return C.apply_trigger(writer, trigger).start()


def hourly_recover_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly counts over the whole request log and return the final snapshot."""
    work = new_work_dir(spark, "hourly_recover_requests_stream")
    q = start_hourly_recover_stream(C.read_stream(spark, data_dir, "request_log"),
                                    load_settings(spark, data_dir), f"{work}/out", f"{work}/checkpoint")
    C.run_to_completion(q)
    return C.read_latest_snapshot(spark, f"{work}/out", HOURLY_SCHEMA)
