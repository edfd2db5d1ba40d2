"""Streaming exception counts with the Total row, current after every micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import exceptions as E
from quarry.session import new_work_dir
from quarry.sources.settings import load_settings
from quarry.streaming import common as C

COUNT_SCHEMA = T.StructType([T.StructField("exception", T.StringType()), T.StructField("n", T.LongType())])


def start_exception_counts_stream(lines: DataFrame, categories: Sequence[str], out_dir: str,
                                  checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count records per exception name in checkpointed state; publish counts plus Total per batch."""
    counts = (E.extract_records(lines, categories)
              .groupBy("exception").agg(F.count("*").cast("bigint").alias("n")))
    sink = C.snapshot_writer(out_dir, E.with_total)
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    return C.apply_trigger(writer, trigger).start()


def exception_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live counts over the whole server log and return the final snapshot."""
    work = new_work_dir(spark, "exception_counts_stream")
    categories = load_settings(spark, data_dir).categories
    q = start_exception_counts_stream(C.read_stream(spark, data_dir, "server_log"), categories,
                                      f"{work}/out", f"{work}/checkpoint")
    C.run_to_completion(q)
    latest = C.read_latest_snapshot(spark, f"{work}/out", COUNT_SCHEMA)
    if C.latest_snapshot_path(spark, f"{work}/out") is None:
        # Nothing was processed yet: the report is the Total row alone.
        return E.with_total(latest)
    return latest
