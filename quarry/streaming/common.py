"""Shared pieces of the Structured Streaming jobs.

Progress (source offsets) and operator state live in each query's checkpoint
folder, so a stopped job restarts where it left off. Aggregates that must be
"current after every batch" are written by ``foreachBatch`` as one snapshot
folder per batch id: replaying a batch after a failure rewrites the same
folder, so the output is idempotent, and readers take the newest complete one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.tables import SCHEMAS
from quarry.session import table_path

SNAPSHOT_PREFIX = "batch="
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source can watch.

    File sources watch folders; a table stored as a single file is watched
    through a glob that matches only that file.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        stripped = path.rstrip("/")
        return f"{stripped[:-1]}[{stripped[-1]}]"
    return path


def read_stream(spark: SparkSession, data_dir: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``data_dir/table`` as a stream of new parquet files with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, table_path(data_dir, table)))


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read raw text files as they arrive in ``folder`` or below, as ``(file_name, line_no, value)``.

    Only a line feed ends a line. ``line_no`` is null, since a stream cannot number lines; the rows of a
    micro-batch can be numbered with ``with_line_numbers``. Each path counts once, however old its time
    stamp is when it arrives, so the checkpoint remembers all of them. Files must be complete on arrival.
    """
    reader = (spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", True).option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(F.input_file_name().alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), "value")


def drop_duplicate_keys(stream: DataFrame, keys: list[str], spread: int = 64) -> DataFrame:
    """Streaming de-duplication on ``keys`` that stays balanced when one key has a huge share of rows.

    Streaming de-duplication has no map-side combine, so every copy of a key
    travels to the one task owning it. A first pass de-duplicates on the key
    plus the input split the row came from (modulo ``spread``), which spreads a
    hot key's copies over many tasks; the second pass then sees at most
    ``spread`` rows per key over the whole life of the stream. Both passes keep
    their seen keys in the checkpointed state, so nothing is emitted twice
    across restarts.
    """
    salted = stream.withColumn("_spread", F.pmod(F.spark_partition_id(), F.lit(spread)))
    return salted.dropDuplicates([*keys, "_spread"]).drop("_spread").dropDuplicates(keys)


def apply_trigger(writer, trigger: dict | None):
    """``trigger`` is passed to ``DataStreamWriter.trigger``; default processes what is available.

    State that grows with the stream goes to disk on the executors instead of their heap.
    """
    SparkSession.active().conf.set("spark.sql.streaming.stateStore.providerClass", DISK_STATE)
    return writer.trigger(**(trigger or {"availableNow": True}))


def snapshot_writer(out_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch's (transformed) rows as a snapshot folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.write.mode("overwrite").parquet(f"{out_dir}/{SNAPSHOT_PREFIX}{batch_id:012d}")
    return write


def latest_snapshot_path(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the newest complete snapshot, or None."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    done = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(SNAPSHOT_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            done.append(st.getPath().toString())
    return max(done) if done else None


def read_latest_snapshot(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """The newest complete snapshot (empty frame when none was written yet)."""
    path = latest_snapshot_path(spark, out_dir)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
