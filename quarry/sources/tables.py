"""Readers for the raw input tables, always with an explicit schema.

Text-line tables (request log, server log, prose, LIBSVM) keep every delivered
line as ``(file_name, line_no, value)``; nothing is parsed or cleaned at read
time, so the parsers downstream see exactly what the collectors delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import table_path

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
])

LABELLED_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("sentiment", T.DoubleType()),
    T.StructField("sentiment_source", T.StringType()),
    T.StructField("sentiment_text", T.StringType()),
])

STOP_WORD_SCHEMA = T.StructType([T.StructField("term", T.StringType())])

SETTINGS_SCHEMA = T.StructType([
    T.StructField("setting", T.StringType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS = {
    "request_log": LINE_SCHEMA,
    "server_log": LINE_SCHEMA,
    "libsvm_points": LINE_SCHEMA,
    "prose_lines": LINE_SCHEMA,
    "message_stream": MESSAGE_SCHEMA,
    "labelled_messages": LABELLED_SCHEMA,
    "stop_words": STOP_WORD_SCHEMA,
    "job_settings": SETTINGS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one parquet table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Plain text files as ``(file_name, line_no, value)``, line numbers 1-based per file.

    Line numbers are computed without gathering a file into one task: each
    input split holds a contiguous run of lines of one or more files, so a
    line's number is the count of that file's lines in earlier splits plus its
    position inside its own split. The per (file, split) counts have one row
    per input split, far fewer than lines; AQE broadcasts them when small and
    shuffle-joins them otherwise.
    """
    if isinstance(paths, str):
        paths = [paths]
    return with_line_numbers(spark.read.text(paths).select(F.input_file_name().alias("file_name"), "value"))


def with_line_numbers(lines: DataFrame, only: Column | None = None) -> DataFrame:
    """``(file_name, line_no, value)`` from ``(file_name, value)`` rows just as they come from a text scan.

    With ``only``, lines for which it does not hold are counted but left out of the result, and not shuffled.
    The text is then read once.
    """
    raw = lines.select("file_name", F.spark_partition_id().alias("_split"),
                       F.monotonically_increasing_id().alias("_pos"), "value")
    if only is not None:
        return _with_numbers_of_some(raw, only)
    runs = raw.groupBy("file_name", "_split").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("file_name", "_split", "_first",
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return _numbered(raw.join(runs, ["file_name", "_split"]))


def _with_numbers_of_some(raw: DataFrame, only: Column) -> DataFrame:
    """Lines to be left out become one row per file and split, which carries their number to the lines that stay."""
    rows = raw.groupBy("file_name", "_split", F.when(only, F.struct("_pos", "value")).alias("_kept")).agg(
        F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy("file_name").orderBy("_split").rangeBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).withColumn(
        "_first", F.min("_first").over(Window.partitionBy("file_name", "_split")))
    return _numbered(placed.where(F.col("_kept").isNotNull()).select("file_name", "_offset", "_first", "_kept.*"))


def _numbered(placed: DataFrame) -> DataFrame:
    line_no = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    return placed.select("file_name", line_no.alias("line_no"), "value")


def read_labelled_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Labelled messages from CSV files with a header row, honouring CSV quoting.

    Columns are ``item_id, sentiment, sentiment_source, sentiment_text``; leading
    spaces of the text are kept, and malformed numbers read as null.
    """
    return (spark.read.schema(LABELLED_SCHEMA)
            .option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE")
            .csv(paths))


def read_libsvm_files(spark: SparkSession, paths: str | list[str], num_features: int | None = None) -> DataFrame:
    """LIBSVM text files as ``label, features`` (1-based indices in the files, 0-based in the vectors).

    ``num_features`` fixes the vector width; without it Spark scans the data once to find it.
    """
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(paths)


def read_word_list(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """A word-per-line text file (such as a stop-word list) as a ``term`` column."""
    return spark.read.text(paths).withColumnRenamed("value", "term")


def read_lines(spark: SparkSession, paths: str | list[str], input_format: str = "parquet") -> DataFrame:
    """Line records ``(file_name, line_no, value)`` from a parquet line table or raw text files."""
    if input_format == "text":
        return read_text_lines(spark, paths)
    if input_format == "parquet":
        return spark.read.schema(LINE_SCHEMA).parquet(*([paths] if isinstance(paths, str) else paths))
    raise ValueError(f"unknown line input format {input_format!r}")
