"""Idempotent keyed loads into a parquet table folder.

Without a table format that supports MERGE, an upsert of new keys is done as
an anti-join of the (deduplicated) input against the keys already in the
target, and the new rows are published at once: each run writes a folder of its
own, and Spark puts the ``_SUCCESS`` file there when all rows are written.
Readers only see folders with that file, so a run stopped part-way leaves at
most a folder that nobody reads, and rerunning inserts exactly the keys still
missing. No folder is renamed, so object stores serve as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

PUBLISHED_PREFIX = "part-"
COMPLETE = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def published_paths(spark: SparkSession, target: str) -> list[str]:
    """Published batch folders of a target table (empty when the table does not exist)."""
    fs, p, jvm = _fs(spark, target)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(p)
                  if st.getPath().getName().startswith(PUBLISHED_PREFIX)
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), COMPLETE)))


def read_target(spark: SparkSession, target: str, schema) -> DataFrame:
    """The current content of the target table."""
    paths = published_paths(spark, target)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def upsert_new_keys(source: DataFrame, target: str, keys: Sequence[str]) -> int:
    """Insert rows of ``source`` whose key is not yet in ``target``; return rows inserted.

    Repeated keys within ``source`` collapse to one row (their copies are equal).
    """
    spark = source.sparkSession
    keys = list(keys)
    current = read_target(spark, target, source.schema).select(*keys)
    new_rows = source.dropDuplicates(keys).join(current, keys, "left_anti")
    batch = f"{target.rstrip('/')}/{PUBLISHED_PREFIX}{uuid.uuid4().hex}"
    new_rows.write.mode("error").parquet(batch)
    inserted = spark.read.schema(source.schema).parquet(batch).count()
    if inserted == 0:
        fs, path, _ = _fs(spark, batch)
        fs.delete(path, True)
    return inserted
