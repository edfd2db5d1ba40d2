"""Shared helpers: intermediate tables in the shared work folder, and stable hash folds."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_work_dir

HELD_OUT_FOLDS = 5
#: Removes the shuffle files of a query once it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders written by ``stored`` since the innermost ``stored_alone`` began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work area and return it read back.

    What follows no longer recomputes ``df``, and losing an executor costs no more than the
    tasks it was running. The shuffle files behind ``df`` are removed as soon as it is written.
    """
    path, conf = new_work_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
        if _written.get() is not None:
            _written.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """The stored table that ``build`` describes, without the tables that ``build`` stored on the way.

    Those are removed once the result is written, or when ``build`` fails.
    """
    outer, written = _written.get(), []
    token = _written.set(written)
    try:
        result = stored(build(), name)
        if outer is not None:
            outer.append(written[-1])
        written.pop()
    finally:
        _written.reset(token)
        for path in written:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model may learn from; null ids are held out."""
    fold = F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS
    return F.coalesce(fold == 0, F.lit(True))
