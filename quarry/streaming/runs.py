"""State that grows batch by batch and is kept in few folders.

Each micro-batch adds a folder with its own rows. As soon as ``FAN`` neighbouring folders of a size are
there, they are merged into one, and ``FAN`` of those into a larger one again. So a batch reads a number
of folders that grows with the logarithm of the batches, and a row is rewritten as often at most.

Which folders make up the state follows from the batch number alone. A batch that is replayed after a stop,
even in the middle of a merge, writes the same folders again and reads the same ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

FAN = 8


def runs_up_to(batch_id: int) -> list[tuple[int, int]]:
    """First and last batch of the folders that together hold all batches up to this one."""
    out, start, left = [], 0, batch_id + 1
    while left:
        size = 1
        while size * FAN <= left:
            size *= FAN
        out.append((start, start + size - 1))
        start, left = start + size, left - size
    return out


class BatchRuns:
    """Rows of all batches of a stream, in merged folders under ``root``."""

    def __init__(self, root: str, merge: Callable[[DataFrame], DataFrame]):
        """``merge`` joins rows that belong together; it takes and returns rows of the same columns."""
        self.root, self.merge = root, merge
        self._written: set[tuple[int, int]] = set()

    def path(self, run: tuple[int, int]) -> str:
        return f"{self.root}/{run[0]:012d}-{run[1]:012d}"

    def _stored(self, spark: SparkSession, schema, runs: list[tuple[int, int]]) -> DataFrame:
        return spark.read.schema(schema).parquet(*map(self.path, runs))

    def _read(self, spark: SparkSession, schema, runs: list[tuple[int, int]]) -> DataFrame:
        return self.merge(self._stored(spark, schema, runs))

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store the rows of a batch and return the merged rows of all batches up to it."""
        self._store(rows, batch_id)
        return self._read(rows.sparkSession, rows.schema, runs_up_to(batch_id))

    def add_and_match(self, rows: DataFrame, batch_id: int, key: str) -> tuple[DataFrame, DataFrame]:
        """Store the rows of a batch; return them and the rows of earlier batches whose ``key`` occurs among them.

        The earlier rows come as they are stored, so several may belong together. As long as the keys of a
        batch are few enough to broadcast, earlier rows are picked out where they are read and not shuffled.
        """
        self._store(rows, batch_id)
        spark, schema = rows.sparkSession, rows.schema
        now = self._stored(spark, schema, [(batch_id, batch_id)])
        if not batch_id:
            return now, spark.createDataFrame([], schema)
        earlier = self._stored(spark, schema, runs_up_to(batch_id - 1))
        return now, earlier.join(now.select(key).distinct(), key, "left_semi")

    def _store(self, rows: DataFrame, batch_id: int) -> None:
        spark, schema = rows.sparkSession, rows.schema
        self._remove_merged(spark, batch_id)
        rows.write.mode("overwrite").parquet(self.path((batch_id, batch_id)))
        self._written.add((batch_id, batch_id))
        size = FAN
        while (batch_id + 1) % size == 0:
            first, part = batch_id + 1 - size, size // FAN
            parts = [(a, a + part - 1) for a in range(first, batch_id + 1, part)]
            self._read(spark, schema, parts).write.mode("overwrite").parquet(self.path((first, batch_id)))
            self._written.add((first, batch_id))
            size *= FAN

    def _remove_merged(self, spark: SparkSession, batch_id: int) -> None:
        """Delete folders that larger ones replace, once the batch that merged them can no longer be replayed.

        Only folders that this object wrote go; those of an earlier run of the job stay, unread.
        """
        needed = set(runs_up_to(batch_id - 1)) if batch_id else set()
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for run in [r for r in self._written if r[1] < batch_id and r not in needed]:
            path = hadoop(self.path(run))
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._written.remove(run)
