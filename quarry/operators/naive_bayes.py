"""Multinomial Naive Bayes over hashed character-bigram counts, as DataFrame aggregations.

Training is one aggregation (messages per class, and bigrams per class and
bucket) with partial sums per batch of messages, so it scales with the data and
never groups raw rows. The fitted model is a ``(label, bucket, log_prior,
log_likelihood)`` table whose size is ``classes x num_features``, a bound set
by configuration, not by the data. Scoring inlines that bounded model as
constant arrays, so it is a narrow projection with no join and no shuffle, and
works unchanged on streaming DataFrames. Training hashes the bigrams of whole
batches of messages at once.

Smoothing is additive (Laplace, 1.0) on both the class prior and the bucket
likelihood: ``log_prior = ln((n_c + 1) / (n + K))`` and
``log_likelihood = ln((tf_cb + 1) / (tf_c + num_features))``, which equals
``pyspark.ml.classification.NaiveBayes(smoothing=1.0)`` on the same counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import text as TX

# Stands for the message itself among its bigram buckets.
MESSAGE = -1

MODEL_SCHEMA = T.StructType([
    T.StructField("label", T.DoubleType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("log_prior", T.DoubleType()),
    T.StructField("log_likelihood", T.DoubleType()),
])


def usable_messages(labelled: DataFrame) -> DataFrame:
    """One row per item id with a label; null text reads as empty."""
    return (labelled.where(F.col("sentiment").isNotNull())
            .dropDuplicates(["item_id"])
            .select("item_id", F.col("sentiment").alias("label"),
                    F.coalesce(F.col("sentiment_text"), F.lit("")).alias("text"),
                    F.col("sentiment_text").alias("raw_text")))


def bigram_features(items: DataFrame, num_features: int, text_col: str = "text") -> DataFrame:
    """``(item_id, label, bucket, count)`` of hashed bigram counts, count > 0, for items with one row each.

    All bigrams of an item are in its row, so they are counted there and nothing is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, buckets = TX.hashed_bigrams(batch.column("units").to_pylist(), num_features)
            cells, counts = np.unique(places * num_features + buckets, return_counts=True)
            of = pa.array(cells // num_features)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(of), batch.column("label").take(of), pa.array(cells % num_features, pa.int32()),
                 pa.array(counts, pa.int64())], ["item_id", "label", "bucket", "count"])

    texts = items.select("item_id", "label", TX.utf16_bytes(F.col(text_col)).alias("units"))
    schema = T.StructType([*texts.schema.fields[:2], T.StructField("bucket", T.IntegerType()), T.StructField("count", T.LongType())])
    return texts.mapInArrow(count, schema)


def seeded_split(items: DataFrame, key: str, fraction: float, seed: int, bins: int = 1 << 20) -> DataFrame:
    """Add ``part`` (train/test) from a seeded hash of ``key``, train share close to ``fraction``.

    Each key hashes to one of ``bins`` bins; the exact count of keys per bin
    (a small aggregation) fixes the bin boundary at which the cumulative share
    reaches ``fraction``. The assignment depends only on key, seed and the
    global bin counts, so it is the same however the input is partitioned, and
    copies of one key always land in the same part.
    """
    binned = items.withColumn("_bin", F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(bins)))
    counts = binned.groupBy("_bin").agg(F.count("*").alias("_n"))
    w = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.select("_bin", "_n", F.sum("_n").over(w).alias("_cum"))
    total = cum.agg(F.coalesce(F.max("_cum"), F.lit(0)).alias("t")).first()["t"]
    target = fraction * total
    # The first bin whose cumulative count reaches the target; include it when that is closer.
    edge = (cum.where(F.col("_cum") >= F.lit(target)).orderBy("_bin").limit(1).first())
    if edge is None:
        cut_bin, include_edge = bins, False
    else:
        before = edge["_cum"] - edge["_n"]
        cut_bin, include_edge = edge["_bin"], (edge["_cum"] - target) <= (target - before)
    train = (F.col("_bin") < cut_bin) | ((F.col("_bin") == cut_bin) & F.lit(include_edge))
    return binned.withColumn("part", F.when(train, F.lit("train")).otherwise(F.lit("test"))).drop("_bin")


def class_bucket_counts(items: DataFrame, num_features: int, text_col: str = "text") -> DataFrame:
    """``(label, bucket, n)``: bigrams per class and bucket, and messages per class as bucket ``MESSAGE``.

    Each batch of messages leaves at most classes x buckets rows, however long the messages are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes = batch.column("label").dictionary_encode(null_encoding="encode")
            first = classes.indices.to_numpy().astype(np.int64) * (num_features + 1)
            places, buckets = TX.hashed_bigrams(batch.column("units").to_pylist(), num_features)
            counts = np.bincount(np.concatenate([first, first[places] + buckets - MESSAGE]))
            cells = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [classes.dictionary.take(pa.array(cells // (num_features + 1))), pa.array(cells % (num_features + 1) + MESSAGE, pa.int32()),
                 pa.array(counts[cells], pa.int64())], ["label", "bucket", "n"])

    texts = items.select("label", TX.utf16_bytes(F.col(text_col)).alias("units"))
    schema = T.StructType([texts.schema["label"], T.StructField("bucket", T.IntegerType()), T.StructField("n", T.LongType())])
    return texts.mapInArrow(count, schema).groupBy("label", "bucket").agg(F.sum("n").alias("n"))


def fit(items: DataFrame, num_features: int, text_col: str = "text") -> DataFrame:
    """The model table: one row per class and bucket ``0..num_features-1``."""
    return model_of_counts(class_bucket_counts(items, num_features, text_col), num_features)


def model_of_counts(counts: DataFrame, num_features: int) -> DataFrame:
    """The model table from ``class_bucket_counts``. The windows see counts per class and bucket, never messages."""
    is_class = F.col("bucket") == MESSAGE
    per_class, everything = Window.partitionBy("label"), Window.partitionBy()
    counts = counts.select(
        "label", "bucket", "n",
        F.sum(F.when(is_class, F.col("n"))).over(per_class).alias("n_c"),
        F.coalesce(F.sum(F.when(~is_class, F.col("n"))).over(per_class), F.lit(0)).alias("tf_c"),
        F.sum(F.when(is_class, F.col("n"))).over(everything).alias("total"),
        F.count_if(is_class).over(everything).alias("classes"))
    # Each class adds a zero to every bucket, so buckets that it never uses are there too.
    zeros = F.transform(F.sequence(F.lit(0), F.lit(num_features - 1)),
                        lambda b: F.struct(b.alias("bucket"), F.lit(0).cast("bigint").alias("n")))
    cells = counts.select("label", "n_c", "tf_c", "total", "classes",
                          F.inline(F.when(is_class, zeros).otherwise(F.array(F.struct("bucket", "n")))))
    cells = cells.groupBy("label", "bucket", "n_c", "tf_c", "total", "classes").agg(F.sum("n").alias("tf_cb"))
    return cells.select(
        F.col("label").cast("double").alias("label"),
        F.col("bucket").cast("int").alias("bucket"),
        F.log((F.col("n_c") + 1) / (F.col("total") + F.col("classes"))).alias("log_prior"),
        F.log((F.col("tf_cb") + 1) / (F.col("tf_c") + F.lit(num_features))).alias("log_likelihood"),
    )


@dataclass(frozen=True)
class NaiveBayesModel:
    """A fitted model small enough to inline: per class, its prior and per-bucket likelihoods."""

    labels: tuple[float, ...]
    log_priors: tuple[float, ...]
    log_likelihoods: tuple[tuple[float, ...], ...]
    num_features: int

    @staticmethod
    def from_table(model: DataFrame) -> NaiveBayesModel:
        """Read a model table (bounded by classes x buckets) into a scoring model."""
        cells = F.array_sort(F.collect_list(F.struct("bucket", "log_likelihood")))
        classes = sorted(model.groupBy("label").agg(
            F.min("log_prior").alias("prior"), cells["log_likelihood"].alias("likelihoods")).collect())
        likelihoods = tuple(tuple(r["likelihoods"]) for r in classes)
        return NaiveBayesModel(tuple(r["label"] for r in classes), tuple(r["prior"] for r in classes), likelihoods,
                               max(map(len, likelihoods), default=0))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """The model as a ``(label, bucket, log_prior, log_likelihood)`` table."""
        rows = [(c, b, p, ll[b]) for c, p, ll in zip(self.labels, self.log_priors, self.log_likelihoods)
                for b in range(self.num_features)]
        return spark.createDataFrame(rows, MODEL_SCHEMA)

    def scores(self, buckets: Column) -> list[Column]:
        """Score of each class for an array of bucket ids."""
        out = []
        for prior, ll in zip(self.log_priors, self.log_likelihoods):
            table = F.lit([float(x) for x in ll])
            out.append(F.aggregate(buckets, F.lit(float(prior)),
                                   lambda acc, b: acc + F.element_at(table, b + 1)))
        return out

    def predict(self, text: Column) -> Column:
        """The class with the highest score; ties go to the smaller label."""
        return self.best_class(TX.bigram_buckets(text, self.num_features))

    def with_prediction(self, messages: DataFrame) -> DataFrame:
        """``messages`` with the class that ``predict`` gives their ``text`` as ``prediction``.

        Units and buckets are columns on the way, so each is worked out once per message. Within a single
        expression they would be worked out again wherever it names them.
        """
        units = messages.withColumn("_units", TX.utf16_units(F.col("text")))
        buckets = units.withColumn("_buckets", TX.unit_bigram_buckets(F.col("_units"), self.num_features))
        return buckets.withColumn("prediction", self.best_class(F.col("_buckets"))).drop("_units", "_buckets")

    def best_class(self, buckets: Column) -> Column:
        """The class with the highest score for an array of bucket ids; ties go to the smaller label."""
        if not self.labels:
            return F.lit(None).cast("double")
        scores = self.scores(buckets)
        ranked = F.array(*[F.struct(score.alias("score"), F.lit(-float(label)).alias("order"))
                           for label, score in zip(self.labels, scores)])
        return F.abs(F.array_max(ranked)["order"]) if min(self.labels) >= 0 else -F.array_max(ranked)["order"]


def save_model(model: DataFrame, path: str) -> None:
    """Store the model table as parquet in ``path``."""
    model.coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored model table."""
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def learn(items: DataFrame, num_features: int, path: str, name: str) -> DataFrame:
    """Add ``items`` to the counts kept in ``path`` and return the model of everything learned so far.

    Only the counts and the new items are read. Each update has a ``name`` and a folder of its own, so one that is
    stopped and run again replaces its own counts and learns no item twice.
    """
    spark, counts = items.sparkSession, f"{path}/features={num_features}"
    folder = hashlib.sha256(name.encode("utf-8")).hexdigest()[:32]
    class_bucket_counts(items, num_features).coalesce(1).write.mode("overwrite").parquet(f"{counts}/update={folder}")
    learned = spark.read.schema("label double, bucket int, n bigint").parquet(counts)
    return model_of_counts(learned.groupBy("label", "bucket").agg(F.sum("n").alias("n")), num_features)


def sentiment_word(c: Column) -> Column:
    """``positive`` for 1.0, else ``negative``."""
    return F.when(c == 1.0, F.lit("positive")).otherwise(F.lit("negative"))


def predictions(items: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Per item: label, prediction, actual and predicted words, raw text."""
    return model.with_prediction(items).select(
        "item_id", "label", "prediction", sentiment_word(F.col("label")).alias("actual"),
        sentiment_word(F.col("prediction")).alias("predicted"), F.col("raw_text").alias("text"))


def message_scores(messages: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """``(msg_id, prediction, sentiment)`` of messages without a label, from a table or a stream."""
    scored = model.with_prediction(messages.select("msg_id", "text")).drop("text")
    return scored.withColumn("sentiment", sentiment_word(F.col("prediction")))


def accuracy(preds: DataFrame) -> DataFrame:
    """One row: rows, correct, accuracy (null on no rows)."""
    return preds.agg(
        F.count("*").cast("bigint").alias("rows"),
        F.count_if(F.col("prediction") == F.col("label")).cast("bigint").alias("correct"),
    ).withColumn("accuracy", F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")).cast("double"))
