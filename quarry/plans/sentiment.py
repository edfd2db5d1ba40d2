"""Named sentiment queries over ``labelled_messages`` and ``job_settings``."""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import naive_bayes as NB
from quarry.operators.tiles import times_transpose
from quarry.session import checkpoint_root, new_work_dir
from quarry.sources.settings import JobSettings, load_settings
from quarry.sources.tables import read_table


def _usable(spark: SparkSession, data_dir: str) -> tuple[DataFrame, JobSettings]:
    return NB.usable_messages(read_table(spark, data_dir, "labelled_messages")), load_settings(spark, data_dir)


def sentiment_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded train/test assignment per usable item."""
    items, s = _usable(spark, data_dir)
    return NB.seeded_split(items, "item_id", s.train_fraction, s.split_seed).select("item_id", "part")


def hashed_bigram_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable item, bigram counts hashed into ``num_features`` buckets."""
    items, s = _usable(spark, data_dir)
    return NB.bigram_features(items, s.num_features).select("item_id", "label", "bucket", "count")


def _fit_all(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, JobSettings]:
    items, s = _usable(spark, data_dir)
    return items, NB.fit(items, s.num_features), s


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Naive Bayes model fitted on all usable messages, stored and read back."""
    _, model, _ = _fit_all(spark, data_dir)
    path = new_work_dir(spark, "naive_bayes_model")
    NB.save_model(model, path)
    return NB.load_model(spark, path)


def run_model_update(spark: SparkSession, labelled: DataFrame, num_features: int, model_dir: str, name: str) -> DataFrame:
    """Teach the model kept in ``model_dir`` the usable messages of ``labelled``; returns the updated model table.

    ``model_dir/counts`` is what later updates build on, ``model_dir/model`` what scoring reads. ``name`` tells one
    update from another: running it again replaces what it taught before.
    """
    NB.save_model(NB.learn(NB.usable_messages(labelled), num_features, f"{model_dir}/counts", name), f"{model_dir}/model")
    return NB.load_model(spark, f"{model_dir}/model")


def sentiment_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model after it has learned the messages of each feed, one feed after the other."""
    labelled, s = read_table(spark, data_dir, "labelled_messages"), load_settings(spark, data_dir)
    path, source = new_work_dir(spark, "sentiment_model_update"), F.col("sentiment_source")
    feeds = [r[0] for r in labelled.select(source).distinct().orderBy(source != "feed_a", source).collect()]
    for feed in feeds:
        model = run_model_update(spark, labelled.where(source == feed), s.num_features, path, feed)
    return model


def feature_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often letter-pair buckets occur together: the bucket matrix of all messages times its transpose."""
    items, s = _usable(spark, data_dir)
    entries = NB.bigram_features(items, s.num_features).select(F.col("bucket").alias("i"), F.col("item_id").alias("k"), F.col("count").alias("value"))
    path = new_work_dir(spark, "feature_matrix")
    entries.write.parquet(path)
    product = times_transpose(spark.read.schema(entries.schema).parquet(path))
    return product.select(F.col("i").cast("int").alias("i"), F.col("j").cast("int").alias("j"), F.col("value").cast("bigint").alias("value"))


def score_messages(spark: SparkSession, messages: DataFrame, model_path: str) -> DataFrame:
    """Each distinct message scored by the model saved in ``model_path``, without training."""
    model = NB.NaiveBayesModel.from_table(NB.load_model(spark, model_path))
    return NB.message_scores(messages.dropDuplicates(["msg_id"]), model)


def saved_sentiment_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """All messages of the stream table, in any language, scored by a saved sentiment model."""
    _, model, _ = _fit_all(spark, data_dir)
    path = new_work_dir(spark, "saved_sentiment_model")
    NB.save_model(model, path)
    return score_messages(spark, read_table(spark, data_dir, "message_stream"), path)


def sentiment_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable message scored by the model fitted on all of them."""
    items, model, _ = _fit_all(spark, data_dir)
    return NB.predictions(items, NB.NaiveBayesModel.from_table(model))


def sentiment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of usable messages whose prediction equals the label."""
    return NB.accuracy(sentiment_predictions(spark, data_dir))


def run_sentiment_training(spark: SparkSession, labelled: DataFrame, settings: JobSettings,
                           out_dir: str, preview_rows: int = 10) -> dict:
    """The training job: split, fit on train, score test, report accuracy, save the model.

    Writes the model table to ``out_dir/model`` and a JSON summary with
    training and scoring times to ``out_dir/summary.json``; prints ten test
    predictions. Reloading the saved model must give identical predictions,
    which the job checks before returning.
    """
    checkpoint_root(spark)
    items = NB.usable_messages(labelled)
    parts = NB.seeded_split(items, "item_id", settings.train_fraction, settings.split_seed)
    parts = parts.checkpoint()
    train = parts.where(F.col("part") == "train")
    test = parts.where(F.col("part") == "test")

    t0 = time.perf_counter()
    fitted = NB.NaiveBayesModel.from_table(NB.fit(train, settings.num_features))
    train_seconds = time.perf_counter() - t0
    NB.save_model(fitted.to_table(spark), f"{out_dir}/model")

    # Scoring is a pure function of the model parameters, so a reloaded model
    # predicts identically exactly when its parameters are identical.
    model = NB.NaiveBayesModel.from_table(NB.load_model(spark, f"{out_dir}/model"))
    if model != fitted:
        raise RuntimeError("the saved model does not reload to the fitted parameters")

    t1 = time.perf_counter()
    preds = NB.predictions(test, model)
    preds.write.mode("overwrite").parquet(f"{out_dir}/test_predictions")
    score_seconds = time.perf_counter() - t1

    preds = spark.read.parquet(f"{out_dir}/test_predictions")
    stats = NB.accuracy(preds).first()
    train_rows = train.count()

    for r in preds.orderBy("item_id").limit(preview_rows).collect():
        print(f"{r['text']!r}\tactual={r['actual']}\tpredicted={r['predicted']}")

    summary = {"train_rows": train_rows, "test_rows": stats["rows"], "accuracy": stats["accuracy"],
               "train_seconds": train_seconds, "score_seconds": score_seconds}
    spark.createDataFrame([(json.dumps(summary),)], "value string").coalesce(1).write.mode(
        "overwrite").text(f"{out_dir}/summary.json")
    return summary


def sentiment_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the 40% part, score the rest: train_rows, test_rows, accuracy."""
    s = load_settings(spark, data_dir)
    out = new_work_dir(spark, "sentiment_training")
    summary = run_sentiment_training(spark, read_table(spark, data_dir, "labelled_messages"), s, out)
    return spark.read.parquet(f"{out}/test_predictions").agg(
        F.lit(summary["train_rows"]).cast("bigint").alias("train_rows"),
        F.count("*").cast("bigint").alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
