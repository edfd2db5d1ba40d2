"""Naive Bayes against pyspark.ml, the seeded split, LIBSVM parsing, statistics and logistic regression."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import functions as F

from quarry.functions import text as TX
from quarry.operators import naive_bayes as NB
from quarry.operators import vectors as V
from quarry.sources.tables import read_table


def test_naive_bayes_equals_mllib(spark, small_dir):
    items = NB.usable_messages(read_table(spark, small_dir, "labelled_messages"))
    ours = NB.NaiveBayesModel.from_table(NB.fit(items, 1000))
    # The same bucket counts as MLlib vectors: bucket ids as terms of a fixed vocabulary.
    terms = items.select("label", F.transform(TX.bigram_buckets(F.col("text"), 1000),
                                              lambda b: b.cast("string")).alias("terms"))
    cv = CountVectorizerModel.from_vocabulary([str(i) for i in range(1000)], inputCol="terms", outputCol="features")
    mllib = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(cv.transform(terms))
    assert list(ours.labels) == [0.0, 1.0]
    for i in range(2):
        assert math.isclose(ours.log_priors[i], float(mllib.pi[i]), rel_tol=1e-9)
        theta = mllib.theta.toArray()[i]
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(ours.log_likelihoods[i], theta))


def test_prediction_rules(spark):
    model = NB.NaiveBayesModel(labels=(0.0, 1.0), log_priors=(math.log(0.4), math.log(0.6)),
                               log_likelihoods=(tuple([-1.0] * 10), tuple([-1.0] * 10)), num_features=10)
    df = spark.createDataFrame([("",), ("ab",), (None,)], "text string")
    preds = [r["p"] for r in df.select(model.predict(F.col("text")).alias("p")).collect()]
    assert preds == [1.0, 1.0, 1.0]
    tie = NB.NaiveBayesModel(labels=(0.0, 1.0), log_priors=(-1.0, -1.0),
                             log_likelihoods=(tuple([-1.0] * 10), tuple([-1.0] * 10)), num_features=10)
    assert df.select(tie.predict(F.col("text")).alias("p")).first()["p"] == 0.0


TEXTS = ["", "a", "😀", "ab", "a😀b", "x" * 300, "漢字 é", None, "\x00", "abab"]


def test_bigrams_of_an_item_are_counted_in_its_row(spark):
    items = spark.createDataFrame([(i, float(i % 2), t) for i, t in enumerate(TEXTS)], "item_id long, label double, text string").coalesce(1)
    found = NB.bigram_features(items, 50)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    expected = items.select("item_id", "label", F.explode(TX.bigram_buckets(F.col("text"), 50)).alias("bucket")).groupBy(
        "item_id", "label", "bucket").count()
    assert sorted(found.collect()) == sorted(expected.collect())


def test_feature_matrix_is_written_without_a_shuffle_of_its_cells(spark, small_dir):
    # Dropping repeated items takes one shuffle; the far more numerous cells of the matrix take none.
    items = NB.usable_messages(read_table(spark, small_dir, "labelled_messages"))
    plans = [d._jdf.queryExecution().executedPlan().toString() for d in (items, NB.bigram_features(items, 1000))]
    assert plans[0].count("Exchange") == plans[1].count("Exchange")


def test_scores_equal_sums_in_plain_python(spark):
    model = NB.NaiveBayesModel((0.0, 2.0), (-0.7, -0.6), tuple(tuple(-1 - math.sin(c + b) for b in range(50)) for c in (1, 2)), 50)
    frame = spark.createDataFrame([(t,) for t in TEXTS], "text string").select(
        "text", TX.bigram_buckets(F.col("text"), 50).alias("buckets"), model.predict(F.col("text")).alias("found"))
    for r in frame.collect():
        scores = [prior + sum(likelihoods[b] for b in r["buckets"]) for prior, likelihoods in zip(model.log_priors, model.log_likelihoods, strict=True)]
        assert r["found"] == model.labels[scores.index(max(scores))]


def test_messages_are_cut_into_bigrams_once(spark):
    model = NB.NaiveBayesModel((0.0, 2.0), (-0.7, -0.6), tuple(tuple(-1 - math.sin(c + b) for b in range(50)) for c in (1, 2)), 50)
    messages = spark.createDataFrame([*enumerate(TEXTS), (None, "ab")], "msg_id long, text string")
    scored = NB.message_scores(messages, model)
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert sorted(map(str, scored.select("msg_id", "prediction").collect())) == sorted(
        map(str, messages.select("msg_id", model.predict(F.col("text")).alias("prediction")).collect()))


def test_model_save_and_reload(spark, small_dir, tmp_dir):
    items = NB.usable_messages(read_table(spark, small_dir, "labelled_messages"))
    table = NB.fit(items, 1000)
    NB.save_model(table, f"{tmp_dir}/m")
    assert NB.NaiveBayesModel.from_table(NB.load_model(spark, f"{tmp_dir}/m")) == NB.NaiveBayesModel.from_table(table)


def test_seeded_split_is_stable_and_sized(spark):
    items = spark.range(5000).withColumnRenamed("id", "item_id")
    a = NB.seeded_split(items, "item_id", 0.4, 11)
    b = NB.seeded_split(items.repartition(13), "item_id", 0.4, 11)
    pa = {r["item_id"]: r["part"] for r in a.collect()}
    pb = {r["item_id"]: r["part"] for r in b.collect()}
    assert pa == pb
    share = sum(1 for v in pa.values() if v == "train") / len(pa)
    assert abs(share - 0.4) <= 0.02
    c = {r["item_id"]: r["part"] for r in NB.seeded_split(items, "item_id", 0.4, 12).collect()}
    assert c != pa


def _libsvm(spark, values):
    rows = [("measures/m.libsvm", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_libsvm_parsing(spark):
    vals = ["1 1:150 2:60 3:25", " 0 1:300  2:80 3:40 ", "1.0 2:5", ".0 1:1", "", "# comment",
            "1 2:1 1:2", "1 1:n/a", "1 0:5", "1 1:1 1:2", "x 1:1", "1 1:1.5e2"]
    lines = _libsvm(spark, vals)
    got = {r["line_no"]: (r["label"], r["indices"], r["values"]) for r in V.parse_libsvm(lines).collect()}
    assert got[1] == (1.0, [0, 1, 2], [150.0, 60.0, 25.0])
    assert got[2] == (0.0, [0, 1, 2], [300.0, 80.0, 40.0])
    assert got[3] == (1.0, [1], [5.0]) and got[4] == (0.0, [0], [1.0]) and got[12] == (1.0, [0], [150.0])
    assert set(got) == {1, 2, 3, 4, 12}
    bad = {r["line_no"] for r in V.invalid_libsvm(lines).collect()}
    assert bad == {5, 6, 7, 8, 9, 10, 11}


def test_column_stats_and_matrices(spark):
    points = V.parse_libsvm(_libsvm(spark, ["0 1:150 2:60 3:25", "1 1:300 2:80 3:40"]))
    stats = {r["j"]: r for r in V.column_stats(points).collect()}
    assert [stats[j]["max"] for j in range(3)] == [300.0, 80.0, 40.0]
    assert [stats[j]["mean"] for j in range(3)] == [225.0, 70.0, 32.5]
    assert [stats[j]["variance"] for j in range(3)] == pytest.approx([11250.0, 200.0, 112.5])
    assert V.shape(points).first().asDict() == {"n_rows": 2, "n_cols": 3}
    sparse = V.parse_libsvm(_libsvm(spark, ["0 1:2", "1 3:4", "1 1:6 3:1"]))
    s = {r["j"]: r for r in V.column_stats(sparse).collect()}
    assert s[1]["max"] == 0.0 and s[1]["mean"] == 0.0 and s[1]["variance"] == 0.0
    assert s[0]["mean"] == pytest.approx(8 / 3) and s[0]["variance"] == pytest.approx(9.333333333)
    one = V.column_stats(V.parse_libsvm(_libsvm(spark, ["1 1:3"]))).first()
    assert one["count"] == 1 and one["variance"] is None
    rows = {r["row_id"]: r["features"] for r in V.indexed_rows(sparse, 3).collect()}
    assert rows == {0: [2.0, 0.0, 0.0], 1: [0.0, 0.0, 4.0], 2: [6.0, 0.0, 1.0]}
    entries = sorted((r["i"], r["j"], r["value"]) for r in V.coordinate_entries(sparse).collect())
    assert entries == [(0, 0, 2.0), (1, 2, 4.0), (2, 0, 6.0), (2, 2, 1.0)]


def test_very_wide_vectors_have_column_stats(spark):
    stats = V.column_stats(V.parse_libsvm(_libsvm(spark, ["0 1:2", "1 30000000:4"])))
    top = stats.orderBy(stats["max"].desc(), "j").limit(3).collect()
    assert [(r["j"], r["max"], r["mean"]) for r in top] == [(29_999_999, 4.0, 2.0), (0, 2.0, 1.0), (1, 0.0, 0.0)]


def test_row_ids_follow_order_whatever_the_partitioning(spark):
    lines = spark.range(2000).selectExpr("concat('m', CAST(id % 7 AS STRING)) AS file_name", "id AS line_no",
                                         "concat('1 1:', CAST(id AS STRING)) AS value")
    points = V.parse_libsvm(lines.repartition(9))
    got = V.with_row_ids(points, ["file_name", "line_no"]).select("file_name", "line_no", "row_id").collect()
    expected = sorted((r["file_name"], r["line_no"]) for r in got)
    assert sorted(got, key=lambda r: r["row_id"]) == sorted(got, key=lambda r: (r["file_name"], r["line_no"]))
    assert [r["row_id"] for r in sorted(got, key=lambda r: r["row_id"])] == list(range(len(expected)))


def test_logistic_regression_on_separable_points(spark):
    # Six made-up body measurements (weight, height), three per class.
    rows = [(0.0, "0 1:80 2:180"), (0.0, "0 1:75 2:175"), (0.0, "0 1:78 2:178"),
            (1.0, "1 1:95 2:205"), (1.0, "1 1:100 2:210"), (1.0, "1 1:98 2:207")]
    points = V.parse_libsvm(_libsvm(spark, [v for _, v in rows]))
    frame = V.to_training_frame(points, 2)
    model = V.fit_logistic(frame)
    scored = V.logistic_scores(model, frame)
    assert scored.where(F.col("prediction") != F.col("label")).count() == 0
    probe = V.to_training_frame(V.parse_libsvm(_libsvm(spark, ["0 1:72 2:176", "0 1:61 2:168"])), 2)
    assert [r["prediction"] for r in V.logistic_scores(model, probe).collect()] == [0.0, 0.0]


def test_logistic_predicts_short_and_tall_points(spark, small_dir):
    from quarry.plans.vectors import train_logistic

    model, _, width = train_logistic(spark, small_dir)
    probe = V.to_training_frame(V.parse_libsvm(_libsvm(spark, ["0 1:150 2:50 3:30", "1 1:205 2:105 3:30"])), width)
    assert [r["prediction"] for r in V.logistic_scores(model, probe).orderBy("line_no").collect()] == [0.0, 1.0]


def test_logistic_regression_matches_a_newton_fit(spark):
    import os

    import numpy as np

    from conftest import data_root
    from quarry.plans.vectors import train_logistic

    d = os.path.join(data_root(), "sf0.01")
    model, frame, width = train_logistic(spark, d)
    rows = frame.orderBy("file_name", "line_no").select("label", "features").collect()
    x = np.array([r["features"].toArray() for r in rows])
    y = np.array([r["label"] for r in rows])
    # Unregularised maximum likelihood by Newton's method on standardised features.
    mu, sd = x.mean(axis=0), x.std(axis=0)
    z = np.hstack([np.ones((len(x), 1)), (x - mu) / sd])
    beta = np.zeros(z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ beta))
        step = np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]), z.T @ (y - p))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    coef = beta[1:] / sd
    intercept = beta[0] - (beta[1:] * mu / sd).sum()
    assert np.allclose(model.coefficients.toArray(), coef, rtol=1e-3, atol=1e-6)
    assert abs(model.intercept - intercept) <= 1e-3 * max(1.0, abs(intercept))
    scored = V.logistic_scores(model, frame).orderBy("file_name", "line_no").collect()
    spark_pred = np.array([r["prediction"] for r in scored])
    numpy_pred = (1 / (1 + np.exp(-(x @ coef + intercept))) > 0.5).astype(float)
    assert (spark_pred == numpy_pred).mean() >= 0.999
