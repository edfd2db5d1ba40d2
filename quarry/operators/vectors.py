"""LIBSVM measurement vectors: parsing, column statistics, matrix layouts, logistic regression.

Vectors stay sparse through parsing, statistics and training; only the row
matrix writes out its zeros, to the width set by the largest index present.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.servicelog import strip_ws
from quarry.session import checkpoint_root

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_BODY = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
NUMBER = rf"^{NUMBER_BODY}\z"
# One index:value pair.
PAIR = rf"^[0-9]+:{NUMBER_BODY}\z"


def with_libsvm_parse(lines: DataFrame) -> DataFrame:
    """Add ``valid``, ``label``, ``indices`` (0-based) and ``values`` from the ``value`` line.

    Valid: after trimming, a number followed by one or more ``index:value``
    pairs separated by runs of spaces, indices positive whole numbers strictly
    increasing, values numeric.
    """
    t = strip_ws(F.col("value"))
    tok = F.split(t, " +")
    n = F.size(tok)
    pairs = F.slice(tok, 2, F.greatest(n - 1, F.lit(1)))
    idx = F.transform(pairs, lambda p: F.substring_index(p, ":", 1).try_cast("int"))
    vals = F.transform(pairs, lambda p: F.substring_index(p, ":", -1).try_cast("double"))
    label_text = F.get(tok, 0)
    valid = (
        (n >= 2)
        & label_text.rlike(NUMBER)
        & F.forall(pairs, lambda p: p.rlike(PAIR))
        & F.forall(idx, lambda i: i.isNotNull() & (i > 0))
        & F.forall(vals, lambda v: v.isNotNull())
        & (idx == F.array_sort(F.array_distinct(idx)))
    )
    return lines.select(
        "*",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        label_text.try_cast("double").alias("label"),
        F.transform(idx, lambda i: i - 1).alias("indices"),
        vals.alias("values"),
    )


def parse_libsvm(lines: DataFrame) -> DataFrame:
    """Valid lines as ``(file_name, line_no, label, indices, values)``."""
    return with_libsvm_parse(lines).where(F.col("valid")).select(
        "file_name", "line_no", "label", "indices", "values")


def parse_unlabelled(lines: DataFrame) -> DataFrame:
    """Valid lines of ``index:value`` pairs alone, as ``(file_name, line_no, indices, values)``."""
    return parse_libsvm(lines.withColumn("value", F.concat(F.lit("0 "), strip_ws(F.col("value"))))).drop("label")


def invalid_libsvm(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, with file, line and raw value (the quarantine)."""
    return with_libsvm_parse(lines).where(~F.col("valid")).select("file_name", "line_no", "value")


def width_of(points: DataFrame) -> int:
    """Number of columns: the largest 0-based index present plus 1 (0 when none)."""
    return points.agg(F.coalesce(F.max(F.array_max("indices")) + 1, F.lit(0)).alias("w")).first()["w"]


def shape(points: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and ``n_cols`` of the row matrix."""
    return points.agg(F.count("*").cast("bigint").alias("n_rows"),
                      F.coalesce(F.max(F.array_max("indices")) + 1, F.lit(0)).cast("bigint").alias("n_cols"))


def sparse_vector(indices: Column, values: Column, width: int) -> Column:
    """An ML vector of ``width`` columns that stores only the listed entries.

    No built-in function makes sparse vectors from arrays, but the JSON reader fills any column type.
    """
    parts = F.struct(F.lit(0).alias("type"), F.lit(width).alias("size"), indices.alias("indices"), values.alias("values"))
    return F.from_json(F.to_json(F.struct(parts.alias("v"))), T.StructType([T.StructField("v", VectorUDT())]))["v"]


def entries(points: DataFrame) -> DataFrame:
    """One row per listed entry: ``(row key columns..., j, value)``."""
    z = F.arrays_zip(F.col("indices").alias("j"), F.col("values").alias("v"))
    return points.select("*", F.inline(z)).drop("indices", "values")


def column_stats(points: DataFrame) -> DataFrame:
    """Per column ``j``: count of vectors, max, mean and sample variance; omitted entries are 0.0.

    Per column Spark aggregates the listed count, sum, max and central second
    moment (``var_samp``, computed stably); the implicit zeros are then merged in
    with the pairwise variance formula, so the data are never densified. The
    column numbers up to the width are a distributed range, so columns that no
    vector lists appear too, however wide the vectors are.
    """
    size = shape(points).first()
    listed = entries(points.select("indices", "values")).groupBy("j").agg(
        F.count("*").alias("c"), F.sum("v").alias("s"), F.max("v").alias("mx"),
        F.coalesce(F.var_samp("v") * (F.count("v") - 1), F.lit(0.0)).alias("m2"))
    columns = points.sparkSession.range(size["n_cols"]).select(F.col("id").cast("int").alias("j"))
    g = columns.join(listed, "j", "left").fillna(0, subset=["c", "s", "m2"])
    n = F.lit(float(size["n_rows"]))
    c = F.col("c").cast("double")
    mean_listed = F.when(c > 0, F.col("s") / c).otherwise(F.lit(0.0))
    m2 = F.col("m2") + mean_listed * mean_listed * c * (n - c) / n
    mx = F.when(c < n, F.greatest(F.coalesce(F.col("mx"), F.lit(0.0)), F.lit(0.0))).otherwise(F.col("mx"))
    return g.select(
        "j",
        F.lit(size["n_rows"]).cast("bigint").alias("count"),
        mx.alias("max"),
        (F.col("s") / n).alias("mean"),
        F.when(n > 1, m2 / (n - 1)).alias("variance"),
    )


def with_row_ids(points: DataFrame, order: list[str]) -> DataFrame:
    """Add ``row_id``: the 0-based position in ``order``, computed without a single-task sort.

    The rows are range-partitioned and sorted, then checkpointed so partitions
    are fixed; each row's id is the count of rows in earlier partitions plus
    its position within its own partition.
    """
    spark = points.sparkSession
    checkpoint_root(spark)
    ordered = points.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid"))
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n")).collect()
    offsets, running = {}, 0
    for r in sorted(counts, key=lambda r: r["_pid"]):
        offsets[r["_pid"]] = running
        running += r["_n"]
    if not offsets:
        return tagged.withColumn("row_id", F.lit(None).cast("bigint")).drop("_pid", "_mid")
    n_parts = max(offsets) + 1
    table = F.lit([int(offsets.get(p, 0)) for p in range(n_parts)]).cast("array<bigint>")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    row_id = (F.element_at(table, F.col("_pid") + 1) + local).cast("bigint")
    return tagged.withColumn("row_id", row_id).drop("_pid", "_mid")


def indexed_rows(points: DataFrame, width: int) -> DataFrame:
    """``(row_id, features)`` dense rows in (file_name, line_no) order."""
    ided = with_row_ids(points, ["file_name", "line_no"])
    return ided.select("row_id", vector_to_array(sparse_vector(F.col("indices"), F.col("values"), width)).alias("features"))


def coordinate_entries(points: DataFrame) -> DataFrame:
    """``(i, j, value)`` for every entry a line lists explicitly."""
    ided = with_row_ids(points, ["file_name", "line_no"])
    e = entries(ided.select("row_id", "indices", "values"))
    return e.select(F.col("row_id").alias("i"), F.col("j").cast("bigint").alias("j"), F.col("v").alias("value"))


def to_training_frame(points: DataFrame, width: int) -> DataFrame:
    """``label, features`` with sparse ML vectors."""
    return points.select("*", sparse_vector(F.col("indices"), F.col("values"), width).alias("features"))


def fit_logistic(train: DataFrame, max_iter: int = 1000, tol: float = 1e-6) -> LogisticRegressionModel:
    """Binary logistic regression with intercept and no regularisation, L-BFGS to its convergence tolerance.

    A fit that has not converged after ``max_iter`` steps is an error.
    """
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0,
                            elasticNetParam=0.0, fitIntercept=True, maxIter=max_iter, tol=tol)
    model = lr.fit(train)
    if model.summary.totalIterations >= max_iter:
        raise RuntimeError(f"logistic regression did not converge in {max_iter} steps")
    return model


def logistic_scores(model: LogisticRegressionModel, frame: DataFrame) -> DataFrame:
    """Adds ``prediction`` and ``probability`` (of class 1)."""
    out = model.transform(frame)
    return out.withColumn("probability", vector_to_array(F.col("probability")).getItem(1))


def score_points(model: LogisticRegressionModel, points: DataFrame) -> DataFrame:
    """``(file_name, line_no, prediction, probability)``; columns that the model does not know have no effect."""
    known = F.filter(F.arrays_zip("indices", "values"), lambda e: e["indices"] < model.numFeatures)
    points = points.select("file_name", "line_no", known.alias("known")).select(
        "file_name", "line_no", F.col("known.indices").alias("indices"), F.col("known.values").alias("values"))
    return logistic_scores(model, to_training_frame(points, model.numFeatures)).select(
        "file_name", "line_no", "prediction", "probability")
