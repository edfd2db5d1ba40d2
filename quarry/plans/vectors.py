"""Named vector queries over the ``libsvm_points`` measurement lines."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sinks
from quarry.operators import vectors as V
from quarry.session import new_work_dir
from quarry.sources.tables import read_table


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.parse_libsvm(read_table(spark, data_dir, "libsvm_points"))


def libsvm_parsed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid LIBSVM lines as labelled sparse vectors; invalid lines written to a quarantine."""
    lines = read_table(spark, data_dir, "libsvm_points")
    out = new_work_dir(spark, "libsvm_parsed_points")
    sinks.write_table(V.invalid_libsvm(lines), f"{out}/quarantine")
    sinks.write_table(V.parse_libsvm(lines), f"{out}/points")
    return spark.read.parquet(f"{out}/points")


def feature_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature column: count, max, mean, sample variance."""
    return V.column_stats(_points(spark, data_dir))


def row_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the row matrix."""
    return V.shape(_points(spark, data_dir))


def indexed_row_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rows with a stable 0-based row index."""
    points = _points(spark, data_dir)
    return V.indexed_rows(points, V.width_of(points))


def coordinate_matrix_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicitly listed (row, column, value) entries."""
    return V.coordinate_entries(_points(spark, data_dir))


def train_logistic(spark: SparkSession, data_dir: str, model_path: str | None = None):
    """Fit the logistic model on all valid points; save it when ``model_path`` is given."""
    points = _points(spark, data_dir)
    width = V.width_of(points)
    frame = V.to_training_frame(points, width)
    model = V.fit_logistic(frame)
    if model_path:
        model.write().overwrite().save(model_path)
    return model, frame, width


def logistic_regression_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows and training accuracy of the logistic model (kept in a model folder)."""
    path = new_work_dir(spark, "logistic_regression_model")
    model, frame, _ = train_logistic(spark, data_dir, path)
    scored = V.logistic_scores(LogisticRegressionModel.load(path), frame)
    result = scored.agg(F.count("*").cast("bigint").alias("n_train"),
                        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("training_accuracy"))
    return result


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid point scored by the fitted logistic model."""
    model, frame, _ = train_logistic(spark, data_dir)
    return V.logistic_scores(model, frame).select("file_name", "line_no", "prediction", "probability")
