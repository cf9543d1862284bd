"""Jobs over the stored classifier scores on the hold-out set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.cleaner import text_rules
from sentiflow.functions.labels import binarize_label
from sentiflow.operators import error_bars, metrics
from sentiflow.sources import tables

DEFAULT_MODEL = "linear_svc"


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.holdout_scores(spark, base_dir)


def _holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.holdout(spark, base_dir)


def project_predictions(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Raw hold-out text with one model's stored predicted class."""
    s = _scores(spark, base_dir).where(F.col("model") == model).select("line_no", "prediction")
    return s.join(_holdout(spark, base_dir).select("line_no", "text"), "line_no").select(
        "line_no", "text", "prediction")


def project_eval_pairs(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """(prediction, label) pairs of one model."""
    pairs = metrics.eval_pairs(_scores(spark, base_dir), _holdout(spark, base_dir), model)
    return pairs.select("line_no", "prediction", "label")


def _pairs(spark: SparkSession, base_dir: str, model: str | None) -> DataFrame:
    return metrics.eval_pairs(_scores(spark, base_dir), _holdout(spark, base_dir), model)


def confusion_matrix(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Actual against predicted class for one stored model, zero-filled to two by two."""
    return metrics.confusion_matrix(_pairs(spark, base_dir, model))


def precision_by_label(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Precision of one stored model for each class."""
    return metrics.precision_by_label(_pairs(spark, base_dir, model))


def recall_by_label(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Recall of one stored model for each class."""
    return metrics.recall_by_label(_pairs(spark, base_dir, model))


def f1_by_label(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """F1 of one stored model for each class."""
    return metrics.f1_by_label(_pairs(spark, base_dir, model))


def model_error_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored model's metrics with their error range, and how surely it is the best."""
    return error_bars.error_bars(_pairs(spark, base_dir, None))


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts and metrics for every stored model, side by side."""
    return metrics.compare_models(_pairs(spark, base_dir, None))


def model_disagreements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out lines on which the stored models do not all agree."""
    return metrics.model_disagreements(_scores(spark, base_dir), _holdout(spark, base_dir))


def holdout_score_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, repeated, null and orphan score rows per stored model."""
    return metrics.score_coverage(_scores(spark, base_dir), _holdout(spark, base_dir))


def score_threshold_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted positives and hits per model at fixed score cuts."""
    pairs = metrics.eval_pairs(_scores(spark, base_dir), _holdout(spark, base_dir), None, value_col="score")
    return metrics.threshold_table(pairs)


def model_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored probabilities against observed positive rates, per score decile."""
    pairs = metrics.eval_pairs(_scores(spark, base_dir), _holdout(spark, base_dir), None, value_col="score")
    return metrics.calibration(pairs)


def holdout_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out messages each stored model classifies wrongly, with the
    stored score and the message's cleaned tokens, to inspect failure modes.

    Repeated score rows stay repeated; rows with a null prediction or an
    unusable label are left out.
    """
    rules = text_rules(spark, base_dir)
    messages = _holdout(spark, base_dir).select(
        "line_no", "text", binarize_label("target").cast("double").alias("label"))
    wrong = (_scores(spark, base_dir).join(messages, "line_no")
             .where(F.col("prediction").isNotNull() & F.col("label").isNotNull()
                    & (F.col("prediction") != F.col("label"))))
    return wrong.select("line_no", "model", "text", "label", "prediction", "score",
                        rules.filtered_tokens("text").alias("tokens"))
