"""Queries that evaluate historical model predictions against ground truth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerfwise.functions.life import build_life_alert
from kerfwise.functions.numbers import finite
from kerfwise.operators import metrics
from kerfwise.sources.tables import read_table

_MODEL_KEY = ["model_name"]


def _count_label_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.count_label_pairs(
        read_table(spark, tables, "model_outcomes"),
        "true_label",
        "predicted_label",
        _MODEL_KEY,
    )


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Count outcomes by true and predicted label for each classifier."""
    return metrics.confusion_matrix(_count_label_pairs(spark, tables), _MODEL_KEY)


def class_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-class and average precision, recall and F1 for each classifier."""
    return metrics.class_report(_count_label_pairs(spark, tables), _MODEL_KEY)


def classification_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute accuracy, macro-F1 and weighted F1 for each classifier."""
    return metrics.classification_metrics(_count_label_pairs(spark, tables), _MODEL_KEY)


def regression_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute MAE, RMSE and R-squared for each remaining-life model."""
    return metrics.regression_metrics(
        read_table(spark, tables, "model_outcomes"),
        "true_rul",
        "predicted_rul",
        _MODEL_KEY,
    )


def life_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each finite remaining-life prediction formatted for display, with its tool-change warning."""
    predicted_rul = col("predicted_rul")
    alert_columns = build_life_alert(predicted_rul)
    outcomes = read_table(spark, tables, "model_outcomes").filter(
        finite(predicted_rul).isNotNull()
    )
    return outcomes.withColumns(alert_columns).select(
        "outcome_id", "model_name", *alert_columns
    )
