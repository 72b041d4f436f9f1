"""Evaluation metrics for any number of models at once. A ratio with a zero denominator is treated as 0."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from kerfwise.functions.numbers import finite

_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def count_label_pairs(
    predictions: DataFrame,
    label_column: str,
    prediction_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count each (true label, predicted label) pair. This small aggregate feeds the classification metrics."""
    valid_df = predictions.selectExpr(
        *by, f"{label_column} AS true_label", f"{prediction_column} AS predicted_label"
    ).filter("true_label IS NOT NULL AND predicted_label IS NOT NULL")
    return valid_df.groupBy(*by, "true_label", "predicted_label").agg(
        count("*").alias("outcomes")
    )


def _compute_class_scores(pair_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 for each class that appears as a true or predicted label."""
    return (
        pair_counts.selectExpr(
            "*", "explode(array_distinct(array(true_label, predicted_label))) AS class"
        )
        .groupBy(*by, "class")
        .agg(
            expr("sum(if(true_label = class, outcomes, 0)) AS support"),
            expr("sum(if(predicted_label = class, outcomes, 0)) AS claimed"),
            expr("sum(if(true_label = predicted_label, outcomes, 0)) AS correct"),
        )
        .selectExpr(
            "*",
            "correct / greatest(claimed, 1) AS precision_score",
            "correct / greatest(support, 1) AS recall_score",
            "2 * correct / (support + claimed) AS f1_score",
        )
    )


def confusion_matrix(pair_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count for every (true, predicted) pair of each model's classes, including zero counts."""
    per_model = pair_counts.groupBy(*by).agg(
        expr(
            "array_union(collect_set(true_label), collect_set(predicted_label)) AS classes"
        ),
        expr(
            "map_from_entries(collect_list(((true_label, predicted_label), outcomes))) AS counts"
        ),
    )
    cells = per_model.withColumn("true_label", explode("classes")).withColumn(
        "predicted_label", explode("classes")
    )
    count_expr = "coalesce(counts[(true_label, predicted_label)], 0) AS outcomes"
    return cells.selectExpr(*by, "true_label", "predicted_label", count_expr)


def class_report(pair_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return support, precision, recall and F1 per class, plus the ``macro`` and ``weighted`` averages."""
    report_lines = "stack(3, string(class), 1L, 'macro', 1L, 'weighted', support) AS (report_line, weight)"
    means = (
        expr(f"sum({score} * weight) / sum(weight) AS {score}")
        for score in _SCORE_COLUMNS
    )
    weighted_scores = _compute_class_scores(pair_counts, by).selectExpr(
        "*", report_lines
    )
    return weighted_scores.groupBy(*by, "report_line").agg(
        F.sum("support").alias("support"), *means
    )


def classification_metrics(pair_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, macro F1 and weighted F1. Macro F1, which MLlib's evaluator lacks, weights classes equally."""
    return (
        _compute_class_scores(pair_counts, by)
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(support), 0) AS outcomes"),
            expr("sum(correct) / sum(support) AS accuracy"),
            expr("avg(f1_score) AS macro_f1"),
            expr("sum(f1_score * support) / sum(support) AS weighted_f1"),
        )
    )


def regression_metrics(
    predictions: DataFrame,
    label_column: str,
    prediction_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute MAE, RMSE and R² over finite pairs. With constant labels, R² is 1 for a perfect fit, else 0."""
    pairs = predictions.select(
        *by,
        finite(col(label_column)).alias("truth"),
        finite(col(prediction_column)).alias("estimate"),
    )
    r2 = """CASE WHEN count(*) < 2 THEN NULL
                 WHEN min(truth) = max(truth) THEN double(max(abs(error)) = 0)
                 ELSE 1 - try_divide(avg(error * error), var_pop(truth)) END"""
    return (
        pairs.selectExpr("*", "estimate - truth AS error")
        .filter("error IS NOT NULL")
        .groupBy(*by)
        .agg(
            count("*").alias("outcomes"),
            expr("avg(abs(error)) AS mae"),
            expr("sqrt(avg(error * error)) AS rmse"),
            expr(f"{r2} AS r2"),
        )
    )
