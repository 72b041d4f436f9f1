"""Cross-validation: evaluating hyperparameter candidates on held-out folds."""

from collections.abc import Sequence
from functools import partial
from itertools import product
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerfwise.learning.interfaces import Learner
from kerfwise.learning.pool import Pool, scores_to_prediction
from kerfwise.operators.layout import union_all
from kerfwise.operators.metrics import (
    classification_metrics,
    count_label_pairs,
    regression_metrics,
)
from kerfwise.session import run_concurrently


def fit_per_fold(learner: Any, candidates: Sequence[Any]) -> DataFrame:
    """Implement ``out_of_fold`` with an independent ``learner.fit(candidate, fold)`` call per candidate and fold."""
    df = learner.pool.rows

    def score_fold(candidate_id: int, fold: int) -> DataFrame:
        scored_df = learner.fit(candidates[candidate_id], fold).score(
            df.filter(col("fold") == fold)
        )
        return scored_df.selectExpr(f"{candidate_id}L AS candidate", "id", "scores")

    runs = product(range(len(candidates)), learner.pool.folds)
    return union_all(
        run_concurrently(df.sparkSession, *(partial(score_fold, *run) for run in runs))
    )


def out_of_fold_predictions(learner: Learner, candidates: Sequence[Any]) -> DataFrame:
    """Return the ``candidate`` index, ``id``, ``fold``, ``target`` and ``predicted`` per candidate and pool row."""
    return _join_targets(learner.pool, learner.out_of_fold(candidates))


def _join_targets(pool: Pool, scored_df: DataFrame) -> DataFrame:
    predictions_df = scored_df.select(
        "candidate",
        "id",
        scores_to_prediction(col("scores"), pool.goal.classes).alias("predicted"),
    )
    return predictions_df.join(pool.rows.select("id", "fold", "target"), "id")


def fold_scores(
    predictions_df: DataFrame, is_classification: bool
) -> dict[tuple[int, int], float]:
    """Return macro-F1 (classification) or mean absolute error (regression), keyed by candidate index and fold."""
    keys = ["candidate", "fold"]
    if is_classification:
        metrics_df = classification_metrics(
            count_label_pairs(predictions_df, "target", "predicted", keys), keys
        ).select(*keys, "macro_f1")
    else:
        metrics_df = regression_metrics(
            predictions_df, "target", "predicted", keys
        ).select(*keys, "mae")
    return {
        (candidate_id, fold): score
        for candidate_id, fold, score in metrics_df.collect()
    }


def compute_fold_scores(pool: Pool, scored_df: DataFrame) -> list[list[float]]:
    """Compute a learner's ``fold_scores`` from its ``out_of_fold`` output."""
    scores = fold_scores(_join_targets(pool, scored_df), bool(pool.goal.classes))
    return [
        [scores[index, fold] for fold in pool.folds]
        for index in range(len(scores) // len(pool.folds))
    ]


def compute_fitness(pool: Pool, scores: Sequence[float]) -> float:
    """Return a candidate's mean score across folds, negated for regression so that higher is always better."""
    # Round off the last digits: they depend on Spark's summation order and must not break ties.
    return round(fmean(scores) if pool.goal.classes else -fmean(scores), 10)


def fitness(learner: Learner, candidates: Sequence[Any]) -> list[float]:
    return [
        compute_fitness(learner.pool, scores)
        for scores in learner.fold_scores(candidates)
    ]
