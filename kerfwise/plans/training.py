"""Model training: optionally tune hyperparameters, fit on train and val, evaluate on test and save the artifacts."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import islice
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from kerfwise.domain import SEED
from kerfwise.functions.categories import map_values
from kerfwise.learning.genetic import GeneticSearch, SearchSpace, Trial
from kerfwise.learning.interfaces import Learner
from kerfwise.learning.model import KINDS, Model
from kerfwise.learning.pool import Pool
from kerfwise.learning.trials import Study
from kerfwise.learning.validation import fold_scores, out_of_fold_predictions
from kerfwise.operators import metrics
from kerfwise.operators.layout import materialize
from kerfwise.operators.scaling import Scaler
from kerfwise.operators.splits import (
    NUM_FOLDS,
    held_out,
    downsample_per_class,
    filter_training_pool,
)
from kerfwise.session import run_concurrently, scratch_space
from kerfwise.sources.files import write_json

logger = logging.getLogger(__name__)

NUM_REPORTED_FEATURES = 5


@dataclass(frozen=True)
class TrainingTask:
    """A supervised learning task. ``rows`` contains the ``key`` and ``target`` columns, ``split`` and an ``inputs`` array.

    ``defaults`` and ``spaces`` hold the hyperparameters and search space per model kind; the first kind is the default.

    A forest's size grows with its training set. For classifiers, ``rows_per_class`` limits both by downsampling
    larger classes to that many rows. By default all rows are used.
    """

    rows: DataFrame
    key: Sequence[str]
    target: str
    classifies: bool
    inputs: Sequence[str]
    scaler: Scaler
    defaults: Mapping[str, Any]
    spaces: Mapping[str, SearchSpace]
    rows_per_class: int | None = None

    def __post_init__(self):
        if self.rows_per_class is not None and not self.classifies:
            raise ValueError("only a classifier's rows can be limited by class")

    def choose(self, kind: str | None) -> str:
        """Validate and return the model ``kind``, or return the default kind if none is given."""
        supported_kinds = list(self.defaults)
        if kind is not None and kind not in supported_kinds:
            raise ValueError(
                f"the kind of model must be one of {supported_kinds}, got {kind!r}"
            )
        return kind or supported_kinds[0]

    def learner(self, kind: str, seed: int, folds: int) -> Learner:
        training_df = filter_training_pool(self.rows)
        if self.rows_per_class is not None:
            training_df = downsample_per_class(
                training_df, self.key, self.target, self.rows_per_class, seed
            )
        return KINDS[kind].learner(
            Pool.of(training_df, self.key, self.target, self.classifies, seed, folds),
            seed,
        )

    def study(self, folder: str, kind: str, seed: int, search: GeneticSearch) -> Study:
        """Return the hyperparameter study in ``folder``, including any trials logged by previous runs."""
        if kind not in self.spaces:
            raise ValueError(f"only {list(self.spaces)} can be tuned, not {kind!r}")
        learner = self.learner(kind, seed, NUM_FOLDS)
        return Study(
            learner, self.defaults[kind], self.spaces[kind], search, f"{folder}/trials"
        )


@dataclass(frozen=True)
class TrainingResult:
    """A trained model with its output folder, test metrics and, if tuned, the search generations and trial log."""

    folder: str
    model: Model
    metrics: Mapping[str, Any]
    generations: Sequence[Sequence[Trial]]
    trial_log: DataFrame | None


def advance_search(
    task: TrainingTask,
    folder: str,
    last_generation: int,
    kind: str | None = None,
    seed: int = SEED,
    search: GeneticSearch = GeneticSearch(),
) -> list[list[Trial]]:
    """Start or resume the search used by :func:`train`, stopping once ``last_generation`` is logged. No model is saved."""
    with scratch_space(task.rows.sparkSession):
        return list(
            islice(
                task.study(folder, task.choose(kind), seed, search).run(),
                last_generation + 1,
            )
        )


def train(
    task: TrainingTask,
    folder: str,
    kind: str | None = None,
    tune: bool = True,
    seed: int = SEED,
    search: GeneticSearch = GeneticSearch(),
) -> TrainingResult:
    """Train a model and store it in ``folder`` with ``metrics.json`` and ``search.json``.

    Test rows enter neither tuning nor fitting. A kind of model that has no search space is never tuned. Tuning logs
    each generation under ``trials``. If the same search was begun there before, it goes on where that one stopped.
    """
    spark = task.rows.sparkSession
    kind = task.choose(kind)
    with scratch_space(spark):
        if tune and kind in task.spaces:
            study = task.study(folder, kind, seed, search)
            learner, generations, trial_log = (
                study.learner,
                list(study.run()),
                study.trials(),
            )
        else:
            learner, generations, trial_log = (
                task.learner(kind, seed, folds=0),
                [],
                None,
            )
        settings = generations[-1][0].settings if generations else task.defaults[kind]
        predictor = learner.fit(settings)
        fitted_model = Model(
            kind,
            settings,
            seed,
            task.inputs,
            learner.pool.goal.classes,
            task.scaler,
            predictor,
        )
        test_metrics = evaluate(fitted_model, task)
        feature_importances = fitted_model.importances()
        model = fitted_model.save(spark, folder)
    report = {
        **test_metrics,
        "most_important_inputs": dict(feature_importances[:NUM_REPORTED_FEATURES]),
    }
    search_history = [
        [{**asdict(trial.settings), "fitness": trial.fitness} for trial in trials]
        for trials in generations
    ]
    write_json(spark, f"{folder}/metrics.json", report)
    write_json(spark, f"{folder}/search.json", search_history)
    logger.info("%s with %s on the test rows: %s", kind, settings, report)
    return TrainingResult(folder, model, report, generations, trial_log)


def evaluate(model: Model, task: TrainingTask) -> dict[str, Any]:
    """Compute the model's metrics on the test split."""
    predictions_df = model.predict(held_out(task.rows).select(task.target, "inputs"))
    if not task.classifies:
        # The metrics filter on the predictions, so materialize them to stop Spark from running inference twice.
        return (
            metrics.regression_metrics(
                materialize(predictions_df), task.target, "predicted"
            )
            .first()
            .asDict()
        )
    pair_counts_df = materialize(
        metrics.count_label_pairs(predictions_df, task.target, "predicted")
    )
    metric_dfs = (
        metrics.classification_metrics(pair_counts_df),
        metrics.confusion_matrix(pair_counts_df),
        metrics.class_report(pair_counts_df),
    )
    metric_rows = run_concurrently(
        pair_counts_df.sparkSession, *(df.collect for df in metric_dfs)
    )
    (overall_metrics,), confusion_matrix, class_report = (
        [row.asDict() for row in sorted(rows)] for rows in metric_rows
    )
    return {
        **overall_metrics,
        "confusion_matrix": confusion_matrix,
        "class_report": class_report,
    }


def cross_validate(
    task: TrainingTask, kind: str | None = None, seed: int = SEED
) -> DataFrame:
    """Return each row with its ``fold``, out-of-fold ``predicted`` value, ``fold_score`` and ``mean_score``.

    The score is macro-F1 for classification or MAE for regression. Test rows are not used and have nulls in these columns.
    """
    kind = task.choose(kind)
    settings = task.defaults[kind]
    predictions_df = materialize(
        out_of_fold_predictions(task.learner(kind, seed, NUM_FOLDS), [settings])
    )
    scores_by_fold = {
        fold: score
        for (_, fold), score in fold_scores(predictions_df, task.classifies).items()
    }
    scored_df = predictions_df.select(
        "id",
        "fold",
        "predicted",
        map_values(col("fold"), scores_by_fold).alias("fold_score"),
        lit(fmean(scores_by_fold.values())).alias("mean_score"),
    )
    targets_df = task.rows.select(*task.key, task.target, Pool.row_id(task.key))
    return targets_df.join(scored_df, "id", "left").drop("id")
