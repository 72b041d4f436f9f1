"""Queries that train, tune, validate and compare the condition and remaining-life models."""

from collections.abc import Sequence
from dataclasses import astuple, replace
from functools import partial
from itertools import product
from operator import itemgetter
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from kerfwise.domain import LABEL_NAMES, SEED
from kerfwise.learning.model import Model
from kerfwise.operators.layout import create_local_dataframe, union_all
from kerfwise.operators.splits import NUM_FOLDS, held_out
from kerfwise.plans import life_table, segment_matrix
from kerfwise.plans.training import (
    TrainingTask,
    TrainingResult,
    advance_search,
    cross_validate,
    train,
)
from kerfwise.queries.matrices import segment_dataset
from kerfwise.queries.process import life_dataset
from kerfwise.session import run_concurrently, new_folder, scratch_space
from kerfwise.sources.files import read_json
from kerfwise.sources.tables import read_table

STOP_AFTER_GENERATION = 3
GRID_TREES = range(20, 261, 20)
GRID_DEPTHS = range(3, 31, 3)


def _build_status_task(spark: SparkSession, tables: str) -> TrainingTask:
    return segment_dataset(spark, tables).problem()


def _build_life_task(spark: SparkSession, tables: str) -> TrainingTask:
    return life_dataset(spark, tables).problem()


def _train(
    problem: TrainingTask, kind: str | None = None, tune: bool = False
) -> TrainingResult:
    return train(problem, new_folder(problem.rows.sparkSession, "model"), kind, tune)


def saved_model(problem: TrainingTask) -> Model:
    """Train the task's default model with default hyperparameters and reload it as a downstream job would."""
    return Model.load(problem.rows.sparkSession, _train(problem).folder)


def _train_and_predict(
    problem: TrainingTask, kind: str, tune: bool = False
) -> DataFrame:
    return _train(problem, kind, tune).model.predict(problem.rows)


def _with_probabilities(predictions: DataFrame) -> DataFrame:
    probability_exprs = (
        f"coalesce(try_element_at(probabilities, {label}), 0) AS p{label}"
        for label in LABEL_NAMES
    )
    return predictions.selectExpr(
        "segment_id", "label", "split", "predicted", *probability_exprs
    )


def _build_trial_log(problem: TrainingTask, kind: str, params_schema: str) -> DataFrame:
    rows = [
        (generation, rank, *astuple(trial.settings), trial.fitness)
        for generation, trials in enumerate(
            _train(problem, kind, tune=True).generations
        )
        for rank, trial in enumerate(trials, start=1)
    ]
    return create_local_dataframe(
        problem.rows.sparkSession,
        rows,
        f"generation int, place int, {params_schema}, fitness double",
    )


def _cross_validate_grid(
    problem: TrainingTask, **param_grid: Sequence[int]
) -> DataFrame:
    """Return the default model's ``fold_scores`` and ``mean_score`` for each hyperparameter combination."""
    kind = problem.choose(None)
    combinations = list(product(*param_grid.values()))
    candidates = [
        replace(problem.defaults[kind], **dict(zip(param_grid, params)))
        for params in combinations
    ]
    with scratch_space(problem.rows.sparkSession):
        scores = problem.learner(kind, SEED, NUM_FOLDS).fold_scores(candidates)
    schema = ", ".join(
        [
            *(f"{name} int" for name in param_grid),
            "fold_scores array<double>",
            "mean_score double",
        ]
    )
    return create_local_dataframe(
        problem.rows.sparkSession,
        (
            (*params, fold_scores, fmean(fold_scores))
            for params, fold_scores in zip(combinations, scores)
        ),
        schema,
    )


def train_status_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save the condition classifier as a class-weighted random forest. Returns each segment's prediction."""
    return _with_probabilities(
        _train_and_predict(_build_status_task(spark, tables), "forest")
    )


def train_status_boosting(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save the condition classifier as class-weighted boosted trees. Returns each segment's prediction."""
    return _with_probabilities(
        _train_and_predict(_build_status_task(spark, tables), "boosting")
    )


def status_model_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return the random forest condition classifier's test precision, recall and F1 from its saved metrics."""
    report = read_json(
        spark, f"{_train(_build_status_task(spark, tables)).folder}/metrics.json"
    )["class_report"]
    schema = "report_line string, support bigint, precision_score double, recall_score double, f1_score double"
    return create_local_dataframe(spark, (row.values() for row in report), schema)


def train_status_forest_tuned(spark: SparkSession, tables: str) -> DataFrame:
    """Tune the condition forest by genetic search, refit and save the best model. Returns each segment's prediction."""
    predictions = _train_and_predict(
        _build_status_task(spark, tables), "forest", tune=True
    )
    return predictions.select("segment_id", "label", "split", "predicted", "confidence")


def train_life_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save the remaining-life model as a random forest. Returns each reading's prediction."""
    return _train_and_predict(_build_life_task(spark, tables), "forest")


def train_life_boosting(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save the remaining-life model as boosted trees. Returns each reading's prediction."""
    return _train_and_predict(_build_life_task(spark, tables), "boosting")


def train_life_network(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save the remaining-life model as a neural network. Returns each reading's prediction."""
    return _train_and_predict(_build_life_task(spark, tables), "network")


def train_life_boosting_tuned(spark: SparkSession, tables: str) -> DataFrame:
    """Tune the boosted remaining-life model by genetic search, refit and save the best model. Returns predictions."""
    return _train_and_predict(_build_life_task(spark, tables), "boosting", tune=True)


def resume_life_tuning(spark: SparkSession, tables: str) -> DataFrame:
    """Start tuning the boosted remaining-life model, stop, and resume from the persisted state alone.

    Returns the reloaded trial log, with the refitted model's test MAE on the best trial's row.
    """
    dataset = life_dataset(spark, tables)
    folder = new_folder(spark, "model")
    advance_search(dataset.problem(), folder, STOP_AFTER_GENERATION, "boosting")
    result = train(
        life_table.LifeDataset(spark, dataset.folder).problem(), folder, "boosting"
    )
    is_best_trial = (col("generation") == len(result.generations) - 1) & (
        col("place") == 1
    )
    return result.trial_log.select(
        *(
            "generation",
            "place",
            "attempt",
            "rounds",
            "depth",
            "learning_rate",
            "row_share",
        ),
        col("fold_scores").alias("fold_maes"),
        expr(
            "aggregate(fold_scores, 0D, (total, mae) -> total + mae) / size(fold_scores) AS mean_mae"
        ),
        "reused",
        when(is_best_trial, result.metrics["mae"]).cast("double").alias("test_mae"),
    )


def genetic_search_status_boosting(spark: SparkSession, tables: str) -> DataFrame:
    """Tune the boosted condition classifier and save the best model. Returns every generation's candidates."""
    return _build_trial_log(
        _build_status_task(spark, tables),
        "boosting",
        "rounds int, depth int, learning_rate double, row_share double",
    )


def genetic_search_life_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Tune the remaining-life random forest and save the best model. Returns every generation's candidates."""
    return _build_trial_log(
        _build_life_task(spark, tables),
        "forest",
        "trees int, depth int, min_leaf int, inputs_per_node string",
    )


def cross_validate_status(spark: SparkSession, tables: str) -> DataFrame:
    """Return the random forest condition classifier's out-of-fold predictions and macro-F1."""
    return cross_validate(_build_status_task(spark, tables)).withColumnsRenamed(
        {"fold_score": "fold_f1", "mean_score": "mean_f1"}
    )


def cross_validate_life(spark: SparkSession, tables: str) -> DataFrame:
    """Return the boosted remaining-life model's out-of-fold predictions and mean absolute error."""
    return cross_validate(_build_life_task(spark, tables)).withColumnsRenamed(
        {"fold_score": "fold_mae", "mean_score": "mean_mae"}
    )


def life_learning_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Return the remaining-life model's cross-validated MAE per boosting round to show where overfitting starts."""
    rounds = range(1, life_table.DEFAULT_SETTINGS["boosting"].rounds + 1)
    return _cross_validate_grid(_build_life_task(spark, tables), rounds=rounds).toDF(
        "rounds", "fold_maes", "mean_mae"
    )


def status_forest_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Return cross-validated macro-F1 by tree count and depth to find the smallest adequate condition forest."""
    scores_df = _cross_validate_grid(
        _build_status_task(spark, tables), trees=GRID_TREES, depth=GRID_DEPTHS
    )
    return scores_df.toDF("trees", "depth", "fold_f1s", "mean_f1")


def life_feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Return the five most important features of the boosted remaining-life model."""
    top_features = _train(_build_life_task(spark, tables)).metrics[
        "most_important_inputs"
    ]
    rows = [(rank, *item) for rank, item in enumerate(top_features.items(), start=1)]
    return create_local_dataframe(
        spark, rows, "importance_rank int, feature string, importance double"
    )


def compare_life_models(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate each remaining-life model type on the same test set."""
    problem = _build_life_task(spark, tables)
    results = run_concurrently(
        spark, *(partial(_train, problem, kind) for kind in problem.defaults)
    )
    get_metrics = itemgetter("outcomes", "mae", "rmse", "r2")
    rows = [(result.model.kind, *get_metrics(result.metrics)) for result in results]
    return create_local_dataframe(
        spark,
        rows,
        "model string, test_rows bigint, mae double, rmse double, r2 double",
    )


def evaluate_unseen_machines(spark: SparkSession, tables: str) -> DataFrame:
    """Train the condition forest on laboratory machines. Returns its predictions for the plant's machines."""
    problem = segment_dataset(spark, tables, "by_machine").problem()
    predictions = _train(problem).model.predict(held_out(problem.rows))
    return predictions.select(
        "segment_id", "machine", "label", "predicted", "confidence"
    )


def model_store_reload(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each in-memory model's predictions with those of its reloaded copy, which starts from unscaled inputs."""

    def compare_predictions(
        task_name: str, problem: TrainingTask, unscaled_df: DataFrame, encode
    ) -> DataFrame:
        result, (key,) = _train(problem), problem.key
        loaded_model = Model.load(spark, result.folder)
        trained_df = result.model.predict(problem.rows).selectExpr(
            key, "double(predicted) AS trained_value"
        )
        loaded_df = loaded_model.predict(
            unscaled_df.select(key, encode(loaded_model.scaler).alias("inputs"))
        )
        joined_df = trained_df.join(
            loaded_df.selectExpr(key, "double(predicted) AS loaded_value"), key
        )
        return joined_df.select(
            lit(task_name).alias("task"),
            col(key).alias("row_id"),
            "trained_value",
            "loaded_value",
        )

    def compare_status_predictions() -> DataFrame:
        dataset = segment_dataset(spark, tables)
        return compare_predictions(
            "status",
            dataset.problem(),
            dataset.table("features"),
            segment_matrix.segment_inputs,
        )

    def compare_life_predictions() -> DataFrame:
        cleaned_df = life_table.clean_readings(
            read_table(spark, tables, "process_readings")
        )
        return compare_predictions(
            "rul",
            _build_life_task(spark, tables),
            cleaned_df,
            life_table.reading_inputs,
        )

    return union_all(
        run_concurrently(spark, compare_status_predictions, compare_life_predictions)
    )
