"""Tests that run the training jobs on the sample tables and check their accuracy on held-out rows."""

import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr

from kerfwise.learning.genetic import GeneticSearch
from kerfwise.learning.model import Model
from kerfwise.operators.layout import create_local_dataframe
from kerfwise.operators.metrics import classification_metrics
from kerfwise.plans.training import train
from kerfwise.queries import models
from kerfwise.queries.matrices import segment_dataset
from kerfwise.queries.process import life_dataset
from tests.support import macro_f1, r_squared

pytestmark = pytest.mark.usefixtures("small_ensembles")


def test_metrics_for_known_confusion_matrix(spark):
    confusion_matrix = [[278, 9, 2], [3, 66, 1], [0, 0, 27]]
    cells = [
        (actual, predicted, n)
        for actual, row in enumerate(confusion_matrix)
        for predicted, n in enumerate(row)
    ]
    metrics_df = classification_metrics(
        create_local_dataframe(
            spark, cells, "true_label int, predicted_label int, outcomes bigint"
        )
    )
    assert metrics_df.first() == pytest.approx(
        (386, 0.961139896, 0.944383948, 0.961670569)
    )


@pytest.mark.parametrize(
    "query", [models.train_status_forest_tuned, models.evaluate_unseen_machines]
)
def test_forest_meets_f1_threshold_when_tuned_and_on_unseen_machines(
    spark, tables, query
):
    predictions = query(spark, tables).toPandas()
    test_rows = (
        predictions.query("split == 'test'") if "split" in predictions else predictions
    )
    assert (
        predictions.segment_id.is_unique
        and predictions.confidence.between(1 / 3, 1).all()
    )
    assert macro_f1(test_rows.label, test_rows.predicted) > 0.75


def test_tuned_boosting_predicts_rul_and_resumed_search_gives_same_mae(spark, tables):
    predictions = models.train_life_boosting_tuned(spark, tables).toPandas()
    test_rows = predictions.query("split == 'test'")
    assert predictions.udi.is_unique and predictions.predicted.notna().all()
    assert 0.7 < r_squared(test_rows.rul, test_rows.predicted) < 0.9
    trial_log = (
        models.resume_life_tuning(spark, tables)
        .toPandas()
        .set_index(["generation", "place"])
        .sort_index()
    )
    assert (
        trial_log.attempt.tolist() == [1] * 40 + [2] * 30
        and not trial_log.reused[0].any()
        and trial_log.reused[6].sum() >= 2
    )
    assert trial_log.mean_mae.tolist() == pytest.approx(
        [sum(maes) / 3 for maes in trial_log.fold_maes]
    )
    assert trial_log.test_mae.dropna().to_dict() == {
        (6, 1): pytest.approx((test_rows.rul - test_rows.predicted).abs().mean())
    }


@pytest.mark.parametrize(
    ("query", "least"),
    [
        (models.genetic_search_status_boosting, 0.75),
        (models.genetic_search_life_forest, -32),
    ],
)
def test_genetic_search_preserves_best_fitness_and_ranks_each_generation(
    spark, tables, query, least
):
    trials = query(spark, tables).toPandas()
    fitness = trials.pivot(index="generation", columns="place", values="fitness")
    assert (
        fitness.shape == (7, 10)
        and fitness[1].is_monotonic_increasing
        and fitness.loc[6, 1] > least
    )
    assert all(
        fitness_by_rank.is_monotonic_decreasing
        for _, fitness_by_rank in fitness.iterrows()
    )
    assert trials.groupby(list(trials.columns[2:6])).fitness.nunique().max() == 1


def test_saved_report_matches_test_split_metrics(spark, tables):
    test_rows = (
        models.train_status_forest(spark, tables).where("split = 'test'").toPandas()
    )
    report = {
        row.report_line: row
        for row in models.status_model_report(spark, tables).collect()
    }
    assert [
        report[str(label)].support for label in range(3)
    ] == test_rows.label.value_counts().sort_index().tolist()
    assert report["macro"].f1_score == pytest.approx(
        macro_f1(test_rows.label, test_rows.predicted)
    )


def test_cross_validation_f1_matches_out_of_fold_predictions(spark, tables):
    predictions = models.cross_validate_status(spark, tables).toPandas()
    fold_f1s = [
        macro_f1(fold.label, fold.predicted) for _, fold in predictions.groupby("fold")
    ]
    assert (
        predictions.groupby("fold").fold_f1.first().tolist() == pytest.approx(fold_f1s)
        and min(fold_f1s) > 0.6
    )
    assert predictions.mean_f1.dropna().unique() == pytest.approx([sum(fold_f1s) / 3])
    assert predictions.fold.isna().mean() == pytest.approx(0.15, abs=0.01)
    grid = (
        models.status_forest_grid(spark, tables)
        .toPandas()
        .set_index(["trees", "depth"])
    )
    assert len(grid) == 130 and list(grid.fold_f1s[100, 30]) == pytest.approx(fold_f1s)


def test_cross_validation_mae_matches_out_of_fold_predictions(spark, tables):
    predictions = models.cross_validate_life(spark, tables).toPandas()
    fold_maes = (
        (predictions.rul - predictions.predicted).abs().groupby(predictions.fold).mean()
    )
    assert (
        predictions.groupby("fold").fold_mae.first().tolist()
        == pytest.approx(fold_maes.tolist())
        and fold_maes.max() < 33
    )
    assert predictions.fold.value_counts().tolist() == [1417, 1417, 1416]
    curve = models.life_learning_curve(spark, tables).toPandas().set_index("rounds")
    assert (
        list(curve.fold_maes[len(curve)]) == pytest.approx(fold_maes.tolist())
        and curve.mean_mae[1] > 40
    )


def test_models_are_compared_on_the_same_test_rows(spark, tables):
    metrics = models.compare_life_models(spark, tables).toPandas()
    variances = metrics.rmse**2 / (1 - metrics.r2)
    assert set(metrics.model) == {"forest", "boosting", "network"} and set(
        metrics.test_rows
    ) == {750}
    assert variances.tolist() == pytest.approx([variances[0]] * 3)


def test_temp_diff_is_most_important_rul_feature(spark, tables):
    importances = models.life_feature_importance(spark, tables).toPandas()
    assert (
        importances.importance_rank.tolist() == [1, 2, 3, 4, 5]
        and importances.feature[0] == "temp_diff"
    )
    assert (
        importances.importance.is_monotonic_decreasing
        and 0.9 < importances.importance.sum() <= 1
    )


@pytest.mark.parametrize("source", ["tables", "odd_tables"])
def test_reloaded_models_reproduce_predictions_from_unscaled_inputs(
    spark, request, source
):
    predictions = models.model_store_reload(
        spark, request.getfixturevalue(source)
    ).toPandas()
    assert (
        set(predictions.task) == {"status", "rul"}
        and (predictions.trained_value == predictions.loaded_value).all()
    )


def test_held_out_labels_do_not_leak_into_tuning_or_fitting(
    spark, odd_tables, tmp_path
):
    problem = life_dataset(spark, odd_tables).problem()
    search = GeneticSearch(population=3, generations=1, elites=1)
    corrupted_problem = replace(
        problem,
        rows=problem.rows.withColumn("rul", expr("if(split = 'test', -udi, rul)")),
    )
    baseline_result, corrupted_result = (
        train(variant, f"{tmp_path}/{i}", search=search)
        for i, variant in enumerate([problem, corrupted_problem])
    )
    assert (
        baseline_result.generations == corrupted_result.generations
        and baseline_result.metrics["mae"] != corrupted_result.metrics["mae"]
    )
    assert (
        len(
            {
                tuple(sorted(result.model.predict(problem.rows).collect()))
                for result in (baseline_result, corrupted_result)
            }
        )
        == 1
    )
    assert len(json.loads((tmp_path / "0" / "search.json").read_bytes())) == 2


def test_retraining_overwrites_saved_model_and_metrics(spark, odd_tables, tmp_path):
    problem = segment_dataset(spark, odd_tables).problem()
    train(problem, str(tmp_path), "forest", tune=False)
    train(problem, str(tmp_path), "boosting", tune=False, seed=3)
    loaded = Model.load(spark, str(tmp_path))
    metrics = json.loads((tmp_path / "metrics.json").read_bytes())
    assert (loaded.kind, loaded.seed, loaded.settings) == (
        "boosting",
        3,
        problem.defaults["boosting"],
    )
    assert (loaded.inputs, loaded.classes, loaded.scaler) == (
        problem.inputs,
        [0, 1, 2],
        problem.scaler,
    )
    assert metrics.keys() >= {
        "accuracy",
        "macro_f1",
        "weighted_f1",
        "confusion_matrix",
        "class_report",
    }
    assert (
        sum(cell["outcomes"] for cell in metrics["confusion_matrix"])
        == metrics["outcomes"]
        > 0
    )
    with pytest.raises(ValueError, match="kind of model"):
        train(problem, str(tmp_path), "network")
