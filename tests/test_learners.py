"""Test the learners on known target functions, using small blocks to distribute the rows across many tasks."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, udf

from kerfwise.learning.boosting import BoostingSettings
from kerfwise.learning.forest import ForestSettings
from kerfwise.learning.model import KINDS, Model
from kerfwise.learning.network import NetworkSettings
from kerfwise.learning.pool import NO_FOLD, Pool
from kerfwise.learning.validation import fitness, out_of_fold_predictions
from kerfwise.operators.layout import create_local_dataframe
from kerfwise.operators.metrics import (
    classification_metrics,
    count_label_pairs,
    regression_metrics,
)
from kerfwise.operators.scaling import Scaler
from kerfwise.plans.training import TrainingTask, evaluate

SETTINGS = {
    "forest": ForestSettings(trees=8, depth=9, inputs_per_node="all"),
    "boosting": BoostingSettings(rounds=10, depth=3, learning_rate=0.6),
    "network": NetworkSettings(learning_rate=0.01, max_epochs=60),
}
SMALL_BLOCK_SIZE = 400


def examples(spark, num_rows, seed):
    """Generate ``y`` and ``label`` from the first two of four features; the third is noise and the fourth often null."""
    rng = np.random.default_rng(seed)
    a, b, noise, extra = rng.uniform(-2, 2, (4, num_rows))
    y = 100 + 20 * a + 10 * b * b + rng.normal(0, 3, num_rows)
    label = np.select([(a > 1) & (b > 0.5), b < -1], [7, 3], 0)
    features = zip(a, b, noise, np.where(extra > 0, extra, None))
    rows = zip(
        range(num_rows), map(list, features), y, label, rng.normal(size=num_rows)
    )
    return create_local_dataframe(
        spark,
        rows,
        "key bigint, inputs array<double>, y double, label int, unrelated double",
    )


def learner(df, kind, target, block_rows=None, folds=0):
    pool = Pool.of(df, ["key"], target, target == "label", seed=1, folds=folds)
    return KINDS[kind].learner(
        replace(pool, block_rows=block_rows or pool.block_rows), 1
    )


def fit(df, kind, target, block_rows=None, settings=None):
    trainer = learner(df, kind, target, block_rows)
    settings = settings or SETTINGS[kind]
    feature_names = ["a", "b", "noise", "extra"]
    return Model(
        kind,
        settings,
        1,
        feature_names,
        trainer.pool.goal.classes,
        Scaler({}),
        trainer.fit(settings),
    )


def r2(predictions_df):
    return regression_metrics(predictions_df, "y", "predicted").first().r2


@pytest.fixture(scope="module")
def seen(spark):
    return examples(spark, 4000, 1)


@pytest.fixture(scope="module")
def unseen(spark):
    return examples(spark, 1500, 2)


@pytest.mark.parametrize("block_rows", [None, SMALL_BLOCK_SIZE])
@pytest.mark.parametrize("kind", SETTINGS)
def test_regressors_are_accurate_and_predict_identically_after_reload(
    spark, tmp_path, seen, unseen, kind, block_rows
):
    model = fit(seen, kind, "y", block_rows)
    model.save(spark, str(tmp_path))
    predictions_df = model.predict(unseen)
    assert r2(predictions_df) > 0.96
    reloaded_predictions_df = Model.load(spark, str(tmp_path)).predict(
        unseen.repartition(3)
    )
    assert sorted(reloaded_predictions_df.collect()) == sorted(predictions_df.collect())
    if importances := model.importances():
        assert [name for name, _ in importances[:2]] == ["a", "b"] and sum(
            dict(importances).values()
        ) == pytest.approx(1)
        assert [importance for _, importance in importances[:2]] == pytest.approx(
            [0.78, 0.21], abs=0.04
        ), "shares of y's variance"


@pytest.mark.parametrize("block_rows", [None, SMALL_BLOCK_SIZE])
@pytest.mark.parametrize("kind", ["forest", "boosting"])
def test_classifiers_learn_rare_classes_with_arbitrary_labels(
    seen, unseen, kind, block_rows
):
    predictions_df = fit(seen, kind, "label", block_rows).predict(unseen)
    assert (
        classification_metrics(count_label_pairs(predictions_df, "label", "predicted"))
        .first()
        .macro_f1
        > 0.95
    )
    for row in predictions_df.collect():
        assert row.probabilities.keys() == {0, 3, 7} and sum(
            row.probabilities.values()
        ) == pytest.approx(1)
        assert (
            row.probabilities[row.predicted]
            == row.confidence
            == max(row.probabilities.values())
        )


@pytest.mark.parametrize("kind", SETTINGS)
def test_held_out_fold_does_not_leak_into_training(seen, kind):
    settings = replace(
        SETTINGS[kind], **({"max_epochs": 5} if kind == "network" else {"depth": 5})
    )
    predictions = out_of_fold_predictions(
        learner(seen, kind, "unrelated", 1000, folds=3), [settings]
    ).toPandas()
    assert len(predictions) == predictions.id.nunique() == 4000
    assert abs(predictions.target.corr(predictions.predicted)) < 0.06


@pytest.mark.parametrize(
    ("kind", "poor", "good"),
    [
        ("forest", ForestSettings(50, depth=1), ForestSettings(51, depth=3)),
        (
            "boosting",
            BoostingSettings(2, 2, 0.5, 0.8),
            BoostingSettings(5, 2, 0.5, 0.8),
        ),
    ],
)
def test_fitness_is_independent_of_other_candidates(seen, kind, poor, good):
    batch_fitness = fitness(learner(seen, kind, "y", 1500, folds=3), [poor, good])
    assert (
        batch_fitness[0] < batch_fitness[1] < 0
        and fitness(learner(seen, kind, "y", 1500, folds=3), [poor])
        == batch_fitness[:1]
    )


@pytest.mark.parametrize("kind", ["forest", "boosting"])
def test_model_is_independent_of_row_order_and_partitioning(seen, unseen, kind):
    train_dfs = seen, seen.orderBy("y").repartition(5)
    expected_df, actual_df = (
        fit(train_df, kind, "y", 1500).predict(unseen) for train_df in train_dfs
    )
    assert sorted(expected_df.collect()) == sorted(actual_df.collect())


@pytest.mark.parametrize("kind", ["forest", "boosting"])
def test_single_class_is_predicted_with_probability_one(seen, kind):
    single_class_df = seen.where("label = 3 AND key < 50")
    model = fit(single_class_df, kind, "label", settings=KINDS[kind].settings(2))
    assert model.predict(single_class_df).select(
        "predicted", "probabilities"
    ).first() == (3, {3: 1.0})


def test_class_weights_are_balanced_over_training_rows(seen):
    pool = Pool.of(seen, ["key"], "label", True, seed=1, folds=3)
    for held_out in (NO_FOLD, 1):
        class_counts = dict(
            pool.rows.where(col("fold") != held_out).groupBy("target").count().collect()
        )
        weighted_counts = [
            weight * class_counts[label]
            for label, weight in pool.goal.class_weights[held_out].items()
        ]
        assert weighted_counts == pytest.approx([pool.sizes[held_out] / 3] * 3)


@pytest.mark.parametrize("kind", SETTINGS)
def test_fit_accepts_single_row_and_rejects_empty_input(seen, kind):
    single_row_df = seen.where("key = 0")
    assert (
        fit(single_row_df, kind, "y")
        .predict(single_row_df)
        .selectExpr("abs(predicted - y) < 1")
        .first()[0]
    )
    with pytest.raises(ValueError, match="no rows"):
        fit(seen.limit(0), kind, "y")


@pytest.mark.parametrize("kind", ["forest", "boosting"])
def test_cross_validation_handles_single_row_class(seen, kind):
    train_df = seen.where("key < 30").withColumn("label", expr("if(key = 0, 9, label)"))
    assert (
        0
        < fitness(learner(train_df, kind, "label", folds=3), [KINDS[kind].settings(3)])[
            0
        ]
        < 1
    )


def test_regressor_evaluation_scores_each_test_row_once(spark):
    call_count = spark.sparkContext.accumulator(0)
    score_udf = udf(lambda features: call_count.add(1) or features, "array<double>")
    predictor = SimpleNamespace(
        score=lambda df: df.withColumn("scores", score_udf("inputs"))
    )
    test_df = spark.range(50).selectExpr(
        "id", "array(double(id)) AS inputs", "id + 2D AS y", "'test' AS split"
    )
    task = TrainingTask(test_df, ["id"], "y", False, ["a"], Scaler({}), {}, {})
    metrics = evaluate(
        Model("boosting", None, 1, ["a"], (), Scaler({}), predictor), task
    )
    assert (metrics["outcomes"], metrics["mae"], call_count.value) == (50, 2, 50)
