"""Test the held-out accuracy of models trained on the sample tables with their full default settings."""

import pytest

from kerfwise.queries import models
from tests.support import assert_stratified, macro_f1, r_squared


@pytest.mark.parametrize(
    "query", [models.train_status_forest, models.train_status_boosting]
)
def test_classifiers_return_valid_probabilities_and_meet_f1_threshold(
    spark, tables, query
):
    predictions = query(spark, tables).toPandas()
    probabilities = predictions[["p0", "p1", "p2"]].to_numpy()
    test_set = predictions.query("split == 'test'")
    assert_stratified(predictions, "label")
    assert (
        probabilities.sum(axis=1) == pytest.approx(1)
        and (probabilities.argmax(axis=1) == predictions.predicted).all()
    )
    assert macro_f1(test_set.label, test_set.predicted) > 0.75


@pytest.mark.parametrize(
    "query",
    [models.train_life_forest, models.train_life_boosting, models.train_life_network],
)
def test_regressors_predict_remaining_life_without_wear_leakage(spark, tables, query):
    predictions = query(spark, tables).toPandas()
    test_set = predictions.query("split == 'test'")
    assert predictions.udi.is_unique and predictions.predicted.notna().all()
    assert 0.7 < r_squared(test_set.rul, test_set.predicted) < 0.9
