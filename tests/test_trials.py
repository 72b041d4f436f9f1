"""Tests for resuming hyperparameter searches after a stop or crash, and for ignoring other searches' logs."""

from dataclasses import dataclass, field, replace
from itertools import islice

import pytest

from kerfwise.learning.forest import ForestSettings
from kerfwise.learning.genetic import GeneticSearch
from kerfwise.learning.pool import Pool
from kerfwise.learning.trials import Study
from kerfwise.sources import batches

SEARCH_SPACE = {
    "trees": range(1, 300),
    "depth": range(1, 30),
    "inputs_per_node": ("sqrt", "all"),
}
SEARCH = GeneticSearch(generations=3)


@dataclass
class StubLearner:
    """Stub learner that scores candidates with a fixed formula and records which ones it evaluated."""

    pool: Pool
    seed: int = 1
    asked: list = field(default_factory=list)

    def fold_scores(self, candidates):
        self.asked += candidates
        return [
            [
                abs(candidate.trees - 77) / 7 + 1 / (candidate.depth + fold)
                for fold in range(3)
            ]
            for candidate in candidates
        ]


@pytest.fixture(scope="module")
def pool(spark) -> Pool:
    return Pool.of(
        spark.range(9).selectExpr("id AS key", "array(id) AS inputs", "id AS y"),
        ["key"],
        "y",
        False,
        1,
    )


def study(pool: Pool, log_dir, search: GeneticSearch = SEARCH, seed: int = 1) -> Study:
    return Study(
        StubLearner(pool, seed), ForestSettings(1), SEARCH_SPACE, search, str(log_dir)
    )


def test_resumed_search_matches_uninterrupted_run_without_rescoring(pool, tmp_path):
    uninterrupted, interrupted, resumed, replayed = (
        study(pool, tmp_path / name) for name in "abbb"
    )
    expected = list(uninterrupted.run())
    assert (
        list(islice(interrupted.run(), 2)) == expected[:2]
        and interrupted.trials().count() == 20
    )
    assert list(resumed.run()) == list(replayed.run()) == expected
    assert (
        interrupted.learner.asked + resumed.learner.asked == uninterrupted.learner.asked
        and not replayed.learner.asked
    )
    trial_log = sorted(replayed.trials().collect())
    assert [row[:3] for row in trial_log] == [
        (n // 10, n % 10 + 1, n // 20 + 1) for n in range(40)
    ]
    assert [row.reused for row in trial_log] == [
        any(r[3:7] == row[3:7] for r in trial_log[: 10 * row.generation])
        for row in trial_log
    ]


def test_crash_while_logging_loses_only_the_current_generation(
    pool, tmp_path, monkeypatch
):
    def raise_write_error(*_) -> None:
        raise OSError("a failure planned by the test")

    generations = study(pool, tmp_path).run()
    next(generations)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="planned"):
        patch.setattr(batches, "write_json", raise_write_error)
        next(generations)
    resumed = study(pool, tmp_path, replace(SEARCH, generations=1))
    first_generation, second_generation = (
        {trial.settings for trial in trials} for trials in resumed.run()
    )
    assert set(resumed.learner.asked) == second_generation - first_generation
    assert sorted(
        resumed.trials().groupBy("generation", "attempt").count().collect()
    ) == [(0, 1, 10), (1, 2, 10)]


def test_search_does_not_resume_from_log_with_different_data_or_seed(
    spark, pool, tmp_path
):
    modified_df = spark.range(9).selectExpr(
        "id AS key", "array(id) AS inputs", "least(id, 7) AS y"
    )
    short_search = replace(SEARCH, generations=0)
    for training_pool, seed in [
        (pool, 1),
        (pool, 2),
        (Pool.of(modified_df, ["key"], "y", False, 1), 1),
    ]:
        new_study = study(training_pool, tmp_path, short_search, seed)
        list(new_study.run())
        assert len(new_study.learner.asked) == 10
