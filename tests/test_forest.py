"""Test distributed random forest training against reference recursive trees fit on the same bootstrap samples."""

import time
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from kerfwise.learning import forest, groves
from kerfwise.learning.forest import ForestLearner, ForestSettings
from kerfwise.learning.groves import Nodes
from kerfwise.learning.histograms import Histograms, splitmix64_odd
from kerfwise.learning.pool import NO_FOLD, Block, TargetSpec, Pool
from kerfwise.operators.arrays import unpack
from kerfwise.operators.layout import create_local_dataframe
from kerfwise.operators.scaling import Scaler
from kerfwise.plans.training import TrainingTask
from tests.support import counted_jobs

SETTINGS = ForestSettings(trees=12, min_leaf=2, inputs_per_node="half")


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    features = rng.integers(0, 30, (1200, 4)).astype(float)
    amounts = features @ [3, 2, 1, 0] + rng.normal(0, 9, 1200)
    records = zip(
        range(1200),
        features.tolist(),
        amounts,
        np.digitize(amounts, [100, 130]),
        ["train"] * 1200,
    )
    return create_local_dataframe(
        spark,
        records,
        "key bigint, inputs array<float>, amount double, label int, split string",
    )


def learner(
    df, target: str = "amount", block_rows: int = 5000, folds: int = 0
) -> ForestLearner:
    pool = Pool.of(df, ["key"], target, target == "label", seed=1, folds=folds)
    return ForestLearner(replace(pool, block_rows=block_rows), seed=1)


def scores(scored_df) -> np.ndarray:
    return np.array([row.scores for row in scored_df.orderBy("id").collect()])


def reference_tree_predictions(
    features, targets, weights, counts, settings: ForestSettings
) -> np.ndarray:
    """Fit a tree by exhaustive split search and return its predictions on the training sample."""

    def split_score(mask: np.ndarray) -> float:
        return ((weights[mask] @ targets[mask]) ** 2).sum() / weights[mask].sum()

    splits = [column <= value for column in features.T for value in np.unique(column)]
    splits = [
        split
        for split in splits
        if min(counts[split].sum(), counts[~split].sum()) >= settings.min_leaf
    ]
    predictions = np.tile(weights @ targets / weights.sum(), (len(features), 1))
    if splits and settings.depth:
        best_split = max(
            splits, key=lambda split: split_score(split) + split_score(~split)
        )
        child_settings = replace(settings, depth=settings.depth - 1)
        for mask in (best_split, ~best_split):
            predictions[mask] = reference_tree_predictions(
                features[mask],
                targets[mask],
                weights[mask],
                counts[mask],
                child_settings,
            )
    return predictions


@pytest.mark.parametrize("target", ["amount", "label"])
def test_splits_match_exhaustive_search(rows, target):
    trainer = learner(rows, target, block_rows=250)
    settings = ForestSettings(1, 5, 15, "all")
    block = Block.of(trainer.pool.rows.toArrow())
    (grove,) = trainer._sow({trainer._planting(settings, NO_FOLD, 5): range(1)})
    in_bag, counts, _ = grove.examples(block)
    features, targets, weights = (
        values[in_bag] for values in trainer.pool.goal.examples(block, NO_FOLD)
    )
    actual = scores(trainer.fit(settings).score(trainer.pool.rows))[in_bag]
    assert actual == pytest.approx(
        reference_tree_predictions(
            features, targets, weights * counts, counts, settings
        ),
        abs=1e-4,
    )
    assert (len(in_bag) / 1200, counts.sum() / 1200) == pytest.approx(
        (1 - 1 / np.e, 1), abs=0.07
    )


def test_predictions_are_independent_of_data_and_model_partitioning(rows, monkeypatch):
    baseline = learner(rows)
    expected = scores(baseline.fit(SETTINGS).score(baseline.pool.rows))
    fetch_sizes = []
    original_fetch = forest._VoteAggregator._fetch
    for name, value in {
        "GROVE_VALUES": 500,
        "LOT_BYTES": 9000,
        "MAX_CROWN_NODES": 300,
        "SHELF_BYTES": 50_000,
    }.items():
        monkeypatch.setattr(forest, name, value)
    monkeypatch.setattr(
        forest._VoteAggregator,
        "_fetch",
        lambda aggregator, partitions: fetch_sizes.append(len(partitions))
        or original_fetch(aggregator, partitions),
    )
    partitioned_model = learner(rows, block_rows=100).fit(SETTINGS)
    assert np.array_equal(scores(partitioned_model.score(baseline.pool.rows)), expected)
    assert not fetch_sizes
    # The driver fetches a large forest only when tasks cannot open its files, and does so in batches.
    monkeypatch.setattr(forest, "opens_in_tasks", lambda uri: False)
    assert np.array_equal(
        scores(replace(partitioned_model).score(baseline.pool.rows)), expected
    )
    assert (
        max(fetch_sizes) < sum(fetch_sizes) / 2
        and sum(fetch_sizes) == partitioned_model.parts.select("lot").distinct().count()
    )


@pytest.mark.parametrize("target", ["amount", "label"])
def test_trees_are_independent_of_task_batch_size(rows, monkeypatch, target):
    trainer = learner(rows, target)
    block = Block(*unpack(trainer._binned.blocks.table.first().block))
    grove = next(
        trainer._sow({trainer._planting(SETTINGS, NO_FOLD, SETTINGS.depth): range(24)})
    )
    unbatched = grove.finished(block)
    monkeypatch.setattr(groves, "WORKING_VALUES", 300)
    batched = grove.finished(block)
    roots, row_indices = np.divmod(np.arange(len(grove.numbers) * 1200), 1200)
    leaf_values = [
        nodes.values[nodes.descend(block.inputs, row_indices, roots, 30)]
        for nodes in (unbatched.nodes, batched.nodes)
    ]
    assert np.array_equal(*leaf_values) and batched.gains == pytest.approx(
        unbatched.gains
    )


def test_more_trees_do_not_increase_replication_when_data_fits_one_partition(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(forest, "LOT_BYTES", 50_000)
    max_tasks = 2 * spark.sparkContext.defaultParallelism
    model = learner(rows).fit(ForestSettings(trees=4 * max_tasks, depth=5))
    assert model.parts.select("lot").distinct().count() <= max_tasks


def test_trees_are_independent_and_respect_hyperparameters(rows):
    def fit_trees(settings: ForestSettings) -> list[Nodes]:
        return [
            Nodes(*unpack(part.nodes)) for part in trainer.fit(settings).parts.collect()
        ]

    def count_leaves(settings: ForestSettings) -> int:
        return sum(
            np.count_nonzero(nodes.values[nodes.children == 0])
            for nodes in fit_trees(settings)
        )

    trainer = learner(rows)
    stumps = {
        strategy: fit_trees(ForestSettings(40, depth=1, inputs_per_node=strategy))
        for strategy in ("all", "half")
    }
    root_features = {
        strategy: {
            feature
            for nodes in stumps[strategy]
            for feature in nodes.inputs[nodes.children > 0]
        }
        for strategy in stumps
    }
    assert root_features == {"all": {0}, "half": {0, 1, 2}}
    assert (
        len(
            {
                value
                for nodes in stumps["all"]
                for value in nodes.values[nodes.children > 0, 0]
            }
        )
        == 40
    )
    assert count_leaves(ForestSettings(7, depth=3, inputs_per_node="all")) == 7 * 8
    assert 7 * 2 <= count_leaves(ForestSettings(7, min_leaf=400)) <= 7 * 3


def test_fitted_forest_is_reused_for_smaller_candidates_and_can_be_extended(
    spark, rows
):
    trainer = learner(rows, folds=3)
    smaller = [replace(SETTINGS, trees=5), replace(SETTINGS, depth=2)]
    trainer.fold_scores([SETTINGS])
    with counted_jobs(spark) as jobs:
        staged_scores = trainer.fold_scores(smaller)
    assert len(trainer._tables) == 1 and len(jobs) < 15
    larger = replace(SETTINGS, trees=20, depth=4)
    for settings, actual in zip(
        [*smaller, larger], [*staged_scores, *trainer.fold_scores([larger])]
    ):
        holdout_df = trainer.fit(settings, held_out=1).score(
            trainer.pool.rows.filter("fold = 1")
        )
        assert holdout_df.selectExpr("avg(abs(scores[0] - target))").first()[
            0
        ] == pytest.approx(actual[1])


def test_large_forests_are_cross_validated_without_fetching_to_driver(
    rows, monkeypatch
):
    trainer = learner(rows, "label", folds=3)
    grid = [
        replace(SETTINGS, trees=num_trees, depth=depth)
        for num_trees in (5, 12)
        for depth in (2, 30)
    ]
    *expected, _ = trainer.fold_scores([*grid, replace(SETTINGS, min_leaf=9)])
    monkeypatch.setattr(forest, "SHELF_BYTES", 1000)
    monkeypatch.setattr(
        forest._VoteAggregator,
        "_fetch",
        lambda *_: pytest.fail("the forest was fetched"),
    )
    assert np.array(trainer.fold_scores(grid)) == pytest.approx(
        np.array(expected), abs=1e-12
    )


def test_jobs_per_generation_are_bounded_regardless_of_candidate_count(spark, rows):
    trainer = learner(rows, "label", folds=3)
    with counted_jobs(spark) as jobs:
        trainer.fold_scores(
            [
                ForestSettings(80 + n, 6 + 2 * n, 1 + n % 8, ("sqrt", "all")[n % 2])
                for n in range(10)
            ]
        )
    assert len(jobs) < 30


def test_rows_per_class_limit_bounds_model_size(rows):
    task = TrainingTask(
        rows, ["key"], "label", True, list("abcd"), Scaler({}), {"forest": SETTINGS}, {}
    )
    class_counts = dict(rows.groupBy("label").count().collect())
    assert (
        task.learner("forest", 1, 0).pool.sizes[NO_FOLD] == 1200
        and min(class_counts.values()) < 150
    )
    trainer = replace(task, rows_per_class=150).learner("forest", 1, 0)
    assert dict(trainer.pool.rows.groupBy("target").count().collect()) == {
        k: min(n, 150) for k, n in class_counts.items()
    }
    parts = (
        replace(task, rows_per_class=10)
        .learner("forest", 1, 0)
        .fit(ForestSettings(12))
        .parts.collect()
    )
    assert (
        sum(np.count_nonzero(unpack(part.nodes)[-1].any(axis=1)) for part in parts)
        < 12 * 2 * 30
    )
    with pytest.raises(ValueError, match="only a classifier"):
        replace(task, classifies=False, rows_per_class=10)


def test_unbalanced_tree_using_all_features_aggregates_most_rows_once(monkeypatch):
    def spy_sums(grove, sample, *args):
        row_counts.append(len(sample.rows))
        return original_sums(grove, sample, *args)

    # Each feature flags a different small group of minority-class rows, so every split leaves nearly all rows on one side.
    features = np.equal.outer(np.arange(8000) // 20, np.arange(20)).astype(np.uint8)
    block = Block(
        splitmix64_odd(np.arange(8000)).view(np.int64),
        features,
        features.any(axis=1) * 1.0,
        np.zeros(8000, int),
    )
    target_spec = TargetSpec((0, 1), {NO_FOLD: {0: 1.0, 1: 1.0}}, 0, 1)
    row_counts = []
    original_sums = groves.Grove._sums
    grove = groves.Grove.sown(
        groves.TreeConfig(NO_FOLD, 30, 1, 20),
        target_spec,
        np.full(2, 0.5),
        20,
        5,
        range(1),
        seed=1,
    )
    monkeypatch.setattr(groves.Grove, "_sums", spy_sums)
    fitted_nodes = grove.finished(block).nodes
    assert (
        np.count_nonzero(fitted_nodes.children) == 20 and 4000 < sum(row_counts) < 8000
    )
    monkeypatch.setattr(groves, "LARGE_SHARE", np.inf)
    assert all(map(np.array_equal, fitted_nodes, grove.finished(block).nodes))


@pytest.mark.parametrize("target", ["amount", "label"])
def test_many_trees_skip_per_level_scans_when_data_fits_one_partition(
    spark, rows, monkeypatch, target
):
    trainer = learner(rows, target, block_rows=100)
    settings = ForestSettings(spark.sparkContext.defaultParallelism + 1)
    with monkeypatch.context() as patch:
        patch.setattr(forest, "LOT_BYTES", 20_000)
        expected = scores(trainer.fit(settings).score(trainer.pool.rows))
    monkeypatch.setattr(
        forest.Scanner, "scan", lambda *_: pytest.fail("the pool was scanned")
    )
    assert np.array_equal(
        scores(trainer.fit(settings).score(trainer.pool.rows)), expected
    )


def make_noisy_block(size: int) -> Block:
    """Build a block with two binary and three numeric features, one a duplicate. Integer targets cause many tied splits."""
    rng = np.random.default_rng(3)
    features = (
        rng.integers(0, [2, 2, 200, 256], (size, 4))
        .astype(np.uint8)[:, [0, 1, 2, 2, 3]]
        .copy()
    )
    targets = (features[:, 2] // 40 + rng.integers(0, 5, size)).clip(0, 7).astype(float)
    return Block(
        splitmix64_odd(np.arange(size)).view(np.int64),
        features,
        targets,
        np.arange(size) % 3,
    )


def init_forest_regressor(config: groves.TreeConfig, num_trees: int) -> groves.Grove:
    return groves.Grove.sown(
        config,
        TargetSpec((), {}, 0, 7),
        np.full(1, 0.5),
        5,
        8,
        range(num_trees),
        seed=1,
    )


def all_votes(grove: groves.Grove) -> np.ndarray:
    votes = grove.nodes.votes(
        make_noisy_block(2000).inputs, len(grove.numbers), [1, 3, 8, 30]
    )
    votes_by_tree = np.zeros((len(grove.numbers), 31, 2000, 1))
    for depth, trees, values in votes:
        votes_by_tree[trees, depth] = values
    return votes_by_tree


@pytest.mark.parametrize("size", [1, 3, 3000])
@pytest.mark.parametrize(
    ("depth", "min_leaf", "offered"), [(30, 1, 5), (30, 1, 2), (30, 4, 5), (7, 3, 2)]
)
def test_small_regressor_nodes_match_histogram_splits_without_building_histograms(
    monkeypatch, size, depth, min_leaf, offered
):
    block = make_noisy_block(size)
    grove = init_forest_regressor(groves.TreeConfig(1, depth, min_leaf, offered), 6)
    expected = grove
    while len(expected.buds):
        expected = expected.decide(expected.tally(block, expected.examples(block)))
    monkeypatch.setattr(
        groves.Grove, "tally", lambda *_: pytest.fail("small nodes were tallied")
    )
    actual = grove.finished(block)
    assert np.array_equal(
        all_votes(actual), all_votes(expected)
    ) and actual.gains == pytest.approx(expected.gains)
    assert len(actual.nodes.children) == len(expected.nodes.children)


@pytest.mark.parametrize("offered", [2, 5])
def test_large_tree_is_built_in_bounded_parts_from_one_bootstrap_sample(
    monkeypatch, offered
):
    block = make_noisy_block(20_000)
    grove = init_forest_regressor(groves.TreeConfig(NO_FOLD, 30, 1, offered), 1)
    full_tree = grove.finished(block)
    bootstrap_calls = []
    original_bootstrap = groves.Grove._drawn
    monkeypatch.setattr(
        groves.Grove,
        "_drawn",
        lambda *args: bootstrap_calls.append(1) or original_bootstrap(*args),
    )
    parts = list(grove.finished_in_parts(block, block.inputs.T.copy(), 4000))
    assert (
        np.array_equal(sum(map(all_votes, parts)), all_votes(full_tree))
        and len(bootstrap_calls) == 1
    )
    assert sum(part.gains for part in parts) == pytest.approx(full_tree.gains)
    assert (
        max(len(part.nodes.children) for part in parts)
        < len(full_tree.nodes.children) / 3
    )


@pytest.mark.parametrize("target", ["amount", "label"])
def test_skips_scans_when_data_barely_fits_one_partition(
    spark, rows, monkeypatch, target
):
    trainer = learner(rows, target, block_rows=100)
    settings = ForestSettings(spark.sparkContext.defaultParallelism + 1)
    expected = scores(trainer.fit(settings).score(trainer.pool.rows))
    monkeypatch.setattr(forest, "LOT_BYTES", 30_000)
    monkeypatch.setattr(
        forest.Scanner, "scan", lambda *_: pytest.fail("the pool was scanned")
    )
    model = trainer.fit(settings)
    assert (
        np.array_equal(scores(model.score(trainer.pool.rows)), expected)
        and model.parts.count() > settings.trees
    )


def test_search_trains_each_tree_only_to_the_depth_candidates_require(rows):
    def count_leaves() -> int:
        stored_nodes = [
            Nodes(*unpack(part.nodes))
            for table in trainer._tables
            for part in table.collect()
        ]
        return sum(
            np.count_nonzero(nodes.values[nodes.children == 0])
            for nodes in stored_nodes
        )

    trainer, actual = learner(rows, folds=3), []
    generations = [[(9, 1), (4, 2)], [(6, 3), (8, 1)], [(11, 2), (12, 1), (5, 3)]]
    candidates = [
        [ForestSettings(num_trees, depth, 1, "all") for num_trees, depth in generation]
        for generation in generations
    ]
    for generation, new_leaves in zip(candidates, [4 * 4 + 5 * 2, 6 * 8, 5 * 4 + 2]):
        leaves_before = count_leaves()
        actual += trainer.fold_scores(generation)
        assert count_leaves() - leaves_before == 3 * new_leaves
    *expected, _ = learner(rows, folds=3).fold_scores(
        [*sum(candidates, []), ForestSettings(12, 30, 1, "all")]
    )
    assert np.array(actual) == pytest.approx(np.array(expected), abs=1e-12)


def test_scans_only_for_oversized_nodes_when_data_exceeds_one_partition(
    spark, rows, monkeypatch
):
    settings = ForestSettings(
        spark.sparkContext.defaultParallelism + 1, inputs_per_node="all"
    )
    trainer = learner(rows, block_rows=100)
    scan_calls = []
    original_scan = forest.Scanner.scan
    expected = scores(trainer.fit(settings).score(trainer.pool.rows))
    monkeypatch.setattr(forest, "LOT_BYTES", 24_000)
    monkeypatch.setattr(
        forest.Scanner,
        "scan",
        lambda *args: scan_calls.append(1) or original_scan(*args),
    )
    assert (
        np.array_equal(scores(trainer.fit(settings).score(trainer.pool.rows)), expected)
        and len(scan_calls) == 1
    )


def test_shuffle_files_are_cleaned_up_after_each_tree_batch(spark, rows, monkeypatch):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def finish_and_check_cleanup(trainer, batch, tree_groups):
        files_before = list_shuffle_files()
        table = original_finish(trainer, batch, tree_groups)
        deadline = time.monotonic() + 10
        while list_shuffle_files() - files_before and time.monotonic() < deadline:
            time.sleep(0.1)
        assert not list_shuffle_files() - files_before
        tree_counts.append(sum(len(grove.numbers) for grove in batch))
        return table

    cores = spark.sparkContext.defaultParallelism
    tree_counts = []
    original_finish = ForestLearner._finish
    monkeypatch.setattr(forest, "LOT_BYTES", 28_000)
    monkeypatch.setattr(forest, "MAX_GROVE_TREES", 2)
    monkeypatch.setattr(ForestLearner, "_finish", finish_and_check_cleanup)
    learner(rows).fit(ForestSettings(12 * cores, depth=2))
    assert sum(tree_counts) == 12 * cores and max(tree_counts) <= 8 * cores


@pytest.mark.parametrize(
    ("size", "classes"), [(0, 3), (9, 1), (40, 3), (900, 2), (5000, 3), (5000, 11)]
)
def test_multiclass_histograms_match_per_class_counts(size, classes):
    rng = np.random.default_rng(6)
    nodes = rng.integers(0, 5, size)
    labels = rng.integers(0, classes, size)
    bins = rng.integers(0, 256, (size, 3), np.uint8)
    counts = rng.integers(1, 8, size, np.uint8)
    expected = np.zeros((classes, 5, 3, 256))
    np.add.at(
        expected, (labels[:, None], nodes[:, None], np.arange(3), bins), counts[:, None]
    )
    actual = Histograms.of_classes(nodes, bins, labels, counts, classes, 8)
    expected_by_cell = expected.reshape(classes, -1)
    assert np.array_equal(actual.cells, np.flatnonzero(expected_by_cell.any(axis=0)))
    assert np.array_equal(actual.sums, expected_by_cell[:, actual.cells])


def test_classifier_skips_candidate_splits_within_single_class_runs(monkeypatch):
    block = make_noisy_block(3000)
    cell_counts = []
    original_best_splits = Histograms.best_splits
    block = block._replace(targets=np.digitize(block.targets, [6, 7]) * 1.0)
    target_spec = TargetSpec((0, 1, 2), {NO_FOLD: {0: 0.4, 1: 2.7, 2: 3.1}}, 0, 2)
    grove = groves.Grove.sown(
        groves.TreeConfig(NO_FOLD, 30, 1, 2),
        target_spec,
        np.full(3, 1 / 3),
        5,
        8,
        range(6),
        seed=1,
    )
    monkeypatch.setattr(
        Histograms,
        "best_splits",
        lambda hist, *args: cell_counts.append(len(hist.cells))
        or original_best_splits(hist, *args),
    )
    actual = grove.finished(block).nodes
    cells_with_pruning = sum(cell_counts)
    cell_counts.clear()
    monkeypatch.setattr(Histograms, "between_classes", lambda hist: hist, raising=False)
    assert all(
        map(np.array_equal, actual, grove.finished(block).nodes)
    ) and cells_with_pruning < 0.9 * sum(cell_counts)
