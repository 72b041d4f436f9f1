"""Test shared-scan gradient boosting against a reference that searches all splits on the raw rows."""

import pickle
import tracemalloc
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from kerfwise.learning import boosting, histograms, scans
from kerfwise.learning.bins import Bins
from kerfwise.learning.boosting import (
    UNSTAGGERED_TREES,
    BoostingLearner,
    BoostingSettings,
)
from kerfwise.learning.pool import Pool
from kerfwise.learning.validation import compute_fold_scores
from kerfwise.operators.layout import create_local_dataframe
from tests.support import counted_jobs

RNG = np.random.default_rng(3)
FEATURES = RNG.integers(0, 12, (900, 5)).astype(float)
REGRESSION_TARGETS = (
    FEATURES @ [1.25, 1, 1, 1, 0]
    + FEATURES[:, 0] * FEATURES[:, 1] / 4
    + RNG.normal(size=900)
)
LABELS = np.digitize(REGRESSION_TARGETS, [35, 50]) * 2


def learner(
    spark, target: str, block_rows: int = 1000, folds: int = 0
) -> BoostingLearner:
    rows = zip(range(900), FEATURES.tolist(), REGRESSION_TARGETS, LABELS)
    train_df = create_local_dataframe(
        spark, rows, "key bigint, inputs array<double>, amount double, label int"
    )
    pool = Pool.of(train_df, ["key"], target, target == "label", seed=1, folds=folds)
    return BoostingLearner(replace(pool, block_rows=block_rows), seed=1)


def scores(spark, model) -> np.ndarray:
    features_df = create_local_dataframe(
        spark, zip(FEATURES.tolist()), "inputs array<float>"
    )
    return np.array([row.scores for row in model.score(features_df).collect()])


def reference_margins(
    gradient_fn, num_outputs: int, settings: BoostingSettings
) -> np.ndarray:
    """Compute margins by growing all active trees one level per step. Nodes are boolean row masks."""

    def split_node(node: np.ndarray) -> list[np.ndarray]:
        masks = (
            column <= threshold
            for column in FEATURES.T
            for threshold in np.unique(column[node])
        )
        candidate_splits = ([node & mask, node & ~mask] for mask in masks)
        valid_splits = [
            children
            for children in candidate_splits
            if min(hessians[child].sum() for child in children) >= 1
        ]
        return max(
            valid_splits or [[node]],
            key=lambda children: round(sum(map(score_node, children)), 6),
        )

    def score_node(node: np.ndarray) -> float:
        return (gradients[node].sum(axis=0) ** 2).sum() / hessians[node].sum()

    margins = np.zeros((len(FEATURES), num_outputs))
    trees = [[FEATURES[:, 0] >= 0]] * settings.rounds
    start_steps = [
        tree + (settings.depth - 1) * min(tree, UNSTAGGERED_TREES)
        for tree in range(settings.rounds)
    ]
    for step in range(start_steps[-1] + settings.depth):
        gradients, hessians = gradient_fn(margins)
        for tree, start in enumerate(start_steps):
            if start <= step < start + settings.depth:
                trees[tree] = [
                    child for node in trees[tree] for child in split_node(node)
                ]
            for leaf in trees[tree] if step == start + settings.depth - 1 else ():
                margins[leaf] += (
                    settings.learning_rate
                    * gradients[leaf].sum(axis=0)
                    / hessians[leaf].sum()
                )
    return margins


@pytest.mark.parametrize(
    ("depth", "block_rows", "fetched"), [(1, 1000, 8), (3, 25, 8), (3, 25, 0)]
)
def test_regression_matches_exact_greedy_reference(
    spark, monkeypatch, depth, block_rows, fetched
):
    monkeypatch.setattr(scans, "MAX_FETCHED", fetched)
    monkeypatch.setattr(scans, "FAN_IN", 3)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 3)
    settings = BoostingSettings(rounds=10, depth=depth, learning_rate=0.3)
    residuals = REGRESSION_TARGETS[:, None] - REGRESSION_TARGETS.mean()
    expected = REGRESSION_TARGETS.mean() + reference_margins(
        lambda margins: (residuals - margins, np.ones(900)), 1, settings
    )
    assert scores(
        spark, learner(spark, "amount", block_rows).fit(settings)
    ) == pytest.approx(expected, abs=1e-4)


def test_multiclass_matches_reference_with_balanced_class_weights(spark):
    one_hot = LABELS[:, None] == [0, 2, 4]
    weights = one_hot @ (300 / one_hot.sum(axis=0))
    settings = BoostingSettings(rounds=7, depth=2, learning_rate=0.2)

    def softmax(margins: np.ndarray) -> np.ndarray:
        return np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)

    def compute_gradients_and_hessians(
        margins: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        return (one_hot - softmax(margins)) * weights[:, None], (
            1 - (softmax(margins) ** 2).sum(axis=1)
        ) / 2 * weights

    actual = scores(spark, learner(spark, "label", block_rows=200).fit(settings))
    assert actual == pytest.approx(
        softmax(reference_margins(compute_gradients_and_hessians, 3, settings)),
        abs=1e-5,
    )


@pytest.mark.parametrize("target", ["amount", "label"])
def test_candidates_share_one_job_per_round_and_fewer_rounds_reuse_cached_fits(
    spark, target
):
    estimator = learner(spark, target, folds=3)
    estimator.fold_scores([BoostingSettings(1)])
    candidates = [
        BoostingSettings(
            21 + n, depth=2 + n % 6, learning_rate=0.1, row_share=1 - n / 25
        )
        for n in range(10)
    ]
    with counted_jobs(spark) as job_ids:
        estimator.fold_scores(candidates)
    assert len(job_ids) <= max(
        candidate.rounds + (UNSTAGGERED_TREES + 1) * candidate.depth
        for candidate in candidates
    )
    truncated_candidates = [replace(candidates[3], rounds=rounds) for rounds in (1, 12)]
    with counted_jobs(spark) as job_ids:
        staged_scores = estimator.fold_scores(truncated_candidates)
    assert not job_ids
    assert np.array(staged_scores) == pytest.approx(
        np.array(
            compute_fold_scores(
                estimator.pool, estimator.out_of_fold(truncated_candidates)
            )
        )
    )


def test_many_fits_avoid_histogram_shuffle_when_one_row_partition_holds_all_blocks(
    spark,
):
    def count_row_partitions(block_rows: int, num_fits: int) -> int:
        binned = learner(spark, "amount", block_rows)._binned
        with scans.Scanner(binned, [scans.MIN_TASK_VALUES] * num_fits) as scanner:
            return scanner._row_parts

    cores = spark.sparkContext.defaultParallelism
    assert count_row_partitions(100, cores) == 1 and count_row_partitions(
        100, 1
    ) == min(cores, 9)
    assert count_row_partitions(10, cores) >= min(cores, 3)


def test_resumed_fit_matches_uninterrupted_fit_and_cleans_up_checkpoints(
    spark, monkeypatch
):
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 4)
    settings = BoostingSettings(rounds=12, depth=3, row_share=0.7)
    estimator = learner(spark, "amount", block_rows=300)
    estimator.fit(replace(settings, rounds=7))
    uninterrupted_model = learner(spark, "amount").fit(settings)
    assert np.array_equal(
        scores(spark, estimator.fit(settings)), scores(spark, uninterrupted_model)
    )
    assert not list(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("rdd-*")
    )


def test_fit_recovers_from_eviction_of_all_cached_blocks(spark, monkeypatch):
    def evict_and_scan(scanner: scans.Scanner, requests: dict) -> dict:
        spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
            scanner._tiles.id(), True
        )
        return original_scan(scanner, requests)

    settings = BoostingSettings(rounds=7, depth=2)
    original_scan = scans.Scanner.scan
    expected = scores(spark, learner(spark, "amount").fit(settings))
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(scans.Scanner, "scan", evict_and_scan)
    assert np.array_equal(
        scores(spark, learner(spark, "amount", block_rows=300).fit(settings)), expected
    )


@pytest.mark.parametrize("kinds", [2, 3, 4])
def test_histograms_accumulated_per_block_match_full_histograms(kinds):
    rng = np.random.default_rng(7)
    nodes = rng.integers(0, 5, 300)
    bins = rng.integers(0, 32, (300, 3), np.uint8)
    row_stats = histograms.round_to_fixed_point(rng.normal(size=(kinds, 300)))
    partials = [histograms.DenseHistograms(6, 3, kinds, 5) for _ in range(2)]
    for block_index, row_indices in enumerate(np.split(np.arange(300), 5)):
        partials[block_index % 2].tally(
            nodes[row_indices], row_indices, bins.T, row_stats
        )
    actual = (partials[0] + partials[1]).occupied()
    expected = histograms.Histograms.of(nodes, bins, row_stats, 5)
    assert np.array_equal(actual.cells, expected.cells) and np.array_equal(
        actual.sums, expected.sums
    )


def test_each_round_draws_new_row_subsample(spark):
    estimator = learner(spark, "amount")
    estimator.fit(BoostingSettings(rounds=10, depth=2, row_share=0.6))
    (fit_state,) = estimator._fits.values()
    sample_sizes = fit_state._weights[:10].sum(axis=1)
    assert (
        sample_sizes == pytest.approx(0.6 * 900, rel=0.12)
        and len(set(sample_sizes)) > 5
    )


def test_bins_have_equal_frequency_and_separate_rare_values(spark):
    values = np.random.default_rng(4).lognormal(size=25_600)
    inputs = [[value, float(key == 7), None] for key, value in enumerate(values)]
    df = create_local_dataframe(
        spark,
        zip(range(len(values)), inputs, values),
        "key bigint, inputs array<double>, y double",
    )
    bins = Bins.fit(Pool.of(df, ["key"], "y", False, seed=1))
    assert np.bincount(np.searchsorted(bins.edges[0], values)) == pytest.approx(
        [100] * 256, abs=4
    )
    assert [list(edges[np.isfinite(edges)]) for edges in bins.edges[1:]] == [[0.5], []]


def test_partition_by_cost_assigns_most_expensive_work_first():
    assert scans.partition_by_cost([1, 8, 3, 4, 2], 2) == [
        [1, 0],
        [3, 2, 4],
    ] and scans.partition_by_cost([5], 3) == [[0]]


def test_tree_traversal_uses_less_than_one_byte_per_row_per_node():
    rng = np.random.default_rng(8)
    num_trees = 8
    num_rows = 16_381
    matrix = rng.integers(0, 256, (num_rows, 9), np.uint8)
    trees = boosting.Trees(
        rng.integers(0, 9, (num_trees, 64)),
        rng.integers(0, 256, (num_trees, 64), np.uint8),
        None,
    )
    expected = np.ones((num_trees, num_rows), np.intp)
    columns = matrix.T.copy()
    for depth in range(1, 7):
        expected = trees.children(matrix, expected)
        tracemalloc.start()
        actual, (_, peak_bytes) = (
            trees.reached(matrix, columns, depth),
            tracemalloc.get_traced_memory(),
        )
        tracemalloc.stop()
        assert (
            np.array_equal(actual, expected) and peak_bytes < num_trees * num_rows * 64
        )


@pytest.mark.parametrize("rows", [1, 300, 3000, 30_000])
@pytest.mark.parametrize("kinds", [2, 3])
def test_batched_histograms_match_per_tree_histograms(rows, kinds):
    rng = np.random.default_rng(9)
    columns = rng.integers(0, 32, (3, rows), np.uint8)
    row_stats = histograms.round_to_fixed_point(rng.normal(size=(kinds, rows)))
    nodes_by_tree = [
        rng.choice([-1, *range(2**level - 1, 2 ** (level + 1) - 1)], rows)
        for level in range(4)
    ]
    batched, per_tree = (histograms.DenseHistograms(15, 3, kinds, 5) for _ in range(2))
    batched.tally_trees(nodes_by_tree, columns, row_stats)
    for nodes in nodes_by_tree:
        per_tree.tally(
            nodes[nodes >= 0], np.flatnonzero(nodes >= 0), columns, row_stats
        )
    actual = batched.occupied()
    expected = per_tree.occupied()
    assert np.array_equal(actual.cells, expected.cells) and np.array_equal(
        actual.sums, expected.sums
    )


@pytest.mark.parametrize(
    ("scale", "bytes_per_sum"), [(1e-5, 5), (300, 5), (1e5, 6), (1e7, 8)]
)
def test_histogram_serialisation_is_lossless_and_compact(scale, bytes_per_sum):
    rng = np.random.default_rng(10)
    original = histograms.DenseHistograms(4, 3, 2, 8)
    columns = rng.integers(0, 256, (3, 5000), np.uint8)
    row_stats = rng.normal(0, scale, (2, 5000))
    original.tally(
        rng.integers(0, 4, 5000),
        np.arange(5000),
        columns,
        histograms.round_to_fixed_point(row_stats),
    )
    pickled = pickle.dumps(original)
    assert np.array_equal(
        pickle.loads(pickled).occupied().sums, original.occupied().sums
    )
    assert len(pickled) < bytes_per_sum * (4 * 3 * 2 << 8) + 1000


def test_large_histograms_are_merged_on_executors_regardless_of_count(
    spark, monkeypatch
):
    settings = BoostingSettings(rounds=1, depth=2)
    expected = scores(spark, learner(spark, "label").fit(settings))
    monkeypatch.setattr(scans, "MAX_FETCHED_BYTES", 100_000)
    monkeypatch.setattr(
        scans, "_added", lambda _: pytest.fail("the tallies were fetched")
    )
    assert np.array_equal(
        scores(spark, learner(spark, "label", block_rows=300).fit(settings)), expected
    )


def test_bin_edges_are_independent_of_partitioning(spark):
    values = np.random.default_rng(11).normal(size=6000)
    inputs = [
        [value, [1.0, 3.0, np.inf, None, np.nan][key % 5]]
        for key, value in enumerate(values)
    ]
    df = create_local_dataframe(
        spark,
        zip(range(len(values)), inputs, values),
        "key bigint, inputs array<double>, y double",
    )
    pool = Pool.of(df, ["key"], "y", False, seed=1)
    expected, actual = (
        Bins.fit(replace(pool, rows=pool.rows.repartition(num_partitions))).edges
        for num_partitions in (1, 7)
    )
    assert np.array_equal(expected, actual) and list(actual[1, :3]) == [0, 2, np.inf]


@pytest.mark.parametrize("depth", [1, 2, 3, 4, 6, 8])
def test_shared_lookup_sums_leaf_values_with_bounded_memory_per_row(depth):
    rng = np.random.default_rng(12)
    shape = (11, 1 << depth)
    num_rows = 16_381
    matrix = rng.integers(0, 256, (num_rows, 3), np.uint8)
    leaves = histograms.round_to_fixed_point(rng.random((*shape, 1)))
    trees = boosting.Trees(
        rng.integers(0, 3, shape),
        rng.integers(0, 256, shape, np.uint8),
        np.float32(leaves),
    )
    nodes = np.ones((11, num_rows), np.intp)
    for _ in range(depth):
        nodes = trees.children(matrix, nodes)
    tracemalloc.start()
    actual, (_, peak_bytes) = trees.margins(matrix), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(
        actual,
        sum(
            leaf_values[node_ids - (1 << depth)]
            for leaf_values, node_ids in zip(leaves, nodes)
        ),
    )
    if depth <= 4:
        assert peak_bytes < 96 * num_rows
