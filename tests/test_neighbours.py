import numpy as np
import pytest

from kerfwise.operators.layout import create_local_dataframe
from kerfwise.operators.neighbours import nearest_neighbours
from kerfwise.operators.oversampling import oversample


def make_vectors_df(spark, labels, vectors):
    rows = zip(range(len(labels)), map(int, labels), vectors.tolist())
    return create_local_dataframe(
        spark, rows, "id bigint, label int, features array<double>"
    )


def brute_force_neighbours(labels, vectors) -> dict[int, list[tuple[int, float]]]:
    neighbours = {}
    for i, vector in enumerate(vectors):
        distances = np.linalg.norm(vectors - vector, axis=1)
        candidates = [
            j
            for j in np.argsort(distances.round(6), kind="stable")
            if j != i and labels[j] == labels[i]
        ]
        neighbours[i] = [(j, distances[j]) for j in candidates[:5]]
    return neighbours


@pytest.fixture(scope="module")
def awkward_points():
    """Edge cases: a cluster far from the origin, many duplicates, tied distances, outliers and tiny classes."""
    rng = np.random.default_rng(8)
    cluster = rng.normal(size=(500, 4)) * [50, 20, 1, 0] + 1e7
    lattice = rng.integers(0, 4, (200, 4)).astype(float)
    vectors = np.concatenate(
        [
            cluster,
            np.tile(cluster[0], (300, 1)),
            cluster[:2] * [[9], [-9]],
            lattice,
            cluster[:4],
        ]
    )
    labels = np.repeat([0, 1, 2, 3], [802, 200, 3, 1])
    order = rng.permutation(len(labels))
    return labels[order], vectors[order]


@pytest.mark.parametrize("cell_points", [40, 2048])
def test_exact_neighbours_match_brute_force(spark, awkward_points, cell_points):
    rows = sorted(
        nearest_neighbours(
            make_vectors_df(spark, *awkward_points), cell_points=cell_points
        ).collect()
    )
    exact = brute_force_neighbours(*awkward_points)
    expected = [
        (i, rank, *pair)
        for i, neighbours in exact.items()
        for rank, pair in enumerate(neighbours, 1)
    ]
    assert [(row.id, row.neighbour_rank, row.neighbour_id) for row in rows] == [
        row[:3] for row in expected
    ]
    assert [row.distance for row in rows] == pytest.approx(
        [row[3] for row in expected], abs=1e-9, rel=1e-12
    )


def test_approximate_search_respects_distance_bound_with_high_recall(
    spark, awkward_points
):
    rows = nearest_neighbours(
        make_vectors_df(spark, *awkward_points), slack=1.0, cell_points=100
    ).collect()
    expected = brute_force_neighbours(*awkward_points)
    assert len(rows) == sum(map(len, expected.values()))
    assert all(
        row.distance <= 2 * expected[row.id][row.neighbour_rank - 1][1] + 1e-6
        for row in rows
    )
    assert (
        np.mean([row.distance <= expected[row.id][-1][1] + 1e-6 for row in rows]) > 0.9
    )


def test_oversampling_balances_classes_by_interpolating_between_neighbours(spark):
    labels = np.repeat([0, 1, 2, 3], [150, 12, 2, 1])
    vectors = np.random.default_rng(9).normal(size=(165, 3))
    rows = sorted(oversample(make_vectors_df(spark, labels, vectors)).collect())
    assert [(row.label, row.row_no) for row in rows] == [
        (label, n) for label in range(4) for n in range(1, 151)
    ]
    assert [(row.base_id, row.features) for row in rows if not row.synthetic] == list(
        enumerate(vectors.tolist())
    )
    neighbours = brute_force_neighbours(labels, vectors)
    synthetic_rows = [row for row in rows if row.synthetic]
    for row in synthetic_rows:
        base = vectors[row.base_id]
        neighbour = vectors[row.neighbour_id]
        assert labels[row.base_id] == row.label and 0 <= row.fraction < 1
        assert row.neighbour_id in (dict(neighbours[row.base_id]) or [row.base_id])
        assert row.features == pytest.approx(base + row.fraction * (neighbour - base))
    assert {row.base_id for row in synthetic_rows} == set(range(150, 165))
    assert (
        len(
            {
                (row.base_id, row.neighbour_id)
                for row in synthetic_rows
                if row.label == 1
            }
        )
        > 45
    )


def test_oversampling_adds_no_rows_to_balanced_classes(spark):
    assert [
        row.synthetic
        for row in oversample(make_vectors_df(spark, [0, 1], np.eye(2))).collect()
    ] == [False, False]
