import numpy as np
import pytest

from kerfwise.operators.layout import create_local_dataframe
from kerfwise.operators.thresholds import fit_threshold_rules
from tests.support import settings

FEATURE_COLUMNS = ["absent", "coarse", "twin", "fine"]
SCHEMA = "absent double, coarse double, twin double, fine double, y double"


def brute_force_splits(
    rows: np.ndarray, node_id: int, remaining_depth: int
) -> list[tuple]:
    def sum_squared_errors(mask: np.ndarray) -> float:
        return rows[mask, -1].var() * mask.sum()

    candidate_splits = [
        (
            round(
                sum_squared_errors(column <= threshold)
                + sum_squared_errors(~(column <= threshold)),
                6,
            ),
            feature_index,
            threshold,
        )
        for feature_index, column in enumerate(rows.T[:-1])
        for values in [np.unique(column[~np.isnan(column)])]
        for threshold in (values[1:] + values[:-1]) / 2
    ]
    if not remaining_depth or not candidate_splits or np.ptp(rows[:, -1]) == 0:
        return [(node_id, len(rows), rows[:, -1].mean(), None, None)]
    _, feature_index, threshold = min(candidate_splits)
    child_masks = enumerate(
        [rows[:, feature_index] <= threshold, ~(rows[:, feature_index] <= threshold)],
        2 * node_id,
    )
    subtree_rules = (
        rule
        for child_id, mask in child_masks
        for rule in brute_force_splits(rows[mask], child_id, remaining_depth - 1)
    )
    return [
        (
            node_id,
            len(rows),
            rows[:, -1].mean(),
            FEATURE_COLUMNS[feature_index],
            threshold,
        ),
        *subtree_rules,
    ]


def test_rules_across_range_partitions_match_brute_force_search(spark):
    rng = np.random.default_rng(1)
    coarse = rng.integers(0, 4, 400)
    fine = np.where(rng.random(400) < 0.1, np.nan, rng.random(400))
    y = np.where(coarse == 0, 9.0, coarse + 3 * (fine < 0.37) + rng.normal(size=400))
    rows = np.stack([np.full(400, np.nan), coarse, -coarse, fine, y], axis=1)[
        [*range(400), *[5] * 200]
    ]
    df = create_local_dataframe(
        spark, [*np.where(np.isnan(rows), None, rows), (1, 1, 1, 1, None)], SCHEMA
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual_rules = sorted(
            fit_threshold_rules(df, FEATURE_COLUMNS, "y", 3).collect()
        )
    assert actual_rules == [
        pytest.approx(rule) for rule in sorted(brute_force_splits(rows, 1, 3))
    ]


def test_rounding_error_causes_no_split_and_null_target_yields_no_rules(spark):
    df = create_local_dataframe(
        spark, [(None, 1, 1, 0.3, 1.0), (None, 1, 1, 0.1 + 0.2, 2.0)], SCHEMA
    )
    assert fit_threshold_rules(df, FEATURE_COLUMNS, "y", 2).collect() == [
        (1, 2, 1.5, None, None)
    ]
    assert fit_threshold_rules(df, FEATURE_COLUMNS, "absent", 2).isEmpty()
