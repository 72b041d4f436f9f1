from dataclasses import replace
from math import inf, nan
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import posexplode

from kerfwise.domain import BANDS, CHANNELS, STATISTICS
from kerfwise.operators.intervals import TimeGrid
from kerfwise.operators.layout import create_local_dataframe
from kerfwise.operators.segments import Segmentation
from kerfwise.operators.series import segment_statistics
from kerfwise.operators.spectrum import distributed_band_power_ratios
from kerfwise.queries.signals import load_segmentation
from kerfwise.session import ship_package
from tests.support import assert_same_rows, table


def make_segment_per_series(spark, series: list[list]) -> Segmentation:
    """Build a single-segment run for each series, with values in ``smarms`` at irregularly spaced timestamps."""
    samples = [
        {
            "sample_id": i,
            "machine": "m",
            "dataset": str(run),
            "time_s": i * i,
            "smarms": str(value),
        }
        for run, values in enumerate(series)
        for i, value in enumerate(values)
    ]
    labels = [
        {
            "segment_id": run,
            "machine": "m",
            "dataset": str(run),
            "start_s": 0,
            "end_s": 1e4,
        }
        for run in range(len(series))
    ]
    return Segmentation.of(
        table(spark, "signal_samples", samples[::-1]),
        table(spark, "cut_labels", labels),
    )


def collect_smarms_rows(df, columns) -> list[tuple]:
    return [
        tuple(row)
        for row in df.where("channel = 'smarms'")
        .orderBy("segment_id")
        .select(*columns)
        .collect()
    ]


@pytest.mark.parametrize("knows_coarse_runs", [True, False])
def test_interval_join_matches_brute_force_for_intervals_of_any_length(
    spark, knows_coarse_runs
):
    rng = Random(2)
    times = [
        *(rng.randint(-200, 200) / 4 for _ in range(150)),
        -0.0,
        4e6,
        -1e300,
        inf,
        -inf,
        nan,
        None,
    ]
    bounds = [
        (start / 2, start / 2 + rng.choice([0, 0.5, 1, -1])) for start in range(-80, 80)
    ]
    edge_cases = [
        (-inf, inf),
        (0, 5e6),
        (-1e12, 3),
        (inf, inf),
        (nan, nan),
        (1, nan),
        (None, 4),
        (-1e308, 1e308),
    ]
    points = [(i, run, time) for run in "ab" for i, time in enumerate(times)]
    intervals = [
        (i, run, *pair)
        for run in "ab"
        for i, pair in enumerate(bounds + edge_cases * (run == "a"))
    ]
    intervals_df = create_local_dataframe(
        spark, intervals, "interval int, run string, start_s double, end_s double"
    )
    grid = TimeGrid.fit(intervals_df, ["run"])
    assert len(grid.levels) > 2
    grid = grid if knows_coarse_runs else replace(grid, coarse_runs=None)
    joined_df = grid.join(
        create_local_dataframe(spark, points, "point int, run string, time_s double"),
        intervals_df,
    )
    assert sorted(joined_df.select("run", "point", "interval").collect()) == [
        (run, point, interval)
        for point, run, time in points
        for interval, interval_run, start, end in intervals
        if run == interval_run
        and None not in (time, start, end)
        and start <= time <= end
    ]


def test_channel_statistics_match_hand_computed_values(spark):
    segmentation = make_segment_per_series(
        spark,
        [[1, 2, 4, 8, 16, 3], [0.1] * 7, [3, "UNAVAILABLE", 5, 7], [3, None], [9]],
    )
    assert collect_smarms_rows(
        segmentation.channel_statistics(), ["n", *STATISTICS]
    ) == [
        pytest.approx((6, 5.666667, 5.120764, 7.637626, 1, 16, 2.335670, 1.6)),
        (7, 0.1, 0, 0.1, 0.1, 0.1, 0, 0),
        pytest.approx((3, 5, 1.632993, 5.259911, 3, 7, None, 2)),
        (1, *[None] * 7),
    ]
    assert segmentation.gaps().select("segment_id", "n_points").collect() == [(4, 1)]


def test_kurtosis_is_shift_and_scale_invariant(spark):
    values = np.array([1, 2, 4, 8, 16, 3, 3])
    segmentation = make_segment_per_series(
        spark, [list(values * 1e-150), list(values + 1e13), list(values * -1e120)]
    )
    assert (
        collect_smarms_rows(segmentation.channel_statistics(), ["kurtosis"])
        == [pytest.approx((pd.Series(values).kurt(),), abs=1e-10)] * 3
    )


def test_channel_bands_match_hand_computed_values(spark):
    segmentation = make_segment_per_series(
        spark,
        [[1, 2, 4, 8, 16, 3], [1, 2, 3, 4], [1, -1, 1, -1], [0, 0, 0, 0], [1, 2, 3]],
    )
    assert collect_smarms_rows(segmentation.channel_bands(), BANDS) == [
        pytest.approx((1493 / 1660, 103 / 1660, 64 / 1660)),
        pytest.approx((100 / 112, 8 / 112, 4 / 112)),
        pytest.approx((0, 0, 1)),
        (0, 0, 0),
        (None, None, None),
    ]


def test_distributed_band_power_ratios_match_numpy_for_any_length(spark):
    rng = np.random.default_rng(6)
    series = {
        n: rng.normal(0.3, 1, n) + np.sin(np.arange(n) * 1.05)
        for n in (3, 4, 5, 6, 7, 128, 129, 1009, 6000)
    }
    rows = [
        (n, n, i, x)
        for n, values in series.items()
        for i, x in enumerate(values.tolist())
    ]
    ship_package(spark)
    df = create_local_dataframe(
        spark, rows, "name int, n bigint, position bigint, value double"
    )
    actual = {
        name: bands
        for name, *bands in distributed_band_power_ratios(
            df, ["name"], tile_values=500
        ).collect()
    }
    assert actual.keys() == series.keys() - {3}
    for n, bands in actual.items():
        power = np.abs(np.fft.rfft(series[n])) ** 2
        assert bands == pytest.approx(
            [band.sum() / power.sum() for band in np.array_split(power, 3)], abs=1e-12
        )


def test_distributed_features_for_long_segments_match_single_task_features(
    spark, odd_tables
):
    segmentation = load_segmentation(spark, odd_tables)
    assert (
        0
        < segmentation.usable().where("n_points > 10").count()
        < segmentation.usable().count()
    )
    distributed_df, single_task_df = (
        variant.feature_vectors().select("segment_id", posexplode("features"))
        for variant in (replace(segmentation, max_gathered=10), segmentation)
    )
    assert_same_rows(distributed_df, single_task_df)


def test_feature_vectors_match_channel_statistics_without_exploding_values(
    spark, odd_tables
):
    segmentation = load_segmentation(spark, odd_tables)
    vectors_df = segmentation.feature_vectors()
    assert (
        "kurtosis(" not in vectors_df._jdf.queryExecution().optimizedPlan().toString()
    )
    expected = {
        (row.segment_id, row.channel): row
        for row in segmentation.channel_statistics().collect()
    }
    actual = vectors_df.select("segment_id", "features").collect()
    assert len(actual) * len(CHANNELS) == len(expected)
    for segment_id, features in actual:
        stats = [
            expected[segment_id, channel][name]
            for channel in CHANNELS
            for name in STATISTICS
        ]
        approx_stats = [
            None if value is None else pytest.approx(value, rel=1e-9, abs=1e-9)
            for value in stats
        ]
        assert features[: len(stats)] == approx_stats


@pytest.mark.parametrize("batch_rows", [1, 4, 7])
def test_statistics_are_independent_of_batch_boundaries(batch_rows):
    files, lines = np.repeat([[1, 1, 2, 2], [1, 2, 2, 3]], [4, 17, 2, 5], axis=1)
    readings = [
        [value, None, 0.1] for value in np.random.default_rng(1).normal(size=len(files))
    ]
    samples = pa.table({"file": files, "line": lines, "readings": readings})
    single_batch, multi_batch = (
        pa.Table.from_batches(
            segment_statistics(["file", "line"], samples.to_batches(batch_size))
        )
        for batch_size in (len(samples), batch_rows)
    )
    assert (
        len(single_batch) == 4 and single_batch.to_pylist() == multi_batch.to_pylist()
    )
