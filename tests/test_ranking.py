from collections import Counter
from dataclasses import astuple
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, rand

from kerfwise.operators import cleaning, splits
from kerfwise.operators.layout import create_local_dataframe
from kerfwise.operators.ranking import add_row_numbers, values_at_ranks
from kerfwise.operators.scaling import FeatureScale, Scaler, compute_feature_variation
from tests.support import assert_same_rows, settings


def test_row_numbers_match_window_function_across_many_partitions(spark):
    df = spark.range(5000).selectExpr(
        "id", "if(id % 10 < 8, 0, id % 10) AS group", "hash(id) % 3 AS moment"
    )
    expected = df.selectExpr(
        "*",
        "bigint(row_number() OVER (PARTITION BY group ORDER BY moment, id)) AS row_no",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            add_row_numbers(df, ["moment", "id"], within=["group"]), expected
        )
    assert add_row_numbers(df.limit(0), ["id"]).count() == 0


@pytest.mark.parametrize("max_sorted", [5, 1_000_000])
def test_order_statistics_are_exact_regardless_of_refinement_passes(spark, max_sorted):
    rng = np.random.default_rng(3)
    groups = {
        "smooth": rng.lognormal(0, 8, 40_000),
        "mostly one value": np.where(rng.random(30_000) < 0.6, 0.5, rng.random(30_000)),
        "few values": rng.integers(0, 3, 1000).astype(float),
        "single": np.array([4.0]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in values.tolist()
    ] + [("void", None)]
    ranks = expr(
        "concat(array(-1, 1, n - 2, n), transform(sequence(0, 10), i -> (n - 1) * i div 10))"
    )
    actual = values_at_ranks(
        create_local_dataframe(spark, rows, "group string, value double"),
        ranks,
        max_sorted,
    ).collect()
    assert Counter(row.group for row in actual) == {
        "smooth": 13,
        "mostly one value": 13,
        "few values": 13,
        "single": 1,
    }
    assert all(row.value == np.sort(groups[row.group])[row.rank] for row in actual)


def test_order_statistics_are_exact_when_merging_sketches_of_many_disjoint_ranges(
    spark,
):
    df = spark.range(3_000_000, numPartitions=600).selectExpr(
        "0 AS group", "double(id) AS value"
    )
    actual = values_at_ranks(
        df, expr("sequence(0, n - 1, 299993)"), max_sorted=2000
    ).collect()
    assert len(actual) == 11 and all(row.value == row.rank for row in actual)


@pytest.mark.parametrize("as_filled", [False, True])
def test_quartiles_match_numpy_for_any_fraction_of_missing_values(spark, as_filled):
    rng, size = np.random.default_rng(4), 11
    columns = {
        f"c{n}": np.concatenate([rng.normal(size=n), np.full(size - n, nan)])
        for n in range(size + 1)
    }
    df = create_local_dataframe(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    actual = cleaning.exact_quartiles(df, list(columns), as_filled)
    assert actual.keys() == columns.keys() - {"c0"}
    for name, quartiles in actual.items():
        values = (
            np.nan_to_num(columns[name], nan=np.nanmedian(columns[name]))
            if as_filled
            else columns[name]
        )
        assert astuple(quartiles) == pytest.approx(
            np.nanquantile(values, [0.25, 0.5, 0.75])
        )


def test_impute_then_clip_then_scale(spark):
    df = create_local_dataframe(
        spark,
        [(x, None) for x in (1.0, 2.0, 3.0, 4.0, 100.0, inf)],
        "x double, void double",
    )
    quartiles = cleaning.exact_quartiles(df, df.columns, as_filled=True)
    imputed_df = cleaning.fill_missing(df, cleaning.medians(df.columns, quartiles))
    cleaned_df = cleaning.clip_to_iqr_bounds(imputed_df, df.columns, quartiles)
    assert cleaned_df.collect() == [(x, None) for x in (1, 2, 3, 4, 6, 3)]
    scaler = Scaler.fit(cleaned_df, expr("array(x, void, 0.1D)"), ["x", "void", "flat"])
    assert scaler.scales == {
        "x": pytest.approx((3.166667, 1.572330)),
        "void": FeatureScale(),
        "flat": FeatureScale(0.1, 1),
    }
    assert cleaning.describe_column(cleaned_df, "void").first() == (0, *[None] * 7)


def test_string_mode_breaks_ties_by_smallest_value(spark):
    values = ["b", "a", "b", "a", None, "", "", ""]
    df = create_local_dataframe(
        spark, [(value, "") for value in values], "tied string, void string"
    )
    assert cleaning.compute_string_modes(df, df.columns) == {"tied": "a", "void": None}


def test_constant_and_all_null_features_are_dropped(spark):
    df = create_local_dataframe(
        spark,
        [([1e9 + 0.1, None, i or None, i],) for i in (0.0, 0.0, 1.0)],
        "v array<double>",
    )
    variation = compute_feature_variation(
        df, col("v"), ["flat", "void", "once", "live"]
    )
    assert [(stats.n_values, stats.kept) for stats in variation] == [
        (3, False),
        (0, False),
        (1, False),
        (3, True),
    ]


def test_scaler_round_trips_through_save_load_and_inverse_transform(spark, tmp_path):
    scaler = Scaler(
        {
            "b": FeatureScale(0.1 + 0.2, 1e-7 / 3),
            "a": FeatureScale(-5e11, 7.0),
            "void": FeatureScale(),
        }
    )
    scaler.save(spark, f"{tmp_path}/scaler.json")
    loaded = Scaler.load(spark, f"{tmp_path}/scaler.json")
    assert loaded == scaler and loaded.features == ["b", "a", "void"]
    restored = (
        spark.range(1)
        .select(loaded.restore_vector(loaded.scale_vector(lit([2.0, 9.0, 1.0]))))
        .first()[0]
    )
    assert restored == [pytest.approx(2), pytest.approx(9, abs=1e-3), None]


def test_split_counts_are_exact_and_round_half_to_even(spark):
    expected = {
        1: (0, 0, 1),
        2: (0, 1, 1),
        3: (1, 1, 1),
        10: (6, 2, 2),
        30: (22, 4, 4),
        70: (50, 10, 10),
    }
    expected |= {177: (123, 27, 27), 465: (325, 70, 70), 1928: (1350, 289, 289)}
    strata = [size for size in expected for _ in range(size)] + [None] * 3
    split_df = splits.stratified_split(
        create_local_dataframe(spark, enumerate(strata), "id bigint, label int"),
        ["id"],
        "label",
    )
    counts = splits.count_by_split_and_class(split_df)
    assert {
        size: tuple(counts[split, size] for split in splits.SPLITS) for size in expected
    } == expected
    assert [counts[split, None] for split in splits.SPLITS] == [1, 1, 1]


def test_split_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    df = spark.range(4000).selectExpr("id", "int(id % 30 = 0) AS label")
    baseline, shuffled, reseeded = (
        sorted(splits.stratified_split(input_df, ["id"], "label", seed).collect())
        for input_df, seed in [
            (df, 1),
            (df.orderBy(rand(1)).repartition(3), 1),
            (df, 2),
        ]
    )
    assert baseline == shuffled != reseeded
    assert (
        0.4 < np.mean([row.id < 2000 for row in baseline if row.split == "test"]) < 0.6
    )


def test_folds_are_balanced_within_each_class(spark):
    df = create_local_dataframe(
        spark,
        enumerate(size for size in range(1, 9) for _ in range(size)),
        "id bigint, label int",
    )
    counts = Counter(
        (row.label, row.fold)
        for row in splits.assign_folds(df, ["id"], "label").collect()
    )
    assert counts.total() == 36
    assert all(
        np.ptp([counts[label, fold] for fold in range(3)]) <= 1 for label in range(1, 9)
    )
    with pytest.raises(ValueError, match="two folds"):
        splits.assign_folds(df, ["id"], folds=1)
