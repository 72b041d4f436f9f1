"""Tests for randomised preparation jobs, with expected values derived from each job's actual split or sample."""

import json

import numpy as np
import pandas as pd
import pytest

from kerfwise.domain import (
    MEASUREMENTS,
    PARAMETER_KEYS,
    PARAMETERS,
    REQUEST_MEASUREMENTS,
)
from kerfwise.operators.layout import materialize
from kerfwise.operators.neighbours import nearest_neighbours
from kerfwise.plans.life_table import SCALED_COLUMNS, prepare_life_table
from kerfwise.plans.segment_matrix import CUT_SETTINGS, prepare_runs
from kerfwise.queries import (
    archives_sql,
    matrices,
    matrices_sql,
    process,
    process_sql,
    requests,
    signals_sql,
)
from kerfwise.sources.process_csv import write_process_csv
from kerfwise.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    assert_stratified,
    append_input_file,
    run_sql,
)


@pytest.fixture(params=["tables", "odd_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def load_raw_values(data_dir: str) -> pd.DataFrame:
    return run_sql(
        data_dir,
        f"{matrices_sql.WITH_MATRIX} SELECT * FROM raw ORDER BY segment_id, position",
    ).to_pandas()


def assert_prepared(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    merged = actual.merge(
        expected.drop(columns="split"),
        on=["segment_id", "feature", "label"],
        validate="1:1",
    )
    assert 0 < len(merged) == len(actual) == len(expected)
    np.testing.assert_allclose(merged.raw_value, merged.x, atol=1e-8)
    assert_stratified(merged.drop_duplicates("segment_id"), "label")
    train = merged[merged.split == "train"].groupby("feature").x
    stddev = train.std(ddof=0).where(train.min() < train.max(), 1)
    scaled = (merged.x - merged.feature.map(train.mean())) / merged.feature.map(stddev)
    np.testing.assert_allclose(merged.scaled_value, scaled, atol=1e-8)


def test_segment_matrix_is_scaled_with_training_statistics(spark, folder):
    assert_prepared(
        matrices.prepare_segment_matrix(spark, folder).toPandas(),
        load_raw_values(folder),
    )


def test_archive_matrix_matches_matrix_from_equivalent_tables(spark, folder, tmp_path):
    samples_sql = "SELECT line_no AS sample_id, * REPLACE (file_id::VARCHAR AS machine, '' AS dataset) FROM signals"
    labels_sql = """
        SELECT file_id * 1000 + line_no AS segment_id, signal_file_id::VARCHAR AS machine, '' AS dataset,
               start_s, end_s, label
        FROM intervals JOIN pairs ON file_id = label_file_id WHERE label IS NOT NULL"""
    for name, query in [
        ("signal_samples", samples_sql),
        ("cut_labels", labels_sql),
        ("machines", "FROM machines"),
    ]:
        append_input_file(
            tmp_path, name, run_sql(folder, f"{archives_sql.WITH_FILES} {query}")
        )
    actual = matrices.prepare_archive_matrix(spark, folder).toPandas()
    assert_prepared(
        actual.assign(segment_id=actual.file_id * 1000 + actual.line_no),
        load_raw_values(str(tmp_path)),
    )


def test_rerunning_preparation_overwrites_dataset_and_manifest_entry(
    spark, odd_tables, tmp_path
):
    samples_df = read_table(spark, odd_tables, "signal_samples")
    labels_df = read_table(spark, odd_tables, "cut_labels")
    machines_df = read_table(spark, odd_tables, "machines").where("site != 'lab_a'")
    prepare_runs(samples_df, labels_df.where("label = 2"), str(tmp_path))
    dataset = prepare_runs(
        samples_df,
        labels_df,
        str(tmp_path),
        split_mode="by_machine",
        machines=machines_df,
    )
    feature_columns = dataset.scaler().features
    metadata_columns = [
        "segment_id",
        "machine",
        "dataset",
        "label",
        "split",
        "direction",
    ]
    assert dataset.matrix.columns == [
        *metadata_columns,
        *CUT_SETTINGS,
        *feature_columns,
    ]
    assert dataset.matrix.select(feature_columns[0]).distinct().collect() == [
        (None,)
    ], "nothing to scale by without training rows"
    assert_same_rows(dataset.table("gaps"), run_sql(odd_tables, signals_sql.GAPS_SQL))
    items = json.loads((tmp_path / "manifest.json").read_bytes())["datasets"][
        "segments"
    ]["items"]
    assert items["rows"] == len(
        run_sql(odd_tables, f"{signals_sql.WITH_SEGMENTS} FROM usable")
    )
    assert (items["label_2"], items["test_label_2"], items["train_label_2"]) == (
        4,
        1,
        0,
    )
    with pytest.raises(ValueError, match="machine register"):
        prepare_runs(samples_df, labels_df, str(tmp_path), split_mode="by_machine")


def test_balanced_training_set_interpolates_between_exact_neighbours(spark, folder):
    train = load_raw_values(folder).query("split == 'train'")
    vectors = {
        segment_id: group.x.to_numpy()
        for segment_id, group in train.groupby("segment_id")
    }
    neighbours = run_sql(folder, matrices_sql.CLASS_NEIGHBOURS_SQL).to_pandas()
    rows = matrices.prepare_balanced_training_set(spark, folder).collect()
    majority_count = train.groupby("label").segment_id.nunique().max()
    assert sorted(row[:2] for row in rows) == [
        (label, i + 1) for label in range(3) for i in range(majority_count)
    ]
    assert sorted(row.base_id for row in rows if not row.synthetic) == sorted(vectors)
    sampled_pairs = {(row.base_id, row.neighbour_id) for row in rows if row.synthetic}
    assert sampled_pairs <= set(zip(neighbours.segment_id, neighbours.neighbour_id))
    for row in rows:
        base = vectors[row.base_id]
        expected = (
            base + row.fraction * (vectors[row.neighbour_id] - base)
            if row.synthetic
            else base
        )
        np.testing.assert_allclose(row.features, expected, atol=1e-8)


def test_approximate_neighbours_have_high_recall(spark, tables):
    exact = run_sql(tables, matrices_sql.CLASS_NEIGHBOURS_SQL).to_pandas()
    approx = matrices.approx_class_neighbours(spark, tables).toPandas()
    assert len(approx) == len(exact)
    assert (
        approx.distance
        <= approx.segment_id.map(exact.groupby("segment_id").distance.max()) + 1e-6
    ).mean() >= 0.9


def test_stratified_and_plain_folds_are_balanced_and_independent_of_id_order(
    spark, tables
):
    folds = matrices.kfold_assign(spark, tables).toPandas().sort_values("segment_id")
    assert (
        np.ptp(pd.crosstab(folds.label, folds.stratified_fold).to_numpy(), axis=1).max()
        <= 1
    )
    assert np.ptp(np.bincount(folds.plain_fold, minlength=3)) <= 1
    assert all(
        0.2 < (folds[column].diff() == 0).mean() < 0.47
        for column in ("stratified_fold", "plain_fold")
    )


def test_status_examples_are_unscaled_test_segments(spark, folder):
    raw = load_raw_values(folder).query("split == 'test'")
    settings_by_segment = {
        row["segment_id"]: row
        for row in run_sql(folder, signals_sql.CUT_SETTINGS_SQL).to_pylist()
    }
    examples = requests.status_examples(spark, folder).collect()
    counts = raw.groupby("label").segment_id.nunique().clip(upper=2)
    assert sorted(row[:2] for row in examples) == [
        (label, i + 1) for label, n in counts.items() for i in range(n)
    ]
    for row in examples:
        segment_values, cut_settings = (
            raw[raw.segment_id == row.segment_id],
            settings_by_segment[row.segment_id],
        )
        assert row.signals == pytest.approx(
            dict(zip(segment_values.feature, segment_values.x)), abs=1e-8
        )
        assert row.params == {
            key: cut_settings[name] for key, name in zip(PARAMETER_KEYS, PARAMETERS)
        }
        assert row.direction == ("UP" if cut_settings["dir_up"] else "DOWN")


def test_life_table_matches_standardised_cleaned_readings(spark, folder):
    scaled_exprs = (
        f"({x} - avg({x}) OVER ()) / stddev_pop({x}) OVER () AS {z}"
        for x, z in SCALED_COLUMNS.items()
    )
    one_hot_exprs = (
        f"(product_type = '{kind}')::INT AS type_{kind.lower()}" for kind in "LMH"
    )
    query = f"SELECT udi, {', '.join([*one_hot_exprs, *scaled_exprs])}, wear_min AS wear_raw, rul, machine_failure FROM cleaned"
    life_df = process.prepare_life_table(spark, folder)
    assert_same_rows(
        life_df.drop("split"), run_sql(folder, f"{process_sql.WITH_CLEANED} {query}")
    )
    assert_stratified(life_df.toPandas(), "machine_failure")
    assert_same_rows(
        life_df.select("udi", "machine_failure", "split"),
        process.stratified_split(spark, folder),
    )


def test_life_table_supports_csv_input_and_custom_wear_limit(
    spark, odd_tables, tmp_path
):
    write_process_csv(
        read_table(spark, odd_tables, "process_readings"), f"{tmp_path}/csv"
    )
    dataset = prepare_life_table(
        spark, f"{tmp_path}/csv", str(tmp_path), wear_limit=200.0, seed=7
    )
    table = dataset.matrix.toPandas()
    report = json.loads((tmp_path / "report.json").read_bytes())
    assert list(table.rul) == list((200 - table.wear_raw).clip(0))
    assert report["splits"] == table.split.value_counts().to_dict()
    assert report["target"]["median_rul"] == round(table.rul.median(), 3)
    assert not any(
        "wear" in name or "failure" in name for name in dataset.problem().inputs
    )


def test_life_examples_are_unscaled_test_readings(spark, folder):
    examples = requests.life_examples(spark, folder).toPandas()
    cleaned = (
        run_sql(folder, f"{process_sql.WITH_CLEANED} FROM cleaned")
        .to_pandas()
        .set_index("udi")
        .loc[examples.udi]
    )
    columns = [*REQUEST_MEASUREMENTS, "rul"]
    assert sorted(examples.example_no) == [1, 2, 3, 4, 5] and examples.udi.is_unique
    np.testing.assert_allclose(examples[columns], cleaned[columns])
    assert set(examples.udi) <= set(
        process.stratified_split(spark, folder).toPandas().query("split == 'test'").udi
    )


def test_approximate_quartiles_are_within_rank_error_bound(spark, folder):
    readings = run_sql(folder, f"{process_sql.WITH_CLEANED} FROM finite").to_pandas()
    bounds = process.approx_clip_bounds(spark, folder).collect()
    assert [row.measure for row in bounds] == list(MEASUREMENTS)
    for row in bounds:
        values = np.sort(readings[row.measure].dropna())
        assert row.n == len(
            values
        ) and row.upper_fence - row.lower_fence == pytest.approx(4 * (row.q3 - row.q1))
        for q, estimate in zip((0.25, 0.5, 0.75), (row.q1, row.median_value, row.q3)):
            assert (
                values[int((q - 0.001) * row.n) - 1]
                <= estimate
                <= values[int(np.ceil((q + 0.001) * row.n))]
            )


def test_exported_files_contain_machine_split_and_balanced_training_set(spark, tables):
    exported = matrices.export_training_files(spark, tables).toPandas()
    balanced, matrix = (group for _, group in exported.groupby("file_kind"))
    machines = run_sql(
        tables,
        "SELECT segment_id AS row_id, machine FROM cut_labels JOIN machines USING (machine)",
    )
    matched = matrix.merge(machines.to_pandas(), on="row_id")
    assert (
        matched.split == matched.machine.map(matrices.HELD_OUT_MACHINES).fillna("train")
    ).all()
    assert (
        matrix.split.isna().sum() == len(matrix) - len(matched)
        and len({tuple(row) for row in exported.features}) == 1
    )
    train = matrix[matrix.split == "train"]
    assert np.array([list(row.values()) for row in train.features]).mean(
        axis=0
    ) == pytest.approx(0, abs=1e-8)
    class_counts = train.label.value_counts()
    for label, group in balanced.groupby("label"):
        assert sorted(group.row_id) == list(range(1, class_counts.max() + 1))
        assert (group.synthetic == (group.row_id > class_counts[label])).all() and set(
            group.split
        ) == {"train"}


def test_approximate_neighbours_have_high_recall_when_classes_span_many_cells(
    spark, tables
):
    points_df = materialize(
        matrices._features_by_machine(spark, tables).training_points()
    )
    exact, approx = (
        nearest_neighbours(points_df, slack=slack, cell_points=16).toPandas()
        for slack in (0.0, matrices.NEIGHBOUR_SLACK)
    )
    assert len(approx) == len(exact) and len(
        approx.merge(exact, on=["id", "neighbour_id"])
    ) >= 0.9 * len(exact)
