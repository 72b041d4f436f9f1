"""Queries that prepare, split, weight and balance the segment feature matrix."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, expr, inline, lit, map_from_arrays

from kerfwise.domain import RUN_KEY_COLUMNS, SIGNAL_FEATURES
from kerfwise.functions.text import string_array
from kerfwise.operators import splits
from kerfwise.operators.layout import materialize
from kerfwise.operators.neighbours import nearest_neighbours
from kerfwise.operators.oversampling import filter_minority_classes
from kerfwise.operators.scaling import Scaler
from kerfwise.plans.segment_matrix import (
    SegmentDataset,
    SegmentFeatures,
    select_feature_values,
    prepare_archives,
    prepare_runs,
    write_balanced_set,
)
from kerfwise.queries.signals import load_segmentation
from kerfwise.session import new_folder
from kerfwise.sources.csv_files import csv_reader, has_multi_line_records
from kerfwise.sources.tables import read_table

# The approximate search uses half the exact search's radius when probing other cells.
NEIGHBOUR_SLACK = 1.0
# Machines held out for validation and testing in the export for external tools.
HELD_OUT_MACHINES = {
    "tusk_m02": "val",
    "orva_m05": "val",
    "brin_m03": "test",
    "quol_m04": "test",
}


def segment_dataset(
    spark: SparkSession, tables: str, split_mode: str = "random", **options
) -> SegmentDataset:
    """Build a segment dataset from the loaded runs in a new folder."""
    samples = read_table(spark, tables, "signal_samples")
    labels = read_table(spark, tables, "cut_labels")
    machines = read_table(spark, tables, "machines")
    folder = new_folder(spark, "segments")
    return prepare_runs(
        samples, labels, folder, split_mode=split_mode, machines=machines, **options
    )


def load_machine_scaler(spark: SparkSession, tables: str) -> Scaler:
    """Fit a scaler on the training machines, save it and reload it as a service would."""
    path = f"{new_folder(spark, 'scaler')}.json"
    _features_by_machine(spark, tables).fit_scaler().fitted().save(spark, path)
    return Scaler.load(spark, path)


def _features_by_machine(spark: SparkSession, tables: str) -> SegmentFeatures:
    features = SegmentFeatures.extract(
        load_segmentation(spark, tables), new_folder(spark, "features")
    )
    return features.split(
        partial(splits.machine_split, machines=read_table(spark, tables, "machines"))
    )


def _usable_by_machine(spark: SparkSession, tables: str) -> DataFrame:
    return splits.machine_split(
        load_segmentation(spark, tables).usable(), read_table(spark, tables, "machines")
    )


def _unpivot_matrix(dataset: SegmentDataset, with_raw: bool = True) -> DataFrame:
    """Unpivot the stored matrix to one row per segment and feature."""
    matrix = dataset.matrix
    feature_names = dataset.scaler().features
    metadata_columns = matrix.columns[: matrix.columns.index("direction")]
    df = matrix.selectExpr(
        *metadata_columns,
        f"cast(array({', '.join(feature_names)}) AS array<double>) AS scaled_value",
    )
    arrays = [string_array(feature_names).alias("feature"), "scaled_value"]
    if with_raw:
        raw_df = dataset.table("features").select(
            *dataset.key,
            select_feature_values(col("features"), feature_names).alias("raw_value"),
        )
        df = df.join(raw_df, dataset.key)
        arrays = [*arrays, "raw_value"]
    return df.select(*metadata_columns, inline(arrays_zip(*arrays)))


def prepare_segment_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Prepare the loaded runs with a stratified random split. Returns one row per segment and selected feature."""
    long_df = _unpivot_matrix(segment_dataset(spark, tables))
    return long_df.select(
        "segment_id", "feature", "label", "split", "raw_value", "scaled_value"
    )


def prepare_segment_matrix_by_machine(spark: SparkSession, tables: str) -> DataFrame:
    """Prepare the loaded runs with a machine holdout split. Returns one row per segment and selected feature."""
    long_df = _unpivot_matrix(
        segment_dataset(spark, tables, "by_machine"), with_raw=False
    )
    return long_df.select("segment_id", "feature", "label", "split", "scaled_value")


def prepare_archive_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Prepare the runs in the delivered archives. Returns one row per segment and selected feature."""
    long_df = _unpivot_matrix(
        prepare_archives(
            spark,
            read_table(spark, tables, "archive_files"),
            new_folder(spark, "segments"),
        )
    )
    return long_df.select(
        "file_id",
        "line_no",
        "feature",
        *RUN_KEY_COLUMNS,
        "label",
        "split",
        "raw_value",
        "scaled_value",
    )


def prepare_balanced_training_set(spark: SparkSession, tables: str) -> DataFrame:
    """Return the training machines' segments with minority classes oversampled to the majority class size."""
    return write_balanced_set(
        _features_by_machine(spark, tables), new_folder(spark, "balanced")
    ).drop("split")


def export_training_files(spark: SparkSession, tables: str) -> DataFrame:
    """Export the matrix and balanced set as CSV with selected machines held out. Returns the records as read back."""
    folder = new_folder(spark, "export")
    segment_dataset(
        spark, tables, "by_machine", machine_splits=HELD_OUT_MACHINES, balance=True
    ).export(folder)

    def read_export(
        file_kind: str, row_id_column: str, synthetic_expr: str
    ) -> DataFrame:
        df = csv_reader(
            spark, has_multi_line_records(spark, f"{folder}/{file_kind}")
        ).csv(f"{folder}/{file_kind}")
        feature_names = [name for name in df.columns if name in SIGNAL_FEATURES]
        features = map_from_arrays(
            string_array(feature_names),
            expr(f"cast(array({', '.join(feature_names)}) AS array<double>)"),
        )
        metadata_columns = map(
            expr,
            [
                "int(label)",
                f"bigint({row_id_column})",
                "split",
                f"boolean({synthetic_expr})",
            ],
        )
        return df.select(lit(file_kind), *metadata_columns, features)

    combined_df = read_export("matrix", "segment_id", "false").union(
        read_export("balanced", "row_no", "synthetic")
    )
    return combined_df.toDF(
        "file_kind", "label", "row_id", "split", "synthetic", "features"
    )


def segment_scaler_store(spark: SparkSession, tables: str) -> DataFrame:
    """Return the signal feature scaler's parameters after fitting on the training machines, saving and reloading."""
    return load_machine_scaler(spark, tables).to_table(spark)


def machine_holdout_split(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each segment to a split based on its machine's site."""
    split_df = splits.machine_split(
        read_table(spark, tables, "cut_labels"), read_table(spark, tables, "machines")
    )
    return split_df.select("segment_id", "machine", "label", "split")


def split_crosstab(spark: SparkSession, tables: str) -> DataFrame:
    """Count usable segments by machine split and class to check that every split contains every class."""
    return splits.crosstab(_usable_by_machine(spark, tables), "segments")


def class_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Count usable segments by class and random split to show the evaluation support for minority classes."""
    segmentation = load_segmentation(spark, tables)
    return splits.crosstab(
        splits.stratified_split(segmentation.usable(), segmentation.key, "label"),
        "segments",
    )


def class_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Compute balanced class weights for the laboratory segments."""
    weighted_df = splits.with_class_weights(
        splits.filter_training_pool(_usable_by_machine(spark, tables))
    )
    return weighted_df.select("segment_id", "label", "class_rows", "weight")


def kfold_assign(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each segment a label-stratified and an unstratified cross-validation fold."""
    labels = read_table(spark, tables, "cut_labels").select("segment_id", "label")
    stratified_df = splits.assign_folds(
        labels, ["segment_id"], "label", name="stratified_fold"
    )
    return splits.assign_folds(stratified_df, ["segment_id"], name="plain_fold")


def _find_minority_neighbours(
    spark: SparkSession, tables: str, slack: float
) -> DataFrame:
    points = materialize(
        filter_minority_classes(_features_by_machine(spark, tables).training_points())
    )
    return nearest_neighbours(points, slack=slack).withColumnRenamed("id", "segment_id")


def class_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Find the five nearest same-class neighbours of each minority-class training segment."""
    return _find_minority_neighbours(spark, tables, 0.0)


def approx_class_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate :func:`class_neighbours` by searching fewer cells, which may miss a few nearest neighbours."""
    return _find_minority_neighbours(spark, tables, NEIGHBOUR_SLACK)
