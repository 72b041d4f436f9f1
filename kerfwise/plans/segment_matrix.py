"""Build the condition classifier's feature matrix from sensor time series and labelled cuts."""

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    localtimestamp,
    map_concat,
    map_from_arrays,
    transform,
    xxhash64,
)

from kerfwise.domain import (
    DIRECTION_FLAGS,
    LABEL_NAMES,
    PARAMETER_KEYS,
    PARAMETERS,
    RUN_KEY_COLUMNS,
    SEED,
    SIGNAL_FEATURES,
)
from kerfwise.functions.categories import from_one_hot, map_values, one_hot
from kerfwise.functions.numbers import double_array, filter_by_mask
from kerfwise.functions.text import string_array
from kerfwise.learning.boosting import BoostingSettings
from kerfwise.learning.forest import ForestSettings
from kerfwise.learning.genetic import ContinuousRange
from kerfwise.learning.groves import UNLIMITED_DEPTH
from kerfwise.operators import splits
from kerfwise.operators.cleaning import coerce_numbers
from kerfwise.operators.layout import join_with_auto_broadcast, materialize
from kerfwise.operators.oversampling import oversample
from kerfwise.operators.scaling import Scaler, compute_feature_variation
from kerfwise.operators.segments import Segmentation
from kerfwise.plans.training import TrainingTask
from kerfwise.session import run_concurrently, scratch_space
from kerfwise.sources import archives
from kerfwise.sources.csv_files import write_csv
from kerfwise.sources.files import exists, write_table
from kerfwise.sources.manifest import ManifestEntry, upsert_entry

logger = logging.getLogger(__name__)

SPLIT_MODES = ("random", "by_machine")
CUT_SETTINGS = (*DIRECTION_FLAGS, *PARAMETERS)

DEFAULT_SETTINGS = {
    "forest": ForestSettings(trees=200),
    "boosting": BoostingSettings(rounds=200),
}
# Hyperparameter search space for each classifier type.
SEARCH_SPACES = {
    "forest": {
        "trees": range(80, 261),
        "depth": (6, 8, 10, 12, 14, 16, 18, 20, 24, UNLIMITED_DEPTH),
        "min_leaf": range(1, 9),
        "inputs_per_node": ("sqrt", "log2", "all"),
    },
    "boosting": {
        "rounds": range(80, 261),
        "depth": range(2, 8),
        "learning_rate": ContinuousRange(0.03, 0.3),
        "row_share": ContinuousRange(0.6, 1.0),
    },
}


def encode_cut_settings(labels_df: DataFrame) -> DataFrame:
    """One-hot encode the direction and coerce the manually entered parameters to numbers."""
    return coerce_numbers(labels_df, PARAMETERS).withColumns(
        one_hot(col("direction"), DIRECTION_FLAGS)
    )


def segment_runs(samples_df: DataFrame, labels_df: DataFrame) -> Segmentation:
    """Segment loaded runs using the intervals in ``labels_df``."""
    return Segmentation.of(
        samples_df, encode_cut_settings(labels_df.drop("tool", "workpiece"))
    )


def segment_archives(members_df: DataFrame, labelled_only: bool = True) -> Segmentation:
    """Segment the paired signal and label files in ``members_df``, keyed by label file ID and line number."""
    pairs_df = materialize(
        archives.pair_files(members_df).selectExpr(
            "label_file_id AS file_id", "signal_file_id", *RUN_KEY_COLUMNS
        )
    )

    def load_samples() -> DataFrame:
        signal_files_df = pairs_df.selectExpr(
            "signal_file_id AS file_id", *RUN_KEY_COLUMNS
        ).dropDuplicates(["file_id"])
        samples_df = archives.read_signal_files(members_df, signal_files_df).drop(
            *RUN_KEY_COLUMNS
        )
        return materialize(
            samples_df.withColumnsRenamed(
                {"file_id": "signal_file_id", "line_no": "sample_id"}
            )
        )

    def load_segments() -> DataFrame:
        labels_df = archives.read_label_files(members_df, pairs_df).drop(
            "tool", "workpiece"
        )
        labels_df = labels_df.withColumns(one_hot(col("direction"), DIRECTION_FLAGS))
        segments_df = materialize(
            join_with_auto_broadcast(labels_df, pairs_df, ["file_id", *RUN_KEY_COLUMNS])
        )
        return segments_df.filter("label IS NOT NULL") if labelled_only else segments_df

    parsed_dfs = run_concurrently(members_df.sparkSession, load_samples, load_segments)
    return Segmentation.of(
        *parsed_dfs, key=["file_id", "line_no"], run=["signal_file_id"]
    )


def select_feature_values(features: Column, selected_names: Sequence[str]) -> Column:
    """Filter the full signal feature array to ``selected_names``, replacing nulls with 0."""
    values = filter_by_mask(
        features, (name in selected_names for name in SIGNAL_FEATURES)
    )
    return transform(values, lambda value: coalesce(value, lit(0.0)))


def segment_inputs(scaler: Scaler) -> Column:
    """Build the classifier's input vector from a segment's encoded settings and full, unscaled ``features`` array."""
    return concat(
        array(*CUT_SETTINGS),
        scaler.scale_vector(select_feature_values(col("features"), scaler.features)),
    )


@dataclass(frozen=True)
class SegmentFeatures:
    """Usable segments with their unscaled ``features``. ``kept`` lists the features that pass the variation filter."""

    rows: DataFrame
    key: Sequence[str]
    kept: Sequence[str]

    @classmethod
    def extract(cls, segmentation: Segmentation, path: str) -> "SegmentFeatures":
        """Compute the features once, write them to ``path`` and select the non-constant ones."""
        features_df = write_table(segmentation.feature_vectors(), path)
        variation = compute_feature_variation(
            features_df, col("features"), SIGNAL_FEATURES
        )
        return cls(
            features_df,
            segmentation.key,
            [stats.feature for stats in variation if stats.kept],
        )

    def split(self, splitter: Callable[[DataFrame], DataFrame]) -> "SegmentFeatures":
        return replace(self, rows=splitter(self.rows))

    def training_points(self) -> DataFrame:
        """Return each training segment's ``id``, ``label`` and selected, zero-filled, unscaled ``features``."""
        segment_id = _numeric_segment_id(self.key)
        values = select_feature_values(col("features"), self.kept)
        return self.rows.filter("split = 'train'").select(
            segment_id.alias("id"), "label", values.alias("features")
        )

    def fit_scaler(self) -> Scaler:
        """Fit the scaler on the training split only, to prevent data leakage."""
        return Scaler.fit(self.training_points(), col("features"), self.kept)

    def matrix(self, scaler: Scaler) -> DataFrame:
        """Return one row per segment, with its metadata and settings followed by one scaled column per selected feature."""
        scaled_df = self.rows.withColumn(
            "scaled",
            scaler.scale_vector(select_feature_values(col("features"), self.kept)),
        )
        feature_exprs = (
            f"scaled[{i}] AS {feature}" for i, feature in enumerate(self.kept)
        )
        return scaled_df.selectExpr(
            *self.key,
            *RUN_KEY_COLUMNS,
            "label",
            "split",
            "direction",
            *CUT_SETTINGS,
            *feature_exprs,
        )


@dataclass(frozen=True)
class SegmentDataset:
    """A prepared dataset stored in ``folder``.

    Contains the wide ``matrix``, its ``scaler.json``, the unscaled ``features``, a ``gaps`` table of skipped segments
    and, optionally, a ``balanced`` training set.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def scaler(self) -> Scaler:
        return Scaler.load(self.spark, f"{self.folder}/scaler.json")

    @cached_property
    def matrix(self) -> DataFrame:
        return self.table("matrix")

    @property
    def key(self) -> list[str]:
        """The segment key columns, which are the leading columns of the matrix."""
        return self.matrix.columns[: self.matrix.columns.index(RUN_KEY_COLUMNS[0])]

    def problem(self) -> TrainingTask:
        """Build the training task for classifying a cut's condition from its direction, parameters and scaled features."""
        scaler = self.scaler()
        input_columns = [*CUT_SETTINGS, *scaler.features]
        inputs_df = self.matrix.selectExpr(
            *self.key,
            *RUN_KEY_COLUMNS,
            "label",
            "split",
            f"array({', '.join(input_columns)}) AS inputs",
        )
        return TrainingTask(
            inputs_df,
            self.key,
            "label",
            True,
            input_columns,
            scaler,
            DEFAULT_SETTINGS,
            SEARCH_SPACES,
        )

    def as_requests(self, rows: DataFrame) -> DataFrame:
        """Convert matrix rows back to the raw ``direction``, ``params`` and ``signals`` that a client would send."""
        scaler = self.scaler()
        scaled_features = expr(
            f"cast(array({', '.join(scaler.features)}) AS array<double>)"
        )
        return rows.select(
            *rows.columns[: rows.columns.index("direction")],
            from_one_hot(DIRECTION_FLAGS, "DOWN").alias("direction"),
            map_from_arrays(string_array(PARAMETER_KEYS), array(*PARAMETERS)).alias(
                "params"
            ),
            map_from_arrays(
                string_array(scaler.features), scaler.restore_vector(scaled_features)
            ).alias("signals"),
        )

    def test_requests(self) -> DataFrame:
        """Return the test segments as valid service requests, with their key and true label.

        The service requires all signal features, so the pruned ones, which no model reads, are set to 0. Segments
        with a missing parameter are excluded because request values are never imputed.
        """
        pruned_features = sorted({*SIGNAL_FEATURES} - {*self.scaler().features})
        zero_signals = map_from_arrays(
            string_array(pruned_features), double_array([0.0] * len(pruned_features))
        )
        has_null = F.exists(
            concat(F.map_values("params"), F.map_values("signals")),
            lambda value: value.isNull(),
        )
        metadata_columns = {
            "request_id": _numeric_segment_id(self.key),
            "received_at": localtimestamp(),
        }
        complete_df = self.as_requests(splits.held_out(self.matrix)).filter(~has_null)
        return complete_df.withColumns(
            {**metadata_columns, "signals": map_concat("signals", zero_signals)}
        )

    def examples(self, per_label: int = 2, seed: int = SEED) -> DataFrame:
        """Sample test segments from each class, with their true label and without filling in missing values."""
        return self._drawn(
            self.as_requests(splits.held_out(self.matrix)), per_label, seed
        )

    def example_requests(self, per_label: int = 2, seed: int = SEED) -> DataFrame:
        """Sample up to ``per_label`` rows per class from :meth:`test_requests`."""
        return self._drawn(self.test_requests(), per_label, seed)

    def export(self, folder: str) -> None:
        """Write the ``matrix`` and any ``balanced`` set as CSV files with headers, overwriting any previous export."""
        write_csv(self.matrix, f"{folder}/matrix", "overwrite")
        if exists(self.spark, f"{self.folder}/balanced"):
            balanced_df = self.table("balanced")
            feature_exprs = (
                f"features[{i}] AS {name}"
                for i, name in enumerate(
                    balanced_df.schema["features"].metadata["names"]
                )
            )
            export_df = balanced_df.selectExpr(
                *feature_exprs, "label", "split", "row_no", "synthetic"
            )
            write_csv(export_df, f"{folder}/balanced", "overwrite")

    def _drawn(self, rows: DataFrame, per_label: int, seed: int) -> DataFrame:
        candidates_df = rows.filter(col("label").isin(*LABEL_NAMES)).select(
            *self.key, "label"
        )
        sampled_keys_df = materialize(
            splits.sample_examples(
                candidates_df, self.key, per_label, "label", seed
            ).drop("label")
        )
        display_columns = {
            "label_name": map_values(col("label"), LABEL_NAMES),
            "run_name": concat_ws("/", *RUN_KEY_COLUMNS),
        }
        return join_with_auto_broadcast(rows, sampled_keys_df, self.key).withColumns(
            display_columns
        )


def prepare_runs(
    samples_df: DataFrame, labels_df: DataFrame, folder: str, **options
) -> SegmentDataset:
    """Prepare a dataset from loaded runs. ``options`` are passed to :func:`prepare_segments`."""
    with scratch_space(samples_df.sparkSession):
        segmentation = segment_runs(samples_df, labels_df)
        return prepare_segments(
            segmentation,
            segmentation.gaps(),
            ["signal_samples", "cut_labels"],
            folder,
            **options,
        )


def prepare_archives(
    spark: SparkSession, source: str | DataFrame, folder: str, **options
) -> SegmentDataset:
    """Prepare a dataset from a path to zip archives or extracted files, or from a DataFrame of archive members."""
    is_path = isinstance(source, str)
    with scratch_space(spark):
        segmentation = segment_archives(
            archives.list_members(spark, source) if is_path else source
        )
        return prepare_segments(
            segmentation,
            segmentation.unusable(),
            [source if is_path else "archive_files"],
            folder,
            **options,
        )


def prepare_segments(
    segmentation: Segmentation,
    skipped: DataFrame,
    inputs: Sequence[str],
    folder: str,
    split_mode: str = "random",
    machines: DataFrame | None = None,
    site_splits: Mapping[str, str] | None = None,
    machine_splits: Mapping[str, str] | None = None,
    seed: int = SEED,
    balance: bool = False,
    manifest: str | None = None,
) -> SegmentDataset:
    """Extract, prune, split and standardise the features, write the dataset and record it in the manifest.

    ``split_mode`` is ``random`` (stratified by label) or ``by_machine``. The latter requires the ``machines`` registry
    and accepts ``site_splits`` and ``machine_splits`` to control what is held out. If ``balance`` is set, an
    oversampled copy of the training set is written alongside the matrix.
    """
    if split_mode not in SPLIT_MODES:
        raise ValueError(
            f"the split mode must be one of {SPLIT_MODES}, got {split_mode!r}"
        )
    if split_mode == "by_machine" and machines is None:
        raise ValueError("splitting by machine needs the machine register")
    spark = skipped.sparkSession

    def build_splitter() -> Callable[[DataFrame], DataFrame]:
        if split_mode == "by_machine":
            return lambda rows: splits.machine_split(
                rows, machines, site_splits, machine_splits
            )
        return splits.stratified_splitter(
            segmentation.usable(), segmentation.key, "label", seed
        )

    def write_gap_report() -> int:
        report_df = skipped.select(
            *segmentation.key, *RUN_KEY_COLUMNS, "start_s", "end_s", "label", "n_points"
        )
        return write_table(report_df, f"{folder}/gaps").count()

    def write_matrix_and_scaler() -> None:
        scaler = features.fit_scaler()
        write_table(features.matrix(scaler), f"{folder}/matrix")
        scaler.save(spark, f"{folder}/scaler.json")

    extract_features = partial(
        SegmentFeatures.extract, segmentation, f"{folder}/features"
    )
    unsplit_features, splitter, skipped_count = run_concurrently(
        spark, extract_features, build_splitter, write_gap_report
    )
    features = unsplit_features.split(splitter)
    row_counts, _ = run_concurrently(
        spark,
        lambda: splits.count_by_split_and_class(features.rows),
        write_matrix_and_scaler,
    )
    outputs = ["matrix", "scaler.json", "features", "gaps"]
    split_assignments = {
        **(site_splits or {}),
        **(machine_splits or {}),
    } or splits.SITE_SPLITS
    steps = [
        "cut the signals into labelled segments",
        "extract time and frequency features",
        "drop constant features and fill the others with 0",
        (
            f"split 70/15/15 within each label, seed {seed}"
            if split_mode == "random"
            else f"split by machine: {split_assignments}"
        ),
        "standardise by the training segments",
    ]
    if balance:
        write_balanced_set(features, f"{folder}/balanced", seed)
        outputs.append("balanced")
        steps.append("oversample the training segments into a table of their own")
    stats = {
        "rows": row_counts.total(),
        "skipped": skipped_count,
        "feature_count": len(CUT_SETTINGS) + len(features.kept),
    }
    entry = ManifestEntry(
        stats | _build_label_counts(row_counts),
        inputs,
        [f"{folder}/{name}" for name in outputs],
        steps,
    )
    upsert_entry(spark, manifest or f"{folder}/manifest.json", "segments", entry)
    logger.info("prepared %s: %s", folder, entry.items)
    return SegmentDataset(spark, folder)


def write_balanced_set(
    features: SegmentFeatures, path: str, seed: int = SEED
) -> DataFrame:
    """Oversample the minority classes in the training split, write the result and return the written table."""
    balanced_df = oversample(materialize(features.training_points()), seed=seed)
    annotated_df = balanced_df.withMetadata("features", {"names": list(features.kept)})
    written_df = write_table(annotated_df.withColumn("split", lit("train")), path)
    logger.info("rows by label after balancing: %s", splits.count_by_class(written_df))
    return written_df


def _numeric_segment_id(key: Sequence[str]) -> Column:
    return col(key[0]) if len(key) == 1 else xxhash64(*key)


def _build_label_counts(row_counts: Counter[tuple[str | None, int]]) -> dict[str, int]:
    label_counts = {}
    for label in sorted({label for _, label in row_counts}):
        label_counts[f"label_{label}"] = sum(
            row_counts[split, label] for split in (*splits.SPLITS, None)
        )
        label_counts |= {
            f"{split}_label_{label}": row_counts[split, label]
            for split in splits.SPLITS
        }
    return label_counts
