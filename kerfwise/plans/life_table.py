"""Build the training table for the remaining useful life (RUL) model from process readings."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from kerfwise.domain import (
    DEFAULT_TYPE,
    MEASUREMENTS,
    REQUEST_MEASUREMENTS,
    SEED,
    TYPE_FLAGS,
    WEAR_LIMIT,
)
from kerfwise.functions.categories import from_one_hot, one_hot
from kerfwise.functions.life import derive_measurements, remaining_life
from kerfwise.learning.boosting import BoostingSettings
from kerfwise.learning.forest import ForestSettings
from kerfwise.learning.genetic import ContinuousRange
from kerfwise.learning.network import NetworkSettings
from kerfwise.operators import cleaning, splits
from kerfwise.operators.layout import materialize
from kerfwise.operators.scaling import Scaler
from kerfwise.plans.training import TrainingTask
from kerfwise.session import run_concurrently, scratch_space
from kerfwise.sources.csv_files import write_csv
from kerfwise.sources.files import write_json, write_table
from kerfwise.sources.manifest import ManifestEntry, upsert_entry
from kerfwise.sources.process_csv import read_process_csv

logger = logging.getLogger(__name__)

# Maps each measurement to its standardised column in the training table.
SCALED_COLUMNS = {
    "air_temp_k": "air_temp_z",
    "process_temp_k": "process_temp_z",
    "speed_rpm": "speed_z",
    "torque_nm": "torque_z",
    "wear_min": "wear_z",
    "temp_diff": "temp_diff_z",
    "power": "power_z",
}
# Exclude wear to avoid target leakage, since the target is derived from it.
INPUT_COLUMNS = {
    **{flag: flag for flag in TYPE_FLAGS},
    **{name: column for name, column in SCALED_COLUMNS.items() if name != "wear_min"},
}

DEFAULT_SETTINGS = {
    "boosting": BoostingSettings(rounds=300, learning_rate=0.08),
    "forest": ForestSettings(trees=300, inputs_per_node="all"),
    "network": NetworkSettings(),
}
# Hyperparameter search space for each regressor type.
SEARCH_SPACES = {
    "boosting": {
        "rounds": range(80, 301),
        "depth": range(2, 8),
        "learning_rate": ContinuousRange(0.02, 0.25),
        "row_share": ContinuousRange(0.6, 1.0),
    },
    "forest": {
        "trees": range(80, 301),
        "depth": range(6, 31),
        "min_leaf": range(1, 9),
        "inputs_per_node": ("sqrt", "log2", "half", "all"),
    },
}


def clean_readings(readings: DataFrame, wear_limit: float = WEAR_LIMIT) -> DataFrame:
    """Impute missing values, clip outliers, then add the derived measurements and the ``rul`` target."""
    quartiles, modes = run_concurrently(
        readings.sparkSession,
        lambda: cleaning.exact_quartiles(readings, MEASUREMENTS, as_filled=True),
        lambda: cleaning.compute_string_modes(readings, ["product_type"]),
    )
    imputed_df = cleaning.fill_missing(
        readings, cleaning.medians(MEASUREMENTS, quartiles) | modes
    )
    cleaned_df = cleaning.clip_to_iqr_bounds(imputed_df, MEASUREMENTS, quartiles)
    return cleaned_df.withColumns(
        {**derive_measurements(), "rul": remaining_life(col("wear_min"), wear_limit)}
    )


def fit_process_scaler(cleaned_df: DataFrame) -> Scaler:
    """Fit a scaler for the base measurements and the two derived ones on all cleaned readings."""
    return Scaler.fit(cleaned_df, array(*SCALED_COLUMNS), list(SCALED_COLUMNS))


def build_input_columns(product_type: Column, scaler: Scaler) -> dict[str, Column]:
    """Build the regressor's feature columns, keyed by name, from the unscaled base and derived measurements."""
    numeric_features = [name for name in INPUT_COLUMNS if name not in TYPE_FLAGS]
    scaled_cols = {
        SCALED_COLUMNS[name]: scaler.scale(name, col(name)) for name in numeric_features
    }
    return one_hot(product_type, TYPE_FLAGS) | scaled_cols


def reading_inputs(scaler: Scaler) -> Column:
    """Build the regressor's feature array from a cleaned reading."""
    return array(*build_input_columns(col("product_type"), scaler).values())


@dataclass(frozen=True)
class LifeDataset:
    """A prepared dataset in ``folder``: the training table ``matrix``, its ``scaler.json`` and a ``report.json``."""

    spark: SparkSession
    folder: str

    @cached_property
    def matrix(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/matrix")

    def scaler(self) -> Scaler:
        return Scaler.load(self.spark, f"{self.folder}/scaler.json")

    def problem(self) -> TrainingTask:
        """Return the training task for predicting a tool's RUL from product type and process measurements only."""
        scaler = self.scaler()
        df = self.matrix.select(
            "udi", "rul", "split", array(*INPUT_COLUMNS.values()).alias("inputs")
        )
        return TrainingTask(
            df,
            ["udi"],
            "rul",
            False,
            list(INPUT_COLUMNS),
            scaler,
            DEFAULT_SETTINGS,
            SEARCH_SPACES,
        )

    def restored(self) -> DataFrame:
        """Return the table with product types decoded and measurements converted back to physical units."""
        scaler = self.scaler()
        unscaled_cols = [
            scaler.restore(name, col(SCALED_COLUMNS[name])).alias(name)
            for name in MEASUREMENTS
        ]
        product_type = from_one_hot(TYPE_FLAGS, DEFAULT_TYPE).alias("product_type")
        return self.matrix.select("udi", product_type, *unscaled_cols, "rul", "split")

    def test_requests(self) -> DataFrame:
        """Return the test rows in the service's request format, with their ground-truth RUL."""
        test_df = splits.held_out(self.restored()).dropna(
            subset=list(REQUEST_MEASUREMENTS)
        )
        metadata_exprs = "udi AS request_id", "localtimestamp() AS received_at"
        return test_df.selectExpr(
            *metadata_exprs, "udi", "product_type", *REQUEST_MEASUREMENTS, "rul"
        )

    def examples(self, count: int = 5, seed: int = SEED) -> DataFrame:
        """Sample up to ``count`` test rows in their original units, with their ground-truth RUL."""
        test_df = splits.held_out(self.restored()).select(
            "udi", "product_type", *REQUEST_MEASUREMENTS, "rul"
        )
        return splits.sample_examples(test_df, ["udi"], count, seed=seed)

    def example_requests(self, count: int = 5, seed: int = SEED) -> DataFrame:
        """Sample up to ``count`` rows from :meth:`test_requests`."""
        return splits.sample_examples(self.test_requests(), ["udi"], count, seed=seed)

    def export(self, folder: str) -> None:
        """Write the training table to ``folder/matrix`` as CSV files with headers, overwriting any previous export."""
        write_csv(self.matrix, f"{folder}/matrix", "overwrite")


def prepare_life_table(
    spark: SparkSession,
    source: str | DataFrame,
    folder: str,
    wear_limit: float = WEAR_LIMIT,
    seed: int = SEED,
    manifest: str | None = None,
) -> LifeDataset:
    """Prepare a dataset from a DataFrame of readings or a CSV path, and record it in the manifest."""
    is_path = isinstance(source, str)
    with scratch_space(spark):
        # Computing the statistics takes several scans of a few columns each, so materialize the CSV to parse it once.
        cleaned_df = clean_readings(
            materialize(read_process_csv(spark, source)) if is_path else source,
            wear_limit,
        )
        scaler, split_df, target_stats = run_concurrently(
            spark,
            lambda: fit_process_scaler(cleaned_df),
            lambda: splits.stratified_split(
                cleaned_df, ["udi"], "machine_failure", seed
            ),
            lambda: cleaning.describe_column(cleaned_df, "rul").first().asDict(),
        )
        matrix_df = split_df.withColumns(
            one_hot(col("product_type"), TYPE_FLAGS)
        ).select(
            "udi",
            *TYPE_FLAGS,
            *(
                scaler.scale(feature, col(feature)).alias(column)
                for feature, column in SCALED_COLUMNS.items()
            ),
            col("wear_min").alias("wear_raw"),
            "rul",
            "machine_failure",
            "split",
        )
        counts = splits.count_by_split_and_class(
            write_table(matrix_df, f"{folder}/matrix"), "machine_failure"
        )
    scaler.save(spark, f"{folder}/scaler.json")
    split_counts = {
        split: sum(n for (name, _), n in counts.items() if name == split)
        for split in splits.SPLITS
    }
    write_json(
        spark, f"{folder}/report.json", {"target": target_stats, "splits": split_counts}
    )
    entry = ManifestEntry(
        items={
            "rows": counts.total(),
            "failures": sum(
                failure * n for (_, failure), n in counts.items() if failure
            ),
            "feature_count": len(TYPE_FLAGS) + len(SCALED_COLUMNS),
            "wear_limit": wear_limit,
        },
        inputs=[source if is_path else "process_readings"],
        outputs=[
            f"{folder}/{output}" for output in ("matrix", "scaler.json", "report.json")
        ],
        steps=[
            "fill holes with the median or the commonest value",
            "clamp outliers to the quartile fences",
            "derive temperature difference, power and remaining life",
            "encode the product type and standardise",
            f"split 70/15/15 within each failure state, seed {seed}",
        ],
    )
    upsert_entry(spark, manifest or f"{folder}/manifest.json", "process", entry)
    logger.info("prepared %s: target %s, splits %s", folder, target_stats, split_counts)
    return LifeDataset(spark, folder)
