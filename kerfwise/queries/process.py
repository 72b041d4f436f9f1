"""Queries that clean, split and prepare the process readings for remaining-life training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerfwise.domain import MEASUREMENTS, TYPE_FLAGS
from kerfwise.functions.categories import one_hot
from kerfwise.operators import cleaning, splits
from kerfwise.operators.scaling import Scaler
from kerfwise.operators.thresholds import fit_threshold_rules
from kerfwise.plans import life_table
from kerfwise.session import new_folder
from kerfwise.sources.tables import read_table

RULE_TREE_DEPTH = 4

_STRING_COLUMNS = ("product_id", "product_type")


def life_dataset(spark: SparkSession, tables: str) -> life_table.LifeDataset:
    """Build a remaining-life dataset from the process readings in a new folder."""
    readings = read_table(spark, tables, "process_readings")
    return life_table.prepare_life_table(spark, readings, new_folder(spark, "life"))


def load_process_scaler(spark: SparkSession, tables: str) -> Scaler:
    """Fit a scaler on the cleaned readings, save it and reload it as a service would."""
    path = f"{new_folder(spark, 'scaler')}.json"
    cleaned_df = life_table.clean_readings(
        read_table(spark, tables, "process_readings")
    )
    life_table.fit_process_scaler(cleaned_df).save(spark, path)
    return Scaler.load(spark, path)


def impute_missing(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing values with the median for measurements and the mode for string columns."""
    readings = read_table(spark, tables, "process_readings")
    medians = cleaning.medians(
        MEASUREMENTS, cleaning.exact_quartiles(readings, MEASUREMENTS)
    )
    return cleaning.fill_missing(
        readings, medians | cleaning.compute_string_modes(readings, _STRING_COLUMNS)
    )


def clip_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Clip outliers in each measurement column to its interquartile range (IQR) bounds."""
    readings = read_table(spark, tables, "process_readings").select(
        "udi", *MEASUREMENTS
    )
    return cleaning.clip_to_iqr_bounds(
        readings, MEASUREMENTS, cleaning.exact_quartiles(readings, MEASUREMENTS)
    )


def approx_clip_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each measurement's median and IQR clipping bounds in a single scan."""
    return cleaning.approximate_quartiles(
        read_table(spark, tables, "process_readings"), MEASUREMENTS
    )


def describe_life_target(spark: SparkSession, tables: str) -> DataFrame:
    """Compute summary statistics for the remaining-life target."""
    return cleaning.describe_column(
        life_table.clean_readings(read_table(spark, tables, "process_readings")), "rul"
    )


def life_threshold_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a depth-four regression tree for remaining life, with exact split thresholds in physical units."""
    cleaned_df = life_table.clean_readings(
        read_table(spark, tables, "process_readings")
    )
    encoded_df = cleaned_df.withColumns(one_hot(col("product_type"), TYPE_FLAGS))
    rules = fit_threshold_rules(
        encoded_df, list(life_table.INPUT_COLUMNS), "rul", RULE_TREE_DEPTH
    )
    return rules.withColumnRenamed("mean", "mean_rul")


def stratified_split(spark: SparkSession, tables: str) -> DataFrame:
    """Randomly split the readings 70/15/15, stratified by machine failure with exact counts per stratum."""
    readings = read_table(spark, tables, "process_readings").select(
        "udi", "machine_failure"
    )
    return splits.stratified_split(readings, ["udi"], "machine_failure")


def prepare_life_table(spark: SparkSession, tables: str) -> DataFrame:
    """Build and store the training table: impute, clip, derive features, encode, standardise and split."""
    return life_dataset(spark, tables).matrix


def life_scaler_store(spark: SparkSession, tables: str) -> DataFrame:
    """Return the process scaler's parameters after saving and reloading."""
    return load_process_scaler(spark, tables).to_table(spark)


def restore_process_values(spark: SparkSession, tables: str) -> DataFrame:
    """Inverse-transform the training table to physical units and product types using the saved scaler."""
    return life_dataset(spark, tables).restored().drop("rul", "split")
