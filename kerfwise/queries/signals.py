"""Queries for sensor samples, segmentation and per-segment features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kerfwise.domain import (
    BANDS,
    CHANNELS,
    PARAMETERS,
    RUN_KEY_COLUMNS,
    SIGNAL_FEATURES,
)
from kerfwise.operators import intervals
from kerfwise.operators.cleaning import coerce_numbers
from kerfwise.operators.layout import create_local_dataframe, spread
from kerfwise.operators.scaling import compute_feature_variation
from kerfwise.operators.segments import Segmentation, compute_channel_stats
from kerfwise.plans import segment_matrix
from kerfwise.sources.tables import read_table


def load_segmentation(spark: SparkSession, tables: str) -> Segmentation:
    return segment_matrix.segment_runs(
        read_table(spark, tables, "signal_samples"),
        read_table(spark, tables, "cut_labels"),
    )


def coerce_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Cast string readings to numbers, keeping every sample and setting unparseable values to null."""
    return coerce_numbers(
        spread(read_table(spark, tables, "signal_samples"), "sample_id"), CHANNELS
    )


def interval_join(spark: SparkSession, tables: str) -> DataFrame:
    """Join each sample to every labelled cut that contains it, adding the cut's label and settings."""
    labels = coerce_numbers(read_table(spark, tables, "cut_labels"), PARAMETERS)
    matched = intervals.interval_join(
        read_table(spark, tables, "signal_samples"), labels, RUN_KEY_COLUMNS
    )
    return matched.select(
        "segment_id",
        "sample_id",
        *RUN_KEY_COLUMNS,
        "time_s",
        "label",
        "direction",
        *PARAMETERS
    )


def gap_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return the labelled cuts that have no features because they fall in recording gaps."""
    return (
        load_segmentation(spark, tables)
        .gaps()
        .select("segment_id", *RUN_KEY_COLUMNS, "start_s", "end_s", "label", "n_points")
    )


def segment_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute summary statistics per segment and channel."""
    samples = spread(
        read_table(spark, tables, "signal_samples"),
        *RUN_KEY_COLUMNS,
        expr("floor(time_s / 60)")
    )
    matched = intervals.interval_join(
        samples, read_table(spark, tables, "cut_labels"), RUN_KEY_COLUMNS
    )
    return compute_channel_stats(matched, ["segment_id"])


def segment_kurtosis(spark: SparkSession, tables: str) -> DataFrame:
    """Compute kurtosis per segment and channel, an indicator of impacts from a damaged tool."""
    return (
        load_segmentation(spark, tables)
        .channel_statistics()
        .select("segment_id", "channel", "n", "kurtosis")
    )


def segment_slope(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the linear trend per segment and channel, expressed as change per sample."""
    return (
        load_segmentation(spark, tables)
        .channel_statistics()
        .select("segment_id", "channel", "n", "slope")
    )


def segment_band_energy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the fraction of vibration power in the low, middle and high frequency bands per segment."""
    return (
        load_segmentation(spark, tables)
        .channel_bands()
        .select("segment_id", "channel", "n", *BANDS)
    )


def variance_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each signal feature has enough variance across segments to be kept for training."""
    variation = compute_feature_variation(
        load_segmentation(spark, tables).feature_vectors(),
        col("features"),
        SIGNAL_FEATURES,
    )
    rows = [(*feature, feature.kept) for feature in variation]
    return create_local_dataframe(
        spark, rows, "feature string, n_values bigint, sample_std double, kept boolean"
    )


def encode_cut_settings(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each cut's direction and manually entered parameters as model inputs."""
    encoded = segment_matrix.encode_cut_settings(
        read_table(spark, tables, "cut_labels")
    )
    return encoded.select("segment_id", *segment_matrix.CUT_SETTINGS)
