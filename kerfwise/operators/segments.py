"""Split sensor time series into labelled segments and compute per-channel features for each segment."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
)

from kerfwise.domain import (
    BANDS,
    CHANNELS,
    RUN_KEY_COLUMNS,
    SPECTRAL_CHANNELS,
    STATISTICS,
)
from kerfwise.functions.numbers import finite, parse_number
from kerfwise.functions.text import string_array
from kerfwise.operators.intervals import TimeGrid
from kerfwise.operators.layout import join_with_auto_broadcast, materialize, union_all
from kerfwise.operators.ranking import add_row_numbers
from kerfwise.operators.series import segment_statistics
from kerfwise.operators.spectrum import band_power_ratios, distributed_band_power_ratios
from kerfwise.session import ship_package

MIN_SAMPLES = 2
# Maximum samples of one segment to collect in a single task (about 25 MB). Longer segments are split across tasks.
MAX_COLLECTED_SAMPLES = 50_000

_SAMPLE_ORDER = ("time_s", "sample_id")
_SPECTRAL_POSITIONS = [CHANNELS.index(channel) for channel in SPECTRAL_CHANNELS]

# Aggregates over a channel's ``value``. Constant series must give exact results, which floating-point sums do not.
_IS_CONSTANT = "min(value) = max(value)"
_MEAN = f"if({_IS_CONSTANT}, min(value), avg(value))"
_STD = f"if({_IS_CONSTANT}, 0, stddev_pop(value))"
_BASIC_STAT_EXPRS = {
    "mean": _MEAN,
    "std": _STD,
    "rms": f"hypot({_MEAN}, {_STD})",
    "min": "min(value)",
    "max": "max(value)",
}
# ``unit`` is the value min-max scaled to [0, 1], which avoids precision loss from a large offset or a tiny amplitude.
# Spark returns the population kurtosis, so the bias correction is applied here.
_N = "double(count(value))"
_SHAPE_STAT_EXPRS = {
    "kurtosis": (
        f"CASE WHEN {_N} < 4 THEN NULL WHEN {_IS_CONSTANT} THEN 0 "
        f"ELSE ({_N} - 1) * (({_N} + 1) * kurtosis(unit) + 6) / (({_N} - 2) * ({_N} - 3)) END"
    ),
    "slope": f"if({_IS_CONSTANT}, 0, (max(value) - min(value)) * covar_pop(unit, position) * 12 / ({_N} * {_N} - 1))",
}


def _build_aggregates(stat_exprs: dict[str, str]) -> list[Column]:
    aggregates = (
        expr(f"if(count(value) < 2, NULL, {sql}) AS {name}")
        for name, sql in stat_exprs.items()
    )
    return [count("value").alias("n"), *aggregates]


def _get_numeric_parser(
    samples: DataFrame, channels: Sequence[str]
) -> Callable[[Column], Column]:
    """Return the parser for the channel columns, which are either all raw strings or all numeric."""
    return parse_number if dict(samples.dtypes)[channels[0]] == "string" else finite


def _with_channel_names(df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Replace channel indices with names. Earlier steps use the index because it is cheaper to group by."""
    return df.withColumn("channel", string_array(channels)[col("channel")])


def compute_channel_stats(
    segment_samples: DataFrame, key: Sequence[str], channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Compute the count, mean, standard deviation, RMS, min and max for each usable segment and channel.

    ``segment_samples`` holds samples joined to their segments. These statistics are order-independent and support
    partial aggregation, so segments of any length are safe and the input may be a streaming DataFrame.
    """
    exploded = segment_samples.select(
        *key, posexplode(array(*channels)).alias("channel", "value")
    )
    stats = (
        exploded.withColumn(
            "value", _get_numeric_parser(segment_samples, channels)(col("value"))
        )
        .groupBy(*key, "channel")
        .agg(
            count("*").alias("samples"),
            *_build_aggregates(
                {f"{name}_value": sql for name, sql in _BASIC_STAT_EXPRS.items()}
            ),
        )
    )
    return _with_channel_names(
        stats.filter(col("samples") >= MIN_SAMPLES).drop("samples"), channels
    )


@dataclass(frozen=True)
class Segmentation:
    """Sensor samples and their segments, with each segment's sample count in ``n_points``.

    Samples have the run key columns, ``time_s``, a ``sample_id`` that breaks timestamp ties, and the channels.
    Segments have their ``key``, the run key columns, ``start_s``, ``end_s`` and any metadata columns.
    A segment with more than ``max_gathered`` samples is "long"; all others are "regular".
    """

    samples: DataFrame
    segments: DataFrame
    key: Sequence[str]
    grid: TimeGrid
    max_gathered: int = MAX_COLLECTED_SAMPLES

    @classmethod
    def of(
        cls,
        samples: DataFrame,
        segments: DataFrame,
        key: Sequence[str] = ("segment_id",),
        run: Sequence[str] = RUN_KEY_COLUMNS,
    ) -> "Segmentation":
        """Build a segmentation, counting samples per segment to detect gaps and long segments. Reads no channels."""
        grid = TimeGrid.fit(segments, run)
        segment_samples = grid.join(
            samples.select(*run, "time_s"),
            segments.select(*key, *run, "start_s", "end_s"),
        )
        counts = segment_samples.groupBy(*key).agg(count("*").alias("n_points"))
        return cls(
            samples,
            materialize(segments.join(counts, list(key), "left").fillna(0, "n_points")),
            key,
            grid,
        )

    def usable(self) -> DataFrame:
        """Return the segments with enough samples to compute features."""
        return self.segments.filter(col("n_points") >= MIN_SAMPLES)

    def unusable(self) -> DataFrame:
        return self.segments.filter(col("n_points") < MIN_SAMPLES)

    def gaps(self) -> DataFrame:
        """Return the segments that have too few samples even though their run was recorded."""
        run_key = list(self.grid.on)
        return self.unusable().join(
            self.samples.select(*run_key).distinct(), run_key, "left_semi"
        )

    def channel_statistics(self) -> DataFrame:
        """Compute the valid value count ``n`` and the seven statistics for each usable segment and ``channel``."""
        exploded_dfs = (
            _explode_series_with_min_max(
                self._series(self._gathered(CHANNELS), range(len(CHANNELS)))
            ),
            self._long_cells,
        )
        return _with_channel_names(
            union_all(self._statistics(df) for df in exploded_dfs if df is not None),
            CHANNELS,
        )

    def channel_bands(self) -> DataFrame:
        """Compute the valid value count ``n`` and three band power ratios per usable segment and spectral ``channel``."""
        ship_package(self.samples.sparkSession)
        series = self._series(
            self._gathered(SPECTRAL_CHANNELS), range(len(SPECTRAL_CHANNELS))
        )
        power_ratios = series.withColumns(
            {
                "n": size("values").cast("bigint"),
                "bands": band_power_ratios(col("values")),
            }
        )
        regular_df = _with_channel_names(
            power_ratios.select(*self.key, "channel", "n", "bands.*"), SPECTRAL_CHANNELS
        )
        return (
            regular_df
            if self._long_cells is None
            else regular_df.unionByName(
                _with_channel_names(self._long_bands(), CHANNELS)
            )
        )

    def feature_vectors(self) -> DataFrame:
        """Return the usable segments with a ``features`` array of all ``SIGNAL_FEATURES`` in order, null if undefined.

        Channel data for regular segments is scanned and shuffled once, then reused for both statistics and bands.
        Statistics are computed on batches of sorted samples, which avoids exploding to one row per value.
        """

        def collect_channels(
            df: DataFrame, values: Column, output_col: str
        ) -> DataFrame:
            sorted_channels = sort_array(
                collect_list(struct("channel", values.alias("values")))
            )
            return df.groupBy(*self.key).agg(
                sorted_channels["values"].alias(output_col)
            )

        def assemble_features(
            stats_df: DataFrame, spectral_df: DataFrame, bands: Column
        ) -> DataFrame:
            joined = join_with_auto_broadcast(stats_df, self.usable(), self.key).join(
                spectral_df, list(self.key)
            )
            metadata_cols = (
                name for name in self.segments.columns if name not in self.key
            )
            return joined.select(
                *self.key,
                concat("statistics", flatten(bands)).alias("features"),
                *metadata_cols,
            )

        ship_package(self.samples.sparkSession)
        partitioned = self._gathered(CHANNELS)
        series = collect_channels(
            self._series(partitioned, _SPECTRAL_POSITIONS), col("values"), "series"
        )
        # Apply the Python UDF last, because Spark loses track of the partitioning after it.
        power_ratios = array(
            *(
                band_power_ratios(col("series")[i])
                for i in range(len(SPECTRAL_CHANNELS))
            )
        )
        bands = transform(
            power_ratios, lambda ratios: array(*(ratios[band] for band in BANDS))
        )
        regular_df = assemble_features(
            self._statistics_in_batches(partitioned), series, bands
        )
        if self._long_cells is None:
            return regular_df
        long_bands = collect_channels(self._long_bands(), array(*BANDS), "bands")
        stats_by_channel = collect_channels(
            self._statistics(self._long_cells), array(*STATISTICS), "statistics"
        )
        long_stats = stats_by_channel.withColumn("statistics", flatten("statistics"))
        return regular_df.union(assemble_features(long_stats, long_bands, col("bands")))

    def _statistics_in_batches(self, partitioned: DataFrame) -> DataFrame:
        """Compute a flat ``statistics`` array for each segment in ``partitioned``, in channel-major order."""
        # The join adds this filter on the bands side. Spark reuses the shuffle only if both sides have it.
        filtered = partitioned.filter(
            " AND ".join(f"`{name}` IS NOT NULL" for name in self.key)
        )
        samples = filtered.sortWithinPartitions(
            *self.key, *_SAMPLE_ORDER, "readings"
        ).select(*self.key, "readings")
        schema = samples.select(
            *self.key, lit(None).cast("array<double>").alias("statistics")
        ).schema
        return samples.mapInArrow(partial(segment_statistics, list(self.key)), schema)

    def _statistics(self, exploded: DataFrame) -> DataFrame:
        scaled = exploded.withColumn(
            "unit", expr("if(high > low, (value - low) / (high - low), NULL)")
        )
        return scaled.groupBy(*self.key, "channel").agg(
            *_build_aggregates(_BASIC_STAT_EXPRS | _SHAPE_STAT_EXPRS)
        )

    def _long_bands(self) -> DataFrame:
        channel_key = [*self.key, "channel"]
        exploded = self._long_cells.filter(col("channel").isin(*_SPECTRAL_POSITIONS))
        counts = exploded.groupBy(*channel_key).agg(count("value").alias("n"))
        return counts.join(
            distributed_band_power_ratios(
                exploded.filter("value IS NOT NULL"), channel_key
            ),
            channel_key,
            "left",
        )

    def _bounds(self, condition: Column) -> DataFrame:
        return (
            self.usable()
            .filter(condition)
            .select(*self.key, *self.grid.on, "start_s", "end_s")
        )

    def _gathered(self, channels: Sequence[str]) -> DataFrame:
        """Repartition the samples of regular segments by segment key, so later grouping needs no further shuffle.

        Map-side collection would not reduce the data, so rows are shuffled as is, with their ``readings`` in an array.
        """
        segment_samples = self.grid.join(
            self.samples, self._bounds(col("n_points") <= self.max_gathered)
        )
        return segment_samples.select(
            *self.key, *_SAMPLE_ORDER, array(*channels).alias("readings")
        ).repartition(*self.key)

    def _series(
        self,
        partitioned: DataFrame,
        channel_indices: Sequence[int],
        order_by: Sequence[str] = _SAMPLE_ORDER,
        extra_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Collect ordered ``values`` per segment and selected ``readings`` index, renumbering ``channel`` from 0."""
        group_cols = [*self.key, *extra_keys]
        reading_cols = (expr(f"readings[{i}] AS c{i}") for i in channel_indices)
        collected = partitioned.groupBy(*group_cols).agg(
            sort_array(collect_list(struct(*order_by, *reading_cols))).alias("samples")
        )
        columns_sql = ", ".join(f"samples.c{i}" for i in channel_indices)
        parsed_values = array_compact(
            transform("cells", _get_numeric_parser(self.samples, SPECTRAL_CHANNELS))
        )
        by_channel = collected.selectExpr(
            *group_cols, f"posexplode(array({columns_sql})) AS (channel, cells)"
        )
        return by_channel.select(*group_cols, "channel", parsed_values.alias("values"))

    @cached_property
    def _long_cells(self) -> DataFrame | None:
        """Exploded values of the long segments, numbered across consecutive task-sized chunks; None if there are none."""
        bounds = self._bounds(col("n_points") > self.max_gathered)
        if bounds.isEmpty():
            return None
        sort_cols = [*self.key, *_SAMPLE_ORDER]
        channel_key = [*self.key, "channel"]
        segment_samples = self.grid.join(self.samples, materialize(bounds))
        # Materialized row ids break ties between duplicate samples, so even duplicates can be split across tasks.
        samples = materialize(
            segment_samples.select(
                *sort_cols, *CHANNELS, monotonically_increasing_id().alias("id")
            )
        )
        chunked = add_row_numbers(samples, [*sort_cols, "id"]).withColumn(
            "piece", expr(f"row_no div {self.max_gathered}")
        )
        partitioned = chunked.withColumn("readings", array(*CHANNELS)).repartition(
            *self.key, "piece"
        )
        series = materialize(
            self._series(partitioned, range(len(CHANNELS)), ["row_no"], ["piece"])
        )
        channel_window = Window.partitionBy(*channel_key)
        chunk_stats = series.select(
            *channel_key,
            "piece",
            (
                F.sum(size("values")).over(channel_window.orderBy("piece"))
                - size("values")
            ).alias("earlier"),
            F.sum(size("values")).over(channel_window).alias("n"),
            F.min(array_min("values")).over(channel_window).alias("low"),
            F.max(array_max("values")).over(channel_window).alias("high"),
        )
        exploded = _explode_series(
            join_with_auto_broadcast(
                series, materialize(chunk_stats), [*channel_key, "piece"]
            )
        )
        return exploded.withColumn("position", col("earlier") + col("position"))


def _explode_series_with_min_max(series: DataFrame) -> DataFrame:
    return _explode_series(
        series.withColumns({"low": array_min("values"), "high": array_max("values")})
    )


def _explode_series(series: DataFrame) -> DataFrame:
    """Explode each series to one row per ``value`` with its ``position``. An empty series yields one null row."""
    return series.select(
        "*", posexplode_outer("values").alias("position", "value")
    ).drop("values")
