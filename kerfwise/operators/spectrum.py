"""Relative spectral power of a series in three frequency bands: low, middle and high.

Power is the squared magnitude of the discrete Fourier transform at bins 0 to n/2, with no detrending, windowing,
zero-padding or one-sided doubling.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, greatest, lit

from kerfwise.domain import BANDS
from kerfwise.operators.arrays import to_numpy

MIN_VALUES = 4
# Added to the total power to avoid division by zero, so an all-zero series gets the ratios 0, 0, 0.
POWER_FLOOR = 1e-12
TILE_VALUES = 1 << 18


def compute_band_ends(n: int) -> np.ndarray:
    """Return each band's exclusive end bin. Bins are split evenly, with any remainder going to the earlier bands."""
    band_size, remainder = divmod(n // 2 + 1, len(BANDS))
    return np.cumsum([band_size + (band < remainder) for band in range(len(BANDS))])


def band_power_ratios(series: Column) -> Column:
    """Return a struct of band power ratios for an array that fits in one task. Fields are null if it is too short."""

    def compute_ratios(batch: pa.Array) -> pa.Array:
        lengths = to_numpy(batch.value_lengths().fill_null(0))
        values = to_numpy(batch.flatten())
        offsets = np.cumsum(lengths) - lengths
        ratios = np.zeros((len(BANDS), len(batch)))
        for n in np.unique(lengths[lengths >= MIN_VALUES]):
            row_indices = np.flatnonzero(lengths == n)
            power = (
                np.abs(np.fft.rfft(values[offsets[row_indices, None] + np.arange(n)]))
                ** 2
            )
            band_power = np.add.reduceat(power, [0, *compute_band_ends(n)[:-1]], axis=1)
            ratios[:, row_indices] = band_power.T / (power.sum(axis=1) + POWER_FLOOR)
        return pa.StructArray.from_arrays(
            [pa.array(band, mask=lengths < MIN_VALUES) for band in ratios], BANDS
        )

    return arrow_udf(compute_ratios, ", ".join(f"{band} double" for band in BANDS))(
        series
    )


def distributed_band_power_ratios(
    samples: DataFrame, key: Sequence[str], tile_values: int = TILE_VALUES
) -> DataFrame:
    """Compute band power ratios for series that are too long for a single task.

    ``samples`` is in long format, with the ``key`` columns, the series length ``n``, ``position`` and ``value``.

    The cumulative power below a bin is a weighted sum of the autocorrelation, which can be computed from a
    zero-padded FFT. Each series is reshaped into a square matrix of at least 2n values and run through a forward and
    inverse four-step FFT in three passes: columns, rows, columns. Each task holds one tile of a few rows or columns.
    """
    series_cols = [*key, "n", "side"]
    series_schema = (
        ", ".join(f"{name} {dtype}" for name, dtype in samples.select(*key).dtypes)
        + ", n bigint, side bigint"
    )

    def apply_per_tile(matrix_df: DataFrame, step, schema: str) -> DataFrame:
        def process_tile(tile: pd.DataFrame) -> pd.DataFrame:
            n = int(tile["n"].iloc[0])
            side = int(tile["side"].iloc[0])
            line_numbers, row_indices = np.unique(tile["line"], return_inverse=True)
            block = np.zeros((len(line_numbers), side), complex)
            block[row_indices, tile["place"]] = tile["real"] + 1j * tile["imaginary"]
            return step(line_numbers[:, None], block, n).assign(
                **{name: tile[name].iloc[0] for name in series_cols}
            )

        tiled_df = matrix_df.withColumn(
            "tile", expr(f"line div greatest(1, {tile_values} div side)")
        )
        return tiled_df.groupBy(*series_cols, "tile").applyInPandas(
            process_tile, f"{series_schema}, {schema}"
        )

    matrix_df = (
        samples.where(col("n") >= MIN_VALUES)
        .withColumn("side", expr("16 * ceil(sqrt(2 * n) / 16)"))
        .selectExpr("*", "position % side AS line", "position div side AS place")
        .selectExpr(*series_cols, "line", "place", "value AS real", "0D AS imaginary")
    )
    for step in (_transform_columns, _transform_row_power):
        matrix_df = apply_per_tile(
            matrix_df, step, "line bigint, place bigint, real double, imaginary double"
        )
    partial_sums = apply_per_tile(
        matrix_df, _sum_weighted_lags, ", ".join(f"{band} double" for band in BANDS)
    )
    total = sum(F.sum(band) for band in BANDS) + POWER_FLOOR
    return partial_sums.groupBy(*key).agg(
        *(greatest(F.sum(band) / total, lit(0.0)).alias(band) for band in BANDS)
    )


def _twiddle_factors(numbers: np.ndarray, side: int) -> np.ndarray:
    return np.exp(-2j * np.pi * (numbers * np.arange(side)) / side**2)


def _transpose_to_long_format(numbers: np.ndarray, block: np.ndarray) -> pd.DataFrame:
    offset, line = np.broadcast_arrays(numbers, np.arange(block.shape[1]))
    return pd.DataFrame(
        {
            "line": line.ravel(),
            "place": offset.ravel(),
            "real": block.real.ravel(),
            "imaginary": block.imag.ravel(),
        }
    )


def _transform_columns(
    numbers: np.ndarray, columns: np.ndarray, _n: int
) -> pd.DataFrame:
    return _transpose_to_long_format(
        numbers, np.fft.fft(columns) * _twiddle_factors(numbers, columns.shape[1])
    )


def _transform_row_power(
    numbers: np.ndarray, rows: np.ndarray, _n: int
) -> pd.DataFrame:
    """Complete the forward FFT, compute the power spectrum and start the inverse FFT."""
    power = np.abs(np.fft.fft(rows)) ** 2
    return _transpose_to_long_format(
        numbers, np.fft.ifft(power) * _twiddle_factors(numbers, rows.shape[1]).conj()
    )


def _sum_weighted_lags(
    numbers: np.ndarray, columns: np.ndarray, n: int
) -> pd.DataFrame:
    """Complete the inverse FFT and sum the contribution of this tile's lags to each band."""
    side = columns.shape[1]
    row_indices = np.arange(side)
    lags = numbers + side * row_indices
    autocorrelation = np.fft.ifft(columns).real
    lag_mask = (lags > 0) & (lags < n)
    sines = np.sin(np.pi * np.minimum(lags, n - lags)[lag_mask] / n)

    def cumulative_power(end_bin: int) -> float:
        # Dirichlet kernel. The phase is reduced modulo 2n in integer arithmetic, in two terms to avoid int64 overflow.
        kernel_width = 2 * end_bin - 1
        phases = (
            numbers * kernel_width + row_indices * (side * kernel_width % (2 * n))
        ) % (2 * n)
        weights = 1 + np.sin(np.pi * phases[lag_mask] / n) / sines
        return (
            end_bin * autocorrelation[lags == 0].sum()
            + weights @ autocorrelation[lag_mask]
        )

    return pd.DataFrame(
        [np.diff([0.0, *map(cumulative_power, compute_band_ends(n).tolist())])],
        columns=BANDS,
    )
