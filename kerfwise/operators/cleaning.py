"""Column cleaning: numeric coercion, missing value imputation, outlier clipping, and the quantiles they rely on."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    coalesce,
    col,
    count,
    expr,
    lit,
    nullif,
    percentile_approx,
    stddev_samp,
    struct,
    when,
)

from kerfwise.functions.numbers import finite, parse_number
from kerfwise.operators.layout import create_local_dataframe
from kerfwise.operators.ranking import values_at_ranks

QUARTILE_PROBABILITIES = (0.25, 0.5, 0.75)
IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Quartiles:
    """Quartiles and the IQR bounds (Tukey's fences) beyond which a value is an outlier."""

    q1: float
    median: float
    q3: float

    @property
    def lower_fence(self) -> float:
        return self.q1 - IQR_MULTIPLIER * (self.q3 - self.q1)

    @property
    def upper_fence(self) -> float:
        return self.q3 + IQR_MULTIPLIER * (self.q3 - self.q1)


def coerce_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as numbers. An unparseable value becomes null without affecting other values."""
    return df.withColumns({name: parse_number(col(name)) for name in columns})


def _interpolate_quantile(
    value_at: Callable[[int], float], size: int, probability: float
) -> float:
    position = probability * (size - 1)
    lower = value_at(math.floor(position))
    upper = value_at(math.ceil(position))
    return lower + (upper - lower) * (position - math.floor(position))


def _compute_quartiles(
    values_by_rank: Mapping[int, float], n: int, num_imputed: int
) -> Quartiles:
    """Compute the quartiles of ``n`` sorted values after inserting ``num_imputed`` copies of their median."""
    median = _interpolate_quantile(values_by_rank.__getitem__, n, 0.5)

    def value_at(rank: int) -> float:
        if rank < n // 2:
            return values_by_rank[rank]
        return (
            median
            if rank < n // 2 + num_imputed
            else values_by_rank[rank - num_imputed]
        )

    return Quartiles(
        _interpolate_quantile(value_at, n + num_imputed, 0.25),
        median,
        _interpolate_quantile(value_at, n + num_imputed, 0.75),
    )


def exact_quartiles(
    df: DataFrame, columns: Sequence[str], as_filled: bool = False
) -> dict[str, Quartiles]:
    """Compute exact, linearly interpolated quartiles of each column's finite values. Columns with none are omitted.

    With ``as_filled``, return the quartiles the column will have after median imputation. Imputation only
    shifts ranks, so this needs no extra scan.
    """
    num_imputed = "nulls" if as_filled else "0"
    positions = [
        "0.5D * (n - 1)",
        f"0.25D * (n + {num_imputed} - 1)",
        f"0.75D * (n + {num_imputed} - 1) - {num_imputed}",
    ]
    ranks = array(
        *(
            expr(f"{rounding}({position})")
            for position in positions
            for rounding in ("floor", "ceil")
        )
    )
    finite_df = df.select(*(finite(col(name)).alias(name) for name in columns))
    rank_rows = values_at_ranks(
        finite_df.unpivot([], list(columns), "group", "value"), ranks
    ).collect()
    return {
        name: _compute_quartiles(
            {row.rank: row.value for row in rank_rows if row.group == name},
            n,
            nulls if as_filled else 0,
        )
        for name, n, nulls in sorted(
            {(row.group, row.n, row.nulls) for row in rank_rows}
        )
    }


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Compute each column's count, quartiles and IQR bounds in one scan, within a relative ``rank_error``."""

    def build_agg_expr(name: str) -> Column:
        value = finite(col(name))
        accuracy = math.ceil(1 / rank_error)
        return struct(
            count(value), percentile_approx(value, QUARTILE_PROBABILITIES, accuracy)
        )

    def with_iqr_bounds(estimates: list[float] | None) -> list[float | None]:
        if not estimates:
            return [None] * 5
        return [
            *estimates,
            Quartiles(*estimates).lower_fence,
            Quartiles(*estimates).upper_fence,
        ]

    return create_local_dataframe(
        df.sparkSession,
        [
            (name, n, *with_iqr_bounds(estimates))
            for name, (n, estimates) in zip(
                columns, df.agg(*map(build_agg_expr, columns)).first()
            )
        ],
        "measure string, n bigint, q1 double, median_value double, q3 double, lower_fence double, upper_fence double",
    )


def compute_string_modes(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, str | None]:
    """Return each column's most frequent non-empty string, breaking ties by smallest value."""
    counts = (
        df.unpivot([], list(columns), "name", "text")
        .filter("text != ''")
        .groupBy("name", "text")
        .count()
    )
    return dict.fromkeys(columns) | dict(
        counts.groupBy("name").agg(expr("min(struct(-count, text)).text")).collect()
    )


def fill_missing(
    df: DataFrame, fill_values: Mapping[str, float | str | None]
) -> DataFrame:
    """Fill each column's missing values: null or empty for strings; null, NaN or infinite for numbers."""
    dtypes = dict(df.dtypes)
    valid_values = {
        name: nullif(name, lit("")) if dtypes[name] == "string" else finite(col(name))
        for name in fill_values
    }
    return df.withColumns(
        {
            name: coalesce(valid_values[name], lit(value))
            for name, value in fill_values.items()
        }
    )


def medians(
    columns: Sequence[str], quartiles: Mapping[str, Quartiles]
) -> dict[str, float | None]:
    return {
        name: quartiles[name].median if name in quartiles else None for name in columns
    }


def clip_to_iqr_bounds(
    df: DataFrame, columns: Sequence[str], quartiles: Mapping[str, Quartiles]
) -> DataFrame:
    """Clip outliers to the IQR bounds without dropping rows. Missing values become null."""
    clipped = {name: finite(col(name)) for name in columns}
    for name in clipped.keys() & quartiles.keys():
        value = clipped[name]
        lower = quartiles[name].lower_fence
        upper = quartiles[name].upper_fence
        clipped[name] = (
            when(value < lower, lower).when(value > upper, upper).otherwise(value)
        )
    return df.withColumns(clipped)


def describe_column(df: DataFrame, column: str, decimals: int = 3) -> DataFrame:
    """Return one row with the column's count, mean, sample standard deviation, min, max and exact quartiles."""
    value = finite(col(column))
    quartiles = exact_quartiles(df, [column]).get(column)
    statistics = {
        "mean": avg(value),
        "std": stddev_samp(value),
        "min": F.min(value),
        **{
            name: lit(getattr(quartiles, name, None)).cast("double")
            for name in ("q1", "median", "q3")
        },
        "max": F.max(value),
    }
    rounded = (
        bround(statistic, decimals).alias(f"{name}_{column}")
        for name, statistic in statistics.items()
    )
    return df.agg(count(value).alias("n"), *rounded)
