"""Low-variance feature filtering and standardisation.

MLlib's scaler is not used because it divides by the sample standard deviation and cannot skip nulls.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, posexplode, transform

from kerfwise.functions.numbers import double_array
from kerfwise.operators.layout import create_local_dataframe
from kerfwise.sources.files import read_json, write_json

MIN_STD = 1e-9


def _aggregate_per_feature(
    df: DataFrame, vector: Column, feature_names: Sequence[str], *agg_exprs: str
) -> dict[str, tuple]:
    """Aggregate each vector element ``x``. Long format keeps codegen enabled with hundreds of features."""
    exploded = df.select(posexplode(vector).alias("position", "x"))
    rows = exploded.groupBy("position").agg(*map(expr, agg_exprs)).collect()
    return {feature_names[position]: tuple(values) for position, *values in rows}


class FeatureVariation(NamedTuple):
    feature: str
    n_values: int
    sample_std: float | None

    @property
    def kept(self) -> bool:
        return self.sample_std is not None and self.sample_std > MIN_STD


def compute_feature_variation(
    df: DataFrame, vector: Column, feature_names: Sequence[str]
) -> list[FeatureVariation]:
    """Compute each feature's non-null count and sample standard deviation, so constant features can be dropped."""
    std_sql = "if(count(x) > 1 AND min(x) = max(x), 0, stddev_samp(x))"
    stats = _aggregate_per_feature(df, vector, feature_names, "count(x)", std_sql)
    return [
        FeatureVariation(name, *stats.get(name, (0, None))) for name in feature_names
    ]


class FeatureScale(NamedTuple):
    mean: float | None = None
    std: float | None = None


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding the mean and population standard deviation of an ordered set of features.

    A constant feature gets a standard deviation of 1. An all-null feature has neither statistic and scales to null.
    """

    scales: Mapping[str, FeatureScale]

    @classmethod
    def fit(
        cls, df: DataFrame, vector: Column, feature_names: Sequence[str]
    ) -> "Scaler":
        """Fit on ``df`` in one scan. The elements of ``vector`` must be in the order of ``feature_names``."""
        mean_sql = "if(min(x) = max(x), min(x), avg(x))"
        std_sql = "if(min(x) = max(x) OR var_pop(x) = 0, 1, stddev_pop(x))"
        stats = _aggregate_per_feature(df, vector, feature_names, mean_sql, std_sql)
        return cls({name: FeatureScale(*stats.get(name, ())) for name in feature_names})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        return cls(
            {
                name: FeatureScale(**scale)
                for name, scale in read_json(spark, path).items()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(
            spark, path, {name: scale._asdict() for name, scale in self.scales.items()}
        )

    @property
    def features(self) -> list[str]:
        return list(self.scales)

    def fitted(self) -> "Scaler":
        """Return a scaler without the features that had no values during fitting."""
        return Scaler(
            {
                name: scale
                for name, scale in self.scales.items()
                if scale.mean is not None
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(name, *scale) for name, scale in self.scales.items()]
        return create_local_dataframe(
            spark, rows, "feature string, mean_value double, std_value double"
        )

    def scale(self, feature: str, value: Column) -> Column:
        return (value - lit(self.scales[feature].mean)) / lit(self.scales[feature].std)

    def restore(self, feature: str, scaled: Column) -> Column:
        return scaled * lit(self.scales[feature].std) + lit(self.scales[feature].mean)

    def scale_vector(self, values: Column) -> Column:
        """Standardise an array that holds all the features in order."""
        means, stds = self._arrays()
        return transform(values, lambda value, i: (value - means[i]) / stds[i])

    def restore_vector(self, scaled: Column) -> Column:
        means, stds = self._arrays()
        return transform(scaled, lambda value, i: value * stds[i] + means[i])

    def _arrays(self) -> tuple[Column, Column]:
        scales = self.scales.values()
        return double_array(scale.mean for scale in scales), double_array(
            scale.std for scale in scales
        )
