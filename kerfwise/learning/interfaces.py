"""Model interfaces. To add a model type, implement both protocols and register them in ``model.KINDS``."""

from collections.abc import Sequence
from typing import Any, Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kerfwise.learning.pool import Pool


class Predictor(Protocol):
    """The fitted part of a model."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``scores`` array column computed from ``inputs``: a regression estimate or class probabilities."""

    def gains(self) -> np.ndarray | None:
        """Return the total split gain per feature, or None if the model does not use splits."""

    def save(self, spark: SparkSession, path: str) -> "Predictor":
        """Save to a new directory at ``path`` and return a predictor that depends on no files outside it."""

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Predictor":
        """Load a saved predictor. The training data is not required."""


class Learner(Protocol):
    """Fits one model type to a training pool, with any hyperparameter settings."""

    pool: Pool
    seed: int

    def fit(self, settings: Any) -> Predictor:
        """Fit a predictor on the entire training pool."""

    def fold_scores(self, candidates: Sequence[Any]) -> list[list[float]]:
        """Cross-validate each candidate and return its macro-F1 or mean absolute error on each held-out fold."""

    def out_of_fold(self, candidates: Sequence[Any]) -> DataFrame:
        """Return out-of-fold ``scores`` for each ``candidate`` index and row ``id``."""
