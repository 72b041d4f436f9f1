"""A trained model bundled with its serving metadata: the scaler, ordered feature names and class labels."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, lit, map_from_arrays

from kerfwise.learning.boosting import BoostedTrees, BoostingLearner, BoostingSettings
from kerfwise.learning.forest import Forest, ForestLearner, ForestSettings
from kerfwise.learning.interfaces import Learner, Predictor
from kerfwise.learning.network import Network, NetworkLearner, NetworkSettings
from kerfwise.learning.pool import Pool, scores_to_prediction, to_single_precision
from kerfwise.operators.scaling import Scaler
from kerfwise.session import ship_package
from kerfwise.sources.files import read_json, write_json


class ModelKind(NamedTuple):
    settings: type
    learner: Callable[[Pool, int], Learner]
    predictor: type[Predictor]


KINDS = {
    "forest": ModelKind(ForestSettings, ForestLearner, Forest),
    "boosting": ModelKind(BoostingSettings, BoostingLearner, BoostedTrees),
    "network": ModelKind(NetworkSettings, NetworkLearner, Network),
}


@dataclass(frozen=True)
class Model:
    """A classifier if ``classes`` is non-empty, otherwise a regressor. ``inputs`` lists the feature names in order."""

    kind: str
    settings: Any
    seed: int
    inputs: Sequence[str]
    classes: Sequence[int]
    scaler: Scaler
    predictor: Predictor

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the ``inputs`` array column with a ``predicted`` column.

        Classifiers also add ``confidence`` and a ``probabilities`` map keyed by label.
        """
        ship_package(df.sparkSession)
        scores = col("scores")
        output_columns = {"predicted": scores_to_prediction(scores, self.classes)}
        if self.classes:
            probabilities = map_from_arrays(lit(list(self.classes)), scores)
            output_columns |= {
                "confidence": array_max(scores),
                "probabilities": probabilities,
            }
        scored_df = self.predictor.score(
            df.withColumn("inputs", to_single_precision("inputs"))
        )
        return scored_df.withColumns(output_columns).drop("inputs", "scores")

    def importances(self) -> list[tuple[str, float]]:
        """Return each feature's share of the total split gain in descending order, or an empty list for a network."""
        gains = self.predictor.gains()
        if gains is None:
            return []
        normalized_gains = (
            (gains / gains.sum()).tolist()
            if gains.any()
            else [1 / len(gains)] * len(gains)
        )
        return sorted(zip(self.inputs, normalized_gains), key=lambda item: -item[1])

    def save(self, spark: SparkSession, path: str) -> "Model":
        """Save the model to ``path``, replacing any existing one, and return a copy that needs no intermediate tables.

        Artifacts are written to a new version directory, and ``model.json`` is updated to point to it last. An
        interrupted save therefore leaves the previous version intact, and services still using it are unaffected.
        """
        version = f"version-{uuid.uuid4().hex}"
        predictor = self.predictor.save(spark, f"{path}/{version}")
        self.scaler.save(spark, f"{path}/{version}/scaler.json")
        metadata = {
            "kind": self.kind,
            "settings": asdict(self.settings),
            "seed": self.seed,
            "version": version,
        }
        write_json(
            spark,
            f"{path}/model.json",
            {**metadata, "inputs": self.inputs, "classes": self.classes},
        )
        return replace(self, predictor=predictor)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        metadata = read_json(spark, f"{path}/model.json")
        kind = KINDS[metadata["kind"]]
        version_path = f"{path}/{metadata.pop('version')}"
        metadata["settings"] = kind.settings(**metadata["settings"])
        scaler = Scaler.load(spark, f"{version_path}/scaler.json")
        return cls(
            **metadata,
            scaler=scaler,
            predictor=kind.predictor.load(spark, version_path),
        )
