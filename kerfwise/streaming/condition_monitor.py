"""Predict each cut's condition from streaming samples, updating the prediction as more samples arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerfwise.learning.model import Model
from kerfwise.plans.feature_store import SegmentFeatureStore
from kerfwise.plans.segment_matrix import encode_cut_settings, segment_inputs
from kerfwise.sources.batches import BatchTable
from kerfwise.streaming.runner import start_stream


class ConditionMonitor:
    """Scores the segments in ``labels_df`` with a condition classifier, storing its tables under ``state_dir``.

    Slopes and spectra depend on the order of all of a cut's samples, and samples can arrive arbitrarily late. Samples
    are therefore stored in a table rather than a state store, and only the cuts affected by a batch are rescored.
    """

    def __init__(self, model: Model, labels_df: DataFrame, state_dir: str):
        self._model = model
        self._labels = labels_df
        self._folder = state_dir
        self._features = SegmentFeatureStore(labels_df.sparkSession, state_dir)
        self._verdicts = BatchTable(
            labels_df.sparkSession, f"{state_dir}/verdicts", key=["segment_id"]
        )

    def start(self, samples_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume monitoring a stream of samples. If ``every`` is set, keep running at that interval."""
        return start_stream(
            samples_df, self._judge, self._folder, every, kept_in=self._features.samples
        )

    def read(self) -> DataFrame:
        """Return the latest ``n_points``, ``predicted`` condition and ``confidence`` for each usable segment."""
        return self._verdicts.latest().drop("batch")

    def _judge(self, batch_id: int, samples_df: DataFrame) -> None:
        updated_features_df = self._features.merge(batch_id, samples_df, self._labels)
        cuts_df = updated_features_df.join(
            encode_cut_settings(self._labels), "segment_id"
        )
        inputs_df = cuts_df.select(
            "segment_id", "n_points", segment_inputs(self._model.scaler).alias("inputs")
        )
        self._verdicts.write(
            batch_id, self._model.predict(inputs_df).drop("probabilities")
        )
