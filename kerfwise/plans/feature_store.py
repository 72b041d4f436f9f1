"""Incrementally updated segment feature store that handles late-arriving samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from kerfwise.domain import RUN_KEY_COLUMNS
from kerfwise.operators.intervals import interval_join
from kerfwise.operators.layout import join_with_auto_broadcast, materialize
from kerfwise.operators.segments import Segmentation
from kerfwise.session import scratch_space
from kerfwise.sources.batches import BatchTable


class SegmentFeatureStore:
    """Stores segment features and all raw ``samples``, because slopes and spectra cannot be updated incrementally."""

    def __init__(self, spark: SparkSession, folder: str):
        self.samples = BatchTable(spark, f"{folder}/samples")
        self._features = BatchTable(spark, f"{folder}/features", key=["segment_id"])

    def merge(
        self, revision: int, new_samples: DataFrame, labels: DataFrame
    ) -> DataFrame:
        """Ingest ``new_samples`` as batch ``revision`` and recompute only the segments that contain them.

        Returns the valid recomputed segments with ``n_points`` and ``features``. Revisions must increase. The merge
        is idempotent: a retry completes an interrupted merge and is otherwise a no-op.
        """
        if self._features.has(revision):
            return self._features.read(revision)
        segments = labels.select("segment_id", *RUN_KEY_COLUMNS, "start_s", "end_s")
        sample_times = self.samples.write(revision, new_samples).select(
            *RUN_KEY_COLUMNS, "time_s"
        )
        with scratch_space(labels.sparkSession):
            affected_segments = materialize(
                interval_join(sample_times, segments, RUN_KEY_COLUMNS)
                .select(*segments.columns)
                .distinct()
            )
            segmentation = Segmentation.of(
                self._samples_near(affected_segments).filter(col("batch") <= revision),
                affected_segments,
            )
            return self._features.write(
                revision,
                segmentation.feature_vectors().select(
                    "segment_id", "n_points", "features"
                ),
            )

    def read(self) -> DataFrame:
        """Return each valid segment's latest ``features`` and the ``revision`` that last updated them."""
        return self._features.latest().selectExpr(
            "segment_id", "features", "int(batch) AS revision"
        )

    def _samples_near(self, segments: DataFrame) -> DataFrame:
        """Read the stored samples for these segments' runs. Range filters on run key and time enable file skipping."""
        samples = self.samples.read()
        bound_cols = {
            **{name: (name, name) for name in RUN_KEY_COLUMNS},
            "time_s": ("start_s", "end_s"),
        }
        ranges = segments.agg(
            *(struct(F.min(low), F.max(high)) for low, high in bound_cols.values())
        ).first()
        for name, (low, high) in zip(bound_cols, ranges):
            samples = samples.filter(col(name).between(low, high))
        return join_with_auto_broadcast(
            samples, segments.select(*RUN_KEY_COLUMNS), RUN_KEY_COLUMNS, "left_semi"
        )
