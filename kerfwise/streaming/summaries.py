"""Incrementally updated streaming aggregates. Late data is always included, so there is no watermark."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, substring
from pyspark.sql.streaming import StreamingQuery

from kerfwise.domain import RUN_KEY_COLUMNS
from kerfwise.operators.intervals import TimeGrid
from kerfwise.operators.segments import compute_channel_stats
from kerfwise.sources.batches import BatchTable
from kerfwise.streaming.runner import start_upsert_stream


@dataclass(frozen=True)
class RunningSummary:
    """A streaming aggregate stored in ``folder``. Each micro-batch upserts only the rows it changed."""

    aggregate: DataFrame
    key: Sequence[str]
    folder: str

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. If ``every`` is set, keep running at that interval."""
        return start_upsert_stream(self.aggregate, self._table, self.folder, every)

    def read(self) -> DataFrame:
        """Return the summary as of the last committed batch."""
        return self._table.latest().drop("batch")

    @property
    def _table(self) -> BatchTable:
        return BatchTable(self.aggregate.sparkSession, f"{self.folder}/table", self.key)


def running_segment_stats(
    samples_df: DataFrame, labels_df: DataFrame, state_dir: str
) -> RunningSummary:
    """Aggregate a stream of samples into per-channel summary statistics for each segment in ``labels_df``."""
    matched_df = TimeGrid.fit(labels_df, RUN_KEY_COLUMNS).join_stream(
        samples_df, labels_df.select("segment_id", *RUN_KEY_COLUMNS, "start_s", "end_s")
    )
    return RunningSummary(
        compute_channel_stats(matched_df, ["segment_id"]),
        ["segment_id", "channel"],
        state_dir,
    )


def running_log_totals(log_df: DataFrame, state_dir: str) -> RunningSummary:
    """Aggregate a log stream into the record count and the latest record's ID and timestamp per day and kind."""
    totals_df = log_df.groupBy(substring("ts", 1, 10).alias("log_day"), "kind").agg(
        count("*").alias("records"),
        F.max("log_id").alias("newest_log_id"),
        max_by("ts", "log_id").alias("newest_ts"),
    )
    return RunningSummary(totals_df, ["log_day", "kind"], state_dir)
