"""Ingest run files as they arrive, in any order, and maintain a count of usable cuts per run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr
from pyspark.sql.streaming import StreamingQuery

from kerfwise.domain import RUN_KEY_COLUMNS
from kerfwise.operators.layout import join_with_auto_broadcast, materialize
from kerfwise.operators.segments import MIN_SAMPLES, Segmentation
from kerfwise.session import run_concurrently
from kerfwise.sources.archives import pair_files, read_label_files, read_signal_files
from kerfwise.sources.batches import BatchTable
from kerfwise.streaming.runner import start_stream

_COUNT_CONDITIONS = {
    "usable": f"label IS NOT NULL AND n_points >= {MIN_SAMPLES}",
    "skipped": f"label IS NOT NULL AND n_points < {MIN_SAMPLES}",
    "bad_labels": "label IS NULL",
}


class ArchiveIngest:
    """A streaming archive ingestion job that stores its state in tables under ``state_dir``.

    Each file is parsed once, on arrival. Its timestamps or intervals are staged in a table until the matching label
    or signal file arrives, which can be arbitrarily late. A file may be far too large for a state store value.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self._spark, self._folder = spark, state_dir
        self._files, self._times, self._intervals = (
            BatchTable(spark, f"{state_dir}/{name}")
            for name in ("files", "times", "intervals")
        )
        self._runs = BatchTable(
            spark, f"{state_dir}/runs", key=["archive_name", "file_path"]
        )

    def start(self, members_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume ingesting a stream of archive members. If ``every`` is set, keep running at that interval."""
        return start_stream(members_df, self._take_in, self._folder, every)

    def read(self) -> DataFrame:
        """Return one row per file pair, with counts of ``usable`` cuts, ``skipped`` cuts and ``bad_labels``."""
        latest_df = self._runs.latest()
        return latest_df.select(
            "label_file_id", "signal_file_id", *RUN_KEY_COLUMNS, *_COUNT_CONDITIONS
        )

    def _take_in(self, batch_id: int, members_df: DataFrame) -> None:
        interval_columns = ["file_id", "line_no", "start_s", "end_s", "label"]
        new_files_df, _, _ = run_concurrently(
            self._spark,
            lambda: self._files.write(
                batch_id, members_df.select("file_id", "archive_name", "file_path")
            ),
            lambda: self._times.write(
                batch_id,
                read_signal_files(members_df).selectExpr(
                    "file_id signal_file_id", "time_s"
                ),
            ),
            lambda: self._intervals.write(
                batch_id, read_label_files(members_df).select(*interval_columns)
            ),
        )
        archive_files_df = self._files.read().join(
            new_files_df.select("archive_name").distinct(), "archive_name", "left_semi"
        )
        pairs_df = pair_files(archive_files_df).withColumn(
            "file_id", explode(array("label_file_id", "signal_file_id"))
        )
        changed_pairs_df = materialize(
            pairs_df.join(new_files_df, "file_id", "left_semi")
            .drop("file_id")
            .distinct()
        )
        counts_df = changed_pairs_df.join(
            self._count_cuts(changed_pairs_df), "label_file_id", "left"
        )
        self._runs.write(batch_id, counts_df.fillna(0, list(_COUNT_CONDITIONS)))

    def _count_cuts(self, pairs_df: DataFrame) -> DataFrame:
        """Count the cuts for the given file pairs, reading only the batches that contain their files."""
        file_ids_df = pairs_df.select(
            explode(array("label_file_id", "signal_file_id")).alias("file_id")
        )
        batch_rows = (
            self._files.read()
            .join(file_ids_df, "file_id", "left_semi")
            .select("batch")
            .distinct()
            .collect()
        )
        batch_filter = col("batch").isin([row.batch for row in batch_rows])
        times_df = join_with_auto_broadcast(
            self._times.read().filter(batch_filter),
            pairs_df,
            ["signal_file_id"],
            "left_semi",
        )
        intervals_df = (
            self._intervals.read()
            .filter(batch_filter)
            .withColumnRenamed("file_id", "label_file_id")
        )
        paired_intervals_df = join_with_auto_broadcast(
            intervals_df, pairs_df, ["label_file_id"]
        )
        segmentation = Segmentation.of(
            times_df,
            paired_intervals_df,
            ["label_file_id", "line_no"],
            ["signal_file_id"],
        )
        count_exprs = (
            expr(f"count_if({condition}) AS {name}")
            for name, condition in _COUNT_CONDITIONS.items()
        )
        return segmentation.segments.groupBy("label_file_id").agg(*count_exprs)
