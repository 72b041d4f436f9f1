"""Append-only log of every prediction served, and queries over it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, count, expr

from kerfwise.functions.text import iso_second
from kerfwise.operators.ranking import add_row_numbers, top_rows
from kerfwise.session import scratch_space
from kerfwise.sources.batches import BatchTable

COLUMNS = ("log_id", "ts", "kind", "input_summary", "result_text", "confidence")
MAX_LISTED_RECORDS = 500


class PredictionLog:
    """Prediction log stored at ``path`` and created on first use. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path)

    def read(self) -> DataFrame:
        """Return all log records, including their ``request_id`` where known."""
        return self._table.read().drop("batch")

    def adopt(self, history: DataFrame) -> None:
        """Initialise the log with historical records. This is a no-op if the log is already initialised."""
        self._table.write(0, history.selectExpr(*COLUMNS, "bigint(NULL) AS request_id"))

    def append(self, predictions: DataFrame) -> None:
        """Append predictions that are not yet logged, continuing the ``log_id`` sequence in arrival order.

        ``predictions`` must have ``kind``, ``request_id``, ``received_at`` and the three display columns. Retries are
        idempotent because already logged requests are skipped and each batch is committed atomically.
        """
        request_key = ["request_id", "kind"]
        last_batch = self._table.last_batch()
        is_first_batch = last_batch is None
        last_id = (
            0
            if is_first_batch
            else self._table.read(last_batch)
            .selectExpr("nvl(max(log_id), 0)")
            .first()[0]
        )
        records = predictions.select(
            *request_key, "received_at", "input_summary", "result_text", "confidence"
        )
        with scratch_space(predictions.sparkSession):
            new_records = add_row_numbers(
                self._table.unseen(records, request_key),
                ["received_at", "request_id", "kind"],
            )
            if is_first_batch or not new_records.isEmpty():
                metadata_cols = {
                    "log_id": col("row_no") + last_id,
                    "ts": iso_second(col("received_at")),
                }
                batch_df = new_records.withColumns(metadata_cols).select(
                    *COLUMNS, "request_id"
                )
                self._table.write(0 if is_first_batch else last_batch + 1, batch_df)


def get_latest_records(log_df: DataFrame, limit: int = 50) -> DataFrame:
    """Return up to ``limit`` records with the highest ``log_id``, ranked by ``recency`` (1 is the newest)."""
    if not 1 <= limit <= MAX_LISTED_RECORDS:
        raise ValueError(
            f"the limit must be between 1 and {MAX_LISTED_RECORDS}, got {limit}"
        )
    return top_rows(log_df, bitwise_not("log_id"), limit, "recency").select(
        "log_id", "recency", *COLUMNS[1:]
    )


def summarize_latest(log_df: DataFrame, limit: int = 100) -> DataFrame:
    """Count the latest records by ``kind``, adding the overall totals and the newest record's timestamp to each row."""
    counts_by_kind = (
        get_latest_records(log_df, limit)
        .groupBy("kind")
        .agg(count("*").alias("records"), expr("max(struct(log_id, ts)) AS newest"))
    )
    summary_df = counts_by_kind.selectExpr(
        "collect_list(struct(kind, records)) AS counts",
        "sum(records) AS total_records",
        "count(*) AS kinds",
        "left(max(newest).ts, 19) AS newest_ts",
    )
    return summary_df.selectExpr(
        "inline(counts)", "total_records", "kinds", "newest_ts"
    )
