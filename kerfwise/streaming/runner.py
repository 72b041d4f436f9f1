"""Start streaming queries that process each micro-batch as a regular table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerfwise.session import new_folder, scratch_space
from kerfwise.sources.batches import BatchTable


def start_stream(
    stream_df: DataFrame,
    handler: Callable[[int, DataFrame], object],
    state_dir: str,
    every: str | None = None,
    kept_in: BatchTable | None = None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch's ID and DataFrame, checkpointing under ``state_dir``.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without it, the query stops once it has caught up.
    After a failure Spark replays the last batch with the same ID, so ``handler`` must be idempotent.
    If ``kept_in`` is set, new batches are written directly to that table, avoiding a temporary copy.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch as a table in the main session, so its size is known and ``handler`` can reread it.
        with scratch_space(spark):
            if kept_in and not kept_in.has(batch_id):
                stored_df = kept_in.write(batch_id, batch_df).select(*batch_df.columns)
            else:
                staging_path = new_folder(spark, "batch")
                batch_df.write.parquet(staging_path)
                stored_df = spark.read.schema(batch_df.schema).parquet(staging_path)
            handler(batch_id, stored_df)

    return (
        _build_stream_writer(stream_df, state_dir, every)
        .foreachBatch(process_batch)
        .start()
    )


def start_upsert_stream(
    aggregate_df: DataFrame, table: BatchTable, state_dir: str, every: str | None = None
) -> StreamingQuery:
    """Like :func:`start_stream`, but upsert each micro-batch's updated aggregate rows directly into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # This replayed batch is already written, but Spark commits the aggregation state only if it is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.write(batch_id, batch_df)

    return (
        _build_stream_writer(aggregate_df, state_dir, every)
        .outputMode("update")
        .foreachBatch(upsert_batch)
        .start()
    )


def _build_stream_writer(
    stream_df: DataFrame, state_dir: str, every: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{state_dir}/checkpoint"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
