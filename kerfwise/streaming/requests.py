"""Run all services in one streaming query that validates, answers and logs requests as they arrive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from kerfwise.operators.layout import union_all
from kerfwise.plans.serving import ServiceDesk
from kerfwise.streaming.runner import start_stream


def serve_requests(
    runner: ServiceDesk, streams: Mapping[str, DataFrame], every: str | None = None
) -> StreamingQuery:
    """Serve a stream for each of the runner's request kinds, in a single query so that the log has one writer.

    Duplicate requests can arrive arbitrarily late, so no watermark could bound the deduplication state. The query is
    therefore stateless, and the runner deduplicates against its stored requests.
    """

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        requests_by_kind = {
            kind: batch_df.filter(col("kind") == kind).select(*df.columns)
            for kind, df in streams.items()
        }
        runner.handle(requests_by_kind, batch_id)

    requests_df = union_all(
        df.withColumn("kind", lit(kind)) for kind, df in streams.items()
    )
    return start_stream(requests_df, process_batch, runner.folder, every)
