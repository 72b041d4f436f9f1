"""Batch serving: validate requests, quarantine the invalid ones, serve the rest and log the responses."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kerfwise.operators.layout import union_all
from kerfwise.plans.prediction_log import PredictionLog
from kerfwise.plans.services import Service, deduplicate_requests
from kerfwise.session import run_concurrently, scratch_space
from kerfwise.sources.batches import BatchTable


def open_request_table(spark: SparkSession, path: str) -> BatchTable:
    """Open a table of validated requests, partitioned by ``verdict`` (accepted or rejected)."""
    return BatchTable(spark, path, partition_by=["verdict"])


def validate_and_store_requests(
    service: Service | type[Service],
    requests_df: DataFrame,
    request_table: BatchTable,
    batch: int,
) -> DataFrame:
    """Deduplicate and validate the requests not yet in ``request_table``, then write them to it as ``batch``.

    Returns the written batch, including each request's ``verdict``.
    """
    validated_df = service.check(
        request_table.unseen(deduplicate_requests(requests_df), ["request_id"])
    )
    verdict = when(col("reject_reason").isNull(), "accepted").otherwise("rejected")
    return request_table.write(batch, validated_df.withColumn("verdict", verdict))


@dataclass(frozen=True)
class ServiceDesk:
    """Runs services and stores each one's ``requests`` and ``answers`` tables under ``folder/kind``.

    Every step writes a numbered batch, so a partially failed batch can be retried safely. A request is served only
    in the first batch that contains it, even if it arrives late or is redelivered.
    """

    spark: SparkSession
    folder: str
    services: Sequence[Service]
    log: PredictionLog | None = None

    def handle(self, requests_by_kind: Mapping[str, DataFrame], batch: int) -> None:
        """Process one batch, given a DataFrame of requests for each service kind."""

        def run_service(service: Service) -> DataFrame:
            requests_df = requests_by_kind[service.kind]
            validated_df = validate_and_store_requests(
                service, requests_df, self._ledger(service.kind), batch
            )
            accepted_df = validated_df.filter("verdict = 'accepted'").select(
                *requests_df.columns
            )
            return self._answers(service.kind).write(batch, service.answer(accepted_df))

        with scratch_space(self.spark):
            response_dfs = run_concurrently(
                self.spark,
                *(partial(run_service, service) for service in self.services),
            )
        if self.log:
            self.log.append(union_all(response_dfs))

    def answers(self, kind: str) -> DataFrame:
        return self._answers(kind).read()

    def rejected(self, kind: str) -> DataFrame:
        return self._ledger(kind).read().filter("verdict = 'rejected'")

    def outcomes(self, kind: str) -> DataFrame:
        """Return every request with either its response or its ``reject_reason``."""
        return union_all(
            [
                self.answers(kind),
                self.rejected(kind).select("request_id", "reject_reason"),
            ]
        )

    def _ledger(self, kind: str) -> BatchTable:
        return open_request_table(self.spark, f"{self.folder}/{kind}/requests")

    def _answers(self, kind: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{kind}/answers")
