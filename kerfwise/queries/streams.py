"""Streaming jobs that process all available input and return their persisted output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerfwise.plans.prediction_log import PredictionLog
from kerfwise.plans.services import (
    DiagnosisService,
    LifeService,
    Service,
    StatusService,
)
from kerfwise.plans.serving import ServiceDesk
from kerfwise.queries.matrices import segment_dataset
from kerfwise.queries.models import saved_model
from kerfwise.queries.requests import diagnosis_service, life_service, status_service
from kerfwise.session import run_concurrently, new_folder
from kerfwise.sources.tables import read_stream, read_table
from kerfwise.streaming.archive_ingest import ArchiveIngest
from kerfwise.streaming.condition_monitor import ConditionMonitor
from kerfwise.streaming.requests import serve_requests
from kerfwise.streaming.summaries import running_log_totals, running_segment_stats


def _run_streaming_services(
    spark: SparkSession,
    tables: str,
    *loaders: Callable[[SparkSession, str], Service],
    log: PredictionLog | None = None
) -> ServiceDesk:
    services = run_concurrently(
        spark, *(partial(loader, spark, tables) for loader in loaders)
    )
    runner = ServiceDesk(spark, new_folder(spark, "service"), services, log)
    streams = {
        service.kind: read_stream(spark, tables, service.table) for service in services
    }
    serve_requests(runner, streams).awaitTermination()
    return runner


def stream_status_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each incoming condition request exactly once."""
    responses = _run_streaming_services(spark, tables, status_service).answers(
        StatusService.kind
    )
    return responses.select("request_id", "label", "label_name", "confidence")


def stream_life_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate remaining useful life for incoming requests, emitting each warning exactly once."""
    return (
        _run_streaming_services(spark, tables, life_service)
        .answers(LifeService.kind)
        .select("request_id", "rul", "warning")
    )


def stream_diagnosis(spark: SparkSession, tables: str) -> DataFrame:
    """Match each incoming symptom query against the knowledge base exactly once."""
    responses = _run_streaming_services(spark, tables, diagnosis_service).answers(
        DiagnosisService.kind
    )
    return responses.selectExpr("request_id", "inline(hits)").select(
        "request_id", "hit_rank", "entry_id", "similarity"
    )


def stream_request_service(spark: SparkSession, tables: str) -> DataFrame:
    """Serve all three request streams and return the resulting prediction log."""
    log = PredictionLog(spark, new_folder(spark, "log"))
    _run_streaming_services(
        spark, tables, status_service, life_service, diagnosis_service, log=log
    )
    return log.read().select(
        "kind",
        "request_id",
        "log_id",
        "ts",
        "input_summary",
        "result_text",
        "confidence",
    )


def stream_segment_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain running statistics per segment and channel over the sample stream."""
    samples = read_stream(spark, tables, "signal_samples")
    labels = read_table(spark, tables, "cut_labels")
    summary = running_segment_stats(samples, labels, new_folder(spark, "stats"))
    summary.start().awaitTermination()
    return summary.read()


def stream_condition_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Score each cut with the saved classifier as its samples arrive, and return the final predictions."""
    dataset = segment_dataset(spark, tables)
    labels = read_table(spark, tables, "cut_labels")
    monitor = ConditionMonitor(
        saved_model(dataset.problem()), labels, new_folder(spark, "monitor")
    )
    monitor.start(read_stream(spark, tables, "signal_samples")).awaitTermination()
    predictions = monitor.read().join(dataset.matrix, "segment_id")
    return predictions.select(
        "segment_id", "n_points", "label", "split", "predicted", "confidence"
    )


def stream_history_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain the log record count and latest record per day and request kind."""
    summary = running_log_totals(
        read_stream(spark, tables, "prediction_log"), new_folder(spark, "totals")
    )
    summary.start().awaitTermination()
    return summary.read()


def stream_archive_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Pair incoming run files and maintain counts of usable and skipped cuts per run."""
    ingest = ArchiveIngest(spark, new_folder(spark, "ingest"))
    ingest.start(read_stream(spark, tables, "archive_files")).awaitTermination()
    return ingest.read()
