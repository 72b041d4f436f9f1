"""Queries that validate, encode, score and log requests in batch."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode_outer

from kerfwise.functions.text import string_array
from kerfwise.operators.layout import materialize, union_all
from kerfwise.operators.splits import held_out
from kerfwise.plans.life_table import INPUT_COLUMNS
from kerfwise.plans.prediction_log import (
    PredictionLog,
    get_latest_records,
    summarize_latest,
)
from kerfwise.plans.segment_matrix import CUT_SETTINGS, segment_archives
from kerfwise.plans.services import (
    SERVICES,
    DiagnosisService,
    LifeService,
    Service,
    StatusService,
    deduplicate_requests,
)
from kerfwise.plans.serving import (
    ServiceDesk,
    open_request_table,
    validate_and_store_requests,
)
from kerfwise.plans.training import TrainingTask
from kerfwise.queries.matrices import load_machine_scaler, segment_dataset
from kerfwise.queries.models import saved_model
from kerfwise.queries.process import life_dataset, load_process_scaler
from kerfwise.session import run_concurrently, new_folder
from kerfwise.sources.tables import read_table

# Symptom sent to the diagnosis service in the acceptance test: a chipped cutting edge.
SAMPLE_SYMPTOM = "刀具崩刃"


def status_service(spark: SparkSession, tables: str) -> StatusService:
    return StatusService(saved_model(segment_dataset(spark, tables).problem()))


def life_service(spark: SparkSession, tables: str) -> LifeService:
    return LifeService(saved_model(life_dataset(spark, tables).problem()))


def diagnosis_service(spark: SparkSession, tables: str) -> DiagnosisService:
    return DiagnosisService(read_table(spark, tables, "knowledge_entries"))


def _run_service(
    spark: SparkSession, tables: str, service: Service, log: PredictionLog | None = None
) -> ServiceDesk:
    folder = new_folder(spark, "service")
    runner = ServiceDesk(
        spark, folder, [service], log or PredictionLog(spark, f"{folder}/log")
    )
    runner.handle({service.kind: read_table(spark, tables, service.table)}, batch=0)
    return runner


def _get_accepted_requests(
    spark: SparkSession, tables: str, service: Service | type[Service]
) -> DataFrame:
    return service.accepted(
        deduplicate_requests(read_table(spark, tables, service.table))
    )


def validate_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the requests for all three services. Returns each request with its rejection reason, if any."""

    def validate_for_service(service: type[Service]) -> DataFrame:
        request_table = open_request_table(spark, new_folder(spark, "requests"))
        stored_df = validate_and_store_requests(
            service, read_table(spark, tables, service.table), request_table, batch=0
        )
        return stored_df.select(
            lit(service.kind).alias("kind"),
            "request_id",
            "reject_reason",
            "missing_name",
        )

    return union_all(
        run_concurrently(
            spark, *(partial(validate_for_service, service) for service in SERVICES)
        )
    )


def encode_status_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each accepted condition request as standardised classifier inputs, in training feature order."""
    scaler = load_machine_scaler(spark, tables)
    encoded_df = StatusService.encode(
        _get_accepted_requests(spark, tables, StatusService), scaler
    )
    long_df = encoded_df.select(
        "request_id", posexplode_outer("inputs").alias("position", "input_value")
    )
    feature = string_array([*CUT_SETTINGS, *scaler.features])[col("position")]
    return long_df.select(
        "request_id",
        expr("position + 1 AS input_no"),
        feature.alias("feature"),
        "input_value",
    )


def encode_life_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each accepted remaining-life request as the regressor's nine inputs, scaled as in training."""
    encoded_df = LifeService.encode(
        _get_accepted_requests(spark, tables, LifeService),
        load_process_scaler(spark, tables),
    )
    return encoded_df.select("request_id", *INPUT_COLUMNS.values())


def score_status_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Validate, score and log the condition requests. Returns each request's prediction or rejection reason."""
    outcomes = _run_service(spark, tables, status_service(spark, tables)).outcomes(
        StatusService.kind
    )
    return outcomes.select(
        "request_id",
        "reject_reason",
        "label",
        "label_name",
        "confidence",
        "probabilities",
    )


def score_life_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Validate, score and log the remaining-life requests. Returns each request's prediction or rejection reason."""
    outcomes = _run_service(spark, tables, life_service(spark, tables)).outcomes(
        LifeService.kind
    )
    return outcomes.select(
        "request_id", "reject_reason", "rul", "warning", "life_fraction"
    )


def diagnose_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Validate, process and log the diagnosis requests. Returns the top knowledge base matches for each symptom."""
    responses = _run_service(spark, tables, diagnosis_service(spark, tables)).answers(
        DiagnosisService.kind
    )
    return responses.selectExpr("request_id", "inline(hits)")


def advise_flagged_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each accepted condition request and add likely causes and solutions for anomalies and defects."""
    loaders = status_service, diagnosis_service
    status, diagnosis = run_concurrently(
        spark, *(partial(load, spark, tables) for load in loaders)
    )
    recommendations = diagnosis.advise(
        status.answer(_get_accepted_requests(spark, tables, status))
    )
    hit_exprs = (
        "hits.entry_id AS entry_ids",
        "hits.cause AS causes",
        "hits.solution AS solutions",
    )
    return recommendations.selectExpr("request_id", "label", *hit_exprs)


def classify_archive_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Classify segments directly from newly delivered archive files using the saved model."""
    archive_files = read_table(spark, tables, "archive_files")
    service, segmentation = run_concurrently(
        spark,
        lambda: status_service(spark, tables),
        lambda: segment_archives(archive_files, False),
    )
    return service.classify_segments(segmentation).select(
        "file_id", "line_no", "label", "predicted", "confidence"
    )


def replay_test_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Check for training-serving skew by classifying each test segment both directly and as a raw request."""
    dataset = segment_dataset(spark, tables, "by_machine")
    task = dataset.problem()
    service = StatusService(saved_model(task))
    requests = materialize(dataset.test_requests())
    served_df = service.answer(service.accepted(requests)).selectExpr(
        "request_id AS segment_id", "label AS served_label"
    )
    direct_df = service.model.predict(held_out(task.rows))
    return direct_df.join(served_df, "segment_id", "left").selectExpr(
        "segment_id",
        "label",
        "served_label IS NOT NULL AS accepted",
        "predicted AS direct_label",
        "served_label",
    )


def service_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Run the acceptance test: submit both models' test rows and one diagnosis, then match responses to the log."""

    def prepare_and_train(prepare_dataset: Callable) -> tuple:
        dataset = prepare_dataset(spark, tables)
        return dataset, saved_model(dataset.problem())

    # Boosting runs many short scans in sequence, so start it as soon as its own dataset is ready.
    steps = (
        partial(prepare_and_train, segment_dataset),
        partial(prepare_and_train, life_dataset),
        partial(diagnosis_service, spark, tables),
    )
    *dataset_model_pairs, diagnosis = run_concurrently(spark, *steps)
    datasets, (status_model, life_model) = zip(*dataset_model_pairs)
    log = PredictionLog(spark, new_folder(spark, "log"))
    runner = ServiceDesk(
        spark,
        new_folder(spark, "service"),
        [StatusService(status_model), LifeService(life_model)],
        log,
    )
    runner.handle(
        {
            service.kind: dataset.test_requests()
            for service, dataset in zip(runner.services, datasets)
        },
        batch=0,
    )
    diagnosis.ask(SAMPLE_SYMPTOM, log=log)

    def join_logged_predictions(service: Service, task: TrainingTask) -> DataFrame:
        (key,), target_expr = task.key, f"double({task.target})"
        served_df = runner.answers(service.kind).selectExpr(
            "kind", "request_id", f"{target_expr} AS served_value"
        )
        logged_df = served_df.join(
            log.read(), ["kind", "request_id"]
        ).withColumnRenamed("request_id", "source_id")
        source_df = task.rows.selectExpr(
            f"{key} AS source_id", "split", f"{target_expr} AS true_value"
        )
        return source_df.withColumn("kind", lit(service.kind)).join(
            logged_df, ["kind", "source_id"], "left"
        )

    diagnosis_df = (
        log.read()
        .filter(col("kind") == DiagnosisService.kind)
        .withColumn("source_id", lit(0))
    )
    combined_df = union_all(
        [
            *map(
                join_logged_predictions,
                runner.services,
                (dataset.problem() for dataset in datasets),
            ),
            diagnosis_df,
        ]
    )
    log_columns = "log_id", "result_text", "confidence"
    return combined_df.select(
        "kind", "source_id", "split", "true_value", "served_value", *log_columns
    )


def status_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Return two test segments per condition as example requests, with their true label."""
    examples = segment_dataset(spark, tables, "by_machine").examples()
    return examples.select(
        "label",
        "example_no",
        "label_name",
        "segment_id",
        "run_name",
        "direction",
        "params",
        "signals",
    )


def life_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Return five test readings as example requests, with their true remaining life."""
    return life_dataset(spark, tables).examples()


def prediction_log_append(spark: SparkSession, tables: str) -> DataFrame:
    """Append the diagnosis responses to a copy of the existing prediction log and read it back."""
    log = PredictionLog(spark, new_folder(spark, "log"))
    log.adopt(read_table(spark, tables, "prediction_log"))
    _run_service(spark, tables, diagnosis_service(spark, tables), log)
    return log.read().drop("request_id")


def history_latest(spark: SparkSession, tables: str, limit: int = 50) -> DataFrame:
    """Return the latest ``limit`` records from the prediction log."""
    return get_latest_records(read_table(spark, tables, "prediction_log"), limit)


def history_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the latest 100 log records by kind, including the most recent timestamp."""
    return summarize_latest(read_table(spark, tables, "prediction_log"))
