"""Schemas and readers for the input tables. Table ``name`` is stored as the file or directory ``name.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from kerfwise.domain import CHANNELS, MEASUREMENTS, PARAMETERS, REQUEST_MEASUREMENTS


def _columns_ddl(columns: Iterable[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in columns)


_REQUEST_BASE_SCHEMA = "request_id bigint, received_at timestamp_ntz"

SCHEMAS = {
    "signal_samples": f"sample_id bigint, machine string, dataset string, time_s double, {_columns_ddl(CHANNELS, 'string')}",
    "cut_labels": (
        "segment_id bigint, machine string, dataset string, start_s double, end_s double, label int, "
        f"direction string, {_columns_ddl(PARAMETERS, 'string')}, tool string, workpiece string"
    ),
    "machines": "machine string, site string, built_year int",
    "archive_files": "file_id bigint, archive_name string, file_path string, body string",
    "archive_zips": "zip_id bigint, archive_name string, content binary",
    "process_readings": (
        f"udi bigint, product_id string, product_type string, {_columns_ddl(MEASUREMENTS, 'double')}, machine_failure int"
    ),
    "status_requests": f"{_REQUEST_BASE_SCHEMA}, direction string, params map<string,double>, signals map<string,double>",
    "life_requests": f"{_REQUEST_BASE_SCHEMA}, product_type string, {_columns_ddl(REQUEST_MEASUREMENTS, 'double')}",
    "diagnosis_requests": f"{_REQUEST_BASE_SCHEMA}, query_text string, top_k int",
    "knowledge_entries": "entry_id string, status string, keywords string, cause string, solution string",
    "prediction_log": (
        "log_id bigint, ts string, kind string, input_summary string, result_text string, confidence double"
    ),
    "model_outcomes": (
        "outcome_id bigint, model_name string, true_label int, predicted_label int, "
        "true_rul double, predicted_rul double"
    ),
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read the table as a stream. Files added later are picked up in new micro-batches."""
    # The file source accepts a single file only as a glob pattern, hence the braces.
    glob_pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(glob_pattern)
    )
