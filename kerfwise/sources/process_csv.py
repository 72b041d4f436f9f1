"""Read and write the process readings table as CSV files with headers."""

import csv
import io
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from kerfwise.domain import MEASUREMENTS
from kerfwise.operators.cleaning import fill_missing
from kerfwise.operators.layout import (
    collect_bounded,
    join_with_auto_broadcast,
    materialize,
    union_all,
)
from kerfwise.session import ship_package
from kerfwise.sources.csv_files import csv_reader, has_multi_line_records, write_csv
from kerfwise.sources.files import list_data_files, open_file
from kerfwise.sources.tables import SCHEMAS

# Maps internal column names to CSV header names.
HEADERS = {
    "udi": "UDI",
    "product_id": "Product ID",
    "product_type": "Type",
    "air_temp_k": "Air temperature [K]",
    "process_temp_k": "Process temperature [K]",
    "speed_rpm": "Rotational speed [rpm]",
    "torque_nm": "Torque [Nm]",
    "wear_min": "Tool wear [min]",
    "machine_failure": "Machine failure",
}


def write_process_csv(readings_df: DataFrame, path: str) -> bool:
    """Export the readings to the new directory ``path`` and return whether any record spans multiple lines."""
    return write_csv(readings_df.select(*HEADERS).toDF(*HEADERS.values()), path)


def read_process_csv(
    spark: SparkSession, path: str, multi_line: bool | None = None
) -> DataFrame:
    """Read the CSV files at or under ``path``, allowing any column order and ignoring extra columns.

    Files missing a required column are rejected before any row is read. Empty strings and non-finite numbers
    become null. Large files are split across tasks unless a record spans multiple lines; if ``multi_line`` is
    ``None``, an extra scan detects this.
    """
    required_fields = dict(
        zip(HEADERS.values(), StructType.fromDDL(SCHEMAS["process_readings"]))
    )
    headers_df = _read_header_lines(spark, path)
    schemas = {}
    for header, uri in sorted(
        collect_bounded(headers_df.groupBy("line").agg(F.min("uri")))
    ):
        columns = next(csv.reader([header]))
        if missing := [name for name in required_fields if name not in columns]:
            raise ValueError(f"{unquote(uri)} lacks the columns {missing}")
        fields_by_index = {
            columns.index(name): field for name, field in required_fields.items()
        }
        schemas[header] = StructType(
            [
                fields_by_index.get(i, StructField(f"unused_{i}", StringType()))
                for i in range(len(columns))
            ]
        )
    if not schemas:
        raise ValueError(f"{path} holds no CSV file")
    multi_line = (
        has_multi_line_records(spark, path) if multi_line is None else multi_line
    )

    def read_files_with_header(header: str) -> DataFrame:
        """Read the files with this header. Spark matches CSV columns by position, so each layout is read separately."""
        raw_df = csv_reader(spark, multi_line).schema(schemas[header]).csv(path)
        with_uri_df = raw_df.select(*HEADERS, col("_metadata.file_path").alias("uri"))
        return join_with_auto_broadcast(
            with_uri_df, headers_df.filter(col("line") == header), ["uri"], "left_semi"
        ).drop("uri")

    return fill_missing(
        union_all(map(read_files_with_header, schemas)),
        dict.fromkeys(["product_id", "product_type", *MEASUREMENTS]),
    )


def _read_header_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's ``uri`` and first non-empty ``line``, without reading the rest of the file."""

    def extract_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            with io.TextIOWrapper(
                open_file(uri), encoding="utf-8-sig", errors="replace"
            ) as text_file:
                if header := next(
                    filter(None, (line.rstrip("\n") for line in text_file)), None
                ):
                    yield pa.record_batch({"uri": [uri], "line": [header]})

    ship_package(spark)
    return materialize(
        list_data_files(spark, path).mapInArrow(
            extract_headers, "uri string, line string"
        )
    )
