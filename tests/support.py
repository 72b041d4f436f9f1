"""Shared test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from statistics import fmean

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerfwise.sources.tables import SCHEMAS


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``table_name``, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def append_input_file(
    tables_dir: Path, table_name: str, rows: pa.Table | Iterable[Mapping]
) -> None:
    """Append a Parquet part file to the input table ``table_name`` in ``tables_dir``."""
    table_path = tables_dir / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    )
    pq.write_table(
        arrow_table, table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
    )


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``tables_dir``."""
    with duckdb.connect() as conn:
        for path in Path(tables_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(conn.sql(sql))


def held_out_size(num_rows: int) -> int:
    return max(1, round(0.15 * num_rows))


def assert_stratified(pdf: pd.DataFrame, stratum_col: str) -> None:
    """Assert that each stratum has a 70/15/15 train/val/test split. Rows must be distinct."""
    for _, group in pdf.groupby(stratum_col):
        test_size = held_out_size(len(group))
        assert [(group.split == split).sum() for split in ("test", "val")] == [
            test_size,
            min(test_size, len(group) - test_size),
        ]


def macro_f1(y_true: pd.Series, y_pred: pd.Series) -> float:
    class_masks = [(y_true == label, y_pred == label) for label in {*y_true, *y_pred}]
    return fmean(
        2 * (true_mask & pred_mask).sum() / (true_mask.sum() + pred_mask.sum())
        for true_mask, pred_mask in class_masks
    )


def r_squared(y_true: pd.Series, y_pred: pd.Series) -> float:
    return 1 - ((y_true - y_pred) ** 2).mean() / y_true.var(ddof=0)


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float columns first, so floating-point error cannot reorder the rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within a tolerance."""
    tables = [
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    assert tables[0].schema.types == tables[1].schema.types
    assert tables[0].num_rows == tables[1].num_rows
    sorted_rows = [
        sorted(
            zip(*(column.to_pylist() for column in result.columns)), key=_row_sort_key
        )
        for result in tables
    ]
    for left, right in zip(*sorted_rows):
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        ), f"{left} != {right}"


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs submitted inside the block."""
    job_ids = []
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    first_job_id = scheduler.numTotalJobs()
    yield job_ids
    job_ids += range(first_job_id, scheduler.numTotalJobs())
