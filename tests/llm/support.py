"""Small synthetic corpora and helpers for testing the corpus operators."""

import re
from collections.abc import Iterable, Sequence
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerfwise.operators.layout import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row digest place keep_id group_size kept page rule verdict host token origin size draw shard end copies taken "
    "key copy position count node values component group guess score block trains turns segments a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "123 456",
    "Éa ÉA\u00a0nbsp",
    "刀具 崩刃 😀",
    "one two three four five",
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a DataFrame of up to three partitions, padding short rows with nulls and adding conflicting columns."""
    num_columns = len(schema.split(","))
    df = create_local_dataframe(
        spark, [(*row, *[None] * (num_columns - len(row))) for row in rows], schema
    )
    return df.coalesce(3).select(
        "*", *(lit("clash").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return a row for each edge-case text, followed by two identical rows and a row with a null ID."""
    duplicate_row = (first_id - 1, "this very row is in the table twice")
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        (None, "this row has lost its id on the way"),
    ]


def load_sample_documents(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/documents.parquet")


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def random_words(rng: Random, count: int, vocabulary: int = 100_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def collect_sorted(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", get_physical_plan(df)
    )
