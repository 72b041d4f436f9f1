"""Read and write CSV with headers in the dialect other tools expect: comma-delimited, doubled quotes, no trimming."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit, regexp_count

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, mode: str = "error") -> bool:
    """Write ``df`` as CSV to the directory ``path`` and return whether any record spans multiple lines."""
    newline_checks = (
        col(f"`{name}`").rlike("[\r\n]")
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    observation = Observation()
    observed_df = df.observe(
        observation,
        count_if(reduce(or_, newline_checks, lit(False))).alias("multi_line"),
    )
    observed_df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)
    return bool(observation.get.get("multi_line"))


def csv_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    """Return a CSV reader. Spark can split a large file across tasks only when ``multi_line`` is false."""
    return spark.read.options(
        multiLine=multi_line, recursiveFileLookup=True, **_CSV_OPTIONS
    )


def has_multi_line_records(spark: SparkSession, path: str) -> bool:
    """Return whether any file at or under ``path`` has a line with unbalanced quotes. This scan is always splittable."""
    lines_df = spark.read.option("recursiveFileLookup", True).text(path)
    return not lines_df.filter(regexp_count("value", lit('"')) % 2 == 1).isEmpty()
