"""I/O helpers for small files and Parquet tables on any file system Spark supports."""

import json
import re
import uuid
from string import punctuation
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as it appears in Spark file listings."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List the URL-encoded ``uri`` of each file Spark would read from ``path``, excluding hidden and empty files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(path).selectExpr("_metadata.file_path AS uri")


def resolve_path_on_executor(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve ``uri`` like :func:`locate`, but using Arrow, since Python code on an executor has no JVM access."""
    # Unlike Hadoop, Arrow requires URL-encoded spaces and non-ASCII characters, and does not accept s3a or s3n.
    return pyarrow.fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(uri, safe=punctuation))
    )


def open_file(uri: str) -> BinaryIO:
    """Open a listed file from within a task. The stream is seekable, so a zip archive need not be read in full."""
    fs, path = resolve_path_on_executor(uri)
    return fs.open_input_file(path)


def opens_in_tasks(uri: str) -> bool:
    """Return whether :func:`open_file` can read this file. Arrow supports fewer file systems than Hadoop."""
    try:
        open_file(uri).close()
    except (OSError, pyarrow.ArrowException):
        return False
    return True


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. An existing file is replaced atomically, so a crash cannot leave it partially written."""
    fs, hadoop_path = locate(spark, path)
    target_exists = fs.exists(hadoop_path)
    write_path = (
        hadoop_path.suffix(f".{uuid.uuid4().hex}") if target_exists else hadoop_path
    )
    stream = fs.create(write_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if target_exists:
        hadoop = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            write_path, hadoop_path, rename_options
        )


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document of bounded size, such as a scaler. Floats round-trip without loss of precision."""
    write_bytes(
        spark, path, json.dumps(document, ensure_ascii=False, indent=2).encode()
    )


def write_table(
    rows: DataFrame, path: str, row_group_bytes: int | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet to ``path`` and return the stored table. Row groups are not split across read tasks."""
    # Rows can be megabytes each, so the writer must check its buffer size sooner than the default of 100 rows.
    writer = rows.write.mode("overwrite").option("parquet.page.size.row.check.min", 1)
    (
        writer.option("parquet.block.size", row_group_bytes)
        if row_group_bytes
        else writer
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
