"""Recursive directory listing, distributed across executors."""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession

from kerfwise.operators.layout import create_local_dataframe, materialize, union_all
from kerfwise.session import ship_package
from kerfwise.sources.files import (
    exists,
    locate,
    resolve_path_on_executor,
    qualify_path,
)

_LISTING_SCHEMA = (
    "path string, uri string, size bigint, modified bigint, is_folder boolean"
)


def list_files_recursive(spark: SparkSession, root: str) -> DataFrame:
    """List every file at or under ``root`` with its ``path``, URL-encoded ``uri``, ``size`` and ``modified`` time.

    Unlike Spark's built-in listing, this includes empty files and names that start with ``_`` or ``.``. The
    directories at each depth are distributed across tasks, and no file is opened.
    """

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for directory in (row for batch in batches for row in batch.to_pylist()):
            fs, path = resolve_path_on_executor(directory["uri"])
            entries = [
                {
                    "path": f"{directory['path']}/{entry.base_name}",
                    "uri": f"{directory['uri']}/{quote(entry.base_name)}",
                    "size": entry.size or 0,
                    "modified": entry.mtime_ns or 0,
                    "is_folder": entry.type == FileType.Directory,
                }
                for entry in fs.get_file_info(FileSelector(path))
            ]
            if entries:
                yield pa.RecordBatch.from_pylist(entries)

    if not exists(spark, root):
        raise FileNotFoundError(f"{root} does not exist")
    ship_package(spark)
    (fs, hadoop_path), path = locate(spark, root), qualify_path(spark, root)
    levels = [
        create_local_dataframe(
            spark,
            [(path, quote(path, safe="/:@"), 0, 0, fs.isDirectory(hadoop_path))],
            _LISTING_SCHEMA,
        )
    ]
    while not (directories_df := levels[-1].filter("is_folder")).isEmpty():
        repartitioned_df = directories_df.repartition(
            spark.sparkContext.defaultParallelism, "uri"
        )
        levels.append(
            materialize(repartitioned_df.mapInArrow(list_children, _LISTING_SCHEMA))
        )
    return union_all(levels).filter("NOT is_folder").drop("is_folder")
