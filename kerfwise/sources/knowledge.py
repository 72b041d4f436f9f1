"""Read and write the knowledge base as JSON documents that engineers can edit."""

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
)

from kerfwise.operators.ranking import add_row_numbers
from kerfwise.session import scratch_space

TEXT_FIELDS = ("status", "keywords", "cause", "solution")
DOCUMENT_SCHEMA = (
    "description string, "
    "documents array<struct<id: string, status: string, keywords: string, cause: string, solution: string>>"
)
# Keep shards small: each JSON document is written by a single task and read as a single row.
TARGET_SHARD_BYTES = 16 << 20


def write_knowledge_document(
    entries_df: DataFrame, output_dir: str, description: str, volumes: int | None = None
) -> None:
    """Export the entries to the new directory ``output_dir``, one per line, omitting null fields.

    Entries are hash-partitioned into ``volumes`` JSON documents, by default one per ``TARGET_SHARD_BYTES`` of JSON.
    """
    spark = entries_df.sparkSession
    entry_json = to_json(
        struct(col("entry_id").alias("id"), *TEXT_FIELDS), {"ignoreNullFields": "true"}
    )
    if volumes is None:
        volumes = math.ceil(
            (entries_df.agg(F.sum(octet_length(entry_json))).first()[0] or 1)
            / TARGET_SHARD_BYTES
        )
    sharded_df = entries_df.select(
        "entry_id",
        entry_json.alias("entry"),
        pmod(F.hash("entry_id"), lit(volumes)).alias("volume"),
    )
    header_line = f'{{"description": {json.dumps(description, ensure_ascii=False)}, "documents": ['
    header_df, footer_df = (
        spark.range(volumes).select(
            col("id").cast("int"), lit(section), lit(0), lit(line)
        )
        for section, line in [(0, header_line), (2, "]}")]
    )
    with scratch_space(spark):
        numbered_df = add_row_numbers(sharded_df, ["entry_id"], ["volume"], "place")
        body_df = numbered_df.select(
            "volume",
            lit(1),
            "place",
            concat(expr("if(place = 1, '  ', ', ')"), "entry"),
        )
        lines_df = (
            header_df.union(body_df)
            .union(footer_df)
            .toDF("volume", "section", "place", "line")
        )
        sorted_df = lines_df.repartitionById(volumes, "volume").sortWithinPartitions(
            "section", "place"
        )
        sorted_df.select("line").write.text(output_dir)


def read_knowledge_document(spark: SparkSession, path: str) -> DataFrame:
    """Read the entries from the JSON document at ``path``, or from all documents in that directory."""
    documents_df = (
        spark.read.schema(DOCUMENT_SCHEMA)
        .options(multiLine=True, mode="FAILFAST")
        .json(path)
    )
    return documents_df.selectExpr("inline(documents)").withColumnRenamed(
        "id", "entry_id"
    )
