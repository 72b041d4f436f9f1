"""Physical data layout: materialized intermediate tables, size-checked broadcasts and bounded-size cogroup tiles."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerfwise.session import new_folder, ship_package
from kerfwise.sources.files import write_table

SMALL_TABLE_ROWS = 100_000
MAX_TASKS = 100_000
# Broadcast threshold for materialized tables. The in-memory hash table is about ten times the size on disk.
MAX_BROADCAST_BYTES = 8 << 20
# Maximum replicas of a row that one task creates before further replication is distributed by a repartition.
MAX_FAN_OUT = 64
NUM_SALT_BUCKETS = 32


def materialize(rows: DataFrame, row_group_bytes: int | None = None) -> DataFrame:
    """Compute ``rows`` once and write the result to the shared directory.

    This truncates the lineage, survives executor loss, and gives the optimizer the table's actual size.
    """
    return write_table(rows, new_folder(rows.sparkSession, "table"), row_group_bytes)


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized or local table, or a selection from one, is within the broadcast threshold."""
    source = table._jdf.queryExecution().analyzed().collectLeaves().head()
    return int(str(source.computeStats().sizeInBytes())) <= MAX_BROADCAST_BYTES


def join_with_auto_broadcast(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized table, using a broadcast join if it is small and a shuffle join otherwise."""
    return rows.join(
        broadcast(table) if is_broadcastable(table) else table, list(on), how
    )


def join_salted(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join like :func:`join_with_auto_broadcast`, salting shuffle joins to handle skewed ``rows`` without AQE."""
    if is_broadcastable(table):
        return join_with_auto_broadcast(rows, table, on)
    salted = rows.withColumn("_salt", spark_partition_id() % NUM_SALT_BUCKETS)
    replicated = table.withColumn("_salt", explode(lit(list(range(NUM_SALT_BUCKETS)))))
    return salted.join(replicated, [*on, "_salt"]).drop("_salt")


def collect_bounded(rows: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> list[Row]:
    """Collect a small result, such as one row per class. Raise ``ValueError`` if it exceeds ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows of {rows.columns}")
    return collected


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small amount of driver-side data, such as fitted statistics."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def spread(scan: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition a file scan only if it has fewer partitions than cores, so expensive per-row work uses them all."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism, *key)
        if scan.rdd.getNumPartitions() < parallelism
        else scan
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


@dataclass(frozen=True)
class CogroupInput:
    """One input of :func:`tiled_cogroup`: its rows, the key to salt by, and the fraction of a tile each row fills."""

    rows: DataFrame
    key: Sequence[str]
    load: Column


def tiled_cogroup(
    left: CogroupInput,
    right: CogroupInput,
    on: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two tables so that each call to ``func`` receives at most one tile, regardless of skew.

    Each side of a group is salted into as many buckets as its load requires, and each left bucket is paired with each
    right bucket once. Groups missing from either side are dropped. Both sides are read twice.
    """
    ship_package(left.rows.sparkSession)
    left_sizes = left.rows.groupBy(*on).agg(F.sum(left.load).alias("_left_load"))
    right_sizes = right.rows.groupBy(*on).agg(F.sum(right.load).alias("_right_load"))
    bucket_counts = {
        f"{side}_parts": ceil(f"{side}_load") for side in ("_left", "_right")
    }
    loads = materialize(
        left_sizes.join(right_sizes, list(on)).withColumns(bucket_counts)
    )
    tile_stats = loads.selectExpr(
        "sum(_left_parts * _right_parts) AS tiles",
        "ceil(sum(greatest(_left_load * _right_parts, _right_load * _left_parts))) AS full_tiles",
        "max(_left_parts) AS _left",
        "max(_right_parts) AS _right",
    ).first()
    # Tiles are compute-intensive for their size, so each full tile gets its own task. Nearly empty tiles share tasks.
    parallelism = left.rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        2 * (tile_stats.tiles or 1),
        2 * max(tile_stats.full_tiles or 1, parallelism),
        MAX_TASKS,
    )
    tile_keys = [*on, "_left", "_right"]

    def group_by_tile(side: CogroupInput, own_salt: str, other_salt: str):
        rows = join_with_auto_broadcast(side.rows, loads, on).withColumn(
            own_salt, pmod(xxhash64(*side.key), col(f"{own_salt}_parts"))
        )
        rows = rows.withColumn(
            other_salt,
            expr(f"explode(sequence(0, least({other_salt}_parts, {MAX_FAN_OUT}) - 1))"),
        )
        if (tile_stats[other_salt] or 0) > MAX_FAN_OUT:
            second_fan_out = expr(
                f"explode(sequence({other_salt}, {other_salt}_parts - 1, {MAX_FAN_OUT}))"
            )
            rows = rows.repartition(num_partitions, *tile_keys).withColumn(
                other_salt, second_fan_out
            )
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same table.
        rows = rows.drop("_left_load", "_right_load", *bucket_counts)
        return (
            rows.toDF(*rows.columns)
            .repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
        )

    return (
        group_by_tile(left, "_left", "_right")
        .cogroup(group_by_tile(right, "_right", "_left"))
        .applyInArrow(func, schema)
    )
