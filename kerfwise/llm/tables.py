"""Helpers for materializing the corpus operators' intermediate tables and computing distributed prefix sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from kerfwise.operators.layout import join_with_auto_broadcast, materialize

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to the shared directory with shuffle file cleanup enabled.

    The upstream shuffle files are never read again, but would otherwise occupy executor disks until garbage collected.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join an aggregate back to rows that may be skewed on ``key``.

    The aggregate is materialized first because Spark only optimizes a skew join if neither side is a direct aggregation.
    """
    return join_with_auto_broadcast(rows, store(summary), [key], how)


def with_exclusive_prefix_sum(
    rows: DataFrame, output_col: str, amount: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a column with the sum of ``amount`` over all preceding rows. ``order_by`` must have no ties.

    Each range partition is summed by its own task. Only the per-partition totals are moved to a single partition.
    """
    partitioned = rows.withColumn("_amount", amount).repartitionByRange(*order_by)
    with_partition_id = store(partitioned.withColumn("_range", spark_partition_id()))
    totals = with_partition_id.groupBy("_range").agg(F.sum("_amount").alias("_total"))
    offsets = totals.selectExpr(
        "_range", "sum(_total) OVER (ORDER BY _range) - _total AS _start"
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = col("_start") + F.sum("_amount").over(window) - col("_amount")
    return with_partition_id.join(broadcast(offsets), "_range").select(
        *rows.columns, prefix_sum.alias(output_col)
    )
