"""Exact ranking for groups of any size. A plain window function would sort each group in a single task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    expr,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from kerfwise.functions.numbers import double_array
from kerfwise.operators.layout import (
    join_with_auto_broadcast,
    create_local_dataframe,
    materialize,
)

# Number of equal steps in a quantile sketch. Its error is a quarter step, so a bracket spans at most five steps.
SKETCH_STEPS = 256
BRACKET_STEPS = 5
MAX_SORTED_VALUES = 1_000_000

_TARGET_COLUMNS = ("group", "n", "nulls", "rank")


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    name: str = "row_no",
) -> DataFrame:
    """Add 1-based row numbers sorted by ``order_by``, restarting for each group of the non-null ``within`` columns.

    Rows are range-partitioned and counted per partition, so a large group is spread across many tasks.
    """
    sort_cols = [*within, *order_by]
    partitioned = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_part": spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_part").agg(F.min(name), F.count("*")).collect()
    )
    first_row_numbers = accumulate(
        (count for _, _, count in partition_stats), initial=1
    )
    offsets = [
        (partition_id, start - first_id)
        for (partition_id, first_id, _), start in zip(
            partition_stats, first_row_numbers
        )
    ]

    def apply_offsets(
        source_df: DataFrame, offsets_df: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        return join_with_auto_broadcast(source_df, offsets_df, on).select(
            *df.columns, (col(name) + col("_shift")).alias(name)
        )

    numbered = apply_offsets(
        partitioned,
        create_local_dataframe(df.sparkSession, offsets, "_part int, _shift bigint"),
        ["_part"],
    )
    if not within:
        return numbered
    return apply_offsets(
        numbered,
        materialize(numbered.groupBy(*within).agg((1 - F.min(name)).alias("_shift"))),
        within,
    )


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    name: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1. Spark prunes the other rows before the shuffle."""
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(name, rank).filter(col(name) <= k)


def top_rows(df: DataFrame, order_by: Column, k: int, name: str) -> DataFrame:
    """Return the ``k`` rows with the lowest ``order_by``, ranked from 1. Each task emits only its local top ``k``."""
    entry = struct(order_by, struct("*").alias("row"))
    top_k = (
        df.orderBy(order_by).limit(k).agg(sort_array(collect_list(entry)).alias("best"))
    )
    ranked = top_k.select(posexplode("best.row"))
    return ranked.select((col("pos") + 1).alias(name), "col.*")


def values_at_ranks(
    df: DataFrame, ranks: Column, max_sorted: int = MAX_SORTED_VALUES
) -> DataFrame:
    """Compute exact order statistics of ``value`` per ``group``, without shuffling the values.

    ``ranks`` is an array of zero-based ranks, expressed in terms of a group's counts ``n`` and ``nulls``;
    out-of-range ranks are ignored. The result has the columns ``group``, ``n``, ``nulls``, ``rank``, ``value``.

    Each scan builds a quantile sketch of the values strictly between two bounds known to bracket a rank, narrowing
    the bracket about 50x. The final scan sorts the few remaining values. Values equal to a bound are only counted.
    """
    summaries = (
        df.groupBy("group")
        .agg(
            F.count("value").alias("n"),
            expr("count_if(value IS NULL) AS nulls"),
            _approx_quantiles(col("value")),
        )
        .withColumn("rank", explode(array_distinct(ranks.cast("array<bigint>"))))
        .filter("rank >= 0 AND rank < n")
        .selectExpr("*", "0 AS below", "n AS inside", "NULL AS low", "NULL AS high")
    )
    brackets = _narrow_brackets(summaries)
    while not brackets.filter(col("most_inside") > max_sorted).isEmpty():
        brackets = _narrow_brackets(
            _summarize_brackets(df, brackets, _approx_quantiles)
        )
    return _summarize_brackets(df, brackets, _collect_sorted).selectExpr(
        *_TARGET_COLUMNS, f"{_quantile_at_sql('rank - below')} AS value"
    )


def _approx_quantiles(value: Column) -> Column:
    probabilities = double_array(
        step / SKETCH_STEPS for step in range(SKETCH_STEPS + 1)
    )
    return percentile_approx(value, probabilities, 4 * SKETCH_STEPS).alias("marks")


def _collect_sorted(value: Column) -> Column:
    return sort_array(collect_list(value)).alias("marks")


def _quantile_at_sql(index_sql: str) -> str:
    """Build SQL that selects the quantile at ``index_sql``, or the bracket's bound if the rank falls on it."""
    return f"CASE WHEN rank < below THEN low WHEN rank >= below + inside THEN high ELSE marks[int({index_sql})] END"


def _narrow_brackets(summaries: DataFrame) -> DataFrame:
    """Narrow each rank's bounds to the sketch quantiles one full step below and above it."""
    low_sql = _quantile_at_sql(
        f"greatest(floor((rank - below) / inside * {SKETCH_STEPS}) - 1, 0)"
    )
    high_sql = _quantile_at_sql(
        f"least(ceil((rank - below + 1) / inside * {SKETCH_STEPS}) + 1, {SKETCH_STEPS})"
    )
    max_count_sql = f"inside * {BRACKET_STEPS} / {SKETCH_STEPS}"
    brackets = summaries.selectExpr(
        *_TARGET_COLUMNS,
        f"{low_sql} AS low",
        f"{high_sql} AS high",
        f"{max_count_sql} AS most_inside",
    )
    # Adjacent ranks usually share bounds. Flag the lowest one so the next scan aggregates each bracket only once.
    return materialize(
        brackets.selectExpr(
            "*", "rank = min(rank) OVER (PARTITION BY group, low, high) AS leads"
        )
    )


def _summarize_brackets(
    df: DataFrame, brackets: DataFrame, agg_fn: Callable[[Column], Column]
) -> DataFrame:
    """Count the values ``below`` and ``inside`` each bracket's open interval, and apply ``agg_fn`` to those inside."""
    bracket_key = ["group", "low", "high"]
    interior_value = expr("if(value > low AND value < high, value, NULL)")
    summaries = (
        join_with_auto_broadcast(df, brackets, ["group"])
        .filter("leads AND (value < high OR value = low)")
        .groupBy(*bracket_key)
        .agg(
            expr("count_if(value <= low) AS below"),
            F.count(interior_value).alias("inside"),
            agg_fn(interior_value),
        )
    )
    return join_with_auto_broadcast(summaries, brackets, bracket_key)
