"""Regression tree rules of the form "feature <= threshold", fitted with an exact split search.

The models only split at bin boundaries, but operating limits meant for people should not depend on the binning. Here
the splits at each tree level are chosen from cumulative sums over all distinct values. The sums are computed per range
partition, so a node's values never have to fit in one task, and only the rules are collected to the driver.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from kerfwise.functions.categories import map_values
from kerfwise.operators.layout import (
    join_with_auto_broadcast,
    create_local_dataframe,
    materialize,
)

# Gaps smaller than this are treated as rounding error, and no threshold is placed inside them.
MIN_SPLIT_GAP = 1e-7
# Splits are tied if their squared errors differ by at most this fraction of the node's squared error.
RELATIVE_TIE_TOLERANCE = 1e-9

_NODE_STAT_EXPRS = (
    "count(*) AS n",
    "avg(target) AS mean",
    "var_pop(target) AS variance",
    "min(target) < max(target) AS varies",
)
_RULES_SCHEMA = "node int, n_rows bigint, mean double, feature string, threshold double"


class _SplitRule(NamedTuple):
    position: int
    threshold: float


def fit_threshold_rules(
    df: DataFrame, feature_cols: Sequence[str], target_col: str, max_depth: int
) -> DataFrame:
    """Fit a regression tree and return each ``node`` with its ``n_rows``, ``mean``, ``feature`` and ``threshold``.

    The root, node 1, holds all rows with a non-null target. Rows of node k go to node 2k if feature <= threshold and
    to node 2k + 1 otherwise, including when the feature is null. The threshold is the midpoint between adjacent values
    that minimises squared error; ties go to the first feature, then to the lowest threshold. A node is a leaf, with a
    null feature and threshold, if it is at ``max_depth`` or if its target or all of its features are constant.
    """
    features = array(*feature_cols).cast("array<double>").alias("values")
    training_df = materialize(
        df.select(features, col(target_col).cast("double").alias("target")).dropna(
            subset="target"
        )
    )
    assigned_df = training_df.withColumn("node", lit(1))
    tree_rows = []
    for depth in range(max_depth + 1):
        nodes = assigned_df.groupBy("node").agg(*map(expr, _NODE_STAT_EXPRS)).collect()
        splittable = {
            node.node: node for node in nodes if node.varies and depth < max_depth
        }
        rules = (
            _find_best_splits(
                assigned_df.filter(col("node").isin(*splittable)), splittable
            )
            if splittable
            else {}
        )
        for node in nodes:
            rule = rules.get(node.node)
            tree_rows.append(
                (
                    node.node,
                    node.n,
                    node.mean,
                    rule and feature_cols[rule.position],
                    rule and rule.threshold,
                )
            )
        if not rules:
            break
        assigned_df = materialize(
            assigned_df.filter(col("node").isin(*rules)).withColumn(
                "node", _child_node_id(rules)
            )
        )
    return create_local_dataframe(df.sparkSession, tree_rows, _RULES_SCHEMA)


def _child_node_id(rules: Mapping[int, _SplitRule]) -> Column:
    conditions = {
        node_id: col("values")[rule.position] <= rule.threshold
        for node_id, rule in rules.items()
    }
    return 2 * col("node") + when(map_values(col("node"), conditions), 0).otherwise(1)


def _find_best_splits(
    assigned_df: DataFrame, nodes: Mapping[int, Row]
) -> dict[int, _SplitRule]:
    def get_node_stat(stat: str) -> Column:
        return map_values(
            col("node"), {node_id: node[stat] for node_id, node in nodes.items()}
        )

    residual = (col("target") - get_node_stat("mean")).alias("deviation")
    exploded_df = assigned_df.select(
        "node", residual, posexplode("values").alias("position", "value")
    ).dropna(subset="value")
    group_cols = ["node", "position"]
    value_stats = exploded_df.groupBy(*group_cols, "value").agg(
        count("*").alias("n"), F.sum("deviation").alias("total")
    )
    # A node's residuals sum to 0, so the left child's residual sum is enough to compute the drop in squared error.
    gain = (
        col("total") ** 2
        * get_node_stat("n")
        / col("n")
        / (get_node_stat("n") - col("n"))
    )
    candidates = _running_totals(value_stats, group_cols, ["n", "total"]).filter(
        expr(f"next - value > {MIN_SPLIT_GAP}D")
    )
    candidates = materialize(
        candidates.select(
            "node",
            "position",
            expr("(value + next) / 2 AS threshold"),
            gain.alias("gain"),
        )
    )
    best_gains = dict(candidates.groupBy("node").max("gain").collect())
    if not best_gains:
        return {}
    gain_cutoffs = {
        node_id: gain
        - RELATIVE_TIE_TOLERANCE * nodes[node_id].n * nodes[node_id].variance
        for node_id, gain in best_gains.items()
    }
    tied_splits = candidates.filter(
        col("gain") >= map_values(col("node"), gain_cutoffs)
    )
    best_splits = tied_splits.groupBy("node").agg(
        F.min(struct("position", "threshold"))
    )
    return {node_id: _SplitRule(*rule) for node_id, rule in best_splits.collect()}


def _running_totals(
    value_stats: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Return per-group cumulative sums of ``sum_cols`` ordered by ``value``, along with the ``next`` distinct value."""
    partitioned_df = materialize(
        value_stats.repartitionByRange(*group_cols, "value").withColumn(
            "range", spark_partition_id()
        )
    )
    range_key = [*group_cols, "range"]
    group_window = Window.partitionBy(*group_cols).orderBy("range")
    range_window = Window.partitionBy(*range_key).orderBy("value")
    range_stats = partitioned_df.groupBy(*range_key).agg(
        F.min("value").alias("first"), *(F.sum(name).alias(name) for name in sum_cols)
    )
    offset_exprs = (
        (F.sum(name).over(group_window) - col(name)).alias(f"{name}_before")
        for name in sum_cols
    )
    offsets_df = materialize(
        range_stats.select(
            *range_key, lead("first").over(group_window).alias("beyond"), *offset_exprs
        )
    )
    totals = (
        (col(f"{name}_before") + F.sum(name).over(range_window)).alias(name)
        for name in sum_cols
    )
    next_value = coalesce(lead("value").over(range_window), "beyond").alias("next")
    return join_with_auto_broadcast(partitioned_df, offsets_df, range_key).select(
        *group_cols, "value", next_value, *totals
    )
