"""Nearest neighbours by Euclidean distance within a class, without comparing all its pairs.

Each class is cut, level by level, into cells of bounded size along the feature that varies most. A point first
searches its own cell, which gives it a radius, and then only the cells that reach into that radius.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    least,
    lit,
    percentile_approx,
    posexplode,
)

from kerfwise.operators.arrays import to_matrix, to_numpy
from kerfwise.operators.layout import (
    CogroupInput,
    join_with_auto_broadcast,
    materialize,
    tiled_cogroup,
)
from kerfwise.operators.ranking import top_per_group

DEFAULT_NUM_NEIGHBOURS = 5
MAX_POINTS_PER_CELL = 2048
BRANCHING_FACTOR = 8
MAX_LEVELS = 12
# Distances are compared at this many decimals, so that rounding noise cannot reorder equal ones.
DISTANCE_DECIMALS = 6


def nearest_neighbours(
    points: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBOURS,
    slack: float = 0.0,
    cell_points: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """For each row of ``id``, ``label`` and ``features``, the ``k`` nearest other rows of its label.

    Returns ``id``, ``neighbour_rank``, ``label``, ``neighbour_id`` and the true ``distance``; ties go to the lower
    id. With a ``slack`` fewer cells are searched, and a neighbour is at most ``1 + slack`` times too far.
    ``points`` is read several times.
    """
    points = points.select(
        "id", "label", "features", lit(0).cast("bigint").alias("cell")
    )
    # Of equal vectors only the first k + 1 can be anyone's neighbours, so a mass of copies stays cheap.
    candidates = materialize(
        top_per_group(points, ["label", "features"], ["id"], k + 1, "copy").drop("copy")
    )
    levels = _build_partition_tree(candidates, max(cell_points, k + 1))

    def search(probes: DataFrame) -> DataFrame:
        sides = (
            CogroupInput(
                rows.select("id", "label", "cell", "features"),
                ["id"],
                lit(1 / cell_points),
            )
            for rows in (probes, _assign_to_cells(candidates, levels))
        )
        schema = "id bigint, label int, neighbour_id bigint, distance double"
        return tiled_cogroup(
            *sides, ["label", "cell"], partial(_nearest_in_tile, k), schema
        )

    def best(found: DataFrame) -> DataFrame:
        ranked = top_per_group(
            found,
            ["id"],
            [F.round("distance", DISTANCE_DECIMALS), "neighbour_id"],
            k,
            "neighbour_rank",
        )
        return ranked.select(
            "id", "neighbour_rank", "label", "neighbour_id", "distance"
        )

    homes = _assign_to_cells(points, levels)
    near = best(search(homes))
    if not levels:
        return near
    near = materialize(near)
    kth = near.where(col("neighbour_rank") == k).select("id", "distance")
    radius = (
        least("distance", "diameter") * (1 + 1e-12) + 10.0**-DISTANCE_DECIMALS
    ) / (1 + slack)
    reaching = homes.join(kth, "id", "left").select(
        "id",
        "label",
        "features",
        col("cell").alias("home"),
        expr("0L AS cell"),
        radius.alias("radius"),
    )
    visits = _assign_to_cells(materialize(reaching), levels, "radius").where(
        "cell != home"
    )
    return best(near.drop("neighbour_rank").unionByName(search(visits)))


def _build_partition_tree(points: DataFrame, cell_points: int) -> list[DataFrame]:
    """For each level, the crowded cells with the ``axis`` and the ``cuts`` that slice them, and their ``diameter``."""
    cell = ["label", "cell"]
    levels: list[DataFrame] = []
    while len(levels) < MAX_LEVELS:
        placed = _assign_to_cells(points, levels).drop("diameter")
        crowded = materialize(
            placed.groupBy(*cell)
            .count()
            .where(col("count") > cell_points)
            .drop("count")
        )
        if crowded.isEmpty():
            break
        axes = (
            join_with_auto_broadcast(placed, crowded, cell)
            .select(*cell, posexplode("features").alias("axis", "x"))
            .groupBy(*cell, "axis")
            .agg(
                expr("max(x) - min(x) AS extent"),
                expr("if(min(x) < max(x), stddev_pop(x), -1) AS spread"),
            )
            .groupBy(*cell)
            .agg(
                expr("max(struct(spread, axis)).axis AS axis"),
                expr("sqrt(sum(extent * extent)) AS diameter"),
            )
        )
        # A cut at the maximum separates nothing, so the mean takes its place.
        quantiles = percentile_approx(
            "x", [slab / BRANCHING_FACTOR for slab in range(1, BRANCHING_FACTOR)], 100
        ).alias("quantiles")
        cuts = (
            join_with_auto_broadcast(placed, materialize(axes), cell)
            .withColumn("x", expr("features[axis]"))
            .groupBy(*cell, "axis", "diameter")
            .agg(quantiles, F.max("x").alias("top"), avg("x").alias("mean"))
            .withColumn(
                "cuts",
                expr("array_distinct(transform(quantiles, q -> if(q < top, q, mean)))"),
            )
        )
        levels.append(
            materialize(
                cuts.selectExpr(*cell, "axis", "cuts", "diameter AS cut_diameter")
            )
        )
    return levels


def _assign_to_cells(
    points: DataFrame, levels: Sequence[DataFrame], radius: str = "0"
) -> DataFrame:
    """Send each point from the root into all cells within ``radius`` of it, by default just its own.

    ``diameter`` becomes that of the smallest crowded cell on the way, which certainly holds enough neighbours.
    """
    points = points.withColumn("diameter", lit(None).cast("double"))
    first, last = (
        f"size(filter(cuts, cut -> cut < features[axis] {sign} {radius}))"
        for sign in "-+"
    )
    for level in levels:
        points = (
            join_with_auto_broadcast(points, level, ["label", "cell"], "left")
            .withColumn(
                "slab",
                expr(
                    f"explode_outer(if(cuts IS NULL, NULL, sequence({first}, {last})))"
                ),
            )
            .withColumn("cell", expr("if(slab IS NULL, cell, xxhash64(cell, slab))"))
            .withColumn("diameter", coalesce("cut_diameter", "diameter"))
            .select(*points.columns)
        )
    return points


def _nearest_in_tile(k: int, probes: pa.Table, candidates: pa.Table) -> pa.Table:
    """Each probe's ``k`` nearest other points among the candidates."""
    probe = np.zeros(0, int)
    candidate = np.zeros(0, int)
    distance = np.zeros(0)
    if len(probes) and len(candidates):
        # The probe itself may be among the candidates, hence one more than k.
        probe, candidate, distance = _find_candidate_pairs(
            to_matrix(probes["features"]), to_matrix(candidates["features"]), k + 1
        )
    pairs = pd.DataFrame(
        {
            "id": to_numpy(probes["id"])[probe],
            "label": to_numpy(probes["label"])[probe],
            "neighbour_id": to_numpy(candidates["id"])[candidate],
            "distance": distance,
        }
    )
    ranked = pairs.iloc[
        np.lexsort((pairs["neighbour_id"], distance.round(DISTANCE_DECIMALS)))
    ]
    nearest = ranked[ranked["id"] != ranked["neighbour_id"]].groupby("id").head(k)
    return pa.Table.from_pandas(nearest, preserve_index=False)


def _find_candidate_pairs(
    probes: np.ndarray, candidates: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of rows that may be among a probe's ``count`` nearest, with their distances.

    A matrix product finds them, with an allowance for its rounding error. Only they are then measured exactly.
    """
    centre = np.median(candidates, axis=0)
    here, there = probes - centre, candidates - centre
    lengths = (here**2).sum(axis=1)[:, None] + (there**2).sum(axis=1)
    squared = lengths - 2 * here @ there.T
    error = lengths * 1e-13
    last = min(count, len(candidates)) - 1
    limit = (
        np.sqrt(np.partition(squared + error, last, axis=1)[:, last].clip(0))
        + 10.0**-DISTANCE_DECIMALS
    )
    probe, candidate = np.nonzero(squared - error <= limit[:, None] ** 2)
    chunks = np.array_split(np.arange(len(probe)), len(probe) // 10_000 + 1)
    distances = [
        np.linalg.norm(probes[probe[chunk]] - candidates[candidate[chunk]], axis=1)
        for chunk in chunks
    ]
    return probe, candidate, np.concatenate(distances)
