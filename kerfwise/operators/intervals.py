"""Range joins between points in time and the closed intervals that contain them.

Using only the run as the join key would compare each sample with every interval of its run, and put a long run into
one task. Time is therefore binned into cells a few intervals wide, and the join is an equi-join on run and cell.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, lit

from kerfwise.operators.layout import is_broadcastable, join_salted, materialize

INTERVALS_PER_CELL = 4
# Cells are 2^10 times wider at each successive level. An interval is assigned to the finest level at which
# it spans at most about 2^10 cells, so a mistyped or infinite bound cannot cause a row explosion in the join.
LEVEL_BITS = 10
MAX_CELL_INDEX = 2.0**60

_VALID_INTERVAL_CONDITION = "start_s <= end_s AND NOT isnan(end_s)"


@dataclass(frozen=True)
class TimeGrid:
    """A grid of cells fitted to intervals ``[start_s, end_s]``, reusable for any subset and for streaming points."""

    on: Sequence[str]
    width: float
    levels: Sequence[int] = (0,)
    coarse_runs: DataFrame | None = None

    @classmethod
    def fit(cls, intervals: DataFrame, on: Sequence[str]) -> "TimeGrid":
        """Size the cells from the median interval length, and record which runs need coarser levels."""
        lengths = (
            intervals.filter(_VALID_INTERVAL_CONDITION)
            .filter("start_s < end_s")
            .selectExpr("end_s - start_s AS length")
        )
        median_length, max_length = lengths.selectExpr(
            "percentile_approx(length, 0.5, 100) FILTER (WHERE length < 1e300D)",
            "max(length)",
        ).first()
        grid = cls(tuple(on), INTERVALS_PER_CELL * (median_length or 1.0))
        if (max_length or 0.0) < grid.width * (2**LEVEL_BITS - 2):
            return grid
        coarse_intervals = grid._with_level(intervals).filter("_level > 0")
        levels = [
            0,
            *sorted(
                row[0] for row in coarse_intervals.select("_level").distinct().collect()
            ),
        ]
        runs = materialize(
            coarse_intervals.groupBy(*on).agg(
                expr("array_prepend(collect_set(_level), 0) AS _levels")
            )
        )
        return replace(
            grid, levels=levels, coarse_runs=runs if is_broadcastable(runs) else None
        )

    def join(self, points: DataFrame, intervals: DataFrame) -> DataFrame:
        """Return one row for each point and interval of the same run with ``start_s <= time_s <= end_s``.

        Null and NaN times or bounds never match. A point falls in one cell per level, so there are no duplicate pairs.
        """
        return _filter_within_interval(
            self._located(points).join(
                self._covered(intervals), [*self.on, "_level", "_cell"]
            )
        )

    def join_stream(self, points: DataFrame, intervals: DataFrame) -> DataFrame:
        """Like :meth:`join`, but for streaming points, where Spark cannot split a skewed cell automatically.

        The intervals' cells are materialized once rather than recomputed for each micro-batch.
        """
        cells = materialize(self._covered(intervals))
        return _filter_within_interval(
            join_salted(self._located(points), cells, [*self.on, "_level", "_cell"])
        )

    def _covered(self, intervals: DataFrame) -> DataFrame:
        cells_expr = (
            "explode(sequence(shiftright(_first, _shift), shiftright(_last, _shift)))"
        )
        cell_ranges = self._with_level(intervals).withColumn(
            "_shift", col("_level") * LEVEL_BITS
        )
        return cell_ranges.selectExpr(
            *intervals.columns, "_level", f"{cells_expr} AS _cell"
        )

    def _located(self, points: DataFrame) -> DataFrame:
        valid_points = self._on_levels(
            points.filter("NOT isnan(time_s) AND time_s IS NOT NULL")
        )
        return valid_points.selectExpr(
            "*", f"shiftright({self._cell('time_s')}, _level * {LEVEL_BITS}) AS _cell"
        )

    def _cell(self, time_column: str) -> str:
        return f"floor(greatest(-{MAX_CELL_INDEX!r}D, least({time_column} / {self.width!r}D, {MAX_CELL_INDEX!r}D)))"

    def _with_level(self, intervals: DataFrame) -> DataFrame:
        return (
            intervals.filter(_VALID_INTERVAL_CONDITION)
            .selectExpr(
                "*",
                f"{self._cell('start_s')} AS _first",
                f"{self._cell('end_s')} AS _last",
            )
            .selectExpr(
                "*",
                f"int((length(bin(_last - _first)) - 1) div {LEVEL_BITS}) AS _level",
            )
        )

    def _on_levels(self, points: DataFrame) -> DataFrame:
        """Replicate each point across its run's levels if ``coarse_runs`` is broadcastable, else across all levels."""
        if len(self.levels) == 1:
            return points.withColumn("_level", lit(0))
        if self.coarse_runs is None:
            return points.withColumn("_level", explode(lit(list(self.levels))))
        with_levels = points.join(broadcast(self.coarse_runs), list(self.on), "left")
        return with_levels.withColumn(
            "_level", expr("explode(coalesce(_levels, array(0)))")
        ).drop("_levels")


def _filter_within_interval(joined_df: DataFrame) -> DataFrame:
    return joined_df.filter("time_s >= start_s AND time_s <= end_s").drop(
        "_level", "_cell"
    )


def interval_join(
    points: DataFrame, intervals: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join each point to every interval that matches the join keys ``on`` and contains its ``time_s``."""
    return TimeGrid.fit(intervals, on).join(points, intervals)
