"""Shared scans: a single Spark aggregation over a binned pool serves all concurrent fits.

Work is partitioned along two dimensions: blocks of rows are assigned to *row partitions*, and fits are assigned to
groups (``teams``). Each task computes partial aggregates for one row partition and one group, and Spark merges them
per fit. Every additional row partition adds a copy of all partial aggregates to that shuffle, so parallelizing across
groups is preferred as long as the row partitions stay small.

A search runs about two thousand sequential scans, so per-scan overhead dominates its runtime. Scans therefore run on
a cached RDD, as in MLlib; a DataFrame would be replanned each time, which takes longer than the scan itself.
"""

import heapq
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add
from typing import Any, Protocol, Self

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, explode, lit, sequence

from kerfwise.learning.bins import Bins
from kerfwise.learning.pool import Block, Blocks, Pool
from kerfwise.operators.arrays import unpack
from kerfwise.operators.layout import MAX_TASKS
from kerfwise.session import enable_checkpoints
from kerfwise.sources.files import locate

MAX_PARTITION_BLOCKS = 256
# Multiple fit groups share a row partition only if it has at most roughly this many blocks.
MAX_SHARED_BLOCKS = 32
# Approximate minimum number of values per task. Task startup costs as much as aggregating this many.
MIN_TASK_VALUES = 300_000
# Maximum number of partial aggregates a task merges per fit. Beyond this, they are merged in multiple stages.
FAN_IN = 64
# Partial aggregates within these total count and size limits are collected and merged on the driver, saving a stage.
MAX_FETCHED = 8
MAX_FETCHED_BYTES = 2 << 20


def partition_by_cost(costs: Sequence[float], num_groups: int) -> list[list[int]]:
    """Split the indices of ``costs`` into at most ``num_groups`` groups.

    Items are assigned in descending order of cost, each to the least-loaded group.
    """
    groups = [[] for _ in range(num_groups)]
    loads = [(0.0, group_id) for group_id in range(num_groups)]
    for index in sorted(range(len(costs)), key=costs.__getitem__, reverse=True):
        load, group_id = loads[0]
        heapq.heapreplace(loads, (load + costs[index], group_id))
        groups[group_id].append(index)
    return [group for group in groups if group]


@dataclass(frozen=True)
class BinnedPool:
    """A pool whose features are binned once for all fits and stored in blocks."""

    bins: Bins
    blocks: Blocks

    @classmethod
    def of(cls, pool: Pool) -> "BinnedPool":
        bins = Bins.fit(pool)
        return cls(bins, Blocks.of(pool, bins.encode))

    @property
    def cores(self) -> int:
        return self.blocks.table.sparkSession.sparkContext.defaultParallelism

    def teams(self, values: Sequence[float]) -> list[list[int]]:
        """Balance work items across the cores available per row partition, by the number of ``values`` each reads."""
        num_tasks = min(self.cores, int(sum(values) / MIN_TASK_VALUES))
        return partition_by_cost(
            values,
            max(num_tasks // math.ceil(self.blocks.count / MAX_SHARED_BLOCKS), 1),
        )

    def tiles(self, teams: int) -> DataFrame:
        """Replicate each ``block`` per fit group (``team``), with one Spark partition per row partition and group."""
        num_blocks = self.blocks.count
        row_partitions = min(
            num_blocks,
            max(self.cores // teams, math.ceil(num_blocks / MAX_PARTITION_BLOCKS)),
            MAX_TASKS,
        )
        replicated_df = self.blocks.table.withColumn(
            "team", explode(sequence(lit(0), lit(teams - 1)))
        )
        partition_id = col("team") * row_partitions + col("number") % row_partitions
        return replicated_df.repartitionById(
            teams * row_partitions, partition_id.cast("int")
        )


class ScanQuery(Protocol):
    """One fit's aggregation in a scan. A task mutates only its own accumulator, so failed tasks are safe to retry."""

    def add_block(self, acc: Any, block: Block, state: Any) -> Any:
        """Add a block to the task's accumulator (initially None) and return it. Accumulators must support ``+``."""

    def decide(self, total: Any) -> Any:
        """Compute the final, bounded-size result from the aggregate over all blocks."""


class Scanner:
    """Runs shared scans for a set of fits, which are identified by index and may keep per-block state.

    ``values`` is the number of values each fit reads per scan. ``aggregate_bytes`` is the maximum size of one task's
    partial aggregate for one fit.
    """

    def __init__(
        self, pool: BinnedPool, values: Sequence[float], aggregate_bytes: int = 0
    ):
        groups = pool.teams(values)
        self._spark = pool.blocks.table.sparkSession
        self._tally_bytes = aggregate_bytes
        self._tiles = (
            pool.tiles(len(groups))
            .rdd.map(partial(_load_block_state, groups))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        self._row_parts = self._tiles.getNumPartitions() // len(groups)
        self._outdated = []

    def __enter__(self) -> Self:
        enable_checkpoints(self._spark)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._outdated.append(self._tiles)
        self._release()

    def scan(self, questions: Mapping[int, ScanQuery]) -> dict[int, Any]:
        """Run the queries for any subset of the fits in a single Spark job."""
        aggregates = self._tiles.mapPartitions(
            partial(_compute_partial_aggregates, questions)
        )
        partials_per_fit = self._row_parts
        num_partials = partials_per_fit * len(questions)
        if (
            partials_per_fit > 1
            and num_partials <= MAX_FETCHED
            and num_partials * self._tally_bytes <= MAX_FETCHED_BYTES
        ):
            results = dict(
                _finalize_aggregates(questions, _added(aggregates.collect()))
            )
        else:
            while partials_per_fit > 1:
                partials_per_fit = math.ceil(partials_per_fit / FAN_IN)
                num_tasks = min(
                    partials_per_fit * len(questions), aggregates.getNumPartitions()
                )
                sums = aggregates.mapPartitionsWithIndex(
                    partial(_add_salt, partials_per_fit)
                ).reduceByKey(add, num_tasks)
                aggregates = sums.mapPartitions(_remove_salt)
            results = dict(
                aggregates.mapPartitions(
                    partial(_finalize_aggregates, questions)
                ).collect()
            )
        self._release()
        return results

    def update(self, changes: Mapping[int, Callable[[Block, Any], Any]]) -> None:
        """Update the states of the given fits and drop the rest. The next scan checkpoints them to shared storage."""
        self._outdated.append(self._tiles)
        self._tiles = self._tiles.map(partial(_update_block_state, changes)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._tiles.checkpoint()

    def _release(self) -> None:
        """Unpersist this scanner's stale RDDs and delete their checkpoints."""
        while self._outdated:
            stale_rdd: RDD = self._outdated.pop().unpersist()
            if checkpoint_dir := stale_rdd.getCheckpointFile():
                fs, path = locate(self._spark, checkpoint_dir)
                fs.delete(path, True)


_BlockState = tuple[Block, dict[int, Any]]
_FitResults = Iterable[tuple[int, Any]]


def _load_block_state(teams: Sequence[Sequence[int]], row: Row) -> _BlockState:
    return Block(*unpack(row.block)), dict.fromkeys(teams[row.team])


def _update_block_state(
    changes: Mapping[int, Callable], tile: _BlockState
) -> _BlockState:
    block, states = tile
    return block, {
        fit_id: changes[fit_id](block, state)
        for fit_id, state in states.items()
        if fit_id in changes
    }


def _compute_partial_aggregates(
    questions: Mapping[int, ScanQuery], tiles: Iterable[_BlockState]
) -> _FitResults:
    totals = {}
    for block, states in tiles:
        for fit_id in states.keys() & questions:
            totals[fit_id] = questions[fit_id].add_block(
                totals.get(fit_id), block, states[fit_id]
            )
    return totals.items()


def _added(tallies: _FitResults) -> _FitResults:
    totals = {}
    for fit_id, aggregate in tallies:
        totals[fit_id] = totals[fit_id] + aggregate if fit_id in totals else aggregate
    return totals.items()


def _add_salt(salts: int, partition: int, tallies: _FitResults) -> Iterator[tuple]:
    return (((fit_id, partition % salts), aggregate) for fit_id, aggregate in tallies)


def _remove_salt(tallies: Iterable[tuple]) -> _FitResults:
    return ((fit_id, aggregate) for (fit_id, _), aggregate in tallies)


def _finalize_aggregates(
    questions: Mapping[int, ScanQuery], totals: _FitResults
) -> _FitResults:
    return ((fit_id, questions[fit_id].decide(total)) for fit_id, total in totals)
