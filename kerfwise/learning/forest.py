"""Random forests that are trained, stored and applied in parts, so that no process holds a large forest in memory.

Training follows PLANET (Panda et al., VLDB 2009). The top of each tree (its *crown*: the root and all nodes with many
rows) is split using histograms aggregated in shared scans of the whole pool. The remaining nodes' rows are shuffled
once to tasks that build the subtrees and write them to a table. Both phases choose each split from all the rows of its
node, so the boundary between them does not affect the resulting trees.

The first N trees of a forest, truncated at any depth, equal the forest trained with that tree count and depth. Search
candidates that differ only in these two hyperparameters therefore share a single fit.
"""

import math
from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial
from itertools import accumulate, chain, count, groupby, islice
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    col,
    least,
    lit,
    posexplode,
    size,
    zip_with,
)

from kerfwise.learning.groves import UNLIMITED_DEPTH, Grove, Nodes, TreeConfig
from kerfwise.learning.pool import NO_FOLD, Block, Pool, to_feature_matrix
from kerfwise.learning.scans import BinnedPool, Scanner, partition_by_cost
from kerfwise.learning.validation import compute_fold_scores
from kerfwise.operators.arrays import (
    from_matrix,
    serialize_arrays,
    to_matrix,
    to_numpy,
    unpack,
)
from kerfwise.operators.layout import collect_bounded, materialize, spread, union_all
from kerfwise.session import freed_shuffles
from kerfwise.sources.files import (
    open_file,
    opens_in_tasks,
    read_json,
    write_json,
    write_table,
)

# Approximate limit on the values per block that a grove (a batch of trees) aggregates into histograms.
GROVE_VALUES = 1 << 19
MAX_GROVE_TREES = 64
# Approximate limit on the input bytes of a work unit (a "lot"): the rows sent to one subtree task.
# The task writes its nodes one part at a time.
LOT_BYTES = 128 << 20
# Bytes per row excluding features, and bytes per row for nodes and bookkeeping while its part is being built.
ROW_BYTES, NODE_BYTES = 20, 48
# Fraction of a work unit used by the part being built. With too few trees to occupy all cores, this also caps the
# fraction of the pool in one subtree.
SUBTREE_FRACTION = 1 / 4
# Approximate number of work units per core in one shuffle. Shuffle files are freed before the next shuffle starts.
WORK_UNITS_PER_CORE = 8
# Number of crown nodes built at a time. The driver holds them in memory and sends them with each scan.
MAX_CROWN_NODES = 1 << 18
# Size of each chunk (a "shelf") of a stored forest that is collected and broadcast. May be exceeded by one work unit.
SHELF_BYTES = 32 << 20
# Approximate bytes of features and votes that a task buffers for each pass over a forest.
PREDICTION_BATCH_BYTES = 48 << 20
# Number of buffered rows that traverse a tree together.
PREDICTION_BATCH_ROWS = 1 << 15
# Reading or writing a table uses several times the row group size in memory.
ROW_GROUP_BYTES = 2 << 20

FEATURE_SUBSET_STRATEGIES = {
    "sqrt": math.sqrt,
    "log2": math.log2,
    "half": lambda num_features: num_features / 2,
    "all": float,
}

_FOREST_PART_SCHEMA = "lot bigint, stand bigint, first_tree bigint, trees bigint, gains array<double>, size bigint, nodes binary"


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    ``min_leaf`` counts rows in a tree's bootstrap sample. ``inputs_per_node`` is a key of ``FEATURE_SUBSET_STRATEGIES``.
    """

    trees: int
    depth: int = UNLIMITED_DEPTH
    min_leaf: int = 1
    inputs_per_node: str = "sqrt"

    def inputs_offered(self, num_features: int) -> int:
        return max(
            1, int(FEATURE_SUBSET_STRATEGIES[self.inputs_per_node](num_features))
        )


class _VoteSpec(NamedTuple):
    """Specifies that candidate ``number`` scores ``fold`` with the first ``trees`` trees, truncated at ``depth``."""

    number: int
    fold: int
    trees: int
    depth: int


class _ForestPart(NamedTuple):
    """A set of subtrees from ``trees`` consecutive trees of the tree group ``stand``."""

    stand: int
    first_tree: int
    trees: int
    nodes: Nodes


class _VoteAggregator:
    """Sums the votes of stored forest parts on the executors that hold the rows.

    A forest that fits in one chunk is broadcast. Tasks read a larger forest from its files, one part at a time. If Arrow
    cannot open that file system, the driver broadcasts it chunk by chunk instead, materializing the rows in between.
    """

    def __init__(
        self,
        parts: DataFrame,
        vote_specs: Mapping[int, Sequence[_VoteSpec]],
        outputs: int,
    ):
        self._parts = parts
        self._ballots = vote_specs
        self._files = sorted(parts.inputFiles())
        self._shape = (
            1 + max(spec.number for specs in vote_specs.values() for spec in specs),
            outputs,
        )
        work_unit_ids, sizes = zip(
            *sorted(collect_bounded(parts.groupBy("lot").sum("size")))
        )
        self._is_large = sum(sizes) > SHELF_BYTES
        self._shelves = []
        self._last_shelf = None
        if not (self._is_large and opens_in_tasks(self._files[0])):
            *self._shelves, last_chunk = _chunk_by_size(
                work_unit_ids, sizes, SHELF_BYTES
            )
            self._last_shelf = self._fetch(last_chunk)

    def count(self, rows: DataFrame, fold: Column) -> DataFrame:
        """Add a ``votes`` column computed from ``inputs``, with the outputs concatenated in candidate order."""
        if self._is_large and not rows.isStreaming:
            rows = spread(materialize(rows, ROW_GROUP_BYTES))
        votes_df = rows.withColumn("votes", lit(None).cast("array<double>"))
        for broadcast_parts in map(self._fetch, self._shelves):
            try:
                votes_df = materialize(self._voted(votes_df, fold, broadcast_parts))
            finally:
                broadcast_parts.destroy()
        return self._voted(votes_df, fold, self._last_shelf)

    def close(self) -> None:
        if self._last_shelf:
            self._last_shelf.destroy()

    def _fetch(self, work_unit_ids: Sequence[int]) -> Broadcast:
        chunk_df = self._parts.filter(
            col("lot").between(work_unit_ids[0], work_unit_ids[-1])
        )
        return chunk_df.sparkSession.sparkContext.broadcast(
            list(_deserialize_parts(chunk_df.select(*_ForestPart._fields).toArrow()))
        )

    def _voted(
        self, rows: DataFrame, fold: Column, broadcast_parts: Broadcast | None
    ) -> DataFrame:
        def add_votes(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for buffered in _iter_prediction_batches(batches, math.prod(shape)):
                votes, matrices, folds = zip(*buffered)
                parts = (
                    broadcast_parts.value
                    if broadcast_parts
                    else _read_stored_parts(files, vote_specs)
                )
                totals = _count_votes(
                    parts,
                    vote_specs,
                    np.concatenate(matrices),
                    np.concatenate(folds),
                    shape,
                )
                for previous_votes, new_votes in zip(
                    votes, np.split(totals, np.cumsum(list(map(len, votes))))
                ):
                    yield from_matrix(
                        new_votes
                        if previous_votes.null_count
                        else new_votes + to_matrix(previous_votes)
                    )

        vote_specs = self._ballots
        shape = self._shape
        files = self._files
        return rows.withColumn(
            "votes", arrow_udf(add_votes, "array<double>")("votes", "inputs", fold)
        )


def _deserialize_parts(parts: pa.Table) -> Iterator[_ForestPart]:
    return (
        _ForestPart(*metadata, Nodes(*unpack(nodes)))
        for *metadata, nodes in zip(*parts.to_pydict().values())
    )


def _read_stored_parts(
    files: Sequence[str], group_ids: Container[int]
) -> Iterator[_ForestPart]:
    """Yield the parts of the given tree groups, reading one Parquet row group at a time. Runs inside a task."""
    for uri in files:
        with open_file(uri) as file:
            reader = pq.ParquetFile(file)
            for read in (
                partial(reader.read_row_group, i, use_threads=False)
                for i in range(reader.num_row_groups)
            ):
                if any(
                    group_id in group_ids
                    for group_id in read(["stand"])["stand"].to_pylist()
                ):
                    yield from (
                        part
                        for part in _deserialize_parts(read(_ForestPart._fields))
                        if part.stand in group_ids
                    )


def _iter_prediction_batches(
    batches: Iterable[tuple[pa.Array, ...]], votes_per_row: int
) -> Iterator[list[tuple]]:
    """Buffer Arrow batches into size-bounded lists of ``(previous votes, feature matrix, folds)`` tuples."""
    buffered, buffered_bytes = [], 0
    for votes, features, folds in batches:
        matrix = to_feature_matrix(features)
        buffered.append((votes, matrix, to_numpy(folds).copy()))
        buffered_bytes += matrix.nbytes + 8 * votes_per_row * len(matrix)
        if buffered_bytes >= PREDICTION_BATCH_BYTES:
            yield buffered
            buffered, buffered_bytes = [], 0
    if buffered:
        yield buffered


def _count_votes(
    parts: Iterable[_ForestPart],
    vote_specs: Mapping[int, Sequence[_VoteSpec]],
    matrix: np.ndarray,
    folds: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the votes for each row of ``matrix``. A row traverses each tree once, even if several specs use that tree."""
    (num_candidates, outputs), batches = shape, []
    for fold in np.unique(folds):
        fold_indices = np.flatnonzero(folds == fold)
        for indices in np.array_split(
            fold_indices, math.ceil(len(fold_indices) / PREDICTION_BATCH_ROWS)
        ):
            batches.append(
                (
                    fold,
                    indices,
                    matrix[indices],
                    np.zeros((num_candidates, len(indices), outputs)),
                )
            )
    for group_id, first_tree, trees, nodes in parts:
        for fold, _, features, totals in batches:
            specs = [
                spec
                for spec in vote_specs[group_id]
                if spec.fold == fold and spec.trees > first_tree
            ]
            trees_needed = min(
                trees, max((spec.trees - first_tree for spec in specs), default=0)
            )
            for depth, tree_indices, values in nodes.votes(
                features, trees_needed, sorted({spec.depth for spec in specs})
            ):
                prefix_sum = cache(
                    lambda end, values=values: values[:end].sum(axis=0, dtype=float)
                )
                for spec in (spec for spec in specs if spec.depth == depth):
                    totals[spec.number] += prefix_sum(
                        tree_indices.searchsorted(spec.trees - first_tree)
                    )
    votes = np.empty((len(matrix), num_candidates, outputs))
    for _, indices, _, totals in batches:
        votes[indices] = totals.transpose(1, 0, 2)
    return votes.reshape(len(matrix), -1)


@dataclass(frozen=True)
class Forest:
    """A fitted forest stored as a table of ``parts``. For regression, ``bounds`` is the training target range."""

    parts: DataFrame
    trees: int
    outputs: int
    bounds: Sequence[float]

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a ``scores`` column computed from ``inputs``.

        If the forest fits in one broadcast chunk, scoring is lazy and also supports streaming DataFrames.
        """
        votes_df = self._poll.count(rows, lit(NO_FOLD))
        return votes_df.withColumn(
            "scores", _votes_to_scores(col("votes"), lit(self.trees), self.bounds)
        ).drop("votes")

    def gains(self) -> np.ndarray:
        gains_by_feature = (
            self.parts.select(posexplode("gains")).groupBy("pos").sum("col")
        )
        return np.array([gain for _, gain in sorted(gains_by_feature.collect())])

    def save(self, spark: SparkSession, folder: str) -> Self:
        metadata = {"trees": self.trees, "outputs": self.outputs, "bounds": self.bounds}
        write_json(spark, f"{folder}/forest.json", metadata)
        return replace(
            self, parts=write_table(self.parts, f"{folder}/parts", ROW_GROUP_BYTES)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(
            spark.read.schema(_FOREST_PART_SCHEMA).parquet(f"{folder}/parts"),
            **read_json(spark, f"{folder}/forest.json"),
        )

    @cached_property
    def _poll(self) -> _VoteAggregator:
        full_forest_spec = _VoteSpec(0, NO_FOLD, self.trees, UNLIMITED_DEPTH)
        return _VoteAggregator(
            self.parts.withColumn("stand", lit(0)),
            {0: [full_forest_spec]},
            self.outputs,
        )


class ForestLearner:
    """Fits random forests to a pool.

    Consecutive trees with the same ``TreeConfig`` form a tree group (the ``stand`` column), which is cached for reuse.
    """

    def __init__(self, pool: Pool, seed: int):
        self.pool, self.seed = pool, seed
        self._stands: list[tuple[TreeConfig, range]] = []
        self._tables: list[DataFrame] = []
        self._lots = count()

    def fit(self, settings: ForestSettings, held_out: int = NO_FOLD) -> Forest:
        config = self._planting(settings, held_out, settings.depth)
        parts = union_all(self._grow({config: range(settings.trees)}, {config: 0}))
        return Forest(parts, settings.trees, self.pool.goal.outputs, self._bounds)

    def fold_scores(self, candidates: Sequence[ForestSettings]) -> list[list[float]]:
        return compute_fold_scores(self.pool, self.out_of_fold(candidates))

    def out_of_fold(self, candidates: Sequence[ForestSettings]) -> DataFrame:
        """Return out-of-fold scores for each candidate.

        Each tree is grown only as deep as some candidate requires, because its deepest levels hold most of its nodes.
        """
        tree_groups = list(self._stands)
        vote_specs = {}
        outputs = self.pool.goal.outputs
        for candidate_id, settings in sorted(
            enumerate(candidates), key=lambda item: (-item[1].depth, -item[1].trees)
        ):
            for fold in self.pool.folds:
                for group_id in _assign_tree_groups(
                    tree_groups,
                    self._planting(settings, fold, settings.depth),
                    settings.trees,
                ):
                    vote_specs.setdefault(group_id, []).append(
                        _VoteSpec(candidate_id, fold, settings.trees, settings.depth)
                    )
        self._extend(tree_groups[len(self._stands) :])
        aggregator = _VoteAggregator(
            union_all(self._tables).filter(col("stand").isin(*vote_specs)),
            vote_specs,
            outputs,
        )
        try:
            votes_df = materialize(
                aggregator.count(spread(self.pool.rows), col("fold")).select(
                    "id", "votes"
                )
            )
        finally:
            aggregator.close()
        tree_counts = posexplode(
            lit([settings.trees for settings in candidates])
        ).alias("candidate", "trees")
        scores = _votes_to_scores(
            F.slice("votes", col("candidate") * outputs + 1, outputs),
            col("trees"),
            self._bounds,
        )
        return votes_df.select("*", tree_counts).select(
            "candidate", "id", scores.alias("scores")
        )

    @cached_property
    def _binned(self) -> BinnedPool:
        return BinnedPool.of(self.pool)

    @property
    def _bounds(self) -> Sequence[float]:
        return (
            ()
            if self.pool.goal.classes
            else (self.pool.goal.lowest, self.pool.goal.highest)
        )

    def _branch_rows(self, groves: Sequence[Grove]) -> float:
        """Return the maximum row count of a node whose subtree is built by a single task.

        With enough trees to occupy all cores, subtrees smaller than a work unit would not reduce the rows shuffled. They
        would only add scans, up to one per level of an unbalanced tree, and each would redraw the bootstrap sample.
        """
        if sum(len(grove.numbers) for grove in groves) > self._binned.cores:
            return (
                math.inf
                if _fits_in_work_unit(self.pool)
                else max(_max_work_unit_rows(self.pool), self.pool.block_rows)
            )
        return max(
            min(SUBTREE_FRACTION * self.pool.sizes[NO_FOLD], _max_part_rows(self.pool)),
            self.pool.block_rows,
        )

    def _planting(
        self, settings: ForestSettings, held_out: int, depth: int
    ) -> TreeConfig:
        features_per_node = settings.inputs_offered(self.pool.width)
        return TreeConfig(
            held_out, min(depth, UNLIMITED_DEPTH), settings.min_leaf, features_per_node
        )

    def _extend(self, tree_groups: Sequence[tuple[TreeConfig, range]]) -> None:
        """Train and cache additional tree groups, which must have distinct configs."""
        group_ids = {
            config: group_id
            for group_id, (config, _) in enumerate(tree_groups, len(self._stands))
        }
        self._tables += list(self._grow(dict(tree_groups), group_ids))
        self._stands += tree_groups

    def _grow(
        self, wanted: Mapping[TreeConfig, range], group_ids: Mapping[TreeConfig, int]
    ) -> Iterator[DataFrame]:
        groves = list(self._sow(wanted))
        max_subtree_rows = self._branch_rows(groves)
        crown_sizes = [
            4
            * len(grove.numbers)
            * math.ceil(self.pool.sizes[NO_FOLD] / max_subtree_rows)
            for grove in groves
        ]
        for crown_batch in _chunk_by_size(groves, crown_sizes, MAX_CROWN_NODES):
            for shuffle_batch in self._by_shuffle(
                self._with_crowns(crown_batch, max_subtree_rows)
            ):
                yield self._finish(shuffle_batch, group_ids)

    def _by_shuffle(self, groves: Sequence[Grove]) -> list[Sequence[Grove]]:
        """Split groves into one batch per shuffle to bound disk usage.

        When the pool exceeds one work unit, each tree needs its own copy of its rows.
        """
        if _fits_in_work_unit(self.pool):
            return [groves]
        max_rows = math.ceil(
            WORK_UNITS_PER_CORE * self._binned.cores * _max_work_unit_rows(self.pool)
        )
        return _chunk_by_size(
            groves, [grove.buds["size"].sum() for grove in groves], max_rows
        )

    def _sow(self, wanted: Mapping[TreeConfig, range]) -> Iterator[Grove]:
        """Initialize groves as large as task memory allows, but small enough for every core to get one."""
        pool, goal = self.pool, self.pool.goal
        trees_per_core = math.ceil(sum(map(len, wanted.values())) / self._binned.cores)
        for config, tree_ids in wanted.items():
            values_per_tree = (
                pool.sizes[config.held_out] / self._binned.blocks.count * config.offered
            )
            batch_size = max(
                min(
                    int(GROVE_VALUES / values_per_tree), trees_per_core, MAX_GROVE_TREES
                ),
                1,
            )
            scaled_mean = (pool.means[config.held_out] - goal.lowest) / goal.span
            prior = np.full(
                goal.outputs, 1 / goal.outputs if goal.classes else scaled_mean
            )
            for batch_tree_ids in (
                tree_ids[start : start + batch_size]
                for start in range(0, len(tree_ids), batch_size)
            ):
                grove = Grove.sown(
                    config,
                    goal,
                    prior,
                    pool.width,
                    self._binned.bins.bits,
                    batch_tree_ids,
                    self.seed,
                )
                # A bootstrap sample is about the same size as the training set.
                grove.buds["size"] = pool.sizes[config.held_out]
                yield grove

    def _with_crowns(
        self, groves: Sequence[Grove], max_subtree_rows: float
    ) -> list[Grove]:
        """Split frontier nodes (``buds``) that exceed ``max_subtree_rows``, one level of all groves per scan."""

        def filter_frontier(grove: Grove, oversized: bool) -> np.ndarray:
            return grove.buds[(grove.buds["size"] > max_subtree_rows) == oversized]

        groves, num_rows = list(groves), self.pool.sizes[NO_FOLD]
        with Scanner(
            self._binned,
            [
                num_rows * len(grove.numbers) * grove.planting.offered
                for grove in groves
            ],
        ) as scanner:
            while pending := {
                i: replace(g, buds=nodes)
                for i, g in enumerate(groves)
                if len(nodes := filter_frontier(g, True))
            }:
                for i, updated in scanner.scan(pending).items():
                    groves[i] = replace(
                        updated,
                        buds=np.concatenate(
                            [filter_frontier(groves[i], False), updated.buds]
                        ),
                    )
        return groves

    def _finish(
        self, groves: Sequence[Grove], group_ids: Mapping[TreeConfig, int]
    ) -> DataFrame:
        """Shuffle rows to their tasks, then build and materialize the subtrees. The costliest parts are assigned first."""
        plan = _Branches.of(groves, self.pool, self._binned.cores, self._lots)
        task_groups = self._binned.teams(plan.costs)
        edges = self._binned.bins.edges
        max_active_rows = max(
            SUBTREE_FRACTION * LOT_BYTES / NODE_BYTES, self.pool.block_rows
        )

        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for task_group, packed in (
                row
                for batch in batches
                for row in zip(batch["team"].to_pylist(), batch["block"])
            ):
                block = Block(*unpack(packed.as_py()))
                for task, row_indices in plan.rows_needed(
                    block, task_groups[task_group]
                ):
                    yield pa.record_batch(
                        {
                            "task": [task],
                            "block": [serialize_arrays(*block.take(row_indices))],
                        }
                    )

        def build_subtrees(
            key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            task = key[0].as_py()
            blocks = (
                unpack(packed.as_py()) for batch in batches for packed in batch["block"]
            )
            block = Block(*map(np.concatenate, zip(*blocks)))
            columns = block.columns()
            built_parts = (
                subset.finished_in_parts(block, columns, max_active_rows)
                for subset in plan.shares(task)
            )
            for grove in chain.from_iterable(built_parts):
                nodes = serialize_arrays(
                    *grove.nodes._replace(
                        limits=edges[grove.nodes.inputs, grove.nodes.limits]
                    )
                )
                keys = {
                    "lot": plan.lots[task],
                    "stand": group_ids[grove.planting],
                    "first_tree": grove.numbers[0],
                }
                payload = {
                    "trees": len(grove.numbers),
                    "gains": grove.gains,
                    "size": len(nodes),
                    "nodes": nodes,
                }
                yield pa.RecordBatch.from_pylist([keys | payload])

        with freed_shuffles(self.pool.rows.sparkSession):
            routed_df = self._binned.tiles(len(task_groups)).mapInArrow(
                route_rows, "task bigint, block binary"
            )
            partitioned_df = routed_df.withColumn(
                "task", col("task").cast("int")
            ).repartitionById(len(plan.lots), "task")
            return materialize(
                partitioned_df.groupBy("task").applyInArrow(
                    build_subtrees, _FOREST_PART_SCHEMA
                ),
                ROW_GROUP_BYTES,
            )


@dataclass(frozen=True)
class _Branches:
    """An assignment of subtrees to tasks.

    ``parts`` maps each grove's frontier nodes to part IDs, and ``tasks`` lists each task's ``(grove, part)`` pairs.
    ``lots`` holds the work unit ID under which each task stores its output, unique within a learner.
    """

    groves: Sequence[Grove]
    parts: Sequence[np.ndarray]
    tasks: Sequence[Sequence[tuple[int, int]]]
    costs: Sequence[float]
    lots: Sequence[int]

    @classmethod
    def of(
        cls,
        groves: Sequence[Grove],
        pool: Pool,
        cores: int,
        work_unit_ids: Iterator[int],
    ) -> "_Branches":
        """Assign subtrees to tasks, balanced by estimated cost.

        Trees in a task share its rows, so more trees require more tasks only if the pool exceeds one work unit.
        """
        sampled_rows = sum(grove.buds["size"].sum() for grove in groves)
        num_work_units = (
            1
            if _fits_in_work_unit(pool)
            else math.ceil(sampled_rows / _max_work_unit_rows(pool))
        )
        part_rows = min(_max_part_rows(pool), SUBTREE_FRACTION * sampled_rows / cores)
        parts, part_keys, costs = [grove.parts(part_rows) for grove in groves], [], []
        for grove_index, (grove, part_ids) in enumerate(zip(groves, parts)):
            row_counts = np.bincount(part_ids, grove.buds["size"], 1)
            part_keys += [(grove_index, part) for part in range(len(row_counts))]
            costs += list((row_counts + 1) * (grove.planting.offered + 2))
        partitions = partition_by_cost(costs, max(2 * cores, num_work_units))
        tasks = [sorted(part_keys[i] for i in partition) for partition in partitions]
        task_costs = [sum(costs[i] for i in partition) for partition in partitions]
        return cls(
            groves,
            parts,
            tasks,
            task_costs,
            list(islice(work_unit_ids, len(partitions))),
        )

    def shares(self, task: int) -> Iterator[Grove]:
        return (
            self.groves[i].share(self.parts[i] == part, part == 0)
            for i, part in self.tasks[task]
        )

    def rows_needed(
        self, block: Block, tasks: Sequence[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Return each task with the indices of the block rows it needs, deduplicated across the task's trees."""
        row_masks = np.zeros((len(tasks), len(block.ids)), bool)
        assignments = sorted(
            (grove_index, part, i)
            for i, task in enumerate(tasks)
            for grove_index, part in self.tasks[task]
        )
        for grove_index, grove_assignments in groupby(assignments, itemgetter(0)):
            rows, _, nodes = self.groves[grove_index].examples(block)
            parts = self.parts[grove_index][self.groves[grove_index].bud_numbers(nodes)]
            for _, part, i in grove_assignments:
                row_masks[i, rows[parts == part]] = True
        return zip(tasks, map(np.flatnonzero, row_masks))


def _assign_tree_groups(
    tree_groups: list[tuple[TreeConfig, range]], config: TreeConfig, trees: int
) -> list[int]:
    """Return the IDs of tree groups that cover the first ``trees`` trees exactly once, to at least ``config.depth``.

    Any missing trees are appended to ``tree_groups`` as a new group. Each group therefore starts at 0, or at the end of
    a group that is at least as deep.
    """
    group_id_by_end = {
        tree_ids.stop: group_id
        for group_id, (group_config, tree_ids) in enumerate(tree_groups)
        if group_config._replace(depth=min(group_config.depth, config.depth)) == config
    }
    if missing_trees := range(max(group_id_by_end, default=0), trees):
        group_id_by_end[trees] = len(tree_groups)
        tree_groups.append((config, missing_trees))
    selected_ids = [
        group_id_by_end[min(end for end in group_id_by_end if end >= trees)]
    ]
    while start := tree_groups[selected_ids[-1]][1].start:
        selected_ids.append(group_id_by_end[start])
    return selected_ids


def _fits_in_work_unit(pool: Pool) -> bool:
    return pool.sizes[NO_FOLD] <= _max_work_unit_rows(pool)


def _max_work_unit_rows(pool: Pool) -> float:
    return LOT_BYTES / (pool.width + ROW_BYTES)


def _max_part_rows(pool: Pool) -> float:
    return SUBTREE_FRACTION * LOT_BYTES / (pool.width + ROW_BYTES + NODE_BYTES)


def _chunk_by_size[Item](
    items: Sequence[Item], sizes: Sequence[int], limit: int
) -> list[list[Item]]:
    """Chunk consecutive items by cumulative size. Excluding its last item, each chunk stays under ``limit``."""
    keyed_items = zip(
        (offset // limit for offset in accumulate(sizes, initial=0)), items
    )
    return [
        [item for _, item in chunk] for _, chunk in groupby(keyed_items, itemgetter(0))
    ]


def _votes_to_scores(votes: Column, trees: Column, bounds: Sequence[float]) -> Column:
    """Convert summed votes to class probabilities, or to a regression prediction within ``bounds``."""
    if bounds:
        lower, upper = bounds
        return array(least(lower + (upper - lower) * votes[0] / trees, lit(upper)))
    total = aggregate(votes, lit(0.0), lambda acc, vote: acc + vote)
    return zip_with(
        votes,
        array_repeat(total, size(votes)),
        lambda vote, total_votes: vote / total_votes,
    )
