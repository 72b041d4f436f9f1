"""A multi-stage shuffle that returns corpus-wide totals for each sender's keys, batching many keys per row.

Keys are partitioned into *bands* by modulo, and each band's reducer sums its counts. An all-to-all exchange would
produce a row count quadratic in the corpus size, so each sender writes to at most ``MAX_FAN_OUT`` receivers. If those
cannot hold all keys, they act as relays: each merges the keys of one *group* of senders and forwards requests for
narrower bands. Responses return along the same path. The row count per stage is linear in the corpus size, and the
number of stages is logarithmic.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from kerfwise.llm.batches import from_lists, find_run_starts, to_lists
from kerfwise.llm.tables import store
from kerfwise.operators.layout import MAX_TASKS

MAX_FAN_OUT = 256

REQUEST_SCHEMA = "sender bigint, band bigint, keys array<bigint>, counts array<{}>"
_RESPONSE_SCHEMA = "sender bigint, band bigint, totals array<bigint>, known bigint"


class ShuffleStage(NamedTuple):
    """A shuffle stage with ``bands * groups`` receivers, one per key band and sender group."""

    bands: int
    groups: int

    def questions(
        self, sender: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build one request row per band from a sender's distinct keys and local counts."""
        order, bands = self._by_band(keys)
        offsets = np.append(find_run_starts(bands), len(bands))
        return pa.record_batch(
            {
                "sender": np.full(len(offsets) - 1, sender),
                "band": bands[offsets[:-1]].astype(np.int64),
                "keys": to_lists(keys[order].view(np.int64), offsets),
                "counts": to_lists(counts[order], offsets),
            }
        )

    def totals(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Extract the totals from a sender's responses, in the order of ``keys``."""
        totals = np.empty(len(keys), np.int64)
        totals[self._by_band(keys)[0]] = from_lists(
            responses.sort_by("band")["totals"]
        )[0]
        return totals

    def received(self, rows: DataFrame) -> GroupedData:
        """Group rows by receiver. Relays use their group ID as the sender ID, so this also routes their responses."""
        receiver = col("sender") % self.groups * self.bands + col("band") % self.bands
        num_receivers = math.prod(self)
        return group_by_index(
            rows.withColumn("receiver", receiver), "receiver", num_receivers
        )

    def _by_band(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bands = (keys.view(np.uint64) % np.uint64(self.bands)).astype(
            np.min_scalar_type(self.bands)
        )
        order = np.argsort(bands, kind="stable")
        return order, bands[order]


def plan_shuffle_stages(num_receivers: int) -> list[ShuffleStage]:
    """Plan the stages for a key set that needs ``num_receivers`` receivers. The last stage has a single group."""
    stages = [ShuffleStage(1, num_receivers)]
    while len(stages) == 1 or stages[-1].groups > 1:
        num_groups = math.ceil(stages[-1].groups / MAX_FAN_OUT)
        stages.append(
            ShuffleStage(
                stages[-1].bands * math.ceil(stages[-1].groups / num_groups), num_groups
            )
        )
    return stages[1:]


def group_by_index(rows: DataFrame, number: str, count: int) -> GroupedData:
    """Group rows by the index column ``number``, whose values are below ``count``.

    Groups are distributed evenly across partitions, since hash partitioning would cause skew through collisions.
    """
    num_partitions = min(count or 1, MAX_TASKS)
    partitioned = rows.withColumn(
        "task", (col(number) % num_partitions).cast("int")
    ).repartitionById(num_partitions, "task")
    return partitioned.groupBy("task", number)


def answered(
    requests: DataFrame, stages: Sequence[ShuffleStage]
) -> tuple[DataFrame, int]:
    """Return the materialized responses to the first stage's requests and the number of keys with a nonzero total."""

    def aggregate_requests(asked: pa.Table) -> pa.Table:
        merged = _Merged.of(asked)
        return merged.answers(merged.counts)

    def forward_requests(asked: pa.Table) -> pa.Table:
        merged = _Merged.of(asked)
        return pa.table(
            next_stages[0].questions(
                asked["sender"][0].as_py() % stage.groups, merged.keys, merged.counts
            )
        )

    def relay_responses(asked: pa.Table, downstream_responses: pa.Table) -> pa.Table:
        merged = _Merged.of(asked)
        return merged.answers(next_stages[0].totals(merged.keys, downstream_responses))

    stage, *next_stages = stages
    if not next_stages:
        responses = store(
            stage.received(requests).applyInArrow(aggregate_requests, _RESPONSE_SCHEMA)
        )
        return (
            responses,
            responses.select("band", "known")
            .distinct()
            .selectExpr("nvl(sum(known), 0)")
            .first()[0],
        )
    relays = stage.received(store(requests))
    downstream_responses, num_nonzero_keys = answered(
        relays.applyInArrow(forward_requests, REQUEST_SCHEMA.format("bigint")),
        next_stages,
    )
    return (
        store(
            relays.cogroup(stage.received(downstream_responses)).applyInArrow(
                relay_responses, _RESPONSE_SCHEMA
            )
        ),
        num_nonzero_keys,
    )


class _Merged(NamedTuple):
    """Requests merged into distinct ``keys`` and summed ``counts``. ``numbers`` holds each requested key's index."""

    asked: pa.Table
    offsets: np.ndarray
    numbers: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, asked: pa.Table) -> "_Merged":
        keys, offsets = from_lists(asked["keys"])
        key_indices, unique_keys = pd.factorize(keys)
        counts = np.bincount(key_indices, from_lists(asked["counts"])[0]).astype(
            np.int64
        )
        return cls(
            asked.select(["sender", "band"]), offsets, key_indices, unique_keys, counts
        )

    def answers(self, totals: np.ndarray) -> pa.Table:
        responses = self.asked.append_column(
            "totals", to_lists(totals[self.numbers], self.offsets)
        )
        return responses.append_column(
            "known", pa.repeat(np.count_nonzero(totals), len(responses))
        )
