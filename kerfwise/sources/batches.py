"""Parquet tables with idempotent, numbered batch appends, for jobs that may be retried."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from kerfwise.sources.files import exists, read_json, write_json

# Number of parts in one tier that are compacted into a single part of the next tier.
PARTS_PER_MERGE = 8


class _BatchRange(NamedTuple):
    """A table part: a directory holding batches ``first`` through ``last``, compacted ``tier`` times."""

    first: int
    last: int
    tier: int = 0


class _CommitRecord(NamedTuple):
    """The table's commit metadata. ``numbers`` lists the committed batch IDs as inclusive (first, last) ranges."""

    schema: dict | None = None
    numbers: Sequence[Sequence[int]] = ()
    parts: Sequence[_BatchRange] = ()


@dataclass(frozen=True)
class BatchTable:
    """A single-writer table of batches with increasing IDs. If ``key`` is set, rows are upserted on that key.

    A batch becomes visible once it is in the commit record. Readers never see an interrupted write, a retry
    overwrites it, and rewriting a committed batch is a no-op. Small parts are compacted in tiers, so a table of
    n batches is read from about log n directories. Compacted directories are retained for readers still using them.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    def has(self, batch: int) -> bool:
        return any(first <= batch <= last for first, last in self._record().numbers)

    def last_batch(self) -> int | None:
        batch_ranges = self._record().numbers
        return batch_ranges[-1][1] if batch_ranges else None

    def write(self, batch: int, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as ``batch`` unless it is already committed, and return the stored batch."""
        if not self.has(batch):
            commit = self._record()
            part = _BatchRange(batch, batch)
            *earlier_ranges, (first, last) = commit.numbers or [(batch, batch - 1)]
            if batch < last:
                raise ValueError(
                    f"batch {batch} comes after batch {last}; numbers must rise"
                )
            batch_ranges = (
                [*earlier_ranges, (first, batch)]
                if batch == last + 1
                else [*commit.numbers, (batch, batch)]
            )
            batch_df = rows.withColumn("batch", lit(batch).cast("bigint"))
            self._write_part(part, batch_df)
            new_commit = _CommitRecord(
                commit.schema or batch_df.schema.jsonValue(),
                batch_ranges,
                [*commit.parts, part],
            )
            write_json(
                self.spark, self._record_path, self._merged(new_commit)._asdict()
            )
        return self.read(batch)

    def read(self, batch: int | None = None) -> DataFrame:
        """Read all rows, or a single batch, including the ``batch`` ID column."""
        commit = self._record()
        if not commit.parts:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        if batch is None:
            return self._read_parts(commit, commit.parts)
        matching_parts = [
            part for part in commit.parts if part.first <= batch <= part.last
        ]
        return self._read_parts(commit, matching_parts).filter(col("batch") == batch)

    def latest(self) -> DataFrame:
        """Return the row from the latest batch for each ``key``."""
        return self._newest(self.read())

    def unseen(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the ``rows`` whose ``key`` is not already in the table.

        The first key column should roughly increase over time, so its range in ``rows`` lets the scan skip old files.
        """
        if self.last_batch() is None:
            return rows
        min_key, max_key = rows.agg(F.min(key[0]), F.max(key[0])).first()
        stored_keys_df = (
            self.read().filter(col(key[0]).between(min_key, max_key)).select(*key)
        )
        matched_keys_df = stored_keys_df.join(
            rows.select(*key).distinct(), list(key), "left_semi"
        )
        return rows.join(matched_keys_df, list(key), "left_anti").select(*rows.columns)

    @property
    def _record_path(self) -> str:
        return f"{self.path}/_commits.json"

    def _record(self) -> _CommitRecord:
        if not exists(self.spark, self._record_path):
            return _CommitRecord()
        commit = _CommitRecord(**read_json(self.spark, self._record_path))
        return commit._replace(parts=[_BatchRange(*part) for part in commit.parts])

    def _merged(self, commit: _CommitRecord) -> _CommitRecord:
        """Compact full tiers. Tiers decrease from oldest part to newest, so only the newest parts can be eligible."""
        while (
            len(tail := commit.parts[-PARTS_PER_MERGE:]) == PARTS_PER_MERGE
            and tail[0].tier == tail[-1].tier
        ):
            df = self._read_parts(commit, tail)
            merged_part = _BatchRange(tail[0].first, tail[-1].last, tail[0].tier + 1)
            self._write_part(
                merged_part,
                self._newest(df) if self.key else df.hint("rebalance", "batch"),
            )
            commit = commit._replace(
                parts=[*commit.parts[:-PARTS_PER_MERGE], merged_part]
            )
        return commit

    def _newest(self, rows: DataFrame) -> DataFrame:
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("batch"))
        )
        return rows.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")

    def _write_part(self, part: _BatchRange, rows: DataFrame) -> None:
        rows.write.mode("overwrite").partitionBy(*self.partition_by).parquet(
            self._folder(part)
        )

    def _read_parts(
        self, commit: _CommitRecord, parts: Sequence[_BatchRange]
    ) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, parts)).select(*schema.names)

    def _folder(self, part: _BatchRange) -> str:
        return f"{self.path}/batches={part.first}to{part.last}"
