"""Exact deduplication that avoids shuffling the most heavily duplicated texts.

Misra-Gries summaries (Misra and Gries, 1982; merged as in Agarwal et al., PODS 2012) find every digest that occurs in
more than ``1 / (counters + 1)`` of the rows. These heavy hitters are counted exactly and broadcast with the IDs to
keep, so their rows are resolved map-side. Only the remaining digests, none of which can be a hot key, are shuffled.

Texts are compared after ASCII lowercasing, with null treated as empty. The largest ``doc_id`` is kept, and a null ID
only if the text has no non-null ID. Long texts are hashed in full, and empty input produces empty output.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, desc, sha2, struct, unhex

from kerfwise.llm.expressions import ascii_lower, null_to_empty, select_texts
from kerfwise.llm.tables import join_summary, store
from kerfwise.session import ship_package

HEAVY_HITTER_COUNTERS = 4096


def find_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Identical rows each count towards the group size and get the same result.
    """
    digests = _compute_digests(docs)
    joined = digests.join(
        broadcast(find_heavy_hitters(digests, counters)), "digest", "left"
    )
    infrequent = joined.filter("group_size IS NULL").select("doc_id", "digest")
    duplicates = _group_by_digest(infrequent).filter("group_size > 1")
    resolved = joined.filter("group_size IS NOT NULL").unionByName(
        join_summary(infrequent, duplicates, "digest", "left")
    )
    return resolved.selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "doc_id <=> coalesce(keep_id, doc_id) AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Keep exactly one row per distinct text, with all its columns. Ties on ``doc_id`` are broken arbitrarily."""
    rows = docs.select(struct("*").alias("row"), "doc_id", _text_digest())
    heavy_hitters = broadcast(find_heavy_hitters(_compute_digests(docs), counters))
    remaining = rows.join(heavy_hitters, "digest", "left").filter(
        "group_size IS NULL OR doc_id <=> keep_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(desc("doc_id"))
    )
    return remaining.withColumn("place", row_number).filter("place = 1").select("row.*")


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return up to ``counters`` duplicated digests, including the heavy hitters, with exact ``keep_id`` and ``group_size``."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = pa.schema({"digest": pa.binary(), "seen": pa.int64()}).empty_table()
        for batch in batches:
            batch_counts = pa.table(
                [batch["digest"], pa.repeat(1, len(batch))], schema=summary.schema
            )
            grouped = pa.concat_tables([summary, batch_counts]).group_by(
                "digest", use_threads=False
            )
            summary = grouped.aggregate([("seen", "sum")]).rename_columns(
                {"seen_sum": "seen"}
            )
            if len(summary) > counters:
                decremented = pc.subtract(
                    summary["seen"], summary["seen"].sort("descending")[counters]
                )
                summary = summary.set_column(1, "seen", decremented).filter(
                    pc.greater(decremented, 0)
                )
        yield from summary.to_batches()

    ship_package(digests.sparkSession)
    summaries = digests.select("digest").mapInArrow(
        summarize_partition, "digest binary, seen bigint"
    )
    merged = summaries.groupBy("digest").agg(F.sum("seen").alias("seen"))
    candidates = merged.orderBy(desc("seen"), "digest").limit(counters).select("digest")
    return store(
        _group_by_digest(
            digests.join(broadcast(candidates), "digest", "left_semi")
        ).filter("group_size > 1")
    )


def _text_digest() -> Column:
    return unhex(sha2(ascii_lower(null_to_empty("text")), 256)).alias("digest")


def _compute_digests(docs: DataFrame) -> DataFrame:
    return store(select_texts(docs).select("doc_id", _text_digest()))


def _group_by_digest(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
