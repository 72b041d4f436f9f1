"""Near-duplicate detection using bottom-k sketches (Cohen and Kaplan, PODC 2007) of word shingles.

1. Sketching: one hash function maps shingles to 64-bit values, and each sketch keeps the k smallest. Identical shingle
   sets are deduplicated before the next step.
2. Prefix filtering: an inverted index groups overlapping sketches. Each sketch is indexed under just enough of its
   rarest values to find every sketch that could pass step 3. This avoids large posting lists for boilerplate without
   losing recall.
3. Clustering: similarity is estimated from the k smallest values in the union of two sketches. Pairs whose estimate
   reaches a lower confidence bound are merged into candidate clusters.
4. Verification: within each cluster, the exact Jaccard similarity of the full sets determines the edges. Documents
   with too many shingles that occur nowhere else cannot reach the threshold and are pruned before comparison.

Steps 3 and 4 never materialise all pairs in a group. Members are compared with the group's centre (its most typical
member), which resolves a group of close duplicates in linear time. Only unmatched members are compared with all the
others, in bounded-size tiles that emit at most one edge per member. Within a tile, a pair is skipped if it is already
connected or if its set sizes and bitmap signatures rule out a match. Posting lists, clusters and matches per document
are never capped or special-cased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from kerfwise.llm.batches import (
    Words,
    extend_hashes,
    from_lists,
    sizes_to_offsets,
    find_run_starts,
    slice_batches,
    to_lists,
)
from kerfwise.llm.components import connected_components
from kerfwise.llm.expressions import select_texts
from kerfwise.llm.tables import join_summary, store
from kerfwise.operators.arrays import to_numpy
from kerfwise.operators.layout import (
    CogroupInput,
    join_with_auto_broadcast,
    tiled_cogroup,
)
from kerfwise.session import ship_package

SLICE_BYTES = 4 << 20
# Approximate limits on the sets and values on each side of a tile. Whichever is reached first applies.
TILE_SETS = 1024
TILE_VALUES = 1 << 19
# Approximate number of signature bits per value, based on the tile's mean set size.
SIGNATURE_BITS = 2


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if their sets of ``shingle_words``-word shingles reach the Jaccard similarity ``threshold``.

    ``miss_chance`` bounds the sketches' false negative rate for a pair exactly at the threshold; the rate drops sharply
    above it. A larger ``sketch_size`` prunes more dissimilar pairs before the exact comparison.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 96
    miss_chance: float = 1e-9

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not self.lowest_estimate:
            raise ValueError(
                "the threshold must lie in (0, 1], and the sketches be large enough to detect it"
            )

    @property
    def lowest_estimate(self) -> Fraction:
        """Lower bound on a matching pair's estimated similarity, violated with probability at most ``miss_chance``."""
        k, p = self.sketch_size, self.threshold
        cdf = accumulate(
            comb(k, shared) * p**shared * (1 - p) ** (k - shared) for shared in range(k)
        )
        return Fraction(sum(probability <= self.miss_chance for probability in cdf), k)


def find_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept`` per row.

    Words are ASCII-lowercased. A text shorter than the shingle width yields one shingle; a null or blank text yields
    none and never matches. Rows with a null id never match either, and are kept. Rows that share an id get the same
    ``component_id`` and ``kept``, even if their texts differ. Long texts are not truncated. Extra columns are ignored,
    and empty input produces empty output.
    """
    texts = select_texts(docs)
    sketches = store(
        _build_shingle_sets(texts, settings.shingle_words, settings.sketch_size)
    )
    eligible = sketches.filter(
        "n_shingles > 0 AND doc_id IS NOT NULL"
    ).withColumnRenamed("doc_id", "node")
    digest_groups = eligible.groupBy("digest").agg(
        F.min("node").alias("other"), F.count("*").alias("size")
    )
    grouped = join_summary(eligible, digest_groups.filter("size > 1"), "digest")
    duplicate_edges = store(grouped.filter("node != other").select("node", "other"))
    distinct = join_with_auto_broadcast(
        eligible, duplicate_edges, ["node"], "left_anti"
    ).select("node", "values")

    sketch_threshold = _JaccardThreshold(settings.lowest_estimate, settings.sketch_size)
    prefixes = _select_prefix_filter_values(distinct, sketch_threshold)
    sketch_pairs = _pair_with_centres(
        prefixes.select(explode("rarest").alias("group"), "node", "typicality")
    )
    clusters = _cluster_candidates(
        sketch_pairs,
        join_with_auto_broadcast(eligible, prefixes, ["node"], "left_semi"),
        sketch_threshold,
    )

    exact_threshold = _JaccardThreshold(
        Fraction(settings.threshold).limit_denominator()
    )
    candidates = join_with_auto_broadcast(
        texts, clusters.selectExpr("node AS doc_id"), ["doc_id"], "left_semi"
    )
    full_sets = store(
        _build_shingle_sets(candidates, settings.shingle_words).selectExpr(
            "doc_id AS node", "values"
        )
    )
    cluster_members = _filter_by_shared_values(full_sets, exact_threshold).join(
        clusters.toDF("node", "group"), "node"
    )
    centre_pairs = _pair_with_centres(store(cluster_members))
    matched = _filter_centre_matches(centre_pairs, full_sets, exact_threshold)
    unmatched = store(
        join_with_auto_broadcast(centre_pairs, matched, ["node"], "left_anti").filter(
            "members > 2"
        )
    )
    verified = (
        matched
        if unmatched.isEmpty()
        else matched.union(
            _link_unmatched_nodes(unmatched, centre_pairs, full_sets, exact_threshold)
        )
    )

    components = store(
        connected_components(verified.union(duplicate_edges)).withColumnRenamed(
            "node", "doc_id"
        )
    )
    return join_with_auto_broadcast(
        sketches, components, ["doc_id"], "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as ``kept``, with all their columns."""
    duplicate_ids = store(
        find_near_duplicates(docs, settings).filter("NOT kept").select("doc_id")
    )
    rows = docs.select(struct("*").alias("row"), "doc_id")
    return join_with_auto_broadcast(
        rows, duplicate_ids, ["doc_id"], "left_anti"
    ).select("row.*")


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, sketch_size: int | None = None
) -> DataFrame:
    """Return each text's distinct shingle count, full-set ``digest`` and ``sketch_size`` smallest hash ``values``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            sets = list(
                _hash_shingles(Words.of(pc.ascii_lower(batch["text"])), shingle_words)
            )
            sketches = [values[:sketch_size] for values in sets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(values) for values in sets],
                    "digest": [xxh3_128_digest(values.tobytes()) for values in sets],
                    "values": to_lists(
                        np.concatenate(sketches),
                        sizes_to_offsets([len(values) for values in sketches]),
                    ),
                }
            )

    ship_package(texts.sparkSession)
    return texts.mapInArrow(
        hash_batches,
        "doc_id bigint, n_shingles bigint, digest binary, values array<bigint>",
    )


def _hash_shingles(words: Words, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order. Short texts are zero-padded to one shingle."""
    padded = np.insert(
        words.hashes()[words.numbers], np.repeat(words.offsets[1:], width - 1), 0
    )
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        hashes = extend_hashes(hashes, padded[shift : shift + len(hashes)])
    for text_index, (start, end) in enumerate(pairwise(words.offsets.tolist())):
        offset = start + text_index * (width - 1)
        count = max(end - start - width + 1, min(end - start, 1))
        sorted_hashes = np.sort(hashes[offset : offset + count].view(np.int64))
        yield sorted_hashes[find_run_starts(sorted_hashes)]


@dataclass(frozen=True)
class _JaccardThreshold:
    """Checks that Jaccard similarity reaches ``share`` on the ``smallest`` values of the union (all by default)."""

    share: Fraction
    smallest: int | None = None

    def passed_by(self, left: Column, right: Column) -> Column:
        intersection = array_intersect(left, right)
        union = array_union(left, right)
        if self.smallest:
            union = F.slice(sort_array(union), 1, self.smallest)
            intersection = array_intersect(intersection, union)
        return self._suffices(
            F.size(intersection).cast("bigint"), F.size(union).cast("bigint")
        )

    def spanning_links(self, unmatched: pa.Table, members: pa.Table) -> pa.Table:
        """Return a spanning forest of the matching pairs in a tile."""
        nodes = to_numpy(unmatched["node"])
        others = to_numpy(members["node"])
        labels = np.concatenate([nodes, others])
        edges = []
        other_labels = labels[len(nodes) :]
        is_unmatched = to_numpy(members["is_stray"])
        tile = _ComparisonTile(unmatched["values"], members["values"])
        for row, node in enumerate(nodes):
            # Unmatched nodes appear on both sides, so compare each pair of them in one direction only.
            should_compare = (other_labels != labels[row]) & (
                ~is_unmatched | (others < node)
            )
            candidates = np.flatnonzero(
                should_compare & self._suffices(*tile.best_case(row, self.smallest))
            )
            if len(candidates):
                matches = candidates[
                    self._suffices(*tile.overlaps(row, candidates, self.smallest))
                ]
                matched_labels, first_indices = np.unique(
                    other_labels[matches], return_index=True
                )
                edges += [(node, other) for other in others[matches[first_indices]]]
                labels[np.isin(labels, matched_labels)] = labels[row]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "other"]
        )

    def _suffices(self, intersection_size, union_size):
        return (
            intersection_size * self.share.denominator
            >= union_size * self.share.numerator
        )


class _ComparisonTile:
    """Compares one left set at a time with the right sets. Each set must be sorted in ascending order."""

    def __init__(self, left: pa.ChunkedArray, right: pa.ChunkedArray):
        values, offsets = from_lists(
            pa.chunked_array([*left.chunks, *right.chunks], left.type)
        )
        encoded = pa.array(values).dictionary_encode()
        self._sets = to_lists(encoded.indices, offsets)
        self._sizes = np.diff(offsets)
        self._first_right = len(left)
        self._ranks = np.full(len(encoded.dictionary), -1, np.int32)
        n_words = int(self._sizes.mean() * SIGNATURE_BITS) // 64 + 1
        self._signatures = np.zeros((n_words, len(self._sizes)), np.uint64)
        buckets = values.view(np.uint64) % (64 * n_words)
        set_indices = np.repeat(np.arange(len(self._sizes)), self._sizes)
        np.bitwise_xor.at(
            self._signatures, (buckets >> 6, set_indices), 1 << (buckets & 63)
        )

    def best_case(
        self, row: int, sketch_size: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the largest intersection and smallest union that :meth:`overlaps` could report for each right set.

        Values are hashed into buckets, and a signature stores the parity of a set's count in each bucket. By the
        pigeonhole principle, the Hamming distance between two signatures is a lower bound on the size of the sets'
        symmetric difference.
        """
        size = self._sizes[row]
        sizes = self._sizes[self._first_right :]
        hamming = np.bitwise_count(
            self._signatures[:, self._first_right :] ^ self._signatures[:, [row]]
        )
        max_overlap = np.minimum(
            (size + sizes - hamming.sum(axis=0, dtype=np.int64)) // 2,
            sizes.clip(max=size),
        )
        return max_overlap, (size + sizes - max_overlap).clip(0, sketch_size)

    def overlaps(
        self, row: int, candidates: np.ndarray, sketch_size: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return intersection and union sizes per candidate, over the ``sketch_size`` smallest values of the union."""
        left_codes = to_numpy(self._sets[row].values)
        right_codes, offsets = from_lists(
            self._sets.take(self._first_right + candidates)
        )
        self._ranks[left_codes] = np.arange(len(left_codes))
        ranks = self._ranks[right_codes]
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        self._ranks[left_codes] = -1
        is_shared = ranks >= 0
        union_sizes = (
            len(left_codes) + sizes - np.add.reduceat(is_shared, starts, dtype=np.int64)
        )
        if sketch_size:
            # A shared value's rank in the union is its left rank plus the number of smaller right-only values.
            right_only_counts = sizes_to_offsets(~is_shared)
            is_shared &= (
                ranks
                + right_only_counts[:-1]
                - np.repeat(right_only_counts[starts], sizes)
                < sketch_size
            )
        return np.add.reduceat(is_shared, starts, dtype=np.int64), union_sizes.clip(
            0, sketch_size
        )


def _filter_by_shared_values(
    sets: DataFrame, threshold: _JaccardThreshold, *aggregates: Column
) -> DataFrame:
    """Keep the nodes that share enough values with all other nodes combined to possibly match one of them.

    Returns each node's ``surplus`` (shared values above the required minimum), its ``typicality`` (the mean document
    frequency of its values, with unshared values counted as 0) and any extra ``aggregates`` over its shared ``value``
    rows and their document frequency, ``count``.
    """
    postings = sets.select(
        "node", F.size("values").alias("size"), explode("values").alias("value")
    )
    shared = postings.join(
        store(postings.groupBy("value").count().filter("count > 1")).hint("merge"),
        "value",
    )
    min_overlap = f"ceil(bigint(min(size)) * {threshold.share.numerator} / {threshold.share.denominator})"
    agg_exprs = map(
        expr,
        [
            f"count(*) - {min_overlap} AS surplus",
            "sum(count) / min(size) AS typicality",
        ],
    )
    return shared.groupBy("node").agg(*agg_exprs, *aggregates).filter("surplus >= 0")


def _select_prefix_filter_values(
    sketches: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Select the rarest values of each sketch as its inverted index keys.

    If a match needs n shared values, the rarest of them cannot be among the sketch's n - 1 most frequent values.
    """
    by_frequency = sort_array(collect_list(struct("count", "value")))
    ranked = _filter_by_shared_values(sketches, threshold, by_frequency.alias("ranked"))
    return store(
        ranked.selectExpr(
            "node", "typicality", "slice(ranked.value, 1, surplus + 1) AS rarest"
        )
    )


def _pair_with_centres(members: DataFrame) -> DataFrame:
    """Pair each non-centre ``node`` with the centre (``other``) of its ``group``, chosen by highest ``typicality``."""
    agg_exprs = map(
        expr, ["max_by(node, (typicality, ~node)) AS other", "count(*) AS members"]
    )
    centres = members.groupBy("group").agg(*agg_exprs)
    return store(
        join_summary(members, centres, "group")
        .filter("node != other")
        .drop("typicality")
    )


def _cluster_candidates(
    centre_pairs: DataFrame, sets: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Return the connected components of the matching pairs within overlapping groups.

    A member that does not match its centre is usually connected to it through other groups, in which case it is not
    treated as unmatched.
    """
    components = store(
        connected_components(_filter_centre_matches(centre_pairs, sets, threshold))
    )
    pairs = centre_pairs.filter("members > 2")
    for endpoint in ("node", "other"):
        pairs = join_with_auto_broadcast(
            pairs,
            components.toDF(endpoint, f"{endpoint}_component"),
            [endpoint],
            "left",
        )
    unmatched = store(
        pairs.filter("nvl(node_component, node) != nvl(other_component, other)")
    )
    if unmatched.isEmpty():
        return components
    return store(
        connected_components(
            _link_unmatched_nodes(unmatched, centre_pairs, sets, threshold).union(
                components
            )
        )
    )


def _filter_centre_matches(
    centre_pairs: DataFrame, sets: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    sets = sets.select("node", "values")
    pairs = (
        centre_pairs.select("node", "other")
        .distinct()
        .join(sets, "node")
        .join(sets.toDF("other", "centre"), "other")
    )
    return store(
        pairs.filter(threshold.passed_by(col("values"), col("centre"))).select(
            "node", "other"
        )
    )


def _link_unmatched_nodes(
    unmatched: DataFrame,
    centre_pairs: DataFrame,
    sets: DataFrame,
    threshold: _JaccardThreshold,
) -> DataFrame:
    """Return edges (``node``, ``other``) that connect unmatched nodes within their groups as all matching pairs would."""
    unmatched = unmatched.select("group", "node", lit(True).alias("is_stray"))
    members = join_with_auto_broadcast(
        centre_pairs, unmatched, ["group"], "left_semi"
    ).select("group", "node")
    members = join_with_auto_broadcast(
        members, unmatched, ["group", "node"], "left"
    ).fillna(False)
    weight = greatest(lit(1 / TILE_SETS), F.size("values") / TILE_VALUES)
    left, right = (
        CogroupInput(df.join(sets["node", "values"], "node"), ["node"], weight)
        for df in (unmatched, members)
    )
    return tiled_cogroup(
        left,
        right,
        ["group"],
        lambda a, b: threshold.spanning_links(a, b),
        "node long, other long",
    )
