"""Approximate text search: a sketch index generates a few candidates, and only those are scored exactly.

Every distinct document is projected to a low-dimensional sketch and assigned to one of several balanced inverted
lists. A query probes the lists that may contain a hit and compares sketches within them. A document is a candidate
unless ``k`` others score higher after allowing for sketch error. Neither step has a fixed limit, so near-duplicates
cannot displace a hit; exact duplicates are indexed once.

Building the index costs about as much as a few thousand exact queries, so it only pays off for much larger workloads.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, xxhash64

from kerfwise.domain import SEED
from kerfwise.functions.numbers import deterministic_uniform
from kerfwise.operators.arrays import (
    from_matrix,
    serialize_arrays,
    to_matrix,
    to_numpy,
    unpack,
)
from kerfwise.operators.layout import (
    CogroupInput,
    is_broadcastable,
    join_with_auto_broadcast,
    materialize,
    tiled_cogroup,
)
from kerfwise.operators.products import blocks, paired_products
from kerfwise.operators.ranking import top_per_group
from kerfwise.operators.retrieval import (
    GramIndex,
    best_hits,
    distinct_texts,
    id_type,
    match_schema,
)
from kerfwise.operators.sketches import (
    DEDICATED_COLUMNS,
    HASH_BUCKETS,
    InvertedListStats,
    Filing,
    Projection,
    hash_to_dense,
)
from kerfwise.sources.files import (
    read_bytes,
    read_json,
    write_bytes,
    write_json,
    write_table,
)

# Target number of queries and approximate number of documents compared in one tile.
QUERIES_PER_TILE = 2048
DOCUMENTS_PER_TILE = 1 << 13
HASHING_BATCH_SIZE = 512
# Sketches are quantized to int16 for storage and shuffles. The step is far smaller than the sketch error.
SKETCH_QUANTIZATION_STEP = np.float32(2**-13)
# Minimum number of sampled documents used to fit each inverted list.
MIN_SAMPLES_PER_LIST = 6


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching an approximate index.

    The projection and list boundaries are fitted to a hash-based sample of at most ``sample_size`` distinct documents.
    The margins are the error tolerances, in standard deviations, for pruning lists and documents. Wider margins
    improve recall but cost more.
    """

    sample_size: int = 4096
    sketch_width: int = 512
    list_margin: float = 3.0
    document_margin: float = 2.5
    seed: int = SEED


class SearchResult(NamedTuple):
    """Search ``hits`` and per-``query`` ``effort``: document counts ``compared`` by sketch and ``scored`` exactly."""

    hits: DataFrame
    effort: DataFrame


class _SketchEncoder(NamedTuple):
    common: np.ndarray
    projection: Projection
    filing: Filing

    def sketch(self, vectors: DataFrame) -> DataFrame:
        """Compute each vector's quantized ``sketch``, residual norm (``rest``) and inverted ``list`` id."""

        def encode_block(block: pa.Table) -> pa.Table:
            sketches, residuals = self.projection.sketches(
                hash_to_dense(block, self.common)
            )
            quantized = from_matrix(
                np.rint(sketches / SKETCH_QUANTIZATION_STEP).astype(np.int16)
            )
            return pa.table(
                {
                    "id": block["id"],
                    "sketch": quantized,
                    "rest": residuals,
                    "list": self.filing.lists(sketches),
                }
            )

        schema = f"id {id_type(vectors)}, sketch array<smallint>, rest float, list int"
        return materialize(_map_arrow_blocks(vectors, encode_block, schema))


@dataclass(frozen=True)
class ApproximateIndex:
    """Finds up to ``k`` hits per query. ``copies`` maps each indexed ``document`` to its duplicate group's lowest ids."""

    exact: GramIndex
    k: int
    settings: IndexSettings
    copies: DataFrame
    sketcher: _SketchEncoder
    sketches: DataFrame
    catalogue: InvertedListStats

    @classmethod
    def build(
        cls, exact_index: GramIndex, k: int, settings: IndexSettings = IndexSettings()
    ) -> "ApproximateIndex":
        """Build an approximate index over all documents of an exact index."""
        duplicate_groups = materialize(_group_duplicate_vectors(exact_index.vectors, k))
        canonical_ids = duplicate_groups.filter("copy = document").selectExpr(
            "document AS id"
        )
        encoder = _fit_sketch_encoder(exact_index, canonical_ids, settings)
        # Deduplicating first avoids sketching duplicates, but is not worth a shuffle of the vectors.
        if is_broadcastable(duplicate_groups):
            sketches = encoder.sketch(
                join_with_auto_broadcast(
                    exact_index.vectors, canonical_ids, ["id"], "left_semi"
                )
            )
        else:
            sketches = materialize(
                encoder.sketch(exact_index.vectors).join(
                    canonical_ids, "id", "left_semi"
                )
            )
        return cls(
            exact_index,
            k,
            settings,
            duplicate_groups,
            encoder,
            sketches,
            _compute_list_stats(sketches, encoder.filing),
        )

    def save(self, folder: str) -> "ApproximateIndex":
        """Save all but the exact index to ``folder``. The returned index needs no intermediate tables of its own."""
        spark, (common_grams, projection, partitioner) = (
            self.sketches.sparkSession,
            self.sketcher,
        )
        write_table(self.copies, f"{folder}/copies")
        write_table(self.sketches, f"{folder}/sketches")
        write_bytes(
            spark,
            f"{folder}/sketcher.npy",
            serialize_arrays(common_grams, projection.basis, *partitioner),
        )
        write_bytes(spark, f"{folder}/catalogue.npy", serialize_arrays(*self.catalogue))
        metadata = {
            "k": self.k,
            "settings": asdict(self.settings),
            "leading": projection.leading,
        }
        write_json(spark, f"{folder}/sketches.json", metadata)
        return self.load(self.exact, folder)

    @classmethod
    def load(cls, exact_index: GramIndex, folder: str) -> "ApproximateIndex":
        spark = exact_index.vectors.sparkSession
        metadata = read_json(spark, f"{folder}/sketches.json")
        duplicate_groups, sketches = (
            spark.read.parquet(f"{folder}/{name}") for name in ("copies", "sketches")
        )
        common_grams, basis, *partitioner_arrays = unpack(
            read_bytes(spark, f"{folder}/sketcher.npy")
        )
        encoder = _SketchEncoder(
            common_grams,
            Projection(basis, metadata["leading"]),
            Filing(*partitioner_arrays),
        )
        list_stats = InvertedListStats(
            *unpack(read_bytes(spark, f"{folder}/catalogue.npy"))
        )
        return cls(
            exact_index,
            metadata["k"],
            IndexSettings(**metadata["settings"]),
            duplicate_groups,
            encoder,
            sketches,
            list_stats,
        )

    def search(self, queries: DataFrame) -> SearchResult:
        """Approximate :meth:`GramIndex.search`. Similarities are exact, but a few top documents may be missed.

        A query whose candidates yield fewer than ``k`` hits falls back to exact search, so it returns fewer only if no
        other documents share an n-gram with it.
        """
        query_mapping, texts = distinct_texts(queries)
        query_vectors = self.exact.vectorize(texts)
        probes = self._visits(self.sketcher.sketch(query_vectors))
        candidates = self._candidates(probes)
        hits = materialize(self._with_copies(self._scored(query_vectors, candidates)))
        complete_ids = hits.filter(col("hit_rank") == self.k).selectExpr("query AS id")
        fallback_queries = materialize(
            join_with_auto_broadcast(query_vectors, complete_ids, ["id"], "left_anti")
        )
        cost_dfs = [
            probes.selectExpr("id", "compared", "0L AS scored"),
            candidates.selectExpr("query", "0", "1"),
        ]
        if not fallback_queries.isEmpty():
            hits = join_with_auto_broadcast(
                hits, complete_ids.toDF("query"), ["query"]
            ).unionByName(self.exact.nearest(fallback_queries, self.k))
            cost_dfs.append(
                fallback_queries.select("id", lit(0), lit(self.exact.vectors.count()))
            )
        query_costs = (
            reduce(DataFrame.union, cost_dfs)
            .groupBy("id")
            .sum()
            .toDF("query", "compared", "scored")
        )
        return SearchResult(
            *(
                query_mapping.join(df.withColumnRenamed("query", "id"), "id").drop("id")
                for df in (hits, query_costs)
            )
        )

    @property
    def _lists_per_shard(self) -> int:
        """The number of adjacent lists per shard. A query is sent to a shard once, however many lists it probes."""
        return math.ceil(
            len(self.sketcher.filing.medians)
            * DOCUMENTS_PER_TILE
            / max(self.catalogue.sizes.sum(), 1)
        )

    def _visits(self, query_sketches: DataFrame) -> DataFrame:
        """Return each query's sketch with the ``lists`` to probe and the number of documents ``compared`` in them."""

        def plan_probes(queries: pa.Table) -> pa.Table:
            probe_masks = list_stats.promising(_dequantize_sketches(queries), k, margin)
            lists = pa.array(
                [list_stats.numbers[mask] for mask in probe_masks], pa.list_(pa.int32())
            )
            return queries.append_column("lists", lists).append_column(
                "compared", [probe_masks @ list_stats.sizes]
            )

        list_stats = self.catalogue
        k = self.k
        margin = self.settings.list_margin
        schema = f"id {id_type(query_sketches)}, sketch array<smallint>, rest float, lists array<int>, compared bigint"
        return materialize(
            _map_arrow_blocks(query_sketches.drop("list"), plan_probes, schema)
        )

    def _candidates(self, probes: DataFrame) -> DataFrame:
        """Return the (``query``, ``document``) candidate pairs to score exactly."""
        shards = expr(
            f"explode(array_distinct(transform(lists, list -> list div {self._lists_per_shard})))"
        )
        query_input = CogroupInput(
            probes.withColumn("shard", shards), ["id"], lit(1 / QUERIES_PER_TILE)
        )
        doc_sketches = self.sketches.withColumn(
            "shard", expr(f"list div {self._lists_per_shard}")
        )
        find_pairs = partial(
            _find_candidate_pairs,
            self.k,
            self.sketcher.projection.leak,
            self.settings.document_margin,
        )
        schema = f"query {id_type(probes)}, document {id_type(doc_sketches)}, low float, high float"
        pairs = tiled_cogroup(
            query_input,
            CogroupInput(doc_sketches, ["id"], lit(1 / DOCUMENTS_PER_TILE)),
            ["shard"],
            find_pairs,
            schema,
        )
        pairs = materialize(pairs)
        kth_best = top_per_group(
            pairs, ["query"], [desc("low")], self.k, "place"
        ).filter(col("place") == self.k)
        with_threshold = join_with_auto_broadcast(
            pairs,
            materialize(kth_best.selectExpr("query", "low AS to_reach")),
            ["query"],
            "left",
        )
        return materialize(
            with_threshold.filter("to_reach IS NULL OR high >= to_reach").select(
                "query", "document"
            )
        )

    def _scored(self, query_vectors: DataFrame, pairs: DataFrame) -> DataFrame:
        documents = join_with_auto_broadcast(
            self.exact.vectors.toDF("document", "grams", "weights"), pairs, ["document"]
        )
        vector_pairs = join_with_auto_broadcast(
            documents,
            query_vectors.toDF("query", "query_grams", "query_weights"),
            ["query"],
        )
        return vector_pairs.mapInArrow(
            paired_products, match_schema(query_vectors, self.exact.vectors)
        ).filter("similarity > 0")

    def _with_copies(self, matches: DataFrame) -> DataFrame:
        with_duplicates = join_with_auto_broadcast(matches, self.copies, ["document"])
        return best_hits(
            with_duplicates.selectExpr("query", "copy AS document", "similarity"),
            self.k,
        )


def _dequantize_sketches(table: pa.Table) -> np.ndarray:
    return to_matrix(table["sketch"]) * SKETCH_QUANTIZATION_STEP


def _map_arrow_blocks(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            block
            for batch in batches
            for block in blocks(pa.table(batch), HASHING_BATCH_SIZE)
        ):
            yield from func(block).to_batches()

    return df.mapInArrow(map_batches, schema)


def _group_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Map the ``k`` lowest ids (``copy``) in each group of identical vectors to the group's lowest id (``document``).

    Ties are broken by lowest id, so no further duplicate can rank in the top ``k``.
    """
    hash_keys = {
        "digest": xxhash64("grams", "weights"),
        "checksum": F.hash("grams", "weights"),
    }
    lowest_ids = top_per_group(
        vectors.withColumns(hash_keys).select("id", *hash_keys),
        list(hash_keys),
        ["id"],
        k,
        "place",
    )
    return lowest_ids.select(
        F.min("id").over(Window.partitionBy(*hash_keys)).alias("document"),
        col("id").alias("copy"),
    )


def _fit_sketch_encoder(
    exact_index: GramIndex, canonical_ids: DataFrame, settings: IndexSettings
) -> _SketchEncoder:
    def serialize_block(block: pa.Table) -> pa.Table:
        rows = [
            serialize_arrays(np.int16(np.flatnonzero(row)), row[row != 0])
            for row in hash_to_dense(block, common_grams)
        ]
        return pa.table({"draw": block["draw"], "row": rows})

    common_grams = exact_index.vocabulary.commonest(DEDICATED_COLUMNS)
    rng = np.random.default_rng(settings.seed)
    permuted_ids = canonical_ids.withColumn(
        "draw", deterministic_uniform(settings.seed, "index", "id")
    ).orderBy("draw")
    vectors = join_with_auto_broadcast(
        exact_index.vectors,
        materialize(permuted_ids.limit(settings.sample_size)),
        ["id"],
    )
    rows = (
        _map_arrow_blocks(vectors, serialize_block, "draw double, row binary")
        .toArrow()
        .sort_by("draw")["row"]
        .to_pylist()
    )
    sample = np.zeros((len(rows) or 1, len(common_grams) + HASH_BUCKETS), np.float32)
    for row, (columns, values) in zip(sample, map(unpack, rows)):
        row[columns] = values
    projection = Projection.fit(sample, settings.sketch_width, rng)
    levels = max(len(sample) // MIN_SAMPLES_PER_LIST, 1).bit_length() - 1
    return _SketchEncoder(
        common_grams,
        projection,
        Filing.fit(projection.sketches(sample)[0], levels, rng),
    )


def _compute_list_stats(sketches: DataFrame, partitioner: Filing) -> InvertedListStats:
    """Compute the size, centroid and radius of each inverted list over all of its documents."""
    vector = array_to_vector(col("sketch").cast("array<double>"))
    agg_exprs = (
        vector_to_array(agg_func(vector))
        for agg_func in (Summarizer.mean, Summarizer.variance)
    )
    list_ids, sizes, *moments = (
        sketches.groupBy("list")
        .agg(count("*"), *agg_exprs)
        .toArrow()
        .sort_by("list")
        .columns
    )
    centroids, variances = (
        np.float32(pc.list_flatten(moment)).reshape(-1, len(partitioner.shape))
        for moment in moments
    )
    radii = np.sqrt(variances.sum(axis=1))
    return InvertedListStats(
        to_numpy(list_ids),
        to_numpy(sizes),
        centroids * SKETCH_QUANTIZATION_STEP,
        radii * SKETCH_QUANTIZATION_STEP,
        partitioner.shape,
    )


def _find_candidate_pairs(
    k: int, leak: float, margin: float, queries: pa.Table, documents: pa.Table
) -> pa.Table:
    """Return a tile's pairs whose ``high`` similarity estimate reaches the query's k-th best ``low`` in that tile."""
    documents = documents.sort_by("list")
    query_sketches = _dequantize_sketches(queries)
    doc_sketches = _dequantize_sketches(documents)
    error_scales = leak * to_numpy(queries["rest"])
    doc_residuals = to_numpy(documents["rest"])
    list_ids, starts = np.unique(to_numpy(documents["list"]), return_index=True)
    probe_masks = np.stack(
        [np.isin(list_ids, lists) for lists in to_numpy(queries["lists"])], axis=1
    )
    top_k_lows = np.full((len(queries), k), -np.inf, np.float32)
    candidates = []
    for active_queries, (start, end) in zip(
        map(np.flatnonzero, probe_masks), pairwise([*starts, len(documents)])
    ):
        scores = query_sketches[active_queries] @ doc_sketches[start:end].T
        errors = np.outer(error_scales[active_queries], doc_residuals[start:end])
        low = scores - errors
        high = scores + margin * errors
        top_k_lows[active_queries] = np.partition(
            np.hstack([top_k_lows[active_queries], low]), -k
        )[:, -k:]
        row_idx, col_idx = np.nonzero(high >= top_k_lows[active_queries, :1])
        candidates.append(
            (
                active_queries[row_idx],
                start + col_idx,
                low[row_idx, col_idx],
                high[row_idx, col_idx],
            )
        )
    query_idx, doc_idx, low, high = map(np.concatenate, zip(*candidates))
    is_candidate = high >= top_k_lows[query_idx, 0]
    ids = {
        "query": queries["id"].take(query_idx[is_candidate]),
        "document": documents["id"].take(doc_idx[is_candidate]),
    }
    return pa.table({**ids, "low": low[is_candidate], "high": high[is_candidate]})
