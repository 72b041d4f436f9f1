"""Persistent search index for a large knowledge corpus, built once and reused across jobs."""

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from kerfwise.operators.approximate import ApproximateIndex, IndexSettings
from kerfwise.operators.retrieval import GramIndex
from kerfwise.sources.files import read_json, write_json

MAX_APPROXIMATE_HITS = 10


@dataclass(frozen=True)
class CorpusIndex:
    """Document vectors for ``exact`` search, plus optional sketches for ``approximate`` search."""

    exact: GramIndex
    approximate: ApproximateIndex | None

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: str,
        sketch_settings: IndexSettings | None = None,
    ) -> "CorpusIndex":
        """Index documents with a unique ``id`` and a ``text`` column into ``folder``, replacing any existing index.

        The tables are written to a new version directory and the ``index.json`` pointer is updated last. An
        interrupted build therefore leaves the previous index intact, and jobs still reading it are unaffected.
        """
        version = f"version-{uuid.uuid4().hex}"
        exact = GramIndex.fit(documents, f"{folder}/{version}")
        approximate = None
        if sketch_settings:
            approximate = ApproximateIndex.build(
                exact, MAX_APPROXIMATE_HITS, sketch_settings
            ).save(f"{folder}/{version}")
        write_json(
            documents.sparkSession,
            f"{folder}/index.json",
            {"version": version, "sketches": bool(sketch_settings)},
        )
        return cls(exact, approximate)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CorpusIndex":
        metadata = read_json(spark, f"{folder}/index.json")
        version_path = f"{folder}/{metadata['version']}"
        exact = GramIndex.load(spark, version_path)
        return cls(
            exact,
            (
                ApproximateIndex.load(exact, version_path)
                if metadata["sketches"]
                else None
            ),
        )

    def search(
        self, queries: DataFrame, k: int, approximate: bool = False
    ) -> DataFrame:
        """Return the top ``k`` hits per ``query`` with ``hit_rank`` and ``similarity``. Document text is not read."""
        if k < 1:
            raise ValueError(f"a search needs at least one hit for each query, got {k}")
        if not approximate:
            return self.exact.search(queries, k)
        if self.approximate is None:
            raise ValueError(
                "an approximate search needs an index that was built with sketches"
            )
        if k > self.approximate.k:
            raise ValueError(
                f"an approximate search gives at most {self.approximate.k} hits for each query, got {k}"
            )
        return replace(self.approximate, k=k).search(queries).hits
