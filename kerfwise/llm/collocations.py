"""Mine collocations (phrases of strongly associated words) with Toivonen's algorithm (VLDB 1996).

1. Mine a sample of the documents at a lowered threshold to generate *candidate* phrases.
2. Scan all documents for exact counts of the candidates and their *negative border*: non-candidates whose prefix and
   suffix, each one word shorter, are both candidates. The border is never materialized. An occurrence is counted if
   both subphrases are candidates, which holds only for candidates and border phrases.
3. A frequent border phrase is a *failure*: longer phrases containing it may have been missed. Add it to the
   candidates and run another pass to count the new border phrases, until there are no new failures.

The sample affects how much is counted in each pass, but never which phrases are found. Tasks look up candidates in a
bounded-size Bloom filter, whose false positives only cause extra phrases to be counted. Counts are keyed by phrase
text and pre-aggregated within each task before the shuffle, which avoids hot keys.

Texts are lowercased (ASCII only) and split into segments at line breaks and at . , ; : ! ? Words are separated by
spaces and tabs, and phrases never cross segment boundaries. Each language is mined independently.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_or,
    coalesce,
    col,
    desc,
    explode,
    expr,
    left,
    lit,
    pmod,
    sequence,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from kerfwise.functions.numbers import deterministic_uniform
from kerfwise.llm.batches import (
    Words,
    extend_hashes,
    slice_batches,
    to_lists,
    translate_ascii,
)
from kerfwise.llm.expressions import select_texts
from kerfwise.llm.tables import store
from kerfwise.operators.arrays import to_numpy
from kerfwise.operators.layout import join_with_auto_broadcast, spread, union_all
from kerfwise.operators.ranking import top_per_group
from kerfwise.session import ship_package

UNDETERMINED_LANGUAGE = "und"
SCORE_SCALE = 1_000_000
SLICE_BYTES = 2 << 20
# Candidates per 64-bit Bloom filter cell. The filter is capped at 32 MB.
CANDIDATES_PER_CELL = 4
MAX_CELLS = 1 << 22
# Approximate limit on the number of phrases ranked per task.
MAX_RANKED = 50_000

_PHRASE_DELIMITERS = ".,;:!?\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + _PHRASE_DELIMITERS).encode(),
    (ascii_lowercase + "\n" * len(_PHRASE_DELIMITERS)).encode(),
)


@dataclass(frozen=True)
class MiningSettings:
    """Settings for frequent phrase mining.

    A phrase of up to ``longest`` words is frequent if it occurs at least ``min_count`` times, including overlaps.
    ``sample_share`` is the fraction of documents sampled. The candidate threshold in the sample is
    ``min_count * sample_share * leniency``, rounded down.
    """

    min_count: int = 10
    longest: int = 3
    sample_share: float = 0.25
    leniency: float = 0.8
    seed: int = 0

    def __post_init__(self):
        if self.min_count < 1 or self.longest < 2:
            raise ValueError(
                "a collocation occurs at least once and has at least two words"
            )


def find_collocations(
    docs: DataFrame,
    top_k: int,
    settings: MiningSettings = MiningSettings(),
    covered_percent: int = 50,
) -> DataFrame:
    """Return the ``top_k`` collocations per language.

    The columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. ``a`` is the phrase count,
    ``l`` and ``r`` are the counts of its left and right subphrases, and ``n`` is the language's total word count. The
    score is ``floor(1e6 * a^2 / (l * r))`` at the lowest-scoring split, taking the first split on ties.

    A phrase is dropped if a longer frequent phrase containing it accounts for at least ``covered_percent`` of its
    occurrences. Rank ties are broken by descending count, then UTF-8 byte order. See :func:`find_frequent_phrases`
    for the handling of nulls, duplicates and other edge cases.
    """
    frequent = find_frequent_phrases(docs, settings)
    phrases = frequent.selectExpr(
        "lang", "phrase", "occurrences AS a", "split(phrase, ' ') AS words"
    )
    candidates = phrases.where("size(words) > 1")
    scored = store(
        _find_weakest_splits(
            _drop_subsumed_phrases(candidates, covered_percent, settings.longest),
            frequent,
        )
    )
    word_totals = store(
        frequent.where("phrase = ''").selectExpr("lang", "occurrences AS n")
    )
    ranked = join_with_auto_broadcast(
        _top_k_per_language(scored, top_k), word_totals, ["lang"]
    )
    return ranked.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def find_frequent_phrases(
    docs: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Return frequent words and phrases per ``lang``, with exact ``occurrences`` and the ``full_pass`` that found them.

    The empty ``phrase`` holds the total word count. Null languages become ``und``, null texts are treated as empty,
    and long texts are not truncated. Duplicate rows are each counted. IDs may be null and are used only for
    sampling. Extra columns are ignored, and empty input produces empty output.
    """
    ship_package(docs.sparkSession)
    corpus = spread(
        select_texts(
            docs,
            coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANGUAGE)).alias(
                "lang"
            ),
        )
    )
    sample = corpus.where(
        deterministic_uniform(settings.seed, "phrases", "doc_id")
        < settings.sample_share
    )
    # Skip maximum-length phrases in the sample: they are counted whether they are candidates or on the border.
    sample_min_count = math.floor(
        settings.min_count * settings.sample_share * settings.leniency
    )
    candidates = _count_candidate_phrases(
        sample, settings.longest - 1, sample_min_count, _Proposals.everything()
    )
    previous_filter = None
    current_filter = _Proposals.nothing(candidates.count()).plus(candidates)
    pass_results = []
    for pass_number in count(1):
        frequent = _count_candidate_phrases(
            corpus,
            settings.longest,
            settings.min_count,
            current_filter,
            previous_filter,
        )
        pass_results.append(frequent.withColumn("full_pass", lit(pass_number)))
        extensible = frequent.where(F.size(split("phrase", " ")) < settings.longest)
        previous_filter = current_filter
        current_filter = current_filter.plus(extensible)
        if np.array_equal(current_filter.cells, previous_filter.cells):
            return store(union_all(pass_results))


class _Stream(NamedTuple):
    """A tokenized batch of ``words``, with each word's dictionary-encoded language in ``languages``.

    ``room`` holds the number of words remaining in the segment at each position, including the current word.
    """

    words: Words
    languages: Words
    room: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Stream":
        segments = pc.split_pattern(
            translate_ascii(batch["text"], _NORMALIZATION_TABLE), "\n"
        )
        words = Words.of(segments.flatten())
        languages = batch["lang"].dictionary_encode()
        doc_offsets = words.offsets[to_numpy(segments.offsets)]
        word_languages = Words(
            languages.dictionary,
            np.repeat(to_numpy(languages.indices), np.diff(doc_offsets)),
            doc_offsets,
        )
        return cls(
            words,
            word_languages,
            np.repeat(words.offsets[1:], np.diff(words.offsets))
            - np.arange(doc_offsets[-1]),
        )

    def hashes(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams starting at each word, for n = 1, 2, and so on."""
        hashes = self.languages.hashes()[self.languages.numbers]
        word_hashes = self.words.hashes()[self.words.numbers]
        for shift in count():
            yield (hashes := extend_hashes(hashes, np.roll(word_hashes, -shift)))

    def tally(self, starts: np.ndarray, length: int) -> pa.RecordBatch:
        """Count the occurrences of each distinct phrase of ``length`` words beginning at ``starts``.

        ``key`` joins the language and phrase with a newline, because Spark groups faster by a single string column.
        """
        word_ids = self.words.numbers
        vocabulary = self.words.vocabulary
        codes, uniques = pd.factorize(self.languages.numbers[starts])
        for shift in range(length):
            codes, uniques = pd.factorize(
                codes * len(vocabulary) + word_ids[starts + shift]
            )
        phrase_starts = np.empty(len(uniques), np.int64)
        phrase_starts[codes] = starts
        # Keep phrases with a common prefix adjacent to improve shuffle compression.
        order = np.argsort(uniques)
        phrase_words = vocabulary.take(
            word_ids[(phrase_starts[order, None] + np.arange(length)).ravel()]
        )
        phrases = pc.binary_join(
            to_lists(phrase_words, np.arange(len(order) + 1) * length), " "
        )
        languages = self.languages.vocabulary.take(
            self.languages.numbers[phrase_starts[order]]
        )
        keys = pc.binary_join_element_wise(languages, phrases, "\n")
        return pa.record_batch({"key": keys, "occurrences": np.bincount(codes)[order]})


class _Proposals(NamedTuple):
    """A blocked Bloom filter of candidate phrases. A phrase's two bits share a cell, so a lookup is one memory read."""

    cells: np.ndarray

    @classmethod
    def nothing(cls, expected_items: int) -> "_Proposals":
        return cls(
            np.zeros(
                min(expected_items // CANDIDATES_PER_CELL + 1, MAX_CELLS), np.uint64
            )
        )

    @classmethod
    def everything(cls) -> "_Proposals":
        return cls(~np.zeros(1, np.uint64))

    def admit(self, cell_indices: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams that are candidates or on the negative border, given the (n-1)-gram probes."""
        is_candidate = self.cells.take(cell_indices) & bits == bits
        return is_candidate & np.roll(is_candidate, -1)

    def plus(self, phrases: DataFrame) -> "_Proposals":
        def compute_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for stream in map(_Stream.of, slice_batches(batches, SLICE_BYTES)):
                starts = stream.words.offsets[:-1]
                for length, hashes in zip(
                    range(1, stream.room.max() + 1), stream.hashes()
                ):
                    cell_indices, bits = _bloom_probe(
                        hashes[starts[stream.room[starts] == length]], size
                    )
                    yield pa.record_batch(
                        {"cell": cell_indices, "bits": bits.view(np.int64)}
                    )

        size = len(self.cells)
        updated_cells = self.cells.copy()
        texts = phrases.where("phrase != ''").selectExpr("lang", "phrase AS text")
        cell_masks = (
            texts.mapInArrow(compute_probes, "cell bigint, bits bigint")
            .groupBy("cell")
            .agg(bit_or("bits"))
            .toArrow()
        )
        updated_cells[to_numpy(cell_masks[0])] |= to_numpy(cell_masks[1]).view(
            np.uint64
        )
        return _Proposals(updated_cells)


def _bloom_probe(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Map each hash to one of ``size`` cells (from its high 32 bits) and a two-bit mask (from its low 12 bits)."""
    cell_indices = (hashes >> 32) * size >> 32
    return cell_indices.view(np.int64), 1 << (hashes & 63) | 1 << (hashes >> 6 & 63)


def _count_candidate_phrases(
    corpus: DataFrame,
    longest: int,
    min_count: int,
    current_filter: _Proposals,
    previous_filter: _Proposals | None = None,
) -> DataFrame:
    """Count phrases accepted by ``current_filter`` but not ``previous_filter``, keeping those that reach ``min_count``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, previous = broadcast_filters.value
        for stream in map(_Stream.of, slice_batches(batches, SLICE_BYTES)):
            if previous is None:
                # Every unigram is either a candidate or on the negative border.
                yield from (
                    stream.tally(np.arange(len(stream.room)), length)
                    for length in (0, 1)
                )
            for length, prefix_hashes in zip(range(2, longest + 1), stream.hashes()):
                probes = _bloom_probe(prefix_hashes, len(current.cells))
                should_count = (stream.room >= length) & current.admit(*probes)
                if previous is not None:
                    should_count &= ~previous.admit(*probes)
                yield stream.tally(np.flatnonzero(should_count), length)

    broadcast_filters = corpus.sparkSession.sparkContext.broadcast(
        (current_filter, previous_filter)
    )
    try:
        partial_counts = corpus.select("lang", "text").mapInArrow(
            count_partition, "key string, occurrences bigint"
        )
        totals = partial_counts.groupBy("key").agg(
            F.sum("occurrences").alias("occurrences")
        )
        phrase = substring_index("key", "\n", -1)
        lang = left("key", F.length("key") - F.length(phrase) - 1)
        frequent = totals.where(col("occurrences") >= min_count)
        return store(
            frequent.select(lang.alias("lang"), phrase.alias("phrase"), "occurrences")
        )
    finally:
        broadcast_filters.destroy()


def _part(start: Column | int, length: Column | int) -> Column:
    return array_join(F.slice("words", start, length), " ")


def _drop_subsumed_phrases(
    candidates: DataFrame, covered_percent: int, longest: int
) -> DataFrame:
    """Drop a candidate if a longer one containing it accounts for at least ``covered_percent`` of its occurrences."""
    size = F.size("words")
    subphrase_exprs = [
        when((size > length) & (size >= start + length), _part(start + 1, length))
        for length in range(2, longest + 1)
        for start in range(longest - length + 1)
    ]
    subphrases = candidates.select(
        "lang", explode(array_compact(array(*subphrase_exprs))).alias("phrase"), "a"
    )
    coverage = subphrases.groupBy("lang", "phrase").agg(F.max("a").alias("cover"))
    joined = candidates.join(coverage.hint("merge"), ["lang", "phrase"], "left")
    return joined.where(f"cover IS NULL OR 100 * cover < {covered_percent} * a").drop(
        "cover"
    )


def _find_weakest_splits(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Find the lowest-scoring split of each candidate.

    Subphrases of a frequent phrase are also frequent, so the joins always match. Spark splits the join partitions
    that are skewed by common words.
    """
    splits = candidates.withColumn(
        "cut", explode(sequence(lit(1), F.size("words") - 1))
    )
    for side, subphrase in {
        "l": _part(1, col("cut")),
        "r": _part(col("cut") + 1, F.size("words")),
    }.items():
        counts = frequent.selectExpr(
            "lang", "phrase AS part", f"occurrences AS {side}"
        ).hint("merge")
        splits = splits.withColumn("part", subphrase).join(counts, ["lang", "part"])
    to_decimal = "cast({} AS decimal(19))".format
    score = expr(
        f"({SCORE_SCALE} * {to_decimal('a')} * a) div ({to_decimal('l')} * r) AS score"
    )
    weakest = splits.groupBy("lang", "phrase", "a").agg(
        F.min(struct(score, "cut", "l", "r")).alias("weakest")
    )
    return weakest.select("lang", "phrase", "a", "weakest.*")


def _top_k_per_language(scored: DataFrame, top_k: int) -> DataFrame:
    """Rank each language's phrases in stages, keeping the ``top_k`` per hash bucket before the final ranking."""
    order = [desc("score"), desc("a"), "phrase"]
    num_remaining = scored.count()
    while (num_buckets := math.ceil(num_remaining / max(MAX_RANKED, 4 * top_k))) > 1:
        bucketed = scored.withColumn(
            "heat", pmod(xxhash64(lit(num_buckets), "phrase"), lit(num_buckets))
        )
        scored = top_per_group(bucketed, ["lang", "heat"], order, top_k, "rank")
        num_remaining = num_buckets * top_k
    return top_per_group(scored, ["lang"], order, top_k, "rank")
