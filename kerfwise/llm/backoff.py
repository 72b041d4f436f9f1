"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, ACL 2003).

Each state represents a history. Its arcs are the words observed after it, weighted by their smoothed probability. For
any other word, the failure arc applies the backoff weight and transitions to the history without its oldest word.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from kerfwise.llm.batches import extend_hashes, sizes_to_offsets

# End-of-document token, which also serves as the entire history of a document's first word.
END_TOKEN = 0
# The state for the empty history. N-gram states are numbered after it, so unigram w is state 1 + w.
ROOT_STATE = 0
LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, SIGIR 2002): a Dirichlet prior, then a fixed interpolation.

    For a history with count c, a probability mass of ``trust * c / (c + prior)`` is distributed over the observed next
    words in proportion to their counts, and the rest goes to the lower-order model. Unigrams use add-one smoothing,
    with one extra count shared by all out-of-vocabulary words.
    """

    prior: float = 20.0
    trust: float = 0.4


class NgramLevel(NamedTuple):
    """The distinct n-grams of one order in a token stream.

    ``keys`` holds each n-gram's hash and ``words`` its last word. ``histories`` and ``suffixes`` hold the indices, in
    the previous level, of the n-gram without its last and first word respectively. ``ending_at`` holds the index of
    the n-gram ending at each token, or -1 if there is none.
    """

    keys: np.ndarray
    words: np.ndarray
    histories: np.ndarray
    suffixes: np.ndarray
    ending_at: np.ndarray


def build_ngram_levels(
    tokens: np.ndarray, word_hashes: np.ndarray, order: int
) -> list[NgramLevel]:
    """Build the levels from unigrams up to ``order``. No n-gram extends back past the previous document's end token."""
    vocab_size = len(word_hashes)
    root_ids = np.zeros(vocab_size, np.int32)
    levels = [
        NgramLevel(
            word_hashes,
            np.arange(vocab_size, dtype=np.int32),
            root_ids,
            root_ids,
            tokens,
        )
    ]
    while len(levels) < order:
        prev = levels[-1]
        prefix_ids = np.roll(
            (
                prev.ending_at
                if len(levels) == 1
                else np.where(tokens == END_TOKEN, -1, prev.ending_at)
            ),
            1,
        )
        has_prefix = prefix_ids >= 0
        ngram_ids, pairs = pd.factorize(
            prefix_ids[has_prefix].astype(np.int64) * vocab_size + tokens[has_prefix]
        )
        histories, words = (
            part.astype(np.int32) for part in np.divmod(pairs, vocab_size)
        )
        ending_at = np.full(len(tokens), -1, np.int32)
        suffixes = np.empty(len(pairs), np.int32)
        ending_at[has_prefix], suffixes[ngram_ids] = (
            ngram_ids,
            prev.ending_at[has_prefix],
        )
        keys = extend_hashes(prev.keys[histories], word_hashes[words])
        levels.append(NgramLevel(keys, words, histories, suffixes, ending_at))
    return levels


class BackoffAutomaton:
    """The subset of the model's automaton reachable by the n-grams in ``levels``. Weights are base-10 logarithms.

    ``counts`` holds the counts of those n-grams in the full training corpus. ``smoothed_total`` is the corpus token
    count, plus one for each distinct word and one for out-of-vocabulary words.
    """

    def __init__(
        self,
        levels: Sequence[NgramLevel],
        counts: Sequence[np.ndarray],
        smoothed_total: int,
        smoothing: Smoothing,
    ):
        offsets = sizes_to_offsets([1, *map(len, counts)])
        history_counts = np.concatenate([[0], *counts[:-1]])
        mass_per_count = smoothing.trust / (history_counts + smoothing.prior)
        self._size = len(counts[0])
        self._memory = len(levels) - 1
        self._start = 1 + END_TOKEN if self._memory else ROOT_STATE
        self._failure_weights = np.log10(1 - mass_per_count * history_counts)
        backoff_states = (
            offset + level.suffixes for offset, level in zip(offsets, levels[:-1])
        )
        self._failure_targets = np.concatenate([[ROOT_STATE], *backoff_states])

        labels = []
        weights = []
        targets = []
        probs = (counts[0] + 1) / smoothed_total
        for order, (level, ngram_counts) in enumerate(zip(levels, counts), start=1):
            sources = offsets[order - 1] + level.histories
            if order > 1:
                unit_mass = mass_per_count[sources]
                probs = (
                    unit_mass * ngram_counts
                    + (1 - unit_mass * history_counts[sources]) * probs[level.suffixes]
                )
            arcs = (
                np.flatnonzero(ngram_counts)
                if order > 1
                else np.arange(len(ngram_counts))
            )
            next_states = (
                offsets[order] + arcs
                if order < len(levels)
                else offsets[order - 1] + level.suffixes[arcs]
            )
            labels.append(sources[arcs] * self._size + level.words[arcs])
            weights.append(np.log10(probs[arcs]))
            targets.append(
                np.where(
                    level.words[arcs] == END_TOKEN, self._start, next_states
                ).astype(np.int32)
            )
        self._arcs = pd.Index(np.concatenate(labels))
        self._weights = np.concatenate(weights)
        self._targets = np.concatenate(targets)

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log probability of each token given the tokens before it.

        The stream is split into lanes for vectorized processing. A state depends only on the last few tokens, so each
        lane recovers its initial state by first replaying the end of the previous lane.
        """
        starts = np.arange(0, len(tokens), LANE_TOKENS)
        padded = np.pad(tokens, (self._memory, LANE_TOKENS), constant_values=END_TOKEN)
        states = np.full(len(starts), self._start)
        weights = np.empty((self._memory + LANE_TOKENS, len(starts)))
        for step in range(len(weights)):
            weights[step] = self._advance(states, padded[starts + step])
        return weights[self._memory :].T.ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state in place by one word, following failure arcs as needed, and return the weights.

        Backoff always terminates because the root has an arc for every word.
        """
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(states[pending] * self._size + words[pending])
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            matched_arcs = arcs[arcs >= 0]
            weights[matched] += self._weights[matched_arcs]
            states[matched] = self._targets[matched_arcs]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]
        return weights
