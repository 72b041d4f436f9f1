"""Byte-pair encoding (BPE) merges as integer lookup tables, for vectorized encoding one symbol at a time.

A *symbol* is a byte value, plus ``WORD_END`` if it ends a word. Token ids are assigned to the symbols first and then
in merge order, so a lower id means a higher merge priority.

Appending a symbol leaves the existing encoding unchanged until a merge crosses the previous end of the text. The left
side of that merge lies on the right *spine* of the previous last token: the token itself, its right child, that
child's right child, and so on. The last token of each prefix can therefore be computed from the last tokens of the
few preceding prefixes.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from kerfwise.llm.batches import sizes_to_offsets

WORD_END = 256
SYMBOLS = 2 * WORD_END


def build_byte_alphabet() -> list[str]:
    """Return the byte-level BPE alphabet. Visible bytes map to themselves, and the rest to code points from 256 up."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


class MergeTables:
    """Lookup tables for incremental BPE encoding. ``lengths`` holds the number of symbols in each token."""

    def __init__(self, merges: Sequence[Sequence[str]], end_of_word_suffix: str):
        pair_to_id = _find_reachable_merges(merges, end_of_word_suffix)
        self._never = SYMBOLS + len(pair_to_id)
        lengths = [1] * SYMBOLS
        spines = [[symbol] for symbol in range(SYMBOLS)]
        for (left, right), token_id in pair_to_id.items():
            lengths.append(lengths[left] + lengths[right])
            spines.append([*spines[right], token_id])
        self.lengths = np.array(lengths)
        self._spines = np.array(
            [token_id for spine in spines for token_id in (*spine, self._never)]
        )
        self._spine_starts = sizes_to_offsets([len(spine) + 1 for spine in spines])

        left_ids, right_ids = np.array(list(pair_to_id), np.int64).reshape(-1, 2).T
        self._left_parts = np.concatenate([np.full(SYMBOLS, -1), left_ids, [-1]])
        self._row_starts = _compute_row_displacements(list(pair_to_id), self._never)
        self._merged = np.full(
            self._row_starts.max() + self._never, self._never, np.int32
        )
        self._merged[self._row_starts[left_ids] + right_ids] = np.arange(
            SYMBOLS, self._never
        )

    def extend(self, last_tokens: np.ndarray, positions: np.ndarray) -> None:
        """Replace the symbol at each of ``positions``, in place, with the last token of the prefix ending there.

        ``last_tokens`` must already be computed before each position, as far back as the maximum token length.
        """
        right = last_tokens[positions]
        cursor = self._spine_starts.take(last_tokens[positions - 1])
        while len(positions):
            # A spine token can only merge before it is merged into its parent. Ties go to the parent.
            left = self._spines[cursor]
            parent = self._spines[1:][cursor]
            candidates = self._merged[self._row_starts[left] + right].astype(np.int64)
            can_merge = (self._left_parts[candidates] == left) & (candidates < parent)
            (merge_indices,), (advance_indices,) = (
                can_merge.nonzero(),
                (~can_merge & (parent != self._never)).nonzero(),
            )
            merged_tokens = candidates[merge_indices]
            end_positions = positions[merge_indices]
            last_tokens[end_positions] = merged_tokens
            left_spine_starts = self._spine_starts.take(
                last_tokens[end_positions - self.lengths[merged_tokens]]
            )
            positions = np.concatenate([end_positions, positions[advance_indices]])
            right = np.concatenate([merged_tokens, right[advance_indices]])
            cursor = np.concatenate([left_spine_starts, cursor[advance_indices] + 1])


def _find_reachable_merges(
    merges: Sequence[Sequence[str]], end_of_word_suffix: str
) -> dict[tuple[int, int], int]:
    """Map each pair of token ids to its merged token id, skipping merges that an earlier merge always preempts."""
    base_tokens = [
        char + suffix
        for suffix in ("", end_of_word_suffix)
        for char in build_byte_alphabet()
    ]
    vocab = {token: token_id for token_id, token in enumerate(base_tokens)}
    pair_to_id: dict[tuple[int, int], int] = {}
    id_to_pair: dict[int, tuple[int, int]] = {}

    def is_reachable(left: int, right: int, id_limit: int) -> bool:
        """Check that no merge crosses the tokens' boundary while they are built, undoing their merges latest first."""
        while pair_to_id.get((left, right), id_limit) >= id_limit:
            if max(left, right) < SYMBOLS:
                return True
            if left > right:
                left, id_limit = id_to_pair[left][1], left
            else:
                right, id_limit = id_to_pair[right][0], right + 1
        return False

    for left, right in merges:
        token_id, pair = SYMBOLS + len(pair_to_id), (vocab.get(left), vocab.get(right))
        if None not in pair and is_reachable(*pair, token_id):
            vocab[left + right], pair_to_id[pair], id_to_pair[token_id] = (
                token_id,
                token_id,
                pair,
            )
    return pair_to_id


def _compute_row_displacements(
    cells: Sequence[tuple[int, int]], num_rows: int
) -> np.ndarray:
    """Compute row offsets that pack a sparse table into one array without collisions (Tarjan and Yao, 1979)."""
    columns_by_row = defaultdict(list)
    for row, column in cells:
        columns_by_row[row].append(column)
    offsets, occupied, offset = np.zeros(num_rows, np.int64), set(), 0
    for row, columns in sorted(columns_by_row.items(), key=lambda item: -len(item[1])):
        while not occupied.isdisjoint(offset + column for column in columns):
            offset += len(columns)
        occupied.update(offset + column for column in columns)
        offsets[row] = offset
    return offsets
