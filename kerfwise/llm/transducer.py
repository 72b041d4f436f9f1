"""Compile a byte-pair encoding (BPE) tokenizer into a deterministic transducer that counts tokens.

Each transition consumes one symbol and emits a change in token count, so the sum along a path is the token count of the
text read so far. A symbol that completes a longer token retracts the earlier tokens that it replaces.

For each of the last few positions, a state stores the final token of the encoding up to that position and the number
of tokens emitted since. No token extends further back, so the state space is finite (Berglund, Martens and van der
Merwe, CIAA 2024). It is far too large to enumerate, so transitions are stored in factored form, in vocabulary-sized
tables. Many independent symbol sequences, called *lanes*, are stepped through these tables in lockstep.
"""

import json
import re
import sys
import unicodedata
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, normalizers

from kerfwise.llm.batches import sizes_to_offsets
from kerfwise.llm.merges import WORD_END, MergeTables, build_byte_alphabet

# The supported pre-tokenizer matches these contractions first, then letters, digits and other characters.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPLIT_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Maximum context needed on either side of a character to determine whether it ends a word.
CONTEXT_CHARACTERS = max(map(len, CONTRACTIONS))

# The class of a character c is the number of words that the pre-tokenizer produces for "a" + c + c + "a".
_UNKNOWN, _LETTER, _SPACE, _OTHER, _NUMBER = range(5)
_SPACE_SYMBOL = ord(" ") + WORD_END

State = bytes


class Transducer:
    """A token-counting transducer compiled from a tokenizer definition.

    Supports byte-level BPE with an end-of-word suffix, lowercasing and whitespace removal; rejects other tokenizers.
    A state covers ``window`` positions, and ``start`` is the state after ``window`` spaces.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        _check_supported(spec)
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._tables = MergeTables(merges, spec["model"]["end_of_word_suffix"])
        self.window = int(self._tables.lengths.max())
        self.start: State = np.repeat(
            np.array([_SPACE_SYMBOL, 0], np.int32), self.window
        ).tobytes()
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        empty_tokenizer = Tokenizer.from_str(
            json.dumps(
                {**spec, "added_tokens": [], "model": {"vocab": {}, "merges": []}}
            )
        )
        self._lower_case = _LowerCaseTable(empty_tokenizer.normalizer)
        self._splitter = empty_tokenizer.pre_tokenizer
        self._classes = np.full(sys.maxunicode + 1, _UNKNOWN, np.int8)

    def prepare(self, text: str) -> tuple[str, int]:
        """Return the NFC-normalized text with each special token replaced by a space, and the special token count."""
        text, num_special = self._specials.subn(" ", text)
        return (
            text
            if unicodedata.is_normalized("NFC", text)
            else normalizers.NFC().normalize_str(text)
        ), num_special

    def symbols(self, segments: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols for consecutive segments of a prepared text, and the offsets of the segment boundaries."""
        lowercased = [
            segment.translate(self._lower_case).encode() for segment in segments
        ]
        text = b"".join([b" ", *lowercased, b" " * CONTEXT_CHARACTERS])
        is_word_end = self._word_ends(
            np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)
        )
        symbols = np.frombuffer(text, np.uint8).astype(np.uint16)
        is_char_end = np.append(symbols[1:] & 0xC0 != 0x80, True)
        symbols[is_char_end] += is_word_end * np.uint16(WORD_END)
        return symbols, 1 + sizes_to_offsets(list(map(len, lowercased)))

    def count(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the token count of each lane in ``symbols``. Each lane must follow a space that belongs to no lane."""
        return self._step_lanes(
            symbols.astype(np.int32), np.zeros(len(symbols), np.int32), starts, sizes
        )

    def run(self, lanes: Sequence[tuple[State, bytes]]) -> list[tuple[State, int]]:
        """Return the exit state and emitted token count for each (entry state, symbol bytes) lane."""
        if not lanes:
            return []
        entry_states = np.frombuffer(
            b"".join(state for state, _ in lanes), np.int32
        ).reshape(-1, 2, self.window)
        padding = bytes(2 * self.window)
        last_tokens = np.frombuffer(
            b"".join(padding + symbols for _, symbols in lanes), np.uint16
        ).astype(np.int32)
        totals = np.zeros_like(last_tokens)
        sizes = np.array([len(symbols) // 2 for _, symbols in lanes])
        ends = np.cumsum(self.window + sizes)
        entry_windows, exit_windows = (
            offsets[:, None] + np.arange(-self.window, 0)
            for offsets in (ends - sizes, ends)
        )
        last_tokens[entry_windows], totals[entry_windows] = (
            entry_states[:, 0],
            -entry_states[:, 1],
        )
        emitted = self._step_lanes(last_tokens, totals, ends - sizes, sizes)
        exit_states = np.hstack(
            [last_tokens[exit_windows], emitted[:, None] - totals[exit_windows]]
        )
        return [
            (state.tobytes(), num_tokens)
            for state, num_tokens in zip(exit_states, emitted.tolist())
        ]

    def _step_lanes(
        self,
        last_tokens: np.ndarray,
        totals: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Advance all lanes in lockstep and return each lane's final token count.

        Overwrites each symbol in ``last_tokens`` with the token ending there, and writes running counts to ``totals``.
        """
        order = np.argsort(sizes, kind="stable")
        sorted_starts = starts[order]
        for step, num_finished in enumerate(
            np.searchsorted(sizes[order], np.arange(sizes.max(initial=0)), "right")
        ):
            positions = sorted_starts[num_finished:] + step
            self._tables.extend(last_tokens, positions)
            tokens = last_tokens[positions]
            totals[positions] = totals[
                positions - self._tables.lengths.take(tokens)
            ] + (tokens != _SPACE_SYMBOL)
        return totals[starts + sizes - 1]

    def _word_ends(self, code_points: np.ndarray) -> np.ndarray:
        """Return a mask of the code points that end a word in a space-padded text. Each space is a zero-token word."""
        for code_point in np.unique(
            code_points[self._classes[code_points] == _UNKNOWN]
        ).tolist():
            self._classes[code_point] = len(
                self._splitter.pre_tokenize_str(f"a{chr(code_point) * 2}a")
            )
        classes = self._classes[code_points]
        is_word_end = (
            np.append(classes[:-1] != classes[1:], True)
            | (classes == _NUMBER)
            | (classes == _SPACE)
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for contraction in CONTRACTIONS:
            matches = apostrophes[classes[apostrophes - 1] != _OTHER]
            for offset, char in enumerate(contraction):
                matches = matches[code_points[matches + offset] == ord(char)]
            is_word_end[matches], is_word_end[matches + len(contraction) - 1] = (
                False,
                True,
            )
        return is_word_end


class _LowerCaseTable(dict):
    """A ``str.translate`` table populated lazily from the tokenizer's normalizer. Whitespace maps to a plain space."""

    def __init__(self, normalizer: normalizers.Normalizer):
        self._normalizer = normalizer

    def __missing__(self, code_point: int) -> str:
        return self.setdefault(
            code_point, self._normalizer.normalize_str(chr(code_point))
        )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    suffix = model.get("end_of_word_suffix")
    supported = (
        suffix
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and all(
            char + ending in model["vocab"]
            for char in build_byte_alphabet()
            for ending in ("", suffix)
        )
        and (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (spec["pre_tokenizer"] or {}).get("pretokenizers") == _SPLITTERS
        and not any(
            token["normalized"] or token["single_word"]
            for token in spec["added_tokens"]
        )
    )
    if not supported:
        raise ValueError(
            "only lower-casing byte-pair tokenizers with an end-of-word suffix can be compiled"
        )


@lru_cache(maxsize=1)
def shared_transducer(definition: str) -> Transducer:
    """Return the cached transducer for ``definition``, compiled once per process and reused across tasks."""
    return Transducer(definition)
