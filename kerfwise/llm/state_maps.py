"""State maps, which map each possible entry state of a chunk to its exit state and emitted token count.

Map composition is associative, so chunks are processed independently and combined with a prefix scan (Mytkowicz,
Musuvathi and Schulte, ASPLOS 2014). Paths from different states converge quickly, so a short lookback almost always
predicts a chunk's entry state. That prediction is speculative, so each chunk is also mapped from every exit state of
the previous chunk.
"""

from collections.abc import Collection, Sequence

import numpy as np

from kerfwise.llm.transducer import State, Transducer

StateMap = dict[State, tuple[State, int]]


def map_sequences(
    sequences: Sequence[tuple[Collection[State], np.ndarray]],
    transducer: Transducer,
    chunk_bytes: int,
) -> list[StateMap]:
    """Return each symbol sequence's state map for its given entry states. Chunks are batched across all sequences."""
    chunks, lookbacks = {}, {}
    for seq_index, (_, symbols) in enumerate(sequences):
        for chunk_index, start in enumerate(range(0, len(symbols) or 1, chunk_bytes)):
            chunks[seq_index, chunk_index] = symbols[
                start : start + chunk_bytes
            ].tobytes()
            if chunk_index:
                lookbacks[seq_index, chunk_index] = symbols[
                    max(start - 2 * transducer.window, 0) : start
                ].tobytes()
    predictions = transducer.run(
        [(transducer.start, lookback) for lookback in lookbacks.values()]
    )
    pending = [
        ((seq_index, 0), state)
        for seq_index, (entry_states, _) in enumerate(sequences)
        for state in entry_states
    ]
    pending += [(key, state) for key, (state, _) in zip(lookbacks, predictions)]
    by_sequence: list[list[StateMap]] = [[] for _ in sequences]
    for (seq_index, _), chunk_map in _compute_map_closure(
        chunks, pending, transducer
    ).items():
        by_sequence[seq_index].append(chunk_map)
    return [prefix_scan(maps)[-1] for maps in by_sequence]


def _compute_map_closure(
    chunks: dict[tuple[int, int], bytes], pending: list, transducer: Transducer
) -> dict:
    """Map chunks from the pending entry states, propagating each exit state to the next chunk.

    Paths fail to converge only in runs of a repeated token. Such runs have few distinct chunks, and results are cached
    so that each chunk runs once per entry state.
    """
    maps: dict[tuple[int, int], StateMap] = {key: {} for key in chunks}
    cache: dict[tuple[State, bytes], tuple[State, int]] = {}
    while pending:
        inputs = list(
            dict.fromkeys((entry_state, chunks[key]) for key, entry_state in pending)
        )
        cache.update(zip(inputs, transducer.run(inputs)))
        worklist, pending = pending, []
        while worklist:
            key, entry_state = worklist.pop()
            if key not in chunks or entry_state in maps[key]:
                continue
            if result := cache.get((entry_state, chunks[key])):
                maps[key][entry_state] = result
                worklist.append(((key[0], key[1] + 1), result[0]))
            else:
                pending.append((key, entry_state))
    return maps


def prefix_scan(maps: Sequence[StateMap]) -> list[StateMap]:
    """Compose every prefix of ``maps`` in logarithmic depth and linear work (Ladner and Fischer, 1980)."""
    if len(maps) < 2:
        return list(maps)
    prefixes = list(maps)
    prefixes[1::2] = pair_prefixes = prefix_scan(
        list(map(_compose, maps[::2], maps[1::2]))
    )
    prefixes[2::2] = map(_compose, pair_prefixes, maps[2::2])
    return prefixes


def _compose(first: StateMap, second: StateMap) -> StateMap:
    composed = {}
    for entry_state, (intermediate_state, first_count) in first.items():
        exit_state, second_count = second[intermediate_state]
        composed[entry_state] = exit_state, first_count + second_count
    return composed
