"""Per-partition segment statistics, vectorised over many segments at a time."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerfwise.domain import STATISTICS
from kerfwise.functions.numbers import parse_numeric_array
from kerfwise.operators.arrays import to_numpy

_MIN_VALUES_PER_STATISTIC = [4 if name == "kurtosis" else 2 for name in STATISTICS]


def segment_statistics(
    key: Sequence[str], samples: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's ``key`` and the ``statistics`` of its ``readings``. Input must be sorted by key and time."""
    for table, starts in _iter_complete_segments(key, samples):
        readings = (
            parse_numeric_array(pc.list_flatten(table["readings"]).combine_chunks())
            .reshape(len(table), -1)
            .T.copy()
        )
        yield from table.select(key).take(starts).append_column(
            "statistics", _group_by_segment(readings, starts)
        ).to_batches()


def _iter_complete_segments(
    key: Sequence[str], samples: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield tables of complete segments with their start offsets, carrying each batch's last segment over to the next."""
    pending_batches = []
    for batch in filter(len, samples):
        table = pa.Table.from_batches([*pending_batches, batch])
        key_changes = [
            values[1:] != values[:-1]
            for values in map(to_numpy, table.select(key).columns)
        ]
        starts = np.flatnonzero(np.append(True, np.logical_or.reduce(key_changes)))
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts[:-1]
        pending_batches = table.slice(starts[-1]).to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches), np.zeros(1, np.intp)


def _group_by_segment(readings: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """Compute one flat list of channel statistics per segment.

    ``readings`` has one row per channel, with NaN for missing values. ``starts`` holds the segment start offsets.
    """
    is_valid = ~np.isnan(readings)
    counts = np.add.reduceat(is_valid, starts, axis=1, dtype=np.intp)
    stats = np.zeros((*counts.shape, len(STATISTICS)))
    stats[counts > 0] = _statistics(readings[is_valid], counts[counts > 0])
    values = pa.array(
        stats.transpose(1, 0, 2).ravel(),
        mask=(counts.T[..., None] < _MIN_VALUES_PER_STATISTIC).ravel(),
    )
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, stats[:, 0].size, dtype=np.int32), values
    )


def _statistics(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a row of ``STATISTICS`` for each series concatenated in ``values``. All ``lengths`` must be positive."""
    starts = np.cumsum(lengths) - lengths
    n = lengths.astype(float)

    def average(terms: np.ndarray) -> np.ndarray:
        return np.add.reduceat(terms, starts) / n

    mins = np.minimum.reduceat(values, starts)
    maxs = np.maximum.reduceat(values, starts)
    value_range = maxs - mins
    has_variance = maxs > mins
    # Min-max scale to [0, 1] to avoid precision loss from a large offset or a tiny amplitude.
    scaled = (values - mins.repeat(lengths)) / np.where(
        has_variance, value_range, 1
    ).repeat(lengths)
    scaled -= average(scaled).repeat(lengths)
    squares = scaled * scaled
    positions = np.arange(len(values)) - (starts + (n - 1) / 2).repeat(lengths)
    variance = average(squares)
    mean = np.where(has_variance, average(values), mins)
    std = value_range * np.sqrt(variance)
    excess_kurtosis = (
        average(squares * squares) / np.where(has_variance, variance * variance, 1) - 3
    )
    stats = {
        "mean": mean,
        "std": std,
        "rms": np.hypot(mean, std),
        "min": mins,
        "max": maxs,
        "kurtosis": np.where(
            has_variance,
            (n - 1)
            * ((n + 1) * excess_kurtosis + 6)
            / np.maximum((n - 2) * (n - 3), 1),
            0,
        ),
        "slope": np.where(
            has_variance,
            value_range * average(scaled * positions) * 12 / np.maximum(n * n - 1, 1),
            0,
        ),
    }
    return np.stack([stats[name] for name in STATISTICS], axis=1)
