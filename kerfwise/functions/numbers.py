"""Numeric parsing and deterministic random numbers. Missing column values are always null, never NaN."""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nanvl, shiftrightunsigned, when, xxhash64

# A plain cast would also accept "NaN", "1d" and "0x1p3".
_DECIMAL = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
# Equivalent pattern for Arrow, whose regex engine never backtracks and has no possessive quantifiers.
_ARROW_DECIMAL = r"^ *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity maps infinities to NaN and leaves other values unchanged, so ``value`` is evaluated only once.
    return nanvl(value % math.inf, lit(None))


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, allowing surrounding spaces. Return null if invalid."""
    return finite(when(text.rlike(_DECIMAL), text.try_cast("double")))


def parse_numeric_array(array: pa.Array) -> np.ndarray:
    """Parse an Arrow array in a task like :func:`parse_number` (strings) or :func:`finite`, with NaN for null."""
    if pa.types.is_string(array.type) or pa.types.is_large_string(array.type):
        encoded = array.dictionary_encode()
        decimals = pc.if_else(
            pc.match_substring_regex(encoded.dictionary, _ARROW_DECIMAL),
            encoded.dictionary,
            None,
        )
        array = pc.ascii_trim(decimals, " +").cast(pa.float64()).take(encoded.indices)
    values = array.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    return np.where(np.isfinite(values), values, np.nan)


def deterministic_uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Hash ``key_cols`` to a uniform random number in [0, 1) that is stable across retries and repartitioning.

    Different salts produce independent values.
    """
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), *key_cols), 11) / float(
        1 << 53
    )


def double_array(values: Iterable[float | None]) -> Column:
    """Build an ``array<double>`` literal in a single JVM call, regardless of length."""
    items = ", ".join(
        "NULL" if value is None else f"double('{float(value)!r}')" for value in values
    )
    return expr(f"cast(array({items}) AS array<double>)")


def filter_by_mask(vector: Column, mask: Iterable[bool]) -> Column:
    """Select the elements of ``vector`` where the constant ``mask`` is true."""
    mask_col = expr(f"array({', '.join(map(str, mask))})")
    return F.filter(vector, lambda _, index: mask_col[index])
