"""One-hot encoding, decoding and display-name mapping for fixed sets of categories."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def one_hot(value: Column, flags: Mapping[str, str]) -> dict[str, Column]:
    """One-hot encode ``value`` by exact match. Unknown and null values encode as all zeros."""
    return {
        flag: value.eqNullSafe(category).cast("int") for flag, category in flags.items()
    }


def from_one_hot(flags: Mapping[str, str], default: str) -> Column:
    """Decode one-hot flag columns to their category, or ``default`` if no flag is set."""
    return coalesce(
        *(when(col(flag) == 1, category) for flag, category in flags.items()),
        lit(default)
    )


def map_values(value: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``value`` in ``mapping``, returning null for missing keys."""
    return coalesce(*(when(value == key, result) for key, result in mapping.items()))
