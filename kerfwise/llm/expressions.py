"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import json
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    get,
    lit,
    lower,
    octet_length,
    regexp_count,
    transform,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (with nulls replaced by empty strings) and any ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text"), *extra_cols
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(octet_length(text) == F.length(text), lower(text)).otherwise(translated)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def nested_literal(value: Any, schema: str) -> Column:
    """Encode a nested value of bounded size as one literal. ``lit`` would create an expression per element."""
    return from_json(
        lit(json.dumps(value, ensure_ascii=False)), schema, {"mode": "FAILFAST"}
    )


def binary_search_floor(sorted_array: Column, length: int, value: Column) -> Column:
    """Return the index of the last element <= ``value`` in an ascending array of ``length`` elements, or 0 if none."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(sorted_array, index + step) <= value, index + step).otherwise(
            index
        )

    steps = [1 << bit for bit in range(length.bit_length(), -1, -1)]
    return aggregate(lit(steps), lit(0), advance)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it at each reference."""
    return transform(array(value), lambda bound: body(bound))[0]
