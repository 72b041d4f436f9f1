"""Text expressions for Unicode whitespace, character n-grams and CSV parsing."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    translate,
    when,
)

# A field is either quoted (the closing quote may be missing) or ends at the next comma.
_CSV_FIELD = r',((?:"(?:[^"]++|"")*+"?+)?+[^,]*+)'
_CSV_QUOTES = r'^"((?:[^"]++|"")*+)"?+'


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only Unicode whitespace."""
    return ~text.rlike(r"(?U)\S")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace from ``text``."""
    return regexp_replace(text, r"(?U)^\s++|(?<!\s)\s++\z", "")


def words(text: Column) -> Column:
    """Lowercase ``text`` and split it into words on Unicode whitespace."""
    return array_remove(split(lower(text), r"(?U)\s+"), "")


def character_grams(word: Column) -> Column:
    """Return the code point bigrams and trigrams of ``word`` after padding it with a space on each side.

    Character n-grams need no word segmentation, so they work for Chinese as well as English.
    """
    padded = concat(lit(" "), word, lit(" "))
    # A lookahead scans the word once; substring() would rescan it for each n-gram.
    return concat(
        *(
            regexp_extract_all(padded, lit(f"(?s)(?=({pattern}))."))
            for pattern in ("..", "...")
        )
    )


def csv_fields(line: Column) -> Column:
    """Parse a CSV line into a variable-length array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unquoted = replace(
            regexp_replace(field, _CSV_QUOTES, "$1"), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unquoted).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD))
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def iso_second(moment: Column) -> Column:
    """Format a ``timestamp_ntz`` truncated to seconds (``2025-03-01T08:05:09``), regardless of session time zone."""
    return translate(substring(moment.cast("string"), 1, 19), " ", "T")


def string_array(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal in a single JVM call, regardless of length."""
    items = ", ".join(json.dumps(value, ensure_ascii=False) for value in values)
    return expr(f"cast(array({items}) AS array<string>)")
