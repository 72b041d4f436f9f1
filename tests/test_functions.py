import csv
import io
from datetime import datetime
from math import inf, nan
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, struct

from kerfwise.functions.categories import from_one_hot, one_hot
from kerfwise.functions.life import build_life_alert, remaining_life
from kerfwise.functions.numbers import (
    double_array,
    finite,
    parse_number,
    parse_numeric_array,
    deterministic_uniform,
)
from kerfwise.functions.text import (
    character_grams,
    csv_fields,
    is_blank,
    iso_second,
    string_array,
    strip,
    words,
)
from kerfwise.operators.layout import create_local_dataframe
from tests.odd_tables import NON_NUMERIC_VALUES


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {
        "12": 12,
        " -0.5 ": -0.5,
        "2.4e-05": 2.4e-5,
        "+.5": 0.5,
        "3.": 3,
        "1E2": 100,
    }
    assert evaluate(spark, parse_number, valid_cases) == list(valid_cases.values())
    assert set(
        evaluate(spark, parse_number, [*NON_NUMERIC_VALUES, "1 2", "--1", "１２"])
    ) == {None}


def test_arrow_number_parser_matches_spark_parser(spark):
    rng = Random(3)
    texts = [
        "".join(rng.choices("0123456789+-.eE \n", k=rng.randint(0, 7)))
        for _ in range(5000)
    ]
    texts += [
        *NON_NUMERIC_VALUES,
        None,
        "1e999",
        "-1e-999",
        "1e99999999999",
        "0." + "3" * 400,
        "１２",
    ]
    expected = np.array(evaluate(spark, parse_number, texts), float)
    assert np.array_equal(
        parse_numeric_array(pa.array(texts)), expected, equal_nan=True
    )
    assert np.isnan(parse_numeric_array(pa.array([None], pa.string()))).all()


def test_finite_values_pass_unchanged(spark):
    values = [0.1, -1.7e308, 5e-324]
    assert evaluate(spark, finite, [*values, nan, inf, -inf, None], "double") == [
        *values,
        None,
        None,
        None,
        None,
    ]


def test_array_literals_round_trip_exactly(spark):
    numbers = [0.1 + 0.2, None, 1e-300, inf]
    texts = ["it's", '"\\n', "刀\n🔧"]
    assert spark.range(1).select(
        double_array(numbers), string_array(texts)
    ).first() == (numbers, texts)


def test_random_values_are_uniform_and_uncorrelated_across_salts(spark):
    samples_df = spark.range(20_000).select(
        deterministic_uniform(1, "a", "id").alias("a"),
        deterministic_uniform(1, "b", "id").alias("b"),
    )
    minimum, maximum, mean, correlation = samples_df.selectExpr(
        "min(a)", "max(a)", "avg(a)", "corr(a, b)"
    ).first()
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1
    assert abs(mean - 0.5) < 0.01 and abs(correlation) < 0.03


def test_text_functions_handle_unicode_whitespace(spark):
    texts = ["\u3000 A\tb c \n", " ", ""]
    assert evaluate(spark, strip, texts) == ["A\tb c", "", ""]
    assert evaluate(spark, words, texts) == [["a", "b", "c"], [], []]
    assert evaluate(spark, is_blank, texts) == [False, True, True]


def test_character_ngrams_use_code_points(spark):
    assert evaluate(spark, character_grams, ["a", "🔧𩵋"]) == [
        [" a", "a ", " a "],
        [" 🔧", "🔧𩵋", "𩵋 ", " 🔧𩵋", "🔧𩵋 "],
    ]


def test_csv_fields_parses_csv_writer_output(spark):
    rng = Random(1)
    records = [
        ["".join(rng.choices('a ,"$\\', k=rng.randint(0, 5))) for _ in range(4)]
        for _ in range(300)
    ]
    records.append(['long "' * 20_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert evaluate(spark, csv_fields, buffer.getvalue().splitlines()) == records


def test_timestamps_are_truncated_not_rounded(spark):
    timestamps = [datetime(2025, 3, 9, 2, 30, 59, 999_999), datetime(2025, 1, 1)]
    assert evaluate(spark, iso_second, timestamps, "timestamp_ntz") == [
        "2025-03-09T02:30:59",
        "2025-01-01T00:00:00",
    ]


def test_unknown_categories_encode_as_zeros_and_decode_to_fallback(spark):
    category_by_column = {"low": "L", "high": "H"}
    encoded_df = create_local_dataframe(
        spark, [("H",), ("l",), (None,)], "kind string"
    ).withColumns(one_hot(col("kind"), category_by_column))
    assert encoded_df.select(
        "low", "high", from_one_hot(category_by_column, "M")
    ).collect() == [(0, 1, "H"), (0, 0, "M"), (0, 0, "M")]


def test_remaining_life_is_null_for_null_wear(spark):
    assert evaluate(spark, remaining_life, [0.0, 253.0, 300.0, None], "double") == [
        253,
        0,
        0,
        None,
    ]


def test_life_alert_uses_unrounded_estimate(spark):
    alerts = evaluate(
        spark,
        lambda x: struct(*build_life_alert(x).values()),
        [-3.0, 49.999, 50.0, 300.125],
        "double",
    )
    assert alerts == [
        (0, True, 0),
        (50, True, 50 / 253),
        (50, False, 50 / 253),
        (300.12, False, 1),
    ]
