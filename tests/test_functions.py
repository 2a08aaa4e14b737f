"""Tests for column expressions using hand-written inputs. The malformed strings are synthetic."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fourleaf.functions import json_cells, numeric, text, vectors
from fourleaf.sources.tables import create_small_table


@pytest.fixture
def evaluate(spark):
    def run(column_fn, values, data_type="string"):
        # Force a shuffle so Spark cannot constant-fold the expression during planning.
        df = create_small_table(
            spark, enumerate(values), f"id int, value {data_type}"
        ).repartition(1)
        return [
            row[1]
            for row in sorted(df.select("id", column_fn(F.col("value"))).collect())
        ]

    return run


def assert_cases(evaluate, column_fn, cases):
    assert dict(zip(cases, evaluate(column_fn, cases))) == cases


def test_normalize_category(evaluate):
    cases = {
        " Zipper and Laces ,zipper,": "zipper,laces,zipper",
        "ÉCRU\t\xa0Band": "écru band",
        "a , and b": "a,,b",
    }
    assert_cases(
        evaluate,
        text.normalize_category,
        cases | {"sand and": "sand and", " , ": "", "": "", None: None},
    )


def test_tokens_are_distinct_and_sorted_by_code_point(evaluate):
    assert_cases(
        evaluate, text.label_tokens, {"é,z,,a,z": ["a", "z", "é"], "": [], None: []}
    )


def test_parse_decimal_accepts_only_finite_decimals(evaluate):
    invalid_cases = dict.fromkeys(
        [
            "XS",
            "38,5",
            "36-37",
            "",
            "NaN",
            "Infinity",
            "1e999",
            "38d",
            "0x1p3",
            "٣٨",
            None,
        ]
    )
    assert_cases(
        evaluate,
        text.parse_decimal,
        {"38.5": 38.5, "\xa0 40\n": 40.0, "-.5": -0.5, "4e1": 40.0} | invalid_cases,
    )
    assert_cases(
        evaluate,
        text.parse_decimal,
        {"1e100": 1e100, "0" * 300 + "7": 7.0, "9" * 400: None},
    )


def test_strip_handles_unicode_whitespace(evaluate):
    assert_cases(
        evaluate,
        text.strip,
        {
            "\u2003 a  b\xa0\n": "a  b",
            " \t ": "",
            "x" + " " * 50_000 + "y": "x" + " " * 50_000 + "y",
        },
    )


def test_string_array_requires_strict_json(evaluate):
    malformed = [
        "['a']",
        '["a"',
        '["a"] x',
        '["a",]',
        '["a", 1]',
        '["a", null]',
        '{"a": 1}',
        '"a"',
        "null",
        "",
        None,
    ]
    cases = {
        ' ["b", "a\\"\\u00e9", "b"]\n': ["b", 'a"é', "b"],
        "[" + ",".join(['"x"'] * 20_000) + "]": ["x"] * 20_000,
    }
    assert_cases(
        evaluate, json_cells.string_array, cases | {value: [] for value in malformed}
    )


def test_is_object_requires_single_valid_json_object(evaluate):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}']
    invalid = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1}}',
        '{"a": 1}, {"b": 2}',
        '{"a": 1}, "b": {}',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += ['{"a": "line\nbreak"}', '{"a": 1', '[{"a": 1}]', "null", "", None]
    assert_cases(
        evaluate,
        json_cells.is_object,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_prorate_rounds_half_to_even_without_64_bit_overflow(evaluate):
    cases = [[n, 1, 2] for n in range(8)] + [
        [10, 1, 4],
        [30, 1, 4],
        [7, 2, 3],
        [10**10 + 1, 10**13, 2 * 10**13],
    ]
    actual = evaluate(
        lambda case: numeric.prorate_half_even(case[0], case[1], case[2]),
        cases,
        "array<bigint>",
    )
    assert actual == [
        round(Fraction(n * numerator, denominator))
        for n, numerator, denominator in cases
    ]


def test_array_median(evaluate):
    arrays = [[3.0, 1.0, 2.0], [4.0, 1.0], [5.0], []]
    assert evaluate(numeric.array_median, arrays, "array<double>") == [2, 2.5, 5, None]


def test_is_valid_vector(evaluate):
    candidates = [[0.0, -1.0], [0.0, -0.0], [1.0, None], [1.0], [], None]
    assert (
        evaluate(
            lambda vector: vectors.is_valid_vector(vector, 2),
            candidates,
            "array<float>",
        )
        == [True] + [False] * 5
    )
