"""Tests for the text, numeric and cast functions."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.types import BooleanType, DateType, IntegerType, TimestampNTZType

from clipyard.functions import numbers, text
from clipyard.functions.casts import from_text
from tests.support import evaluate_expression


def test_parse_integer_accepts_only_64_bit_integers(spark):
    valid = {" +007 ": 7, "-9223372036854775808": -(2**63), "0" * 40 + "1": 1}
    invalid = [
        "9223372036854775808",
        "1.0",
        "1e3",
        "1,5",
        "\t4",
        "4\n",
        "- 4",
        "+",
        "",
        "٤",
        None,
    ]
    parsed = evaluate_expression(spark, numbers.parse_integer, [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize(
    ("factors", "expected"),
    [
        ([2, None, -3], -6.0),
        ([-2, -3], 6.0),
        ([None], 1.0),
        ([], 1.0),
        ([-(10**18)] * 21, -math.inf),
        ([*[-(10**18)] * 21, 0], 0.0),
    ],
)
def test_signed_product(frame, factors, expected):
    df = frame("x bigint", *zip(factors)).coalesce(1)
    assert repr(df.agg(numbers.signed_product(df.x)).first()[0]) == repr(expected)


def test_exact_mean_handles_cancellation_and_overflow(frame):
    df = frame(
        "x bigint", *zip([2**63 - 1, 2**63 - 1, 5, 1 - 2**63, 1 - 2**63])
    ).coalesce(1)
    assert df.agg(numbers.exact_mean(df.x)).first()[0] == 1.0


def test_product_from_logs_returns_null_on_overflow(spark):
    logs = [math.log(120), 709.5, None]
    assert evaluate_expression(spark, numbers.product_from_logs, logs, "double") == [
        120.0,
        None,
        None,
    ]


def test_is_blank_matches_only_empty_or_all_space_strings(spark):
    results = evaluate_expression(
        spark, text.is_blank, ["", "  ", "\t", " ", " a", None]
    )
    assert results == [True, True, False, False, False, False]


def test_is_one_of_matches_whole_literals_ignoring_ascii_case(spark):
    values = ["MAY", "a.k", "may\n", "mayday", "abk", "a.K", None]
    results = evaluate_expression(
        spark, lambda value: text.is_one_of(value, ["may", "a.k"]), values
    )
    assert results == [True, True, False, False, False, False, None]


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (BooleanType(), {"0": False, "1": True, "2": True, "yes": None}),
        (IntegerType(), {"-5": -5, "2147483648": None, "1.5": None}),
        (
            DateType(),
            {"1990-12-17": date(1990, 12, 17), "1990-02-30": None, "1990": None},
        ),
        (
            TimestampNTZType(),
            {
                "2019-03-10 02:30:00": datetime(2019, 3, 10, 2, 30),
                "2019-03-10 02:30:00Z": None,
            },
        ),
    ],
)
def test_from_text_casts_exactly_or_returns_null(spark, data_type, expected):
    converted = evaluate_expression(
        spark, lambda value: from_text(value, data_type), expected
    )
    assert converted == list(expected.values())
