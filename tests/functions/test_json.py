import json
from itertools import product

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit

from clipyard.functions.json import is_valid_json
from tests.support import evaluate_expression

# Synthetic JSON strings, both valid and deliberately malformed.
CASES = [
    "null",
    " true\r\n",
    "-0.5e+10",
    '"é\\u00e9\\/"',
    '{"a": 1, "a": 2}',
    "[[], {}]",
    '"\x7f"',
    "",
    " ",
    "01",
    "1.",
    ".5",
    "+1",
    "-",
    "1e",
    "NaN",
    "-Infinity",
    "True",
    "nullnull",
    "1 2",
    "{'a': 1}",
    "{a: 1}",
    '{"a"}',
    '{"a": 1,}',
    "{1: 2}",
    "[1,]",
    "[,]",
    "[1}",
    "1],[1",
    "1,1",
    '"tab\t"',
    '"\\x"',
    '"\\u12"',
    '"open',
    "{} x",
    "﻿{}",
    "[1] // note",
    " 1",
    "١",
]


def _reject_constant(_):
    raise ValueError


def _is_json(text):
    try:
        json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return False
    return True


def _assert_agrees_with_python(spark, texts):
    """Compare with Python's parser, both as is and padded to trigger the deep-nesting code path."""
    for padding in ("", " " * 2000):
        results = evaluate_expression(
            spark, lambda text: is_valid_json(concat(lit(padding), text)), texts
        )
        assert dict(zip(texts, results)) == {text: _is_json(text) for text in texts}


def test_known_edge_cases(spark):
    _assert_agrees_with_python(spark, CASES)


def test_all_short_token_sequences(spark):
    tokens = ["[", "]", "{", "}", ",", ":", "1", '"a"', ""]
    _assert_agrees_with_python(
        spark, sorted({"".join(t) for t in product(tokens, repeat=5)})
    )


@given(
    st.lists(st.text('[]{},:"\\ -+.01eEu/ntrl', max_size=9), min_size=100, max_size=300)
)
def test_random_text(spark, texts):
    _assert_agrees_with_python(spark, texts)


def test_long_values_are_fully_validated(spark):
    long_json = json.dumps({"k" * 60_000: ['a"b\n' * 20_000, *range(20_000)]})
    texts = [long_json, long_json + "]", "9" * 5000, "[" * 900 + "]" * 900, None]
    assert evaluate_expression(spark, is_valid_json, texts) == [
        True,
        False,
        True,
        True,
        None,
    ]


def test_nesting_depth_is_unlimited(spark):
    def make_nested_json(depth):
        return '[1, {"a":' * (depth // 2) + "null" + "}, []]" * (depth // 2)

    valid = [
        make_nested_json(5000),
        make_nested_json(100_000),
        *("[" * n + "]" * n for n in (950, 951, 999, 1000)),
    ]
    nested = make_nested_json(5000)
    invalid = [
        nested[:-1] + "}",
        nested.replace("null}", "null]"),
        nested[1:],
        nested[:-1],
        nested + "[]",
    ]
    assert (
        evaluate_expression(spark, is_valid_json, valid + invalid)
        == [True] * 6 + [False] * 5
    )
