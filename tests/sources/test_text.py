from itertools import product

from hypothesis import given
from hypothesis import strategies as st

from clipyard.sources.raw import create_local_dataframe
from clipyard.sources.scratch import make_unique_path
from clipyard.sources.text import read_delimited, write_delimited
from tests.support import sort_rows, collect_sorted


def _assert_round_trip(spark, texts):
    rows = list(zip(texts, reversed(texts)))
    path = make_unique_path(spark, "dump")
    write_delimited(create_local_dataframe(spark, rows, "a string, b string"), path)
    assert spark.read.text(path).count() == len(rows)
    assert collect_sorted(read_delimited(spark, path, ["a", "b"])) == sort_rows(
        (*r, None) for r in rows
    )


def test_special_character_combinations_round_trip(spark):
    special_chars = ["", '"', "\\", ",", "\n", "\r", "\0", " ", "\t", "n", "N", "#"]
    texts = sorted({"".join(parts) for parts in product(special_chars, repeat=4)})
    _assert_round_trip(spark, [*texts, None, "NULL", "﻿a", " \x85", "long " * 50_000])


@given(st.lists(st.none() | st.text(), min_size=50, max_size=200))
def test_arbitrary_text_round_trips(spark, texts):
    _assert_round_trip(spark, texts)
