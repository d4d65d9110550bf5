"""JSON validation against RFC 8259.

None of Spark's JSON functions is sufficient alone: they accept single quotes or trailing text, or
reject duplicate keys. Tokens are therefore validated with a regex, and Spark's parser only checks
the structure. Input that may exceed the parser's nesting limit is flattened instead, so that its
structure can also be validated with a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    flatten,
    get_json_object,
    lit,
    octet_length,
    overlay,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

# RFC 8259 tokens. Possessive quantifiers keep matching linear on long text.
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null"
_BRACKET_PATTERN = r"[\[\]{}]"
_VALID_TOKENS_PATTERN = (
    rf"\A(?:[ \t\r\n\[\]{{}}:,]|{_STRING_PATTERN}|{_SCALAR_PATTERN})*+\z"
)

# Spark's parser fails at about 1,000 nesting levels, which JSON up to this length cannot reach.
_SAFE_NESTING_LIMIT = 1900

# One value followed by any number of non-nested arrays and objects.
_VALUE_PATTERN = '(?:0|"")'
_MEMBER_PATTERN = f'"":{_VALUE_PATTERN}'
_FLATTENED_PATTERN = rf"\A{_VALUE_PATTERN}(?:\[(?:{_VALUE_PATTERN}(?:,{_VALUE_PATTERN})*+)?\]|\{{(?:{_MEMBER_PATTERN}(?:,{_MEMBER_PATTERN})*+)?\}})*+\z"


def is_valid_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value of any depth, or null for null input."""
    skeleton = regexp_replace(
        regexp_replace(text, _STRING_PATTERN, '""'), _SCALAR_PATTERN, " 0 "
    )
    # The skeleton contains no 1, so the sentinel is at index 1 only after exactly one value.
    second_element = get_json_object(concat(lit("["), skeleton, lit(",1]")), "$[1]")
    well_formed = when(
        octet_length(text) <= _SAFE_NESTING_LIMIT, second_element.eqNullSafe("1")
    ).otherwise(_flatten_by_level(skeleton).rlike(_FLATTENED_PATTERN))
    return when(text.isNotNull(), text.rlike(_VALID_TOKENS_PATTERN) & well_formed)


def _flatten_by_level(skeleton: Column) -> Column:
    """Flatten a JSON skeleton in level order, leaving a 0 placeholder for each array or object.

    For example, ``[[0],""]`` becomes ``0[0,""][0]``. This uses a sort instead of a stack: the n-th
    opening bracket at position p enters level ``n - (p - n)``, and similarly for closing brackets.
    """
    # Segment 0 precedes the first bracket; every other segment starts with a bracket.
    compact = regexp_replace(skeleton, r"\s", "")
    segments = split(regexp_replace(compact, _BRACKET_PATTERN, " $0"), " ")
    indexed = transform(
        segments, lambda text, pos: struct(text.alias("text"), pos.alias("at"))
    )

    def make_fragment(level: Column, pos: Column, text: Column) -> Column:
        return struct(level.alias("level"), pos.alias("at"), text.alias("text"))

    def map_opening(segment: Column, index: Column) -> Column:
        # Segment 0 counts as an opening segment, so ``index`` is already the 1-based ordinal n.
        return make_fragment(2 * index - segment.at, segment.at, segment.text)

    def map_closing(segment: Column, index: Column) -> Column:
        level = segment.at - 2 * (index + 1)
        return array(
            make_fragment(level + 1, segment.at, substring(segment.text, 1, 1)),
            make_fragment(level, segment.at, overlay(segment.text, lit("0"), 1)),
        )

    def is_closing(segment: Column) -> Column:
        return substring(segment.text, 1, 1).isin("]", "}")

    opening_fragments = transform(
        F.filter(indexed, lambda segment: ~is_closing(segment)), map_opening
    )
    closing_fragments = flatten(transform(F.filter(indexed, is_closing), map_closing))
    return array_join(sort_array(concat(opening_fragments, closing_fragments)).text, "")
