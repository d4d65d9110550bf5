"""Quality rules: a table of thresholds, compiled into one expression of built-in functions.

It needs no shuffle and no Python on executors, and costs O(n log n) for a text of n words.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from clipyard.llm.frames import bind, stash_columns, restore_columns
from clipyard.llm.text import WORD_PATTERN, words

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this have from or are an not
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es
    de la le et les des en un du une que est pour qui dans par pas au sur avec ne se il
    de la que el en y a los del se las por un para con no una su al es lo como
    """.split())

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦▪]\s"


def _ratio(part: str, whole: str) -> Callable[[Column], Column]:
    return lambda counts: try_divide(counts[part], counts[whole])


# What a rule can put limits on, as functions of a text's counts.
METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda counts: counts["n_words"],
    "mean_word_length": _ratio("word_chars", "n_words"),
    "symbols_per_word": _ratio("n_symbols", "n_words"),
    "exclamations_per_word": _ratio("n_exclamations", "n_words"),
    "stop_word_share": _ratio("n_stop_words", "n_words"),
    "repeat_word_share": _ratio("n_repeat_words", "n_words"),
    "dup_line_share": _ratio("n_dup_lines", "n_lines"),
    "bullet_line_share": _ratio("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": _ratio("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """A text passes if the measure lies within the limits, or is a ratio with nothing to count."""

    name: str
    measure: str
    at_least: float = float("-inf")
    at_most: float = float("inf")

    def __post_init__(self) -> None:
        if self.measure not in METRICS:
            raise ValueError(
                f"Unknown measure {self.measure!r}; choose from {list(METRICS)}"
            )


DEFAULT_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_phrases", "repeat_word_share", at_most=0.5),
    QualityRule("odd_word_length", "mean_word_length", at_least=3, at_most=12),
    QualityRule("many_symbols", "symbols_per_word", at_most=0.1),
    QualityRule("shouting", "exclamations_per_word", at_most=0.3),
    QualityRule("few_stop_words", "stop_word_share", at_least=0.04),
    QualityRule("repeated_lines", "dup_line_share", at_most=0.5),
    QualityRule("mostly_bullets", "bullet_line_share", at_most=0.9),
    QualityRule("cut_off_lines", "ellipsis_line_share", at_most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts of each ``text``, the names of its ``failed_rules``, and ``kept``.

    - ``n_words``, and ``word_chars``, the code points in them.
    - ``n_symbols``, the characters of ``#*$%&|<>``, and ``n_exclamations``.
    - ``n_stop_words``, as listed or with a capital first letter.
    - ``n_repeat_words``, the words in any three-word phrase that occurs more than once.
    - ``n_lines`` that hold a word. Of those, ``n_dup_lines`` equal an earlier one,
      ``n_bullet_lines`` start with a bullet and ``n_ellipsis_lines`` end in an ellipsis.

    Every row is judged on its own whole text, so repeated rows get the same verdict and nulls in
    other columns do not matter. A null text counts as empty: all its counts are 0.
    """

    def judged(counts: Column) -> Column:
        return struct(
            counts.alias("counts"),
            _get_failed_rules(counts, rules).alias("failed_rules"),
        )

    verdicts = stash_columns(
        docs, verdict=bind(_compute_text_counts(col("text"), stop_words), judged)
    )
    kept = size("verdict.failed_rules") == 0
    return restore_columns(
        verdicts, "verdict.counts.*", "verdict.failed_rules", kept.alias("kept")
    )


def _get_failed_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    failures = [
        when(
            ~METRICS[rule.measure](counts).between(rule.at_least, rule.at_most),
            rule.name,
        )
        for rule in rules
    ]
    return array_compact(array(*failures).cast("array<string>"))


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    text = coalesce(text, lit(""))
    spellings = sorted({*stop_words, *(word.capitalize() for word in stop_words)})

    def how_many(items: Column, condition: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, condition))

    def count(all_words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(all_words),
            "word_chars": length(concat_ws("", all_words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_phrase_words(all_words),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
            "n_stop_words": how_many(all_words, lambda word: word.isin(spellings)),
            "n_lines": size(lines),
            "n_bullet_lines": how_many(
                lines, lambda line: line.rlike(_BULLET_LINE_PATTERN)
            ),
            "n_ellipsis_lines": how_many(lines, _ends_in_ellipsis),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    with_words = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        words(text), lambda found: bind(with_words, lambda lines: count(found, lines))
    )


def _ends_in_ellipsis(line: Column) -> Column:
    line = rtrim(line, lit(" \t\r"))
    return line.endswith("...") | line.endswith("…")


def _count_repeated_phrase_words(all_words: Column) -> Column:
    """How many words lie in a three-word phrase that occurs more than once.

    Sorting numbers that pack a phrase's hash and start finds the phrases that share a hash. Only
    those few are then spelled out and sorted again, so that their words decide.
    """

    def phrase(start: Column) -> list[Column]:
        return [all_words[start], all_words[start + 1], all_words[start + 2]]

    def packed(start: Column) -> Column:
        return shiftleft(F.hash(*phrase(start)).cast("bigint"), 32).bitwiseOR(start)

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *phrase(start)).alias("phrase"), start.alias("start")
        )

    hashes = transform(sequence(lit(0), size(all_words) - 3), packed)
    suspects = _filter_duplicate_keys(hashes, lambda number: shiftright(number, 32))
    repeats = _filter_duplicate_keys(
        transform(suspects, spelled), lambda suspect: suspect["phrase"]
    )
    covered = transform(
        repeats, lambda repeat: sequence(repeat["start"], repeat["start"] + 2)
    )
    return when(size(all_words) > 3, size(array_distinct(flatten(covered)))).otherwise(
        0
    )


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that have their key in common with another. They must sort by that key first."""

    def with_equal_neighbour(in_order: Column) -> Column:
        def has_one(item: Column, at: Column) -> Column:
            return key(item).isin(
                key(get(in_order, at - 1)), key(get(in_order, at + 1))
            )

        return F.filter(in_order, has_one)

    return bind(sort_array(items), with_equal_neighbour)
