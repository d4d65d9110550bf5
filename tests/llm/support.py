"""Documents and helpers for the corpus tests. All text is synthetic."""

import random
from pathlib import Path

from clipyard import llm
from clipyard.llm.tables import DOCUMENTS
from clipyard.sources.raw import create_local_dataframe

VOCABULARY = {
    "en": "the of and to with that weather thinking through which should night people water",
    "de": "der die und nicht mit für zeitung schön wirklich zwischen mädchen größe auch sich",
    "fr": "le les et des une pour beaucoup château être toujours déjà oiseaux avec français",
    "es": "el los que y una para canción mañana después llegar niños ciudad también pero",
}


def prose(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate random words and compounds from a language's vocabulary, twelve per line."""
    rng = random.Random(seed)
    vocabulary = VOCABULARY[lang].split()
    words = [
        "".join(rng.choices(vocabulary, k=rng.choice((1, 1, 2))))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def make_document(doc_id, text, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, text and len(text) or 0


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "One",
    "Two WORDS",
    "a a a",
    "a a a a",
    "ÉCOLE no break\x1cx\x85y 😀😀 \x00 İ",
    "line\nline\r\nline\n\n \n \n- point...\n#*$%&|<>!",
    "x" * 70_000,
    prose(1, 90_000),
]

# Covers nulls in every column, a duplicate id, duplicate rows and identical texts.
EDGE_CASE_DOCUMENTS = [
    *(make_document(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (None, None, None, None, None),
    make_document(None, prose(2)),
    make_document(None, prose(3), None, None),
    *[make_document(20, prose(4, lang="de"), "de", "books")] * 3,
    make_document(20, prose(5)),
    make_document(21, prose(5), None, "é"),
    make_document(-7, prose(6, lang="fr"), "fr", None),
]

# Names the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row count n words verdict measures row_id token vote host declared posterior identity unit"
    " origin rate extra weight key content before position first turn queue _place odd.name"
).split()


def documents(spark, rows, num_partitions: int = 3):
    return create_local_dataframe(spark, rows, DOCUMENTS).repartition(num_partitions)


def with_conflicting_columns(df):
    new_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in new_columns))


def assert_conflicting_columns_preserved(rows) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    encoded = (text or "").encode()
    return [word.decode() for word in (encoded.lower() if lower else encoded).split()]


def sql(name: str) -> str:
    return (Path(llm.__file__).with_name("sql") / f"{name}.sql").read_text(
        encoding="utf-8"
    )
