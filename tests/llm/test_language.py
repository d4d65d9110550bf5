import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from clipyard.llm import jobs
from clipyard.llm.language import (
    declared_language,
    identify_languages,
    train_trigram_model,
)
from clipyard.llm.tables import read_documents
from clipyard.llm.text import host_of
from clipyard.session import temporary_settings
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    VOCABULARY,
    assert_conflicting_columns_preserved,
    make_document,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import evaluate_expression, plan_of, collect_sorted

LABELLED_DOCUMENTS = [
    make_document(n, prose(n, lang=lang), lang)
    for lang in VOCABULARY
    for n in range(50, 70)
]
LANGUAGES = (*sorted(VOCABULARY), "und")


@pytest.fixture(scope="module")
def model(spark):
    rows = [*LABELLED_DOCUMENTS, make_document(0, None), make_document(1, "x", None)]
    return train_trigram_model(documents(spark, rows))


@pytest.fixture
def identify(frame, model):
    """Return a function that predicts the language of (text, host, declared) rows in input order."""

    def predict(*rows, **options):
        schema = "n int, text string, host string, declared string"
        texts_df = frame(schema, *((n, *row) for n, row in enumerate(rows)))
        predictions_df = identify_languages(
            texts_df, model, col("host"), col("declared"), **options
        )
        return sorted(predictions_df.collect())

    return predict


def make_language_samples(
    lang: str, host: str, count: int, declared: str | None = None
) -> list[tuple]:
    return [(prose(seed, 30, lang), host, declared) for seed in range(count)]


def plain_trigrams(text: str | None) -> Counter:
    letters = b" ".join(re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower()))
    padded = b" " + letters + b" "
    keys = (int.from_bytes(padded[i : i + 3], "little") for i in range(len(letters)))
    return Counter(key * 0x9E3779B97F4A7C15 % 2**64 >> 48 for key in keys)


def normalize_weights(weights) -> np.ndarray:
    return np.array(weights, float) / np.sum(weights, axis=0)


def reference_votes(texts: list) -> np.ndarray:
    """Return per-language probabilities for each text from its trigrams alone, without priors."""
    counts = np.full((2**16, len(LANGUAGES)), 0.01)
    for _, text, lang, *_ in LABELLED_DOCUMENTS:
        for trigram, n in plain_trigrams(text).items():
            counts[trigram, LANGUAGES.index(lang)] += n
    log_probs = np.log(0.99 * normalize_weights(counts) + 0.01 / 2**16)
    votes = []
    for trigrams in map(plain_trigrams, texts):
        log_likelihood = (
            sum(
                (n * log_probs[trigram] for trigram, n in trigrams.items()),
                0 * log_probs[0],
            )
            / 3
        )
        votes.append(
            normalize_weights(np.exp(log_likelihood - log_likelihood.max()))
            * bool(trigrams)
        )
    return np.array(votes)


def test_posteriors_match_row_by_row_bayes_reference(identify):
    # Map each host to its domain, suffix and the language associated with that suffix.
    host_info = {
        "a.news.de": ("news.de", "de", "de"),
        "b.news.de": ("news.de", "de", "de"),
        "shop.de": ("shop.de", "de", "de"),
        "x.tea.co.uk": ("tea.co.uk", "uk", "en"),
        "blog.com": ("blog.com", "com", None),
        "books": ("", "", None),
        None: ("", "", None),
    }
    texts = [None, "", "1 + 1", "😀", "a", "de", "es", "le", "un", "die", "que", "es"]
    texts += [prose(n, 1 + n % 4, lang) for lang in VOCABULARY for n in range(7)]
    declared_langs = [None, "de", "fr", "en", "xx"]
    rows = [
        (text, list(host_info)[n % 7], declared_langs[n % 5])
        for n, text in enumerate(texts)
    ]
    rows += rows[:6]
    votes = reference_votes([text for text, *_ in rows])
    codes = np.array(
        [
            declared and (declared if declared in LANGUAGES else "und")
            for *_, declared in rows
        ]
    )
    pseudocounts = 10 * normalize_weights(1 + 19 * np.eye(len(LANGUAGES)))
    declared_likelihood = normalize_weights(
        [votes[codes == code].sum(axis=0) for code in LANGUAGES] + pseudocounts
    )
    hierarchy_keys = [
        (n, host, *host_info[host][:2]) for n, (_, host, _) in enumerate(rows)
    ]

    for row_keys, code, vote, prediction in zip(
        hierarchy_keys, codes, votes, identify(*rows), strict=True
    ):
        suffix_weights = [
            20 if lang == host_info[row_keys[1]][2] else 1 for lang in LANGUAGES
        ]
        scores = (1 + votes.sum(axis=0)) * suffix_weights
        for level in (3, 2, 1):
            sibling_mask = [
                keys[level] == row_keys[level]
                and keys[level - 1] != row_keys[level - 1]
                for keys in hierarchy_keys
            ]
            scores = votes[sibling_mask].sum(axis=0) + 10 * normalize_weights(scores)
        scores *= (vote if vote.any() else 1) * (
            declared_likelihood[LANGUAGES.index(code)] if code else 1
        )
        assert prediction.language == LANGUAGES[scores.argmax()]
        assert prediction.confidence == pytest.approx(
            normalize_weights(scores).max(), abs=1e-4
        )


def test_accuracy_on_held_out_documents(spark, larger_sample_dir):
    docs = read_documents(spark, larger_sample_dir)
    trained_model = train_trigram_model(docs.filter("doc_id % 3 <> 0"))
    predictions_df = identify_languages(
        docs.filter("doc_id % 3 = 0"), trained_model, col("source")
    )
    accuracy, keep_rate = predictions_df.selectExpr(
        "avg(int(language = lang))", "avg(int(kept))"
    ).first()
    assert accuracy > 0.98 and keep_rate > 0.97


def test_job_covers_all_documents_and_pages(spark, sample_dir):
    rows = jobs.text_languages(spark, sample_dir).collect()
    pages = [row for row in rows if row.page_id is not None]
    assert len(pages) == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    assert len(rows) - len(pages) == read_documents(spark, sample_dir).count()
    assert sum(row.language == row.declared for row in pages) >= 0.97 * len(pages)


def test_uninformative_text_falls_back_to_most_specific_prior(identify):
    expected_by_host = {
        "blog.example.com": "fr",
        "new.example.com": "de",
        "unseen.com": "en",
        "unseen.example.net": "es",
        "example.fr": "fr",
        "unseen.test": "en",
    }
    context_rows = [
        *make_language_samples("fr", "blog.example.com", 20),
        *make_language_samples("de", "www.example.com", 40),
        *make_language_samples("en", "other.com", 120),
        *make_language_samples("es", "other.net", 20),
    ]
    predictions = identify(
        *(("123", host, None) for host in expected_by_host), *context_rows
    )[: len(expected_by_host)]
    assert [row.language for row in predictions] == list(expected_by_host.values())
    assert not any(row.kept for row in predictions)


def test_prior_matches_hand_computed_value(identify):
    # 5 German texts with add-one smoothing over 5 languages give a global prior of 6/10. The host
    # prior adds 10 pseudocounts in those proportions to the same 5 texts, giving 11/15.
    prediction, *_ = identify(
        ("", "example.org", None), *make_language_samples("de", "example.org", 5)
    )
    assert (prediction.language, prediction.confidence) == (
        "de",
        pytest.approx(11 / 15),
    )


def test_declared_language_is_weighted_by_reliability(identify):
    english = make_language_samples("en", "example.org", 60, declared="en")
    french = make_language_samples("fr", "example.org", 30, declared="fr")
    empty_text_row = ("", "example.org", "fr")
    mismatched_row = (prose(0, lang="de"), "example.org", "fr")
    reliable_results = identify(empty_text_row, mismatched_row, *english, *french)
    assert [row.language for row in reliable_results[:2]] == ["fr", "de"]
    unreliable_results = identify(
        empty_text_row, *make_language_samples("en", "example.org", 60, "fr"), *french
    )
    assert unreliable_results[0].language == "en"


def test_rejects_unknown_and_disallowed_languages(identify):
    russian = "съешь же ещё этих мягких французских булок да выпей чаю"
    mixed_text = f"{prose(0)} {russian}"
    rows = [
        (russian, "", "ru"),
        (prose(0, lang="de"), "", None),
        (mixed_text, "", None),
    ]
    predictions = [(row.language, row.kept) for row in identify(*rows, accepted={"en"})]
    assert predictions == [("und", False), ("de", False), ("en", True)]


def test_classifies_all_edge_case_rows(spark, model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    rows = identify_languages(docs, model, col("source")).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert_conflicting_columns_preserved(rows)
    assert all(
        row.language in model.languages and 0 < row.confidence <= 1 for row in rows
    )
    assert {row.kept for row in rows if not (row.text or "").strip()} == {False}
    assert {(row.language, row.kept) for row in rows if row.source == "books"} == {
        ("de", True)
    }
    assert {row.language for row in rows if row.text and row.source is None} == {
        "en",
        "fr",
    }


def test_report_does_not_shuffle_text_when_auto_broadcast_is_disabled(
    spark, sample_dir
):
    def get_shuffle_schemas(node) -> list[str]:
        children = node.children()
        child_schemas = [
            schema
            for i in range(children.size())
            for schema in get_shuffle_schemas(children.apply(i))
        ]
        return [node.schema().catalogString()] * (
            node.nodeName() == "Exchange"
        ) + child_schemas

    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report = jobs.text_languages(spark, sample_dir)
        schemas = get_shuffle_schemas(
            report._jdf.queryExecution().executedPlan().initialPlan()
        )
    assert schemas and not [schema for schema in schemas if "text" in schema], schemas
    # The three string columns are the origin, declared language and host.
    assert max(schema.count("string") for schema in schemas) == 3


def test_untrained_model_predicts_undetermined(spark):
    empty_df = documents(spark, [])
    untrained_model = train_trigram_model(empty_df)
    assert identify_languages(empty_df, untrained_model, col("source")).collect() == []
    predictions_df = identify_languages(
        documents(spark, [make_document(1, "word")]), untrained_model, col("source")
    )
    assert predictions_df.select("language", "kept").first() == ("und", False)


def test_training_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_trigram_model(
            documents(spark, [make_document(1, "x", lang) for lang in "abc"]), 2
        )


def test_extracts_declared_language_from_html_and_host_from_url(spark):
    pages = {
        '<HTML class="x" LANG="pt-BR">': "pt",
        "<html xml:lang=de>": "de",
        '<meta content="fr" http-equiv="Content-Language">': "fr",
        '<html data-lang="es"><p lang="it">': None,
        None: None,
    }
    assert evaluate_expression(spark, declared_language, pages) == list(pages.values())
    urls = {
        "https://me@WWW.Example.com.:80/a@b?c": "www.example.com",
        "example.org#top": "example.org",
        "http://[::1]/": "[::1]",
        "/only/a/path": "",
        None: "",
    }
    assert evaluate_expression(spark, host_of, urls) == list(urls.values())


def test_materialized_votes_give_same_predictions_without_rescoring(spark, model):
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, *LABELLED_DOCUMENTS[::10]])
    materialized_df, recomputed_df = (
        identify_languages(docs, model, col("source"), keep_text=keep_text)
        for keep_text in (False, True)
    )
    assert "EvalPython" in plan_of(recomputed_df) and "EvalPython" not in plan_of(
        materialized_df
    )
    assert collect_sorted(materialized_df) == [
        pytest.approx(row) for row in collect_sorted(recomputed_df.drop("text"))
    ]
