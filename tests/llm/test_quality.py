import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit

from clipyard.llm import jobs
from clipyard.llm.quality import QualityRule, apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_document,
    documents,
    prose,
    split_words,
    sql,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, plan_of, collect_sorted

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_job_counts_match_reference_sql(spark, sample_dir):
    counts = jobs.document_quality(spark, sample_dir).select(
        "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    assert_matches_sql(counts, sql("quality_counts"), sample_dir)


def test_counts_match_brute_force_for_edge_case_and_random_rows(spark):
    rng = random.Random(0)
    random_rows = [
        make_document(n, "".join(rng.choices("ab  \n\t|é", k=n))) for n in range(200)
    ]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS + random_rows))
    rows = apply_quality_rules(docs.withColumn("N_WORDS", lit("stale"))).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) + len(random_rows)
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(row.text)
        assert row.kept == (not row.failed_rules)
        assert row.text or row.failed_rules == ["too_short"]


def test_hash_collisions_are_not_counted_as_repeated_phrases(spark):
    words_df = spark.range(300_000).selectExpr("string(id) AS word")
    hash_groups_df = words_df.groupBy(F.hash("word", lit("b"), lit("c"))).agg(
        collect_list("word")
    )
    first_word, second_word = (
        hash_groups_df.toDF("hash", "words").filter("size(words) = 2").first().words
    )
    texts = [
        f"{first_word} b c {second_word} b c",
        f"{first_word} b c x {second_word} b c y {first_word} b c",
    ]
    quality_df = apply_quality_rules(
        documents(spark, [make_document(*row) for row in enumerate(texts)])
    )
    assert collect_sorted(quality_df, "doc_id", "n_repeat_words") == [(0, 0), (1, 6)]


def test_each_rule_flags_only_its_own_violation(spark):
    # Modify clean text so that each variant violates exactly one rule.
    words = prose(0).split()
    lines = prose(0).split("\n")
    failing_texts = {
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words + words[:45]),
        "odd_word_length": " ".join(
            ["the", *(word * 3 for word in words)] + words[:30]
        ),
        "many_symbols": " ".join(words) + " " + "#" * 13,
        "shouting": " ".join(words) + "!" * 40,
        "few_stop_words": " ".join(word + "s" for word in words),
        "repeated_lines": "\nmenu\nhome\n".join(lines),
        "mostly_bullets": "\n".join(f"• {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}… " for line in lines),
    }
    rows = [make_document(0, text, source=name) for name, text in failing_texts.items()]
    rows += [
        make_document(1, prose(1, 50, lang), source=lang)
        for lang in ("en", "de", "fr", "es")
    ]
    quality_df = apply_quality_rules(documents(spark, rows))
    for name, failed_rules in collect_sorted(quality_df, "source", "failed_rules"):
        assert failed_rules == ([name] if name in failing_texts else [])


def test_rules_agree_with_quality_labels(spark, larger_sample_dir):
    labels_df = spark.read.parquet(f"{larger_sample_dir}/labels.parquet")
    quality_df = jobs.document_quality(spark, larger_sample_dir).join(
        labels_df, "doc_id"
    )
    accuracy_df = quality_df.filter("n_words >= 50").selectExpr(
        "avg(int(kept = (quality = 1)))"
    )
    assert accuracy_df.first()[0] > 0.98


def test_custom_rules_replace_defaults(spark):
    docs = documents(
        spark, [make_document(1, "x y"), make_document(2, "x"), make_document(3, None)]
    )
    rules = [QualityRule("no_y", "stop_word_share", at_least=0.5)]
    quality_df = apply_quality_rules(docs, rules, stop_words={"y"})
    assert collect_sorted(quality_df, "doc_id", "kept") == [
        (1, True),
        (2, False),
        (3, True),
    ]
    assert apply_quality_rules(docs, []).filter("kept").count() == 3
    with pytest.raises(ValueError, match="Unknown measure"):
        QualityRule("typo", "n_wrods")


def test_plan_is_projection_only_and_splits_text_once(spark, sample_dir):
    plan = plan_of(jobs.document_quality(spark, sample_dir))
    assert not [node for node in ("Exchange", "Python", "Generate") if node in plan]
    assert plan.count("array_remove(") == 1


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).select("kept").collect() == []
