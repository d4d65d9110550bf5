from collections import Counter

import pytest

import corpus_pipeline
from clipyard.llm.tables import read_documents
from clipyard.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    documents,
    prose,
    with_conflicting_columns,
)


def collect_stage_outputs(spark, docs, data_dir) -> list[list]:
    outputs = []
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES, start=1):
        docs = materialize(stage(spark, with_conflicting_columns(docs), data_dir))
        if stage_number < len(corpus_pipeline.STAGES):
            assert docs.dtypes == read_documents(spark, data_dir).dtypes
        outputs.append(docs.collect())
    return outputs


@pytest.fixture
def corpus_dir(spark, tmp_path):
    clean_rows = [
        make_document(n, prose(n), source="abc"[n % 3]) for n in range(100, 160)
    ]
    documents(spark, clean_rows).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir):
    # Synthetic bad records: excess symbols, Cyrillic with English stop words, and a near-duplicate.
    cyrillic_text = prose(1).translate(
        str.maketrans("abcdefghiklmnoprstuw", "абцдефгхиклмнопрстув")
    )
    bad_rows = [
        make_document(200, prose(0).replace(" ", " | ")),
        make_document(201, cyrillic_text.replace("\n", " the\n"), None),
        make_document(202, prose(100).replace("\n", "  ").capitalize()),
    ]
    docs = read_documents(spark, corpus_dir).union(documents(spark, bad_rows))
    *filter_outputs, mixed_rows, pieces = collect_stage_outputs(spark, docs, corpus_dir)

    clean_ids = list(range(100, 160))
    ids_by_stage = [sorted(row.doc_id for row in rows) for rows in filter_outputs]
    assert ids_by_stage == [[*clean_ids, 201, 202], [*clean_ids, 202], clean_ids]
    source_counts = Counter(row.source for row in mixed_rows)
    assert all(
        abs(source_counts[source] - 60 * w / 8) <= 0.5
        for source, w in zip("abc", (5, 2, 1))
    )
    packed_counts = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    assert packed_counts == Counter(row.doc_id for row in mixed_rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, corpus_dir, name, stage):
    output_df = stage(
        spark,
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS)),
        corpus_dir,
    )
    rows = materialize(output_df).collect()
    assert (
        {20, None}
        <= {row.doc_id for row in rows}
        <= {row[0] for row in EDGE_CASE_DOCUMENTS}
    )
    if name == "packing":
        packed_counts = Counter(piece.doc_id for piece in rows if piece.start == 0)
        assert packed_counts == Counter(row[0] for row in EDGE_CASE_DOCUMENTS)
        return
    input_counts, output_counts = (
        Counter((*row[:2], *row[3:]) for row in records)
        for records in (EDGE_CASE_DOCUMENTS, rows)
    )
    for row, n in output_counts.items():
        allowed_counts = {
            "simhash_near_dedup": [1],
            "mixing": range(3 * input_counts[row] + 1),
        }
        assert row in input_counts and n in allowed_counts.get(
            name, [input_counts[row]]
        )
    n_blank = sum(not (row.text or "").strip() for row in rows)
    assert n_blank == (name == "simhash_near_dedup")


def test_missing_language_is_inferred_only_when_corpus_has_labels(
    spark, corpus_dir, tmp_path
):
    docs = documents(spark, [make_document(1, prose(1), lang=None)])
    docs.write.parquet(str(tmp_path / "unlabelled" / "documents.parquet"))
    for data_dir, expected_lang in [
        (corpus_dir, "en"),
        (str(tmp_path / "unlabelled"), None),
    ]:
        (row,) = corpus_pipeline.keep_known_languages(spark, docs, data_dir).collect()
        assert row.lang == expected_lang


def test_empty_input_returns_no_rows_at_any_stage(spark, corpus_dir):
    assert collect_stage_outputs(spark, documents(spark, []), corpus_dir) == [[]] * 5


def test_sample_corpus_packs_into_full_sequences(spark, sample_dir):
    pieces = corpus_pipeline.run(spark, sample_dir)
    lengths = sorted(pieces.groupBy("sequence_id").sum("length").collect())
    assert len(lengths) > 100 and {length for _, length in lengths[:-1]} == {1024}
