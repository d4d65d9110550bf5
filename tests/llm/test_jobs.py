"""Run every corpus job against edge-case and empty Parquet tables."""

import runpy
import sys

import pytest

from clipyard.llm import jobs
from clipyard.llm.tables import CONVERSATIONS, DOCUMENTS, PAGES
from clipyard.session import run_concurrently
from clipyard.sources.raw import create_local_dataframe
from tests.llm.plain_conversations import EDGE_CASE_TURNS
from tests.llm.support import EDGE_CASE_DOCUMENTS, with_conflicting_columns
from tests.support import plan_of, watching_actions

EDGE_CASE_PAGES = [
    (1, None, None),
    (None, "", "<p>x"),
    *[(2, "http://example.com", "<p>the")] * 2,
]
EDGE_CASE_VECTORS = [
    (0, [1.0]),
    (0, [1.0]),
    (1, []),
    (2, None),
    (None, [1.0]),
    (3, [float("nan")]),
]

TABLES = {
    "documents": (DOCUMENTS, EDGE_CASE_DOCUMENTS),
    "pages": (PAGES, EDGE_CASE_PAGES),
    "embeddings": ("vec_id bigint, embedding array<float>", EDGE_CASE_VECTORS),
    "conversations": (CONVERSATIONS, EDGE_CASE_TURNS),
}


def count_results(spark, data_dir, empty: bool) -> dict:
    for name, (schema, rows) in TABLES.items():
        table_df = with_conflicting_columns(
            create_local_dataframe(spark, [] if empty else rows, schema)
        )
        table_df.write.parquet(f"{data_dir}/{name}.parquet")

    def assert_no_expensive_operators(df) -> None:
        plan = plan_of(df)
        assert not [
            node
            for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
            if node in plan
        ]

    with watching_actions(assert_no_expensive_operators):
        counts = run_concurrently(
            spark, lambda job: len(job(spark, data_dir).collect()), jobs.JOBS
        )
    return dict(zip(jobs.JOBS, counts))


def test_jobs_return_expected_row_counts_for_edge_cases(spark, tmp_path):
    counts = count_results(spark, str(tmp_path), empty=False)
    assert counts.pop(jobs.nearest_embeddings) == 1
    assert counts.pop(jobs.page_texts) == len(EDGE_CASE_PAGES)
    assert counts.pop(jobs.text_languages) == len(EDGE_CASE_DOCUMENTS) + len(
        EDGE_CASE_PAGES
    )
    assert counts.pop(jobs.packed_pieces) > len(EDGE_CASE_DOCUMENTS)
    assert counts.pop(jobs.conversation_prefixes) == len(EDGE_CASE_TURNS) + 1
    assert counts.pop(jobs.repaired_conversations) > 0
    assert set(counts.values()) == {len(EDGE_CASE_DOCUMENTS)}


def test_jobs_return_no_rows_for_empty_tables(spark, tmp_path):
    assert set(count_results(spark, str(tmp_path), empty=True).values()) == {0}


def test_job_runs_from_cli(spark, sample_dir, out_dir, monkeypatch):
    command = [
        "run",
        "document_shards",
        "n_shards=3",
        "--data",
        sample_dir,
        "--save",
        out_dir,
    ]
    monkeypatch.setattr(sys, "argv", ["clipyard.llm", *command])
    runpy.run_module("clipyard.llm")
    assert spark.read.parquet(out_dir).select("shard").distinct().count() == 3


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="Set TOKENIZER_DIR"):
        jobs.resolve_tokenizer_path("any.json")
