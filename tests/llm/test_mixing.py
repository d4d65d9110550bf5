import math
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, expr, lit, xxhash64

from clipyard.llm import jobs
from clipyard.llm.mixing import (
    make_round_robin_weighting,
    make_explicit_weighting,
    pivotal_sample,
    plan_mixture,
    explode_copies,
)
from clipyard.llm.tables import read_documents
from clipyard.llm.text import word_count
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_document,
    documents,
    split_words,
    with_conflicting_columns,
)
from tests.support import sort_rows, plan_of, collect_sorted, watching_actions


def reference_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sources, cycle([5, 2, 1]))), {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        scale = (sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if weights[source] * scale > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: weights[source] * scale for source in uncapped}
        capped |= newly_capped


def assert_near_targets(rows) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = Counter(
        {
            source: sum(row.size for row in source_rows)
            for source, source_rows in by_source.items()
        }
    )
    for source, target in reference_targets(sizes).items():
        source_rows, rate = by_source[source], target / max(sizes[source], 1)
        max_size = max(row.size for row in source_rows)
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target)
            <= max_size / 2 + 1e-6
        )
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.copies in (
                (math.floor(rate), math.ceil(rate)) if row.size else (0,)
            )


def test_job_meets_targets_without_python_on_executors(spark, larger_sample_dir):
    action_dfs = []
    with watching_actions(action_dfs.append):
        mixture_df = jobs.source_mixture(spark, larger_sample_dir)
    plans = "".join(map(plan_of, [*action_dfs, mixture_df]))
    assert not [node for node in ("Python", "Arrow", "Pandas", "RDD") if node in plans]

    rows = mixture_df.collect()
    assert_near_targets(rows)
    input_rows = read_documents(spark, larger_sample_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text, *_ in input_rows
    }
    assert all(row.taken == row.copies * row.size for row in rows)


def test_handles_edge_case_rows_and_capped_sources(spark):
    sources = ["Z", "a", "￿", "😀", ""]
    extra_rows = [
        make_document(30 + n, "w " * 8**n * n, source=source)
        for n, source in enumerate(sources)
    ]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS + extra_rows))
    mixture_df = plan_mixture(
        docs, word_count(col("text")), make_round_robin_weighting([5, 2, 1])
    )
    rows = mixture_df.collect()
    assert sort_rows(row[:5] for row in rows) == sort_rows(
        EDGE_CASE_DOCUMENTS + extra_rows
    )
    assert_near_targets(rows)
    assert_conflicting_columns_preserved(rows)
    expected_copies = [
        (row.doc_id, copy + 1) for row in rows for copy in range(row.copies)
    ]
    assert collect_sorted(explode_copies(mixture_df), "doc_id", "copy") == sort_rows(
        expected_copies
    )


def test_deep_sampling_tree_preserves_total_without_size_bias(spark):
    def collect_mixture(partitions: int, seed: int):
        docs = spark.range(0, 12_000, 1, partitions).selectExpr(
            "id AS doc_id", "'hot' AS source"
        )
        size = expr("array(1, 10, 200)[doc_id % 3]")
        weighting = make_explicit_weighting({"hot": 1})
        return collect_sorted(
            plan_mixture(docs, size, weighting, 1.3, seed=seed, group_rows=12), *columns
        )

    columns = ("doc_id", "size", "copies")
    rows = collect_mixture(4, seed=0)
    assert abs(sum(size * copies for _, size, copies in rows) - 1.3 * 4000 * 211) <= 100
    for doc_size in (1, 10, 200):
        mean_copies = sum(copies for _, size, copies in rows if size == doc_size) / 4000
        assert mean_copies == pytest.approx(1.3, abs=0.03)
    assert collect_mixture(7, seed=0) == rows != collect_mixture(4, seed=1)


def test_null_id_and_duplicate_rows_are_rounded_individually(spark):
    rows = [make_document(None, f"w{n} " * 100, source="a") for n in range(1000)]
    rows += [make_document(7, "same " * 100, source="b")] * 1000
    size = word_count(col("text"))
    weighting = make_round_robin_weighting([5, 2, 1])
    mixture_df, repartitioned_df = (
        plan_mixture(documents(spark, rows, n), size, weighting) for n in (2, 5)
    )
    assert_near_targets(mixture_df.collect())
    assert collect_sorted(mixture_df) == collect_sorted(repartitioned_df)


def reference_pivotal_step(
    pivot: tuple, candidate: tuple, random_value: float
) -> list[tuple]:
    """Return both ``(unit, size, mass)`` tuples after moving as much mass as possible to one of them."""
    max_gain = min(pivot[1] - pivot[2], candidate[2])
    max_loss = min(candidate[1] - candidate[2], pivot[2])
    delta = max_gain if random_value * (max_gain + max_loss) < max_loss else -max_loss
    return [(*pivot[:2], pivot[2] + delta), (*candidate[:2], candidate[2] - delta)]


def test_pivotal_sample_matches_reference_tree_reduction(spark):
    units = spark.range(200).selectExpr(
        "named_struct('origin', 'a', 'doc_id', id) AS unit",
        *(
            "1 + id % 9 AS size",
            "size * (sqrt(id + 0.5D) % 1) AS mass",
            "200L AS n_units",
        ),
    )
    remaining = [tuple(row[:3]) for row in units.collect()]
    n_groups = 200
    selected = []
    for level in range(3):
        order_hash = xxhash64(lit(5), lit(level), "unit")
        hashes = {
            row[0]: row[1:]
            for row in units.select("unit", order_hash, xxhash64(order_hash)).collect()
        }
        n_groups = math.ceil(n_groups / 6)
        pivot_by_group = {}
        for candidate in sorted(remaining, key=lambda unit: hashes[unit[0]]):
            order_hash, random_hash = hashes[candidate[0]]
            if pivot := pivot_by_group.get(order_hash % n_groups):
                pair = reference_pivotal_step(
                    pivot, candidate, random_hash % 2**64 / 2**64
                )
                resolved, candidate = sorted(
                    pair, key=lambda unit: min(unit[2], unit[1] - unit[2])
                )
                selected += [resolved[0]] * round(resolved[2] / resolved[1])
            pivot_by_group[order_hash % n_groups] = candidate
        remaining = list(pivot_by_group.values())
    ((last_unit, size, mass),) = remaining
    selected += [last_unit] * (2 * mass >= size)
    assert collect_sorted(pivotal_sample(units, seed=5, group_rows=6)) == sort_rows(
        zip(selected)
    )


def test_excludes_unlisted_sources_and_caps_excess_budget(spark):
    docs = documents(
        spark,
        [make_document(n, "a b", source=s) for n, s in enumerate(["x", None, "y"])],
    )
    mixture_df = plan_mixture(
        docs, lit(2), make_explicit_weighting({"x": 1, None: 9}), budget=10
    )
    actual = collect_sorted(mixture_df, "source", "target", "copies")
    assert actual == [(None, 6, 3), ("x", 6, 3), ("y", 0, 0)]


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mixture(
            documents(spark, []), lit(1), make_round_robin_weighting([1])
        ).collect()
        == []
    )
