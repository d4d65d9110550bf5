"""Test the Jaccard join against a brute-force pairwise comparison of unhashed shingles."""

import random
from itertools import combinations, product

import pytest

from clipyard.llm.jaccard import jaccard_join
from clipyard.llm.jobs import similar_documents
from clipyard.llm.segments import SegmentPartitioning, allocate_probes
from clipyard.llm.tables import read_documents
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    documents,
    prose,
    split_words,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted


def shingles(text, width: int) -> set:
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_clusters(rows, width: int, percent: int) -> list[tuple]:
    shingle_sets = [shingles(row[1], width) for row in rows]
    clusters = [{i} for i in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= percent * (len(left) + len(right) - n_shared):
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    return sort_rows(
        (
            row[0],
            len(shingle_set),
            min({rows[member][0] for member in cluster} - {None}, default=None),
        )
        for row, shingle_set, cluster in zip(rows, shingle_sets, clusters)
    )


def make_near_duplicates(seed: int, lengths, n_copies: int) -> list[tuple]:
    """Generate groups of near-duplicates by chaining random edits, so similarities span any threshold."""
    rng, texts = random.Random(seed), []
    for length in lengths:
        variants = [[f"w{rng.randrange(500)}" for _ in range(length)]]
        for _ in range(n_copies):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(2 + length // 25)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(3)] = rng.choices(
                    "abc", k=rng.randrange(3)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return [make_document(100 + i, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    "width, percent, block_tokens",
    [(4, 85, 2**19), (4, 85, 1500), (1, 50, 4000), (2, 100, 2**19)],
)
def test_components_and_links_match_brute_force(spark, width, percent, block_tokens):
    near_duplicates = make_near_duplicates(
        percent, [2, 5, 9, 14, 25, 44, 68, 100, 160, 700], 30
    )
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *near_duplicates,
        make_document(50, "TWO\twords "),
        make_document(51, prose(1, 88_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    joined = jaccard_join(docs, width, percent, block_tokens)
    assert collect_sorted(joined.documents) == brute_force_clusters(
        rows, width, percent
    )
    shingles_by_id = {row[0]: shingles(row[1], width) for row in near_duplicates}
    duplicate_links = joined.links.filter("doc_id >= 100 AND other_id >= 100")
    for doc_id, other_id, n_shared, n_union in collect_sorted(duplicate_links):
        assert (n_shared, n_union) == (
            len(shingles_by_id[doc_id] & shingles_by_id[other_id]),
            len(shingles_by_id[doc_id] | shingles_by_id[other_id]),
        )
        assert 100 * n_shared >= percent * n_union


@pytest.mark.parametrize(
    "width, percent, block_tokens", [(4, 85, 2**19), (1, 50, 3000)]
)
def test_link_counts_match_brute_force(spark, width, percent, block_tokens):
    edited_rows = make_near_duplicates(percent, [2, 9, 25, 68, 160, 700], 30)
    exact_duplicates = [
        make_document(1000 + i, row[1]) for i, row in enumerate(edited_rows[:40] * 2)
    ]
    near_duplicates = [
        make_document(2000 + i, f"{prose(7, 300)} copy{i}") for i in range(60)
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *edited_rows, *exact_duplicates, *near_duplicates]
    shingle_sets = [shingles(row[1], width) for row in rows]
    n_links = [0] * len(rows)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            n_links[i] += 1
            n_links[j] += 1
    joined = jaccard_join(
        documents(spark, rows), width, percent, block_tokens, count_links=True
    )
    expected = sort_rows((row[0], count) for row, count in zip(rows, n_links))
    assert collect_sorted(joined.documents, "doc_id", "n_links") == expected


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(23)]
    rows = [make_document(1, " ".join(words)), make_document(2, " ".join(words[:20]))]
    rows.append(make_document(3, " ".join(words[4:])))
    assert collect_sorted(jaccard_join(documents(spark, rows), 4, 85).documents) == [
        (1, 20, 1),
        (2, 17, 1),
        (3, 16, 3),
    ]


def test_large_near_duplicate_cluster_links_form_spanning_tree(spark):
    rows = [make_document(i, f"{prose(7, 300)} copy{i}") for i in range(600)]
    joined = jaccard_join(documents(spark, rows))
    assert {row.component_id for row in joined.documents.collect()} == {0}
    assert joined.links.count() == len(rows) - 1


@pytest.mark.parametrize("percent", [30, 80, 85, 99, 100])
def test_similar_sizes_share_band_covering_max_distance(percent):
    bands = {
        n: {b.band: b for b in SegmentPartitioning(percent).bands(n)}
        for n in range(1, 260)
    }
    for small, large in product(bands, bands):
        if small <= large and 100 * small >= percent * large:
            min_overlap = -(-(small + large) * percent // (100 + percent))
            for band in (bands[size][max(bands[small])] for size in (small, large)):
                assert (
                    small + large - 2 * min_overlap <= band.distance < band.n_segments
                )


def test_allocate_probes_prefers_shortest_posting_lists(frame):
    costs = {
        (0, 1): 90,
        (1, 1): 1,
        (1, 2): 2,
        (2, 1): 5,
        (2, 2): 70,
        (3, 1): 8,
        (3, 2): 1,
    }
    candidates_df = frame(
        "set_id int, band int, spare_units int, segment int, unit int, list string, cost int",
        *(
            (1, 0, 3, *segment_unit, "%d.%d" % segment_unit, cost)
            for segment_unit, cost in costs.items()
        ),
    )
    assert [
        row[0] for row in collect_sorted(allocate_probes(candidates_df), "list")
    ] == "1.1 1.2 2.1 3.1 3.2".split()


def test_job_matches_brute_force_on_sample_data(spark, larger_sample_dir):
    rows = read_documents(spark, larger_sample_dir).collect()
    assert collect_sorted(
        similar_documents(spark, larger_sample_dir)
    ) == brute_force_clusters(rows, 4, 85)


def test_empty_input_returns_no_rows(spark):
    assert [df.count() for df in jaccard_join(documents(spark, []))] == [0, 0]
    assert jaccard_join(documents(spark, []), count_links=True).documents.count() == 0
