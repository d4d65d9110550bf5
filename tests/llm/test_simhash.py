import random
from itertools import product

import numpy as np
import pytest
import xxhash

from clipyard.llm import hamming, jobs
from clipyard.llm.hamming import allocate_thresholds, find_close_pairs, partition_bits
from clipyard.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from clipyard.llm.tables import read_documents
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_document,
    documents,
    prose,
    split_words,
    with_conflicting_columns,
)
from tests.support import evaluate_expression, sort_rows, collect_sorted

ALL_BITS = 2**64 - 1


def simhash(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) & ALL_BITS).bit_count()


def reference_connected_components(fingerprints: dict[int, int]) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        stack = [] if root in components else [root]
        while stack:
            components[node := stack.pop()] = root
            unvisited = fingerprints.keys() - components.keys()
            stack += [
                other
                for other in unvisited
                if hamming_distance(fingerprints[node], fingerprints[other]) <= 2
            ]
    return components


def clustered_fingerprints() -> list[int]:
    """Generate random fingerprints, a dense cluster around one value, and many sharing 44 bits."""
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    values = {rng.getrandbits(64) for _ in range(200)} | {0, 1 << 63, ALL_BITS}
    for _ in range(500):
        values.add(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        )
        values.add(rng.getrandbits(10) << 54 | rng.getrandbits(10))
    return sorted(value - (value >> 63 << 64) for value in values)


def test_fingerprints_match_reference_simhash(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", prose(0), prose(0).upper()]
    actual = [
        value & ALL_BITS for value in evaluate_expression(spark, fingerprint, texts)
    ]
    assert actual == [simhash(text) for text in texts]


@pytest.mark.parametrize(
    "distance, bucket_rows", [(0, 1024), (2, 1024), (2, 30), (5, 1024)]
)
def test_close_pairs_match_brute_force(frame, distance, bucket_rows):
    values = clustered_fingerprints()
    pairs_df = find_close_pairs(
        frame("fingerprint bigint", *zip(values)), distance, bucket_rows
    )
    assert collect_sorted(pairs_df) == [
        (a, b)
        for a in values
        for b in values
        if a < b and hamming_distance(a, b) <= distance
    ]


@pytest.mark.parametrize("n_partitions, distance", [(1, 2), (2, 2), (3, 2), (4, 3)])
def test_threshold_allocation_minimizes_cost(n_partitions, distance):
    costs = (
        np.random.default_rng(0)
        .exponential(size=(n_partitions, distance + 2, 50))
        .cumsum(1)
    )
    allocations = product(range(distance + 2), repeat=n_partitions)
    valid_allocations = [alloc for alloc in allocations if sum(alloc) == distance + 1]
    for row, thresholds in enumerate(allocate_thresholds(costs).T):
        best = min(
            valid_allocations,
            key=lambda alloc: costs[range(n_partitions), alloc, row].sum(),
        )
        assert tuple(thresholds + 1) == best


def test_probes_skip_skewed_bit_partition(frame):
    rng = random.Random(1)
    df = frame(
        "fingerprint bigint", *((rng.getrandbits(41) << 22,) for _ in range(2000))
    )
    partitions = [list(range(22)), list(range(22, 43)), list(range(43, 64))]
    probes = hamming._generate_probes(df, partitions, 2)
    assert probes.filter(f"mask = {2**22 - 1}").count() == 0
    assert probes.count() == 2000 * (1 + 1 + 21)


def test_bit_partitions_group_correlated_bits_and_widen_with_row_count():
    correlations = np.eye(64)
    correlations[::4, ::4] = 1
    partitions = partition_bits(correlations, 10**6, 2)
    assert sorted(bit for bits in partitions for bit in bits) == list(range(64))
    assert set(range(0, 64, 4)) <= set(partitions[0])
    assert [len(bits) for bits in partitions] == [22, 21, 21]
    assert [len(bits) for bits in partition_bits(correlations, 10**10, 2)] == [32, 32]


def test_near_duplicates_job_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row.doc_id: simhash(row.text)
        for row in read_documents(spark, sample_dir).collect()
    }
    components = reference_connected_components(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert collect_sorted(jobs.near_duplicates(spark, sample_dir)) == expected


def test_groups_near_duplicates_transitively(spark):
    words = prose(0, 1200).split()
    texts = {i: " ".join(words[i : i + 1000]) for i in range(120)}
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    components = reference_connected_components(fingerprints)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[root]) > 2
        for doc_id, root in components.items()
    )
    groups_df = near_duplicate_groups(
        documents(spark, [make_document(*row) for row in texts.items()])
    )
    assert collect_sorted(groups_df, "doc_id", "component_id") == sorted(
        components.items()
    )


def test_groups_and_deduplicates_edge_case_documents(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    canonical_docs = {}
    for doc_id, text, *_ in sorted(
        EDGE_CASE_DOCUMENTS, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        canonical_docs.setdefault(
            tuple(split_words(text, lower=True)[:3]), (doc_id, text)
        )
    expected = [
        (row[0], canonical_docs[tuple(split_words(row[1], True)[:3])][0])
        for row in EDGE_CASE_DOCUMENTS
    ]
    assert collect_sorted(
        near_duplicate_groups(docs), "doc_id", "component_id"
    ) == sort_rows(expected)

    deduplicated = drop_near_duplicates(docs).collect()
    assert sort_rows((row.doc_id, row.text) for row in deduplicated) == sort_rows(
        canonical_docs.values()
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
