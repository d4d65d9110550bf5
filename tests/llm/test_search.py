import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from clipyard.llm import jobs, search
from clipyard.llm.search import build_index, quantize, find_top_matches
from tests.llm.support import sql
from tests.support import assert_matches_sql, evaluate_expression, collect_sorted

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    expected = []
    for query_id in sorted(query_ids):
        scores = [
            (-sum(x * y for x, y in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], start=1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return expected


def test_nearest_embeddings_job_matches_sql(spark, sample_dir):
    result_df = jobs.nearest_embeddings(spark, sample_dir)
    assert_matches_sql(result_df, sql("nearest_embeddings"), sample_dir)


def test_block_search_matches_brute_force_with_ties_and_edge_cases(frame):
    rng = np.random.default_rng(0)
    random_vectors = rng.integers(-9, 9, (200, 3)) * rng.integers(1, 50, (200, 1))
    vectors = dict(enumerate([*random_vectors.tolist(), *[[90, -40, 7]] * 100]))
    vectors |= {
        300: [0, 0, 0],
        320: [],
        340: [5],
        360: [1, 2, 3, 400],
        -20: [2**25, 1, 0],
    }
    invalid_rows = [(None, [1, 1, 1]), (400, None), (420, [1, None, 3])]
    df = frame(VECTOR_SCHEMA, *vectors.items(), (0, vectors[0]), *invalid_rows)
    df = df.withColumns({"block": lit(1), "distances": lit("mine")})
    queries = df.filter("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    matches = find_top_matches(
        build_index(df, 6), queries, k=3, block_rows=100, query_block_rows=8
    )
    assert collect_sorted(matches) == brute_force_knn(
        vectors, [n for n in vectors if n % 20 == 0], 3
    )


def clustered_vectors() -> dict:
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(20, 16))
    points = centroids[np.arange(2000) % 20] + rng.normal(size=(2000, 16)) / 20
    points = (1000 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(int)
    return dict(enumerate(points.tolist()))


@pytest.mark.parametrize("max_regions, share", [(2**14, 0.15), (30, 0.5)])
def test_search_prunes_most_blocks_for_clustered_vectors(
    frame, monkeypatch, max_regions, share
):
    vectors = clustered_vectors()
    visit_counts = []
    original_cells = search._cells
    monkeypatch.setattr(search, "_MAX_REGIONS", max_regions)
    monkeypatch.setattr(
        search,
        "_cells",
        lambda *args: visit_counts.append(args[1].count()) or original_cells(*args),
    )
    index = build_index(frame(VECTOR_SCHEMA, *vectors.items()))
    queries = index.rows.filter("vec_id % 21 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    matches = find_top_matches(index, queries, block_rows=23, query_block_rows=4)
    assert collect_sorted(matches) == brute_force_knn(vectors, range(0, 2000, 21), 10)
    assert sum(visit_counts) < share * queries.count() * len(vectors) / 23


def test_bounds_prune_most_candidates_for_clustered_vectors(frame, monkeypatch):
    vectors = clustered_vectors()
    index = build_index(frame(VECTOR_SCHEMA, *vectors.items()))
    candidates = index.rows.orderBy("vec_id").toArrow()
    queries = candidates[:20].rename_columns({"vec_id": "query_id"})
    queries = queries.append_column("floor", pa.nulls(20, pa.int64()))

    scored_batches = []
    score_fn = search.score_until_settled
    monkeypatch.setattr(
        search,
        "score_until_settled",
        lambda *args: scored_batches.append(score_fn(*args)) or scored_batches[-1],
    )
    matches = search._search_block(candidates, queries, index.pivots, index.radius, 10)
    assert sum(map(len, scored_batches)) < 0.1 * 20 * 2000
    assert matches["vec_id"].to_pylist() == [
        row[2] for row in brute_force_knn(vectors, range(20), 10)
    ]


@pytest.mark.parametrize("k", [2, 150])
def test_score_threshold_from_initial_blocks_preserves_matches_and_ties(frame, k):
    vectors = dict(
        enumerate(np.random.default_rng(2).integers(-2, 3, (240, 3)).tolist())
    )
    index = build_index(frame(VECTOR_SCHEMA, *vectors.items()), 6)
    queries = index.rows.filter("vec_id % 20 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    matches = find_top_matches(index, queries, k, block_rows=6)
    assert collect_sorted(matches) == brute_force_knn(vectors, range(0, 240, 20), k)


def test_search_block_excludes_scores_below_threshold(frame):
    index = build_index(
        frame(VECTOR_SCHEMA, *((vec_id, [vec_id, 1]) for vec_id in range(1, 50)))
    )
    query = pa.table({"query_id": [0], "vector": [[1, 0]], "floor": [47]})
    matches = search._search_block(
        index.rows.toArrow(), query, index.pivots, index.radius, 10
    )
    assert sorted(matches["score"].to_pylist()) == [47, 48, 49]


@pytest.mark.parametrize("magnitude", [2**10, 2**13, 2**25, 2**29])
def test_ranks_close_scores_without_precision_loss(frame, magnitude):
    vectors = {
        vec_id: [magnitude + 1, magnitude - 1, vec_id] for vec_id in range(1, 60)
    }
    index = build_index(frame(VECTOR_SCHEMA, *vectors.items()))
    matches = find_top_matches(
        index, frame("query_id bigint, vector array<bigint>", (1, vectors[1]))
    )
    assert collect_sorted(matches) == brute_force_knn(vectors, [1], 10)


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(frame, n_rows):
    index = build_index(
        frame(VECTOR_SCHEMA, *((vec_id, [vec_id, 1]) for vec_id in range(n_rows)))
    )
    matches = find_top_matches(
        index, frame("query_id bigint, vector array<bigint>", (0, [0, 1]))
    )
    assert collect_sorted(matches) == [
        (0, vec_id, vec_id, 1) for vec_id in range(1, n_rows)
    ]


def test_rejects_scores_that_overflow_int64(frame):
    index = build_index(frame(VECTOR_SCHEMA, (1, [2**40]), (2, [2**40])))
    with pytest.raises(ValueError, match="64 bits"):
        find_top_matches(index, index.rows.withColumnRenamed("vec_id", "query_id"))


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    values = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [1.0, -math.inf]]
    assert evaluate_expression(spark, quantize, values, "array<double>") == [
        [512, -1],
        [],
        *[None] * 4,
    ]
