"""Exact top-k maximum inner product search using a pivot distance table.

Implements LAESA (Micó, Oncina and Vidal, 1994). By the triangle inequality,
``max |d(query, pivot) - d(candidate, pivot)|`` is a lower bound on the query-candidate distance.
Candidates are scored in order of that bound until it rules out all remaining ones.

The inner product is not a metric, so the problem is reduced to nearest neighbor search on the unit
sphere: candidates are divided by the largest norm and padded to unit length with an extra
component, and queries are divided by their own norm. Then
``score = largest norm * query norm * (1 - distance**2 / 2)``.

The same bound prunes whole blocks. The index is sorted by each vector's nearest pivots, so a block
has a narrow range of distances to every pivot. A query searches the most promising block first,
and is then routed only to blocks that could improve on that result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    arrow_udf,
    ceil,
    col,
    desc,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from clipyard.llm.arrays import matrix_to_list_array, rows_to_list_array, expand_counts
from clipyard.operators.numbering import number_rows, top_n_per_group
from clipyard.operators.skew import splittable_join
from clipyard.session import get_shuffle_partitions
from clipyard.sources.raw import create_local_dataframe
from clipyard.sources.scratch import materialize, materialize_with_metrics

# Distances are at most 2 and are quantized to fit in 16 bits. Rounding can change the difference
# between two distances by up to one step, so bounds are relaxed by twice that.
_QUANTIZATION_STEPS = 16_000
_DISTANCE_TOLERANCE = 2 / _QUANTIZATION_STEPS

# Approximate maximum values per block, and minimum rows per block when splitting for parallelism.
_BLOCK_VALUES = 2**21
_MIN_BLOCK_ROWS = 8192

# Number of nearest pivots in the index sort key.
_N_SORT_PIVOTS = 3

# Maximum number of regions (groups of consecutive blocks) for which distance ranges are stored.
_MAX_REGIONS = 2**14

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class PivotIndex:
    """Indexed vectors with their pivot ``distances``, ``nearest`` pivot and sort ``position``."""

    rows: DataFrame
    n_rows: int
    radius: float
    pivots: np.ndarray


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, infinite or NaN."""
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return when(
        is_finite, transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def build_index(
    vectors: DataFrame, n_pivots: int = 32, sample_rows: int = 1024
) -> PivotIndex:
    """Build a pivot index from ``vec_id`` and an integer ``vector``; other columns are ignored.

    Pivots are chosen by farthest point sampling from ``sample_rows`` vectors, which only affects
    performance. Rows with a null id, vector or component are dropped, and the rest are
    deduplicated. Shorter vectors are treated as zero-padded.
    """
    rows, n_rows, width, radius = _prepare_vectors(vectors, "vec_id")
    sample = rows.orderBy(xxhash64("vec_id")).limit(sample_rows).toArrow()["vector"]
    pivots = _sample_farthest_points(
        _project_to_sphere(_to_matrix(sample, width), radius), n_pivots
    )

    @arrow_udf("distances array<smallint>, nearest array<smallint>")
    def compute_distances(vector: pa.Array) -> pa.Array:
        distances = _compute_pivot_distances(
            _project_to_sphere(_to_matrix(vector, width), radius), pivots
        )
        nearest = np.argsort(distances, kind="stable")[:, :_N_SORT_PIVOTS].astype(
            np.int16
        )
        fields = [matrix_to_list_array(distances), matrix_to_list_array(nearest)]
        return pa.StructArray.from_arrays(fields, ["distances", "nearest"])

    with_distances = rows.withColumn("place", compute_distances("vector")).select(
        "vec_id", "vector", "place.*"
    )
    sort_keys = ["nearest", array_min("distances"), xxhash64("vec_id", "vector")]
    index_rows = number_rows(with_distances, sort_keys, start=0).withColumn(
        "nearest", col("nearest")[0]
    )
    return PivotIndex(index_rows, n_rows, radius, pivots)


def _assign_blocks(index: PivotIndex, block_rows: int) -> tuple[DataFrame, int]:
    """Return the index rows with a ``block`` column, and the number of blocks.

    Rows with the same nearest pivot are split evenly, so no block spans two pivots or holds only a
    small remainder.
    """
    pivot_counts = dict(index.rows.groupBy("nearest").count().collect())
    sizes = np.array([pivot_counts.get(pivot, 0) for pivot in range(len(index.pivots))])
    n_blocks = -(-sizes // block_rows)
    per_pivot = {
        "size": sizes,
        "start": np.cumsum(sizes) - sizes,
        "n_blocks": n_blocks,
        "first_block": np.cumsum(n_blocks) - n_blocks,
    }
    pivot_cols = {
        name: lit(values)[col("nearest")] for name, values in per_pivot.items()
    }
    block_expr = "first_block + CAST(position - start AS DECIMAL(20)) * n_blocks div size AS block"
    blocks = index.rows.withColumns(pivot_cols).selectExpr(
        "vec_id", "vector", "distances", block_expr
    )
    return blocks, int(n_blocks.sum())


@dataclass(frozen=True)
class _Regions:
    """Min/max distances per region and pivot, where a region is a group of consecutive blocks."""

    lowest: np.ndarray
    highest: np.ndarray
    n_rows: np.ndarray
    n_blocks: int
    region_blocks: int

    @classmethod
    def of(cls, blocks: DataFrame, n_blocks: int, n_pivots: int) -> "_Regions":
        region_blocks = math.ceil(n_blocks / _MAX_REGIONS)
        distances = [col("distances")[pivot] for pivot in range(n_pivots)]
        ranges = blocks.groupBy(expr(f"block div {region_blocks} AS region")).agg(
            F.count("*"),
            *(array(*map(agg_func, distances)) for agg_func in (F.min, F.max)),
        )
        _, n_rows, *bounds = ranges.toArrow().sort_by("region").columns
        bounds = (
            pc.list_flatten(bound).to_numpy().reshape(-1, n_pivots) for bound in bounds
        )
        return cls(*bounds, n_rows.to_numpy(), n_blocks, region_blocks)

    def most_promising(self, own: np.ndarray, query_id: int, k: int) -> int:
        """Pick a block in the query's closest region, preferring regions with over ``k`` rows.

        Smaller regions may not yield the k-th score that is needed as a pruning threshold.
        """
        max_gaps = np.maximum(own - self.lowest, self.highest - own).max(axis=1)
        region = np.lexsort((max_gaps, self._at_least(own), self.n_rows <= k))[0]
        first_block = region * self.region_blocks
        return first_block + query_id % min(
            self.region_blocks, self.n_blocks - first_block
        )

    def within_reach(self, own: np.ndarray, scale: float, floor: int) -> np.ndarray:
        """Return the blocks that may contain a match scoring at least ``floor``."""
        regions = np.flatnonzero(
            scale * _cosine_upper_bound(self._at_least(own)) >= floor
        )
        blocks = (
            regions[:, None] * self.region_blocks + np.arange(self.region_blocks)
        ).ravel()
        return blocks[blocks < self.n_blocks]

    def _at_least(self, own: np.ndarray) -> np.ndarray:
        return np.maximum(self.lowest - own, own - self.highest).max(axis=1, initial=0)


def find_top_matches(
    index: PivotIndex,
    queries: DataFrame,
    k: int = 10,
    block_rows: int | None = None,
    query_block_rows: int | None = None,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Queries have a ``query_id`` and a ``vector``, and are preprocessed as in ``build_index``. A query
    never matches the vector with its own id, and ties go to the smaller ``vec_id``. Both the index
    and the queries routed to each block are split into blocks, by default with a bounded number of
    components. Task size is therefore independent of table size and of duplicate vectors.

    Each query first searches one block, and the k-th score found there becomes its threshold
    (``floor``). The second pass skips blocks and candidates that cannot reach that threshold.
    """
    if k < 1:
        raise ValueError("At least one match must be asked for")
    queries, _, _, max_query_norm = _prepare_vectors(queries, "query_id")
    radius, pivots = index.radius, index.pivots
    if radius * max_query_norm >= 2**63:
        raise ValueError(
            "These vectors are too long for their scores to fit in 64 bits"
        )

    def select_top_k(matches: DataFrame) -> DataFrame:
        return top_n_per_group(
            matches, "query_id", [desc("score"), "vec_id"], k
        ).select(
            "query_id", col("position").cast("int").alias("rank"), "vec_id", "score"
        )

    spark = queries.sparkSession
    width = pivots.shape[1]
    if not index.n_rows:
        return select_top_k(create_local_dataframe(spark, [], _MATCH_SCHEMA))
    rows_per_task = max(
        _MIN_BLOCK_ROWS, math.ceil(index.n_rows / get_shuffle_partitions(spark))
    )
    block_rows = block_rows or min(rows_per_task, math.ceil(_BLOCK_VALUES / width))
    blocks, n_blocks = _assign_blocks(index, block_rows)
    regions = _Regions.of(blocks, n_blocks, len(pivots))

    def search(query_df: DataFrame, is_first: bool) -> DataFrame:
        visits = query_df.mapInArrow(
            lambda batches: _route_queries(
                batches, regions, pivots, radius, k, is_first
            ),
            query_df.withColumn("blocks", lit(None).cast("array<bigint>")).schema,
        )
        visits = (
            materialize(visits).withColumn("block", explode("blocks")).drop("blocks")
        )
        return _cells(
            blocks, visits, query_block_rows or _BLOCK_VALUES / (width + k)
        ).applyInArrow(
            lambda candidates, own: _search_block(candidates, own, pivots, radius, k),
            _MATCH_SCHEMA,
        )

    first_pass = select_top_k(
        search(queries.withColumn("floor", lit(None).cast("bigint")), is_first=True)
    )
    if n_blocks == 1:
        return first_pass
    first_pass = materialize(first_pass)
    thresholds = first_pass.where(col("rank") == k).select(
        "query_id", col("score").alias("floor")
    )
    second_pass = search(
        splittable_join(queries, thresholds, "query_id", "left"), is_first=False
    )
    return select_top_k(second_pass.unionByName(first_pass.drop("rank")))


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    regions: _Regions,
    pivots: np.ndarray,
    radius: float,
    k: int,
    is_first: bool,
) -> Iterator[pa.RecordBatch]:
    """Add the ``blocks`` each query searches: its initial block, or all other unpruned blocks."""
    batch_size = math.ceil(_BLOCK_VALUES / regions.n_blocks)
    for queries in (
        rows[i : i + batch_size]
        for rows in batches
        for i in range(0, len(rows), batch_size)
    ):
        _, norms, pivot_distances, thresholds = _unpack_queries(queries, pivots)
        blocks = []
        for query_id, norm, distances, threshold in zip(
            queries["query_id"], norms, pivot_distances, thresholds
        ):
            initial_block = regions.most_promising(distances, query_id.as_py(), k)
            if is_first:
                blocks.append(np.array([initial_block]))
            else:
                candidate_blocks = regions.within_reach(
                    distances, radius * norm, threshold
                )
                blocks.append(candidate_blocks[candidate_blocks != initial_block])
        yield queries.append_column("blocks", rows_to_list_array(blocks))


def _cells(
    blocks: DataFrame, visits: DataFrame, query_block_rows: float
) -> PandasCogroupedOps:
    """Cogroup blocks with their queries, salting queries and replicating blocks to limit skew."""
    salt_counts = visits.groupBy("block").agg(
        ceil(F.count("*") / query_block_rows).alias("n_shifts")
    )
    salt_counts = materialize(salt_counts)
    query_salt = pmod(xxhash64("query_id", "vector"), "n_shifts")
    all_salts = explode(sequence(lit(0), col("n_shifts") - 1))
    n_partitions = get_shuffle_partitions(blocks.sparkSession)
    candidates, queries = (
        splittable_join(df, salt_counts, "block")
        .withColumn("shift", salt)
        .drop("n_shifts")
        .repartition(n_partitions, "block", "shift")
        .groupBy("block", "shift")
        for df, salt in ((blocks, all_salts), (visits, query_salt))
    )
    return candidates.cogroup(queries)


def _unpack_queries(
    queries: pa.Table | pa.RecordBatch, pivots: np.ndarray
) -> list[np.ndarray]:
    """Return the query vectors, norms, pivot distances and score thresholds."""
    vectors = _to_matrix(queries["vector"], pivots.shape[1] - 1)
    norms = np.linalg.norm(vectors, axis=1)
    pivot_distances = _compute_pivot_distances(
        _project_to_sphere(vectors, np.maximum(norms, 1)[:, None]), pivots
    )
    return [
        vectors,
        norms,
        pivot_distances,
        queries["floor"].fill_null(np.iinfo(np.int64).min).to_numpy(),
    ]


def _cosine_upper_bound(at_least: np.ndarray) -> np.ndarray:
    """Convert a lower bound on quantized distance to an upper bound on cosine similarity."""
    return (
        1
        + _DISTANCE_TOLERANCE
        - np.square(np.maximum(at_least / _QUANTIZATION_STEPS - _DISTANCE_TOLERANCE, 0))
        / 2
    )


def _prepare_vectors(rows: DataFrame, key: str) -> tuple[DataFrame, int, int, float]:
    """Return the distinct rows without nulls, their count, maximum dimension and maximum norm."""
    is_valid = isnotnull(key) & forall("vector", isnotnull)
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    rows, stats = materialize_with_metrics(
        rows.where(is_valid).select(col(key).cast("bigint"), "vector").distinct(),
        n_rows=F.count("*"),
        width=F.max(size("vector")),
        squares=F.max(squared_norm),
    )
    return rows, stats["n_rows"], stats["width"] or 0, math.sqrt(stats["squares"] or 1)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating them to ``width``.

    Truncation is safe because the extra components would only be multiplied by zero.
    """
    rows, columns = expand_counts(pc.list_value_length(vectors).to_numpy())
    in_bounds = columns < width
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[rows[in_bounds], columns[in_bounds]] = pc.list_flatten(vectors).to_numpy()[
        in_bounds
    ]
    return matrix


def _project_to_sphere(vectors: np.ndarray, radius: float | np.ndarray) -> np.ndarray:
    scaled = vectors / radius
    extra_component = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))
    return np.column_stack([scaled, extra_component])


def _compute_pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.rint(
        _QUANTIZATION_STEPS * np.sqrt(np.maximum(0, 2 - 2 * points @ pivots.T))
    ).astype(np.int16)


def _sample_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Greedily select up to ``count`` points, each the farthest from those already selected."""
    selected = []
    min_distances = np.full(len(points), np.inf)
    for _ in range(min(count, len(points))):
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _compute_pivot_distances(points, points[selected[-1]])
        )
    return points[selected]


def _search_block(
    candidates: pa.Table, queries: pa.Table, pivots: np.ndarray, radius: float, k: int
) -> pa.Table:
    """Return each query's top ``k`` matches in one block that score at least its ``floor``."""
    width = pivots.shape[1] - 1
    ids = candidates["vec_id"].to_numpy()
    vectors = _to_matrix(candidates["vector"], width)
    flat_distances = pc.list_flatten(candidates["distances"]).to_numpy()
    distance_table = np.ascontiguousarray(
        flat_distances.reshape(len(ids), len(pivots)).T
    )
    query_ids = queries["query_id"].to_numpy()
    query_vectors, norms, pivot_distances, thresholds = _unpack_queries(queries, pivots)
    dtype = _choose_exact_dtype(radius * norms.max(initial=1))
    vectors = vectors.astype(dtype)
    query_vectors = query_vectors.astype(dtype)
    cosine_bounds = _cosine_upper_bound(np.arange(2**15))

    matches = [np.empty((3, 0), np.int64)]
    gaps = np.empty_like(distance_table)
    for query_id, query, norm, distances, threshold in zip(
        query_ids, query_vectors, norms, pivot_distances, thresholds
    ):
        np.subtract(distance_table, distances[:, None], out=gaps)
        distance_bounds = np.abs(gaps, out=gaps).max(axis=0, initial=0)
        score_bounds = radius * norm * cosine_bounds.take(distance_bounds)
        order = np.flatnonzero((score_bounds >= threshold) & (ids != query_id))
        order = order[np.argsort(distance_bounds[order], kind="stable")]
        scores = score_until_settled(vectors, query, order, score_bounds, k).astype(
            np.int64
        )
        top_k = _top_k_indices(scores, ids[order[: len(scores)]], k)
        top_k = top_k[scores[top_k] >= threshold]
        matches.append(
            np.stack([np.full(len(top_k), query_id), ids[order[top_k]], scores[top_k]])
        )
    return pa.table(list(np.hstack(matches)), names=["query_id", "vec_id", "score"])


def _choose_exact_dtype(norm_product: float) -> type:
    """Return the fastest dtype for exact inner products; ``norm_product`` bounds partial sums."""
    if norm_product < 2**23:
        return np.float32
    return np.float64 if norm_product < 2**52 else np.int64


def score_until_settled(
    vectors: np.ndarray,
    query: np.ndarray,
    order: np.ndarray,
    ceilings: np.ndarray,
    k: int,
) -> np.ndarray:
    """Score candidates in ``order``, stopping once the next upper bound is below the k-th score."""
    scores = vectors.take(order[: 4 * k], axis=0) @ query
    while (n_scored := len(scores)) < len(order):
        if ceilings[order[n_scored]] < np.partition(scores, -k)[-k]:
            break
        scores = np.concatenate(
            [scores, vectors.take(order[n_scored : 2 * n_scored], axis=0) @ query]
        )
    return scores


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by the smaller id."""
    if len(scores) <= k:
        return np.arange(len(scores))
    candidates = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]
