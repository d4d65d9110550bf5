"""Hamming distance self-join on 64-bit fingerprints, using the general pigeonhole principle.

Split the bits into partitions and assign each a threshold of at least -1, such that
``sum(threshold + 1) == distance + 1``. Two fingerprints within the distance are then within the
threshold in at least one partition (Qin et al., 2018). Any such allocation is correct, so each
fingerprint uses the one with the lowest estimated cost: it skips partitions where its value is
common, and compensates by probing neighbouring values in other partitions.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, collect_set, explode, expr, lit

from clipyard.llm.arrays import aggregate_to_array
from clipyard.operators.sets import union_all
from clipyard.sources.raw import create_local_dataframe
from clipyard.sources.scratch import materialize, materialize_with_metrics

BitPositions = Sequence[int]

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 16

# Candidate counts are estimated from exact histograms over chunks of up to this many bits.
_HISTOGRAM_BITS = 11

_PROBE_BATCH_SIZE = 2**20
_BUCKET_KEYS = ["mask", "value"]


def find_close_pairs(
    fingerprints: DataFrame, distance: int, max_bucket_rows: int = 1024
) -> DataFrame:
    """Return all pairs ``a < b`` of distinct ``fingerprint`` values within Hamming ``distance``.

    Each probe is compared with at most ``max(max_bucket_rows, 2**distance)`` fingerprints. Larger
    buckets are split without losing pairs: the pigeonhole principle is reapplied to their unmasked
    bits until every bucket is small enough.
    """
    if not 0 <= distance < 64:
        raise ValueError("The distance must be between 0 and 63")
    partitions = partition_bits(*_compute_bit_correlations(fingerprints), distance)
    masks = {_to_bitmask(bits) for bits in partitions}
    probes = _generate_probes(fingerprints, partitions, distance)
    index = fingerprints.select(
        explode(array(*(lit(mask).cast("bigint") for mask in masks))).alias("mask"),
        "fingerprint",
    ).withColumn("value", expr("fingerprint & mask"))

    pair_dfs = []
    while True:
        bucket_sizes = index.groupBy(_BUCKET_KEYS).count()
        oversized, metrics = materialize_with_metrics(
            bucket_sizes.filter(
                col("count") > max(max_bucket_rows, 2**distance)
            ).select(_BUCKET_KEYS),
            masks=collect_set("mask"),
        )
        if not metrics["masks"]:
            return union_all([*pair_dfs, _verify_candidates(probes, index)]).distinct()
        pair_dfs.append(
            _verify_candidates(
                *(df.join(oversized, _BUCKET_KEYS, "anti") for df in (probes, index))
            )
        )
        probes, index = (
            _split_buckets(
                df.join(oversized, _BUCKET_KEYS, "semi"), metrics["masks"], distance
            )
            for df in (probes, index)
        )


def _verify_candidates(probes: DataFrame, index: DataFrame) -> DataFrame:
    return (
        probes.withColumnRenamed("fingerprint", "a")
        .join(index.withColumnRenamed("fingerprint", "b"), _BUCKET_KEYS)
        .filter("a < b AND bit_count(a ^ b) <= distance")
        .select("a", "b")
    )


def _split_buckets(
    entries: DataFrame, masks: Sequence[int], distance: int
) -> DataFrame:
    """Replicate each entry to ``distance + 1`` sub-buckets; a close pair shares at least one.

    The mask table is broadcast because shuffling on so few keys would give poor parallelism. Its
    size is bounded by the distance and the split depth, regardless of the row count.
    """
    slices = []
    for mask in masks:
        free_bits = [bit for bit in range(64) if not mask >> bit & 1]
        slices += [
            (mask, _to_bitmask(free_bits[offset :: distance + 1]))
            for offset in range(distance + 1)
        ]
    slices = broadcast(
        create_local_dataframe(
            entries.sparkSession, slices, "mask bigint, slice bigint"
        )
    )
    sub_bucket_keys = {
        "mask": expr("mask | slice"),
        "value": expr("value | (fingerprint & slice)"),
    }
    return materialize(
        entries.join(slices, "mask")
        .withColumns(sub_bucket_keys)
        .drop("slice")
        .distinct()
    )


def _to_bitmask(bits: BitPositions) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(-(1 << 63) if bit == 63 else 1 << int(bit) for bit in bits)


def _to_bit_matrix(batch: pa.RecordBatch) -> np.ndarray:
    as_bytes = batch["fingerprint"].to_numpy().astype("<i8").view(np.uint8)
    return np.unpackbits(as_bytes, bitorder="little").reshape(-1, 64)


def _compute_bit_correlations(fingerprints: DataFrame) -> tuple[np.ndarray, int]:
    """Return the absolute uncentred correlation of each bit pair (as +/-1), and the row count."""

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        signs = 2.0 * _to_bit_matrix(batch) - 1
        acc += signs.T @ signs

    agreement = aggregate_to_array(fingerprints, (64, 64), accumulate)
    n_rows = int(agreement[0, 0])
    return np.abs(agreement) / max(n_rows, 1), n_rows


def partition_bits(
    correlations: np.ndarray, n_rows: int, distance: int
) -> list[list[int]]:
    """Split the 64 bits into partitions that keep correlated bits together.

    This concentrates skew in a few partitions, which threshold allocation can then skip. Larger
    inputs get fewer, wider partitions to keep buckets small.
    """

    def get_widths(n_partitions: int) -> list[int]:
        return [len(part) for part in np.array_split(range(64), n_partitions)]

    def estimate_uniform_cost(n_partitions: int) -> float:
        budgets = [
            len(part) for part in np.array_split(range(distance + 1), n_partitions)
        ]
        return sum(
            _n_probes(width, budget - 1) * (_PROBE_COST + n_rows / 2**width)
            for width, budget in zip(get_widths(n_partitions), budgets)
        )

    free_bits, partitions = list(range(64)), []
    for width in get_widths(min(range(1, distance + 2), key=estimate_uniform_cost)):
        selected_bits = []
        while len(selected_bits) < width:
            affinity = correlations[np.ix_(free_bits, selected_bits or free_bits)].sum(
                axis=1
            )
            selected_bits.append(free_bits.pop(affinity.argmax()))
        partitions.append(selected_bits)
    return partitions


def _n_probes(width: int, threshold: int) -> int:
    return sum(math.comb(width, n_flips) for n_flips in range(threshold + 1))


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds per partition and row by dynamic programming.

    ``costs`` is indexed as ``[partition, threshold + 1, row]``, for thresholds from -1 to the
    distance.
    """
    _, n_budgets, n_rows = costs.shape
    min_costs, backpointers = costs[0], []
    for partition_costs in costs[1:]:
        total_costs = np.full((n_budgets, n_budgets, n_rows), np.inf)
        for budget in range(n_budgets):
            total_costs[budget, budget:] = (
                partition_costs[budget] + min_costs[: n_budgets - budget]
            )
        min_costs = total_costs.min(axis=0)
        backpointers.append(total_costs.argmin(axis=0))
    remaining = np.full(n_rows, n_budgets - 1)
    budgets = []
    for backpointer in reversed(backpointers):
        budgets.append(backpointer[remaining, np.arange(n_rows)])
        remaining = remaining - budgets[-1]
    return np.stack([remaining, *reversed(budgets)]) - 1


def _split_bit_chunks(bits: BitPositions) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))


def _chunk_values(bit_matrix: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    return bit_matrix[:, chunk] @ (1 << np.arange(len(chunk)))


class CostModel:
    """Estimates probing costs, assuming the bit chunks of a partition are independent."""

    def __init__(
        self, fingerprints: DataFrame, partitions: Sequence[BitPositions], distance: int
    ):
        chunks = [chunk for bits in partitions for chunk in _split_bit_chunks(bits)]
        n_values = 2**_HISTOGRAM_BITS

        def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            matrix = _to_bit_matrix(batch)
            acc += [
                np.bincount(_chunk_values(matrix, bits), minlength=n_values)
                for bits in chunks
            ]

        histograms = aggregate_to_array(
            fingerprints, (len(chunks), n_values), accumulate
        )
        self._partitions = partitions
        self._distance = distance
        self._n_rows = histograms[0].sum()
        # Fraction of rows at each Hamming distance from a value, indexed [chunk, distance, value].
        self._shares = np.zeros((len(chunks), distance + 1, n_values))
        for flip_mask in range(n_values):
            if flip_mask.bit_count() <= distance:
                self._shares[:, flip_mask.bit_count()] += histograms[
                    :, np.arange(n_values) ^ flip_mask
                ]
        self._shares /= max(self._n_rows, 1)

    def costs(self, bit_matrix: np.ndarray) -> np.ndarray:
        """Return expected candidate counts plus probe costs, for ``allocate_thresholds``."""
        n_distances = self._distance + 1
        costs = np.zeros((len(self._partitions), n_distances + 1, len(bit_matrix)))
        distributions = iter(self._shares)
        for partition_costs, bits in zip(costs, self._partitions):
            counts_by_distance = [self._n_rows] + [0] * self._distance
            for chunk in _split_bit_chunks(bits):
                chunk_probs = next(distributions)[:, _chunk_values(bit_matrix, chunk)]
                counts_by_distance = [
                    sum(
                        counts_by_distance[total - d] * chunk_probs[d]
                        for d in range(total + 1)
                    )
                    for total in range(n_distances)
                ]
            probe_costs = [
                [float(_PROBE_COST * _n_probes(len(bits), t))]
                for t in range(n_distances)
            ]
            partition_costs[1:] = np.cumsum(counts_by_distance, axis=0) + probe_costs
        return costs


def _generate_probes(
    fingerprints: DataFrame, partitions: Sequence[BitPositions], distance: int
) -> DataFrame:
    """Generate the bucket keys each fingerprint must probe, given its allocated thresholds."""
    model = CostModel(fingerprints, partitions, distance)

    def enumerate_neighbours(
        queries: np.ndarray, bits: BitPositions, n_flips: int
    ) -> Iterator[pa.RecordBatch]:
        flip_masks = np.array(
            [_to_bitmask(flipped) for flipped in combinations(bits, n_flips)]
        )
        for query_batch in np.array_split(
            queries, len(queries) * len(flip_masks) // _PROBE_BATCH_SIZE + 1
        ):
            values = ((query_batch & _to_bitmask(bits))[:, None] ^ flip_masks).ravel()
            columns = [
                np.full(len(values), _to_bitmask(bits)),
                values,
                np.repeat(query_batch, len(flip_masks)),
            ]
            yield pa.record_batch(columns, names=["mask", "value", "fingerprint"])

    def generate_probe_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = batch["fingerprint"].to_numpy()
            thresholds = allocate_thresholds(model.costs(_to_bit_matrix(batch)))
            for bits, threshold in zip(partitions, thresholds):
                for n_flips in range(min(threshold.max(initial=-1), len(bits)) + 1):
                    yield from enumerate_neighbours(
                        queries[threshold >= n_flips], bits, n_flips
                    )

    probes = fingerprints.mapInArrow(
        generate_probe_batches, "mask bigint, value bigint, fingerprint bigint"
    )
    return probes.withColumn("distance", lit(distance))
