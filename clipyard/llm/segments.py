"""Set similarity search that partitions the token universe into segments.

Two similar sets differ in at most H tokens. Allocate 0, 1 or 2 units to each segment, H + 1 in
total. By the pigeonhole principle, some segment has fewer differing tokens than units. With one
unit the subsets in that segment are equal; with two, they may also differ by one deletion. An index
of the subsets and their one-deletion neighbourhoods therefore finds every similar set under any
allocation, so each set allocates its units where the posting lists are shortest (Deng, Li, Wen and
Feng, 2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    mode,
    posexplode,
    row_number,
    shiftleft,
    struct,
)

from clipyard.llm.arrays import rows_to_list_array, splitmix64, list_array_to_rows
from clipyard.operators.sets import union_all
from clipyard.operators.skew import splittable_join
from clipyard.sources.scratch import materialize

# Wider bands give small sets more segments than they need; narrower ones put more sets in two bands.
_BAND_RATIO = 1.5

# Fraction of extra segments per band, beyond those needed at one unit each. This lets a set skip
# segments that are empty or contain only boilerplate.
_EXTRA_SEGMENT_RATIO = 0.1

# Enough bits to store the band number for any set size up to 2^63.
_BAND_BITS = 7

OUTLINE_TYPE = pa.struct(
    {
        "size": pa.int64(),
        "bands": pa.list_(
            pa.struct(dict.fromkeys(("band", "distance", "n_segments"), pa.int64()))
        ),
        "keys": pa.binary(),
    }
)


class SizeBand(NamedTuple):
    """A size band for a given set, whose matches in it differ by at most ``distance`` tokens."""

    band: int
    distance: int
    n_segments: int


@dataclass(frozen=True)
class SegmentPartitioning:
    """Partitioning scheme for ``percent`` similarity. Pairs match in the smaller set's band."""

    percent: int

    def bands(self, size: int) -> Iterator[SizeBand]:
        """Yield the bands in which a set of this size may have a match."""
        percent, band_id, min_size = self.percent, 0, 1
        while min_size <= size:
            max_size = int(min_size * _BAND_RATIO)
            if 100 * max_size >= percent * size:
                max_match_size = size * 100 // percent if size <= max_size else max_size
                distance = (size + max_match_size) * (100 - percent) // (100 + percent)
                max_distance = max_size * (100 - percent) // percent
                yield SizeBand(
                    band_id,
                    distance,
                    max_distance + 1 + round(max_distance * _EXTRA_SEGMENT_RATIO),
                )
            band_id, min_size = band_id + 1, max_size + 1

    def outline(self, tokens: np.ndarray) -> tuple[int, list[SizeBand], bytes]:
        """Return the size, bands and segment keys of a uint64 token set, as in ``OUTLINE_TYPE``."""
        bands = list(self.bands(len(tokens)))
        return (
            len(tokens),
            bands,
            b"".join(
                _compute_segment_keys(tokens, band)[1].tobytes() for band in bands
            ),
        )


def _compute_segment_keys(
    tokens: np.ndarray, band: SizeBand, delete_one: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment ids and their keys.

    A key is the sum of the segment's tokens plus a salt derived from the band and segment. With
    ``delete_one``, return each token's segment id and that segment's key without the token.
    """
    token_segments = ((tokens >> 32).view(np.int64) * band.n_segments) >> 32
    segment_ids = np.arange(band.n_segments)
    keys = splitmix64((segment_ids + (band.band << 32)).view(np.uint64))
    np.add.at(keys, token_segments, tokens)
    if delete_one:
        return token_segments, (keys[token_segments] - tokens).view(np.int64)
    return segment_ids, keys.view(np.int64)


def find_candidate_sets(outlines: DataFrame) -> DataFrame:
    """Return each row (``set_id`` and ``OUTLINE_TYPE`` fields) once per band where it may match.

    A set is pruned from a band if its unshared segments outnumber the allowed distance, since some
    allocation then yields no candidates. ``oddness`` is the fraction of unshared segments.
    """

    def unpack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_ids = (
                batch["set_id"].take(batch["bands"].value_parent_indices()).to_numpy()
            )
            band, _, n_segments = (
                field.to_numpy() for field in batch["bands"].flatten().flatten()
            )
            keys = np.frombuffer(b"".join(batch["keys"].to_pylist()), np.int64)
            owners = np.repeat(set_ids << _BAND_BITS | band, n_segments)
            yield pa.record_batch({"key": keys, "owner": owners})

    unshared_counts = (
        outlines.select("set_id", "bands", "keys")
        .mapInArrow(unpack_keys, "key bigint, owner bigint")
        .groupBy("key")
        .agg(count("*").alias("n_sets"), F.min("owner").alias("owner"))
        .filter("n_sets = 1")
        .groupBy("owner")
        .agg(count("*").alias("n_private"))
    )
    return (
        outlines.select("*", inline("bands"))
        .withColumn("owner", shiftleft("set_id", _BAND_BITS) + col("band"))
        .join(unshared_counts, "owner", "left")
        .fillna(0, ["n_private"])
        .filter("n_private <= distance")
        .select(
            *outlines.columns, (col("n_private") / col("n_segments")).alias("oddness")
        )
    )


class SegmentIndex(NamedTuple):
    """Inverted index of shared segment keys. ``postings`` and ``probes`` join on ``list``.

    For any two similar sets, each probes a posting list that contains the other. ``leaders`` maps
    each set to the most frequent ``leader`` of its lists, which near-duplicates tend to share.
    """

    postings: DataFrame
    probes: DataFrame
    leaders: DataFrame


def build_segment_index(
    sets: DataFrame, partitioning: SegmentPartitioning
) -> SegmentIndex:
    """Index rows of ``set_id`` and ``tokens``. Each list's leader has the lowest ``oddness``."""
    segments, deletions = (
        _build_index_entries(sets, partitioning, delete_one)
        for delete_one in (False, True)
    )
    key_stats = materialize(
        segments.groupBy("key").agg(
            count("*").alias("n_whole"),
            F.min(struct("oddness", "set_id"))["set_id"].alias("leader"),
        )
    )
    # A one-deletion variant is only needed if it equals another set's full segment.
    deletions = materialize(
        splittable_join(deletions.drop("oddness"), key_stats.drop("leader"), "key")
    )
    deletion_counts = deletions.groupBy("key").agg(count("*").alias("n_short"))
    shared_keys = key_stats.join(deletion_counts, "key", "left").filter(
        "n_whole > 1 OR n_short > 0"
    )
    segments = materialize(
        splittable_join(segments.drop("oddness"), shared_keys, "key")
    )

    segment_list_id = col("key").alias("list")
    deletion_list_id = bitwise_not("key").alias("list")

    def build_probes(
        entries: DataFrame, unit: int, list_id: Column, cost_expr: str
    ) -> DataFrame:
        return entries.select(
            *("set_id", "band", "spare_units", "segment", list_id),
            *(lit(unit).alias("unit"), expr(cost_expr).alias("cost")),
        ).filter("cost > 0")

    candidate_probes = [
        build_probes(segments, 1, segment_list_id, "n_whole - 1"),
        build_probes(segments, 2, deletion_list_id, "n_short"),
        build_probes(deletions, 2, segment_list_id, "n_whole"),
    ]
    leader_votes = segments.filter("n_whole > 1").groupBy("set_id")
    return SegmentIndex(
        postings=segments.select("set_id", segment_list_id).union(
            deletions.select("set_id", deletion_list_id)
        ),
        probes=materialize(allocate_probes(union_all(candidate_probes))),
        leaders=leader_votes.agg(mode("leader", deterministic=True).alias("leader")),
    )


def _build_index_entries(
    sets: DataFrame, partitioning: SegmentPartitioning, delete_one: bool
) -> DataFrame:
    """Return one row per segment key of each set.

    ``spare_units`` is the number of units, out of two per segment, the set can leave unallocated.
    """

    def partition_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_sets = [
                row.view(np.uint64) for row in list_array_to_rows(batch["tokens"])
            ]
            set_bands = [
                (i, b)
                for i, tokens in enumerate(token_sets)
                for b in partitioning.bands(len(tokens))
            ]
            segments, keys = zip(
                *(
                    _compute_segment_keys(token_sets[i], band, delete_one)
                    for i, band in set_bands
                )
            )
            row_indices, band, distance, n_segments = np.array(
                [(i, *band) for i, band in set_bands]
            ).T
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(row_indices)
                        for name in ("set_id", "oddness")
                    },
                    "band": band,
                    "spare_units": 2 * n_segments - (distance + 1),
                    "segment": rows_to_list_array(segments),
                    "key": rows_to_list_array(keys),
                }
            )

    band_schema = "set_id bigint, oddness double, band bigint, spare_units bigint"
    return (
        sets.select("set_id", "oddness", "tokens")
        .mapInArrow(
            partition_sets, f"{band_schema}, segment array<bigint>, key array<bigint>"
        )
        .selectExpr("* EXCEPT (segment, key)", "inline(arrays_zip(segment, key))")
    )


def allocate_probes(candidate_probes: DataFrame) -> DataFrame:
    """Drop the most expensive units and return the ``set_id`` and ``list`` of the remaining probes.

    Each probe belongs to a segment's first or second ``unit``, and its ``cost`` is the number of
    sets it would return. The second unit requires the first, so if the second is cheaper, both get
    their mean cost. Choosing the cheapest units is then optimal to within half a segment.
    """
    first_cost, second_cost = (
        F.sum(expr(f"if(unit = {unit}, cost, 0)")) for unit in (1, 2)
    )
    mean = (first_cost + second_cost) / 2
    band_window = Window.partitionBy("set_id", "band")
    cost_window = band_window.orderBy(desc("price"), "segment", desc("pos"))
    return (
        candidate_probes.repartition("set_id")
        .groupBy("set_id", "band", "spare_units", "segment")
        .agg(
            array(least(first_cost, mean), greatest(second_cost, mean)).alias("prices"),
            collect_list(struct("unit", "list")).alias("lookups"),
        )
        .select("*", posexplode("prices").alias("pos", "price"))
        .withColumn("is_spared", row_number().over(cost_window) <= col("spare_units"))
        .filter(~col("is_spared"))
        .select("set_id", "pos", inline("lookups"))
        .filter("unit = pos + 1")
        .select("set_id", "list")
    )
