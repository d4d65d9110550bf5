"""Set similarity join: find all pairs that meet a Jaccard threshold without a cross join.

Uses prefix filtering (Xiao et al., 2008; Wang, Li and Feng, 2012). The members of every set are
ordered by ascending frequency. Two similar sets must share a member in their prefixes (their rarest
members), so the join uses only prefix members, and only pairs sets of compatible sizes. The most
frequent members of a set generate no candidate pairs, but still count towards every similarity.
The result is exact.

The join stays near linear as long as frequent members alone are too few to make two sets similar.
Otherwise, the result itself can be quadratic in size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    xxhash64,
)

from clipyard.operators.lookups import count_by_key
from clipyard.operators.numbering import number_groups
from clipyard.operators.skew import fan_out_join, find_hot_keys, splittable_join
from clipyard.sources.scratch import materialize

# Prevents floating-point error from pushing a bound past its exact integer value.
_TOLERANCE_FACTOR = 1 - 1e-9


def _rank_members(memberships: DataFrame, min_size: int) -> DataFrame:
    """Rank each set's shared members by frequency, with ``position`` 1 for the most frequent.

    Only sets with at least ``min_size`` members are considered. Each row also has the ``size`` of
    its set, which includes members unique to that set.
    """
    sizes = count_by_key(memberships, "set_id", "size").filter(col("size") >= min_size)
    members_with_size = materialize(splittable_join(memberships, sizes, "set_id"))
    frequencies = count_by_key(members_with_size, "member", "frequency").filter(
        col("frequency") > 1
    )
    shared_members = splittable_join(members_with_size, frequencies, "member")
    hot_set_ids = find_hot_keys(members_with_size, "set_id", lit(1))
    ranked_members = number_groups(
        shared_members, "set_id", [desc("frequency"), "member"], hot_set_ids
    )
    return materialize(ranked_members.drop("frequency"))


def _generate_prefix_pairs(
    ranked_members: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Pair a ``small`` and a ``large`` set on each member that could be their rarest shared member.

    If it is, their overlap is at most its ``position`` in either set. That bounds the size of the
    other set, so the join key combines the member with both set sizes, bucketed by powers of two.
    """
    size = col("size")
    max_other_size = (
        col("position") * (1 + threshold) / threshold / _TOLERANCE_FACTOR - size
    )

    def build_join_side(
        side: str, other_side: str, lower_bound: Column, upper_bound: Column
    ) -> DataFrame:
        size_buckets = {
            f"{side}_class": floor(log2(size)),
            f"{other_side}_class": explode(
                sequence(*(floor(log2(n)) for n in (lower_bound, upper_bound)))
            ),
        }
        return (
            ranked_members.filter(lower_bound <= upper_bound)
            .withColumns(size_buckets)
            .select(
                xxhash64("member", "small_class", "large_class"),
                "set_id",
                size,
                "position",
            )
            .toDF("bucket", side, f"{side}_size", f"{side}_position")
        )

    min_other_size = greatest(
        size * threshold * _TOLERANCE_FACTOR, lit(max(min_size, 1))
    )
    small_sets = build_join_side("small", "large", size, max_other_size)
    large_sets = build_join_side(
        "large", "small", min_other_size, least(size, max_other_size)
    )
    return fan_out_join(small_sets, large_sets, "bucket")


def _find_candidate_pairs(
    ranked_members: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return the distinct (``small``, ``large``) pairs that pass prefix and positional filtering."""
    required_overlap = (
        threshold / (1 + threshold) * (col("small_size") + col("large_size"))
    )
    return (
        _generate_prefix_pairs(ranked_members, threshold, min_size)
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(
            least("small_position", "large_position")
            >= required_overlap * _TOLERANCE_FACTOR
        )
        .select("small", "large", "small_size", "large_size")
        .distinct()
    )


def find_similar_sets(
    memberships: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return pairs ``set_id < other_set_id`` whose Jaccard ``similarity`` is at least ``threshold``.

    ``memberships`` holds distinct, non-null rows of ``set_id`` and ``member``. Sets with fewer than
    ``min_size`` members are excluded.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    ranked_members = _rank_members(memberships, min_size)
    candidates = materialize(_find_candidate_pairs(ranked_members, threshold, min_size))
    members = ranked_members.select("set_id", "member")
    overlaps = (
        fan_out_join(members.toDF("small", "member"), candidates, "small")
        .join(members.toDF("large", "member"), ["large", "member"], "semi")
        .groupBy(*candidates.columns)
        .agg(count("*").alias("overlap"))
    )
    similarity = col("overlap") / (
        col("small_size") + col("large_size") - col("overlap")
    )
    return overlaps.filter(similarity >= threshold).select(
        least("small", "large").alias("set_id"),
        greatest("small", "large").alias("other_set_id"),
        similarity.alias("similarity"),
    )
