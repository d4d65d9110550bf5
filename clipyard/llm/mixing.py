"""Mix data sources to target weights with pivotal sampling, using only built-in Spark functions.

To reach its target, a source needs a fractional number of copies of each document. The integer
part is always taken, and the fractional part is the probability of one extra copy. Independent
Bernoulli sampling would have an error that grows with the square root of the source's size. The
pivotal method (Deville and Tillé, 1998) instead pairs two documents and randomly transfers
inclusion probability between them, preserving their expected size, until one reaches 0 or 1. The
other is carried into the next pairing.

Pairing runs in small groups, and each group's undecided unit moves up a tree to a group at the
next level. The number of passes is therefore logarithmic in the size of the source.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from clipyard.llm.frames import (
    stash_columns,
    restore_columns,
    with_exclusive_prefix_sum,
)
from clipyard.operators.numbering import number_large_groups
from clipyard.operators.sets import union_all
from clipyard.operators.skew import splittable_join
from clipyard.sources.scratch import materialize, materialize_with_metrics

# Adds a ``weight`` column to a DataFrame that has one row per ``source``, with its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def make_explicit_weighting(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, falling back to ``default``."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        )
        return sources_df.withColumn("weight", coalesce(*cases, lit(default)))

    return assign_weights


def make_round_robin_weighting(weights: Sequence[float]) -> Weighting:
    """Return a weighting that cycles ``weights`` over sources in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_exclusive_prefix_sum(
            sources_df, [asc_nulls_last("source")], "rank"
        )
        weight_array = array(*(lit(float(weight)) for weight in weights))
        source_weight = weight_array[col("rank") % len(weights)]
        return ranked_df.select(*sources_df.columns, source_weight.alias("weight"))

    return assign_weights


def plan_mixture(
    docs_df: DataFrame,
    size: Column,
    weighting: Weighting,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    group_rows: int = 128,
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and a ``copies`` count.

    ``budget`` times the total size of all rows is allocated to the sources by weight. Each target
    is capped at ``max_copies`` times the source's size, and the excess is redistributed. The
    sampled size of a source differs from its target by at most half the size of one document. The
    result depends on ``seed`` but not on partitioning.

    A null ``source`` is treated as a regular source. Null or negative sizes count as 0, and those
    rows get no copies. Every row is a separate sampling unit, even if its ``doc_id`` is null or
    non-unique or the whole row is a duplicate.
    """
    size = greatest(size.cast("bigint"), lit(0))
    sized_df = stash_columns(
        docs_df, origin=struct("source"), size=size, doc_id=col("doc_id")
    )
    sized_df = sized_df.withColumn("unit", _sampling_key(lit(1)))
    units_df, metrics = materialize_with_metrics(
        sized_df.groupBy("unit").count(), most=F.max("count")
    )
    if (metrics["most"] or 0) > 1:
        sized_df = _disambiguate_units(
            sized_df, materialize(units_df.filter("count > 1").select("unit"))
        )
        units_df = materialize(sized_df.select("unit"))
    units_df = units_df.select("unit", "unit.size")
    sources_df = units_df.groupBy(col("unit.origin.source").alias("source")).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_units")
    )
    sources_df = _with_targets(
        weighting(materialize(sources_df)), budget, max_copies
    ).select(
        struct("source").alias("origin"), "source_size", "n_units", "target", "rate"
    )

    candidates_df = splittable_join(
        units_df.withColumn("origin", col("unit.origin")), sources_df, "origin"
    )
    candidates_df = candidates_df.select(
        "unit", "size", expr("size * (rate % 1) AS mass"), "n_units"
    )
    sampled_df = pivotal_sample(candidates_df.filter("mass > 0"), seed, group_rows)
    plan_df = splittable_join(
        sized_df, sampled_df.withColumn("extra", lit(1)), "unit", "left"
    )
    copies = when(col("size") > 0, floor("rate") + zeroifnull("extra")).otherwise(0)
    return restore_columns(
        splittable_join(plan_df, sources_df, "origin", "left"),
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
    )


def _sampling_key(occurrence: Column) -> Column:
    """Build the key that is hashed to generate a row's random draws."""
    return struct(
        "origin", "doc_id", "size", occurrence.cast("bigint").alias("occurrence")
    )


def _disambiguate_units(sized_df: DataFrame, duplicate_keys_df: DataFrame) -> DataFrame:
    """Make ``unit`` keys unique by numbering the rows that share one in content hash order.

    Only exact duplicate rows are numbered in read order.
    """
    unique_df, duplicates_df = (
        splittable_join(sized_df, duplicate_keys_df, "unit", how)
        for how in ("anti", "semi")
    )
    duplicates_df = duplicates_df.withColumn(
        "content", xxhash64(struct("*").cast("string"))
    )
    numbered_df = number_large_groups(
        duplicates_df, "unit", ["content", spark_partition_id()]
    )
    numbered_df = numbered_df.withColumn("unit", _sampling_key(col("position")))
    return unique_df.unionByName(numbered_df.drop("content", "position"))


def explode_copies(plan_df: DataFrame) -> DataFrame:
    """Build the mixture by repeating each row ``copies`` times, with a 1-based ``copy`` index."""
    selected_df = plan_df.filter(col("copies") > 0)
    return selected_df.withColumn("copy", explode(sequence(lit(1), "copies")))


def _with_targets(sources_df: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` size and ``rate``, the copies per document needed to reach it.

    Each pass redistributes the remaining budget among the uncapped sources, so the capped set can
    only grow. Only aggregates are collected to the driver, so this scales to any number of sources.
    """
    sources_df, totals = materialize_with_metrics(
        sources_df.withColumn("weight", greatest(col("weight").cast("double"), lit(0))),
        size=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    total_target = budget * (totals["size"] or 0)
    cap = col("source_size") * max_copies
    size_per_weight = 0.0
    n_capped = 0
    capped_size = 0
    uncapped_weight = totals["weight"]
    while uncapped_weight:
        size_per_weight = max(
            size_per_weight, (total_target - capped_size) / uncapped_weight
        )
        is_capped = col("weight") * size_per_weight > cap
        prev_n_capped = n_capped
        n_capped, capped_size, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped:
            break
    sources_df = sources_df.withColumn(
        "target", least(col("weight") * size_per_weight, cap)
    )
    return sources_df.withColumn(
        "rate", zeroifnull(try_divide("target", "source_size"))
    )


def pivotal_sample(units_df: DataFrame, seed: int, group_rows: int) -> DataFrame:
    """Sample ``unit`` values, each with inclusion probability ``mass / size``.

    Within a source of ``n_units`` units, the sampled sizes sum to the total mass, apart from the
    undecided unit at the root. Its probability is rounded to the nearer of 0 and 1.
    """
    if group_rows < 2:
        raise ValueError("A group must hold at least two rows")
    sampled_dfs = []
    for level in count():
        hashed_df = units_df.withColumns(
            {
                "turn": xxhash64(lit(seed), lit(level), "unit"),
                "n_units": ceil(col("n_units") / group_rows),
            }
        )
        members = sort_array(collect_list(struct("turn", "unit", "size", "mass")))
        groups = hashed_df.groupBy("unit.origin", "n_units", pmod("turn", "n_units"))
        groups = groups.agg(members.alias("members"))
        groups, metrics = materialize_with_metrics(
            groups.select(
                "n_units",
                "members",
                _run_pivotal_pairing(col("members")).alias("outcome"),
            ),
            below_root=count_if(col("n_units") > 1),
        )
        sampled_units = transform("outcome.chosen", lambda i: col("members")[i]["unit"])
        undecided_df = groups.selectExpr(
            "members[outcome.open].unit AS unit",
            "members[outcome.open].size AS size",
            "outcome.mass",
            "n_units",
        )
        sampled_dfs.append(groups.select(explode(sampled_units).alias("unit")))
        sampled_dfs.append(
            undecided_df.filter("n_units = 1 AND 2 * mass >= size").select("unit")
        )
        if not metrics["below_root"]:
            return union_all(sampled_dfs)
        units_df = undecided_df.filter("n_units > 1")


def _run_pivotal_pairing(members: Column) -> Column:
    """Pair each member in sequence with the current undecided (``open``) member."""

    def pair_next(state: Column, next_idx: Column) -> Column:
        open_idx = state["open"]
        open_size = members[open_idx]["size"]
        next_size = members[next_idx]["size"]
        mass = state["mass"] + members[next_idx]["mass"]
        # The open member gets its minimum or maximum feasible mass, preserving its expected mass.
        min_mass = greatest(mass - next_size, lit(0))
        max_mass = least(mass, open_size)
        draw = shiftrightunsigned(xxhash64(members[next_idx]["turn"]), 11) / 2**53
        open_gains = draw * (max_mass - min_mass) < state["mass"] - min_mass

        def allocate(recipient_idx: Column, size: Column, donor_idx: Column) -> Column:
            selected_state = _make_pivotal_state(
                donor_idx, mass - size, concat(state["chosen"], array(recipient_idx))
            )
            return when(mass >= size, selected_state).otherwise(
                _make_pivotal_state(recipient_idx, mass, state["chosen"])
            )

        return when(open_gains, allocate(open_idx, open_size, next_idx)).otherwise(
            allocate(next_idx, next_size, open_idx)
        )

    remaining_indices = F.slice(
        sequence(lit(0), F.size(members) - 1), 2, F.size(members)
    )
    initial_state = _make_pivotal_state(
        lit(0), members[0]["mass"], array().cast("array<int>")
    )
    return aggregate(remaining_indices, initial_state, pair_next)


def _make_pivotal_state(
    open_idx: Column, mass: Column, chosen_indices: Column
) -> Column:
    return struct(
        open_idx.alias("open"), mass.alias("mass"), chosen_indices.alias("chosen")
    )
