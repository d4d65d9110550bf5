"""Build a prefix trie of conversations and measure the savings from prefix sharing.

Each node is a distinct prefix of turns, and its members are the conversations that start with it.
The 128-bit node id is the XOR of one hash per turn, computed from its depth, role and text. Since
this is a running aggregate, prefixes are never materialized and no text is shuffled.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    lpad,
    max_by,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from clipyard.llm.centroids import compute_subtree_totals
from clipyard.llm.conversations import (
    EMPTY_SHA256,
    number_turns,
    normalize_turns,
    with_running_sha256,
)
from clipyard.llm.text import word_count
from clipyard.operators.lookups import count_by_key
from clipyard.operators.skew import splittable_join
from clipyard.sources.scratch import materialize, materialize_with_metrics

_HASH_HALVES = ("high", "low")
_ROOT_NODE = bytes(16)

# Ids that differ only in this many low bits are collected into one bucket before hashing.
_RUN_BITS = 16


class Trie(NamedTuple):
    """A prefix trie stored as two DataFrames.

    ``nodes`` has ``node``, ``parent``, ``depth``, ``conv_id`` (the minimum member id),
    ``parent_conv_id`` (the same for the parent), ``n_convs`` (the member count), ``n_children`` and
    ``n_words`` (of the last turn). Within each node's subtree, ``n_leaves`` counts the leaf nodes
    and ``saved_tokens`` the words saved by storing each turn once instead of once per member.

    ``paths`` has one row per conversation and depth: ``conv_id``, ``depth``, the input's ``turn``,
    ``node``, ``parent``, ``n_words`` and ``n_later`` (the number of remaining turns).
    """

    nodes: DataFrame
    paths: DataFrame


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    block_turns: int = 4096,
    task_mass: int = 1024,
) -> Trie:
    """Build a trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conv_ids`` may list additional conversations, which have no turns and end at the root. Rows
    are ordered by turn (nulls first), role and the SHA-256 of the text. Duplicate rows count as
    separate turns, and a null role or text is treated as empty. Rows with a null ``conv_id`` form
    one conversation, which is never chosen as the minimum of several members. Other columns are
    ignored. With no conversations, the trie is empty and has no root.

    ``block_turns`` and ``task_mass`` only affect how the work is distributed.
    """
    hashed_turns = materialize(
        normalize_turns(turns).select(
            *("conv_id", "turn", "role"),
            unhex(sha2("text", 256)).alias("content"),
            word_count(col("text")).alias("n_words"),
        )
    )
    paths, metrics = materialize_with_metrics(
        _build_turn_paths(hashed_turns, block_turns).unionByName(
            _build_root_paths(hashed_turns, conv_ids), True
        ),
        mass=count("*"),
    )
    # A subtree's mass is its row count in paths, which can be derived from its root's members.
    # Materialize "top" with the nodes because Spark does not plan an equi-join on a constant.
    root_columns = {
        "top": lit(_ROOT_NODE),
        "top_mass": lit(metrics["mass"]).cast("bigint"),
    }
    nodes = materialize(
        paths.groupBy("node", "parent", "depth", "n_words")
        .agg(
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            F.sum(col("n_later") + 1).alias("mass"),
        )
        .withColumns(root_columns)
    )
    measures = {
        "n_leaves": (col("mass") == col("n_convs")).cast("bigint"),
        "saved_tokens": (col("n_convs") - 1) * col("n_words"),
    }
    totals = compute_subtree_totals(
        nodes.withColumns(measures).withColumnRenamed("conv_id", "path"),
        paths.withColumnRenamed("conv_id", "path"),
        list(measures),
        task_mass,
    )
    parents = nodes.select("node", "conv_id").toDF("parent", "parent_conv_id")
    child_counts = count_by_key(
        nodes.select(col("parent").alias("node")), "node", "n_children"
    )
    enriched = splittable_join(
        nodes.drop("mass", *root_columns), parents, "parent", "left"
    )
    enriched = enriched.join(child_counts, "node", "left").fillna(0, ["n_children"])
    return Trie(enriched.join(totals, "node"), paths)


def _build_root_paths(hashed_turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    turn_counts = hashed_turns.select("conv_id", lit(1).alias("n_later"))
    if conv_ids is not None:
        turn_counts = turn_counts.union(conv_ids.select("conv_id", lit(0)))
    zero = lit(0).cast("bigint")
    return (
        turn_counts.groupBy("conv_id")
        .agg(F.sum("n_later").alias("n_later"))
        .withColumns({"node": lit(_ROOT_NODE), "depth": zero, "n_words": zero})
    )


def _build_turn_paths(hashed_turns: DataFrame, block_turns: int) -> DataFrame:
    """Build one ``paths`` row per turn. Long conversations are aggregated in blocks."""
    numbered = number_turns(hashed_turns, ["turn", "role", "content"], block_turns)
    hashes = {
        half: xxhash64(lit(half), "position", "role", "content")
        for half in _HASH_HALVES
    }

    def to_node_id(*halves: Column) -> Column:
        return unhex(concat(*(lpad(F.hex(half), 16, "0") for half in halves)))

    def to_paths(df: DataFrame, *partition_keys: str) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy("position")
        prefix_hashes = {
            half: col(half).bitwiseXOR(bit_xor(hashes[half]).over(window))
            for half in hashes
        }
        return df.withColumns(prefix_hashes).select(
            *("conv_id", "turn", "n_words"),
            (col("position") + 1).alias("depth"),
            (col("n_turns") - col("position") - 1).alias("n_later"),
            to_node_id(*map(col, hashes)).alias("node"),
            to_node_id(*(col(half).bitwiseXOR(hashes[half]) for half in hashes)).alias(
                "parent"
            ),
        )

    short_convs = numbered.short.withColumns(
        dict.fromkeys(hashes, lit(0).cast("bigint"))
    )
    paths = to_paths(short_convs, "conv_id")
    if numbered.long is None:
        return paths
    block_keys = {
        "conversation": struct("conv_id"),
        "block": expr(f"position div {block_turns}"),
    }
    long_convs = numbered.long.withColumns(block_keys)
    block_window = Window.partitionBy("conversation").orderBy("block")
    start_hashes = (
        long_convs.groupBy(*block_keys)
        .agg(*(bit_xor(hashes[half]).alias(half) for half in hashes))
        .withColumns(
            {
                half: bit_xor(half).over(block_window).bitwiseXOR(col(half))
                for half in hashes
            }
        )
    )
    return paths.unionByName(
        to_paths(long_convs.join(start_hashes, list(block_keys)), *block_keys)
    )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each trie node's last turn. Both are null for the root."""
    numbered = number_turns(
        normalize_turns(turns), ["turn", "role", sha2("text", 256)]
    ).all()
    join_key = struct("conv_id", "depth").alias("place")
    texts = numbered.withColumn("depth", col("position") + 1).select(
        join_key, "role", "text"
    )
    return nodes.select("*", join_key).join(texts, "place", "left").drop("place")


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a digest of the ids of conversations ending at each.

    Ids are sorted in ascending order and joined with commas. Null ids are excluded.
    """
    id_buckets = (
        trie.paths.filter((col("n_later") == 0) & isnotnull("conv_id"))
        .groupBy("node", shiftright("conv_id", _RUN_BITS).alias("run"))
        .agg(sort_array(collect_list("conv_id")).cast("array<string>").alias("ids"))
        .select("node", "run", array_join("ids", ",").alias("piece"))
    )
    digests = (
        with_running_sha256(id_buckets, "node", "run", ",")
        .groupBy("node")
        .agg(max_by("sha256", "run").alias("ends_sha256"))
    )
    return trie.nodes.join(digests, "node", "left").fillna(
        EMPTY_SHA256, ["ends_sha256"]
    )
