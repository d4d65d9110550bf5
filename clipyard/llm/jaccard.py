"""Exact Jaccard similarity join on word shingles, grouping documents into connected components.

Candidates come from the segment index in ``segments`` and are narrowed down in three steps:

1. Prune sets with more unique segments than allowed differences: they have a zero-cost allocation
   and cannot match. The rest are deduplicated by text and indexed with their neighbourhoods.
2. Verify each set against its leader. Matching sets are connected through the leader and need no
   links to each other, so a large group of near-duplicates costs one comparison per member.
3. Verify each set, block by block, against the other groups that its probes match.

Near-duplicates that do not match their leader must all be compared in step 3, as there is no other
way to rule out a link.

Counting links runs step 3 again. Jaccard distance is a metric, so the sets within half the maximum
distance of a leader form a clique, whose links are counted without pairwise comparison.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from clipyard.llm.arrays import (
    SMALL_BATCH_CONF,
    might_contain,
    rows_to_list_array,
    splitmix64,
)
from clipyard.llm.segments import (
    OUTLINE_TYPE,
    SegmentPartitioning,
    SegmentIndex,
    find_candidate_sets,
    build_segment_index,
)
from clipyard.llm.text import tokenize_lowercase, encode_utf8
from clipyard.operators.graphs import connected_components, undirected_edges
from clipyard.operators.skew import splittable_join
from clipyard.session import temporary_settings
from clipyard.sources.scratch import materialize

# Per-set overhead, in tokens, used when sizing blocks. Also bounds the pairs between two blocks.
_SET_WEIGHT = 512

# Tokens per matrix multiplication. Counts of this size are exact in float32.
_MATMUL_CHUNK_TOKENS = 4096


class JaccardJoinResult(NamedTuple):
    """Component assignments and verified links from a Jaccard join.

    ``documents`` has ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum reachable id).
    If links are counted, it also has ``n_links``: the number of other rows directly linked to the
    row, including its exact duplicates.

    ``links`` has verified pairs of texts, each identified by its minimum id (``doc_id`` and
    ``other_id``), with their intersection size ``n_shared`` and union size ``n_either``. The links
    span every component, but redundant pairs are omitted.
    """

    documents: DataFrame
    links: DataFrame


def hash_shingles(words: list[bytes], width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all shingles of ``width`` words.

    A non-empty input with fewer than ``width`` words forms a single shingle.
    """
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - width + 1, min(len(words), 1))
    tokens = np.zeros(n_shingles, np.uint64)
    for offset in range(min(width, len(words))):
        tokens = splitmix64(tokens + hashes[offset : offset + n_shingles])
    tokens.sort()
    return np.append(tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]])


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_tokens: int = 2**19,
    count_links: bool = False,
) -> JaccardJoinResult:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent / 100``.

    Words are ASCII-lowercased. Shingles are compared by 64-bit hash and whole texts by 128-bit
    hash. Null or wordless texts have empty sets and match nothing, not even each other.
    Each input row yields one output row based on its own text, even if its id is null or
    duplicated; a component's id is null only if all its ids are null. Other columns are ignored,
    and empty input gives empty output. ``block_tokens`` bounds the memory of each block comparison
    and does not affect components or counts.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and percent must be from 1 to 100"
        )
    partitioning = SegmentPartitioning(percent)
    with temporary_settings(docs.sparkSession, SMALL_BATCH_CONF):
        rows, sets = _build_shingle_sets(docs, shingle_words, partitioning)
        index = build_segment_index(sets, partitioning)
        members = materialize(_compare_with_leaders(sets, index, percent))
        block_links = materialize(
            _compare_in_blocks(sets, members, index, percent, block_tokens)
        )
        if count_links:
            rows = _with_link_counts(rows, sets, members, index, percent, block_tokens)
    leader_links = members.where("settled AND set_id != leader").withColumnRenamed(
        "leader", "other"
    )
    links = block_links.unionByName(leader_links.select(block_links.columns))
    for join_key, id_col in (("set_id", "doc_id"), ("other", "other_id")):
        links = splittable_join(
            links, sets.select("set_id", "doc_id").toDF(join_key, id_col), join_key
        )
    return JaccardJoinResult(
        _assign_component_ids(
            rows, sets, _find_connected_components(members, block_links)
        ),
        links.select("doc_id", "other_id", "n_shared", "n_either"),
    )


def _build_shingle_sets(
    docs: DataFrame, shingle_words: int, partitioning: SegmentPartitioning
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with a ``content`` hash, and the distinct candidate sets with ``tokens``."""

    def shingle_texts(texts: pa.Array) -> Iterator[np.ndarray]:
        return (
            hash_shingles(words, shingle_words) for words in tokenize_lowercase(texts)
        )

    @arrow_udf(from_arrow_type(OUTLINE_TYPE))
    def outline_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(partitioning.outline, shingle_texts(texts)), OUTLINE_TYPE)

    @arrow_udf("array<bigint>")
    def tokens_udf(texts: pa.Array) -> pa.Array:
        return rows_to_list_array([row.view(np.int64) for row in shingle_texts(texts)])

    texts = docs.select("doc_id", encode_utf8(col("text")).alias("text"))
    hash_halves = (xxhash64(lit(half), "text").alias(half) for half in ("high", "low"))
    texts = texts.withColumn("content", struct(*hash_halves))
    rows = materialize(
        texts.withColumn("outline", outline_udf("text")).select(
            "doc_id",
            "content",
            "outline.*",
            monotonically_increasing_id().alias("set_id"),
        )
    )
    join_key = struct("content", "doc_id").alias("copy")
    min_aggs = (F.min(name).alias(name) for name in ("doc_id", "set_id", "oddness"))
    candidates = find_candidate_sets(rows).groupBy("content").agg(*min_aggs)
    candidates = materialize(candidates.select(join_key, "set_id", "oddness"))
    texts = texts.where(
        might_contain(col("content.low"), candidates.select("copy.content.low"))
    )
    sets = splittable_join(
        texts.select(join_key, "text"), candidates, "copy"
    ).dropDuplicates(["set_id"])
    return (
        rows.select("doc_id", "content", col("size").alias("n_shingles")),
        materialize(
            sets.select(
                "set_id", "oddness", "copy.*", tokens_udf("text").alias("tokens")
            )
        ),
    )


def _compare_with_leaders(
    sets: DataFrame, index: SegmentIndex, percent: int
) -> DataFrame:
    """Compare each set that has a probe with its ``leader``, marking matches as ``settled``."""
    assignments = index.leaders.join(index.probes.select("set_id").distinct(), "set_id")
    leader_tokens = sets.select("set_id", "tokens").toDF("leader", "theirs")
    return (
        splittable_join(sets.join(assignments, "set_id"), leader_tokens, "leader")
        .withColumn(
            "n_shared", size(array_intersect("tokens", "theirs")).cast("bigint")
        )
        .withColumn("n_either", size("tokens") + size("theirs") - col("n_shared"))
        .select(
            *("set_id", "leader", "n_shared", "n_either"),
            (100 * col("n_shared") >= percent * col("n_either")).alias("settled"),
            (size("tokens") + _SET_WEIGHT).alias("weight"),
        )
    )


def _compare_in_blocks(
    sets: DataFrame,
    members: DataFrame,
    index: SegmentIndex,
    percent: int,
    block_tokens: int,
) -> DataFrame:
    """Find links between groups, and within groups whose sets did not match their leader."""
    return _cells(
        sets.select("set_id", "tokens"), members, index, block_tokens
    ).applyInArrow(
        lambda cell: _find_spanning_links(cell, percent),
        "set_id bigint, other bigint, n_shared bigint, n_either bigint",
    )


def _with_link_counts(
    rows: DataFrame,
    sets: DataFrame,
    members: DataFrame,
    index: SegmentIndex,
    percent: int,
    block_tokens: int,
) -> DataFrame:
    """Add ``n_links`` to the rows, aggregating counts locally without emitting individual links."""
    copy_counts = materialize(rows.groupBy("content").agg(count("*").alias("n_copies")))
    sets = sets.join(copy_counts, "content")
    in_clique = 200 * col("n_shared") >= (100 + percent) * col("n_either")
    members = members.withColumn("settled", in_clique)

    clique_members = members.where("settled").join(
        sets.select("set_id", "n_copies"), "set_id"
    )
    clique_sizes = clique_members.groupBy("leader").agg(
        F.sum("n_copies").alias("n_rows")
    )
    implied_counts = splittable_join(clique_members, clique_sizes, "leader").selectExpr(
        "set_id", "n_rows - n_copies"
    )
    cells = _cells(
        sets.select("set_id", "tokens", "n_copies"), members, index, block_tokens
    )
    verified_counts = cells.applyInArrow(
        lambda cell: _count_links(cell, percent), "set_id bigint, n_others bigint"
    )
    link_counts = (
        verified_counts.union(implied_counts)
        .groupBy("set_id")
        .agg(F.sum("n_others").alias("n_others"))
    )
    link_counts = (
        sets.select("set_id", "content").join(link_counts, "set_id").drop("set_id")
    )
    counts_by_text = materialize(
        copy_counts.join(link_counts, "content", "left").fillna(0, ["n_others"])
    )
    return splittable_join(rows, counts_by_text, "content").selectExpr(
        *rows.columns, "if(n_shingles > 0, n_copies - 1 + n_others, 0) AS n_links"
    )


def _cells(
    sets: DataFrame, members: DataFrame, index: SegmentIndex, block_tokens: int
) -> GroupedData:
    """Group ``sets`` into bounded cells: one block (the build side) and a batch of sets probing it.

    Sets are grouped by ``leader`` and ``settled``, and each group is split into blocks. Either set
    of a similar pair would find the other, so only the one in the lower-ordered block probes.
    """

    def count_partitions(name: str) -> Column:
        return ceil(F.sum("weight") / block_tokens).alias(name)

    def explode_range(count_col: str, name: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1)).alias(name)

    members = members.select(
        "set_id", "weight", struct("settled", "leader").alias("group")
    )
    members = splittable_join(
        members, members.groupBy("group").agg(count_partitions("n_blocks")), "group"
    )
    block_index = pmod(xxhash64("set_id"), "n_blocks").alias("part")
    members = materialize(members.withColumn("home", struct("group", block_index)))

    posting_groups = (
        index.postings.join(members, "set_id")
        .select("list", "group", "n_blocks")
        .distinct()
    )
    probes = index.probes.join(members.select("set_id", "weight", "home"), "set_id")
    block_probes = materialize(
        splittable_join(probes, posting_groups, "list")
        .where("home.group < `group` OR (home.group = `group` AND NOT `group`.settled)")
        .drop("list")
        .distinct()
        .select("*", explode_range("n_blocks", "part"))
        .select("set_id", "weight", "home", struct("group", "part").alias("block"))
        .where("home <= block")
    )
    batch_counts = block_probes.groupBy("block").agg(count_partitions("n_shifts"))
    probe_side = splittable_join(block_probes, batch_counts, "block").select(
        "set_id", "block", pmod(F.hash("set_id"), "n_shifts").alias("shift"), lit(True)
    )
    build_side = members.withColumnRenamed("home", "block").join(batch_counts, "block")
    build_side = build_side.select(
        "set_id", "block", explode_range("n_shifts", "shift"), lit(False)
    )
    cell_members = probe_side.union(build_side).toDF(
        "set_id", "block", "shift", "visits"
    )
    return cell_members.join(sets, "set_id").groupBy("block", "shift")


def _count_shared_tokens(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes of ``left`` and ``right``; not valid for self-pairs."""
    tokens = sets.flatten().to_numpy()
    set_indices = sets.value_parent_indices().to_numpy()
    _, columns, frequencies = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = frequencies[columns] > 1
    set_indices = set_indices[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[columns[is_shared]]
    n_columns = np.count_nonzero(frequencies > 1)
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, _MATMUL_CHUNK_TOKENS):
        incidence = np.zeros(
            (len(sets), min(_MATMUL_CHUNK_TOKENS, n_columns - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _MATMUL_CHUNK_TOKENS)
        incidence[set_indices[in_chunk], columns[in_chunk] - start] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts


def _compute_cell_overlaps(cell: pa.Table) -> tuple[np.ndarray, ...]:
    """Return set ids, probe- and build-side indices, and pairwise intersection and union sizes."""
    ids, first_rows, set_indices = np.unique(cell["set_id"].to_numpy(), True, True)
    sets = cell["tokens"].take(first_rows).combine_chunks()
    is_probe = cell["visits"].to_numpy()
    sizes = sets.value_lengths().to_numpy()
    probe_idx = set_indices[is_probe]
    build_idx = set_indices[~is_probe]
    n_shared = _count_shared_tokens(sets, probe_idx, build_idx)
    return (
        ids,
        probe_idx,
        build_idx,
        n_shared,
        sizes[probe_idx, None] + sizes[build_idx] - n_shared,
    )


def _count_links(cell: pa.Table, percent: int) -> pa.Table:
    """Count the rows linked to each set within a cell, excluding its exact duplicates."""
    ids, probe_idx, build_idx, n_shared, n_union = _compute_cell_overlaps(cell)
    is_linked = (100 * n_shared >= percent * n_union) & (
        probe_idx[:, None] != build_idx
    )
    is_probe = cell["visits"].to_numpy()
    copy_counts = cell["n_copies"].to_numpy()
    # Sets in the same block probe each other, so only cross-block links count for both endpoints.
    is_cross_block = ~np.isin(probe_idx, build_idx)
    counts = np.zeros(len(ids), np.int64)
    counts[probe_idx] += is_linked @ copy_counts[~is_probe]
    counts[build_idx] += (copy_counts[is_probe] * is_cross_block) @ is_linked
    return pa.table([ids[counts > 0], counts[counts > 0]], ["set_id", "n_others"])


def _find_spanning_links(cell: pa.Table, percent: int) -> pa.Table:
    """Verify the probe side against the build side, and return a spanning forest of the matches."""
    ids, probe_idx, build_idx, n_shared, n_union = _compute_cell_overlaps(cell)
    is_linked = 100 * n_shared >= percent * n_union
    labels, links = np.arange(len(ids)), []
    for row in np.flatnonzero(is_linked.any(axis=1)):
        probe_label = labels[probe_idx[row]]
        while (
            unmerged := np.flatnonzero(
                is_linked[row] & (labels[build_idx] != probe_label)
            )
        ).size:
            other = build_idx[unmerged[0]]
            pair = (row, unmerged[0])
            labels[labels == labels[other]] = probe_label
            links.append(
                (ids[probe_idx[row]], ids[other], n_shared[pair], n_union[pair])
            )
    columns = np.array(links, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), ["set_id", "other", "n_shared", "n_either"])


def _find_connected_components(members: DataFrame, block_links: DataFrame) -> DataFrame:
    """Return ``set_id`` and ``component`` for each set that has a link."""
    leader_links = members.where("settled").select("set_id", "leader")
    edges = undirected_edges(
        block_links.select("set_id", "other").union(leader_links), "set_id", "other"
    )
    return connected_components(edges).withColumnRenamed("node", "set_id")


def _assign_component_ids(
    rows: DataFrame, sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Label each row with the minimum id in its component.

    A non-empty set without links forms a component with its exact duplicates.
    """
    text_components = (
        sets.select("set_id", "content").join(components, "set_id").drop("set_id")
    )
    label = struct(
        "component", when(isnull("component"), col("content")).alias("content")
    )
    output_cols = rows.drop("content").columns
    labelled = splittable_join(rows, text_components, "content", "left").select(
        *output_cols, label.alias("label")
    )
    min_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("least_id"))
    return splittable_join(labelled, min_ids, "label").selectExpr(
        *output_cols, "if(n_shingles > 0, least_id, doc_id) AS component_id"
    )
