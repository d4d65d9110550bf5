"""Near-duplicate document detection with SimHash (Charikar, 2002).

Documents are linked if their fingerprints are within a small Hamming distance, and each connected
component is a group. The search runs on distinct fingerprints, so exact duplicates add no cost.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    isnull,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from clipyard.llm.frames import stash_columns, restore_columns
from clipyard.llm.hamming import find_close_pairs
from clipyard.llm.text import tokenize_lowercase, encode_utf8
from clipyard.operators.graphs import connected_components
from clipyard.operators.skew import splittable_join
from clipyard.sources.scratch import materialize, materialize_with_metrics

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a bigint SimHash: the bits set in the XXH64 of more than half of a text's shingles.

    Words are ASCII-lowercased, and shingles are weighted by frequency. A text with fewer than
    ``shingle_words`` words is one shingle, and one that is null or has no words has fingerprint 0.
    """

    def hash_words(words: list[bytes]) -> bytes:
        shingle_size = min(shingle_words, len(words))
        n_shingles = len(words) - shingle_size + 1 if words else 0
        shingles = map(
            b" ".join, zip(*(islice(words, i, None) for i in range(shingle_size)))
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
        bit_counts = np.zeros(64, np.int64)
        for _ in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
            batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(0, dtype=np.uint16)
            )
        return np.packbits(2 * bit_counts > n_shingles).tobytes()

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(hash_words, tokenize_lowercase(texts))), np.int64
            )
        )

    return simhash(encode_utf8(text))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Fingerprints are linked if they differ in at most ``distance`` bits. Null and empty texts share
    fingerprint 0, which is linked like any other. Duplicate rows are preserved, and ``component_id``
    is null only if every id in the group is null. Only ``doc_id`` and ``text`` are read.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    return splittable_join(
        fingerprints, _find_group_representatives(fingerprints, distance), "fingerprint"
    ).select(
        "identity.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls last. Ties between rows with the same id are
    broken by a content hash.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = _find_group_representatives(fingerprints, distance).select(
        col("leader").alias("identity")
    )
    keys_to_keep, stats = materialize_with_metrics(
        fingerprints.groupBy("identity")
        .count()
        .join(representatives, "identity", "semi"),
        repeated=count_if(col("count") > 1),
    )
    deduplicated = splittable_join(
        stash_columns(docs, identity=_document_key()), keys_to_keep, "identity", "semi"
    )
    if stats["repeated"]:
        min_hash_row = min_by("row", xxhash64(to_json("row")))
        grouped = deduplicated.select("identity", struct("*").alias("row")).groupBy(
            "identity"
        )
        deduplicated = grouped.agg(min_hash_row.alias("row")).select("row.*")
    return restore_columns(deduplicated)


def _document_key() -> Column:
    """Build a key that identifies documents despite null or duplicate ids.

    Keys sort by id, with nulls last.
    """
    return struct(
        isnull("doc_id").alias("nameless"), "doc_id", xxhash64("text").alias("content")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash = fingerprint(col("text"), shingle_words)
    return materialize(
        docs.select(_document_key().alias("identity"), simhash.alias("fingerprint"))
    )


def _find_group_representatives(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``leader``, the minimum identity in its group."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    components = connected_components(
        find_close_pairs(nodes.select("fingerprint"), distance)
    )
    linked_nodes = nodes.join(
        components.toDF("fingerprint", "component"), "fingerprint"
    )
    leaders = linked_nodes.groupBy("component").agg(F.min("first").alias("leader"))
    node_leaders = splittable_join(components, leaders, "component").withColumnRenamed(
        "node", "fingerprint"
    )
    return nodes.join(node_leaders, "fingerprint", "left").select(
        "fingerprint", coalesce("leader", "first").alias("leader")
    )
