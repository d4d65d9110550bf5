import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from clipyard.llm import jobs
from clipyard.llm.sharding import (
    assign_shards,
    hilbert_index,
    read_shards,
    write_shards,
)
from clipyard.llm.tables import read_documents
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted


def assert_balanced_contiguous_shards(rows, n_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    counts = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert max(counts) - min(counts) <= 1
    curve_indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize("n_dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    ordered_cells = cells[np.argsort(index)]
    assert set(np.abs(np.diff(ordered_cells, axis=0)).sum(axis=1)) == {1}
    # The curve fills one subcube before entering the next.
    assert ordered_cells[: len(ordered_cells) >> n_dimensions].max() < 2 ** (bits - 1)


def reference_hilbert_curve(bits: int) -> list[tuple[int, int]]:
    """Return 2D cells in Hilbert order by joining four subcurves, the first and last reflected."""
    if not bits:
        return [(0, 0)]
    subcurve = reference_hilbert_curve(bits - 1)
    half = 2 ** (bits - 1)
    return [
        *((y, x) for x, y in subcurve),
        *((x, y + half) for x, y in subcurve),
        *((x + half, y + half) for x, y in subcurve),
        *((2 * half - 1 - y, half - 1 - x) for x, y in subcurve),
    ]


def test_shards_and_slots_match_reference_sort_on_edge_cases(spark):
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + n, "", None, f"s{n % 7}", n * n % 41) for n in range(90)
    ]

    def get_bucket(row, column: int) -> int:
        values = [value for (value,) in sort_rows([other[column]] for other in rows)]
        midrank = values.index(row[column]) + values.count(row[column]) / 2
        return 0 if row[column] is None else int(midrank / len(rows) * 8)

    sorted_keys = sort_rows(
        (
            reference_hilbert_curve(3).index((get_bucket(row, 3), get_bucket(row, 4))),
            row[0],
        )
        for row in rows
    )
    shards = [int((position + 0.5) * 5 / len(rows)) for position in range(len(rows))]
    expected = [
        (shard, i - shards.index(shard), *sorted_keys[i])
        for i, shard in enumerate(shards)
    ]
    sharded_df = assign_shards(documents(spark, rows), ["source", "n_chars"], 5, bits=3)
    assert (
        collect_sorted(sharded_df, "shard", "slot", "curve_index", "doc_id") == expected
    )


def test_job_assigns_all_documents_to_16_balanced_shards(spark, sample_dir):
    rows = jobs.document_shards(spark, sample_dir).collect()
    assert_balanced_contiguous_shards(rows, 16)
    texts = [
        (doc_id, text.encode())
        for doc_id, text, *_ in read_documents(spark, sample_dir).collect()
    ]
    assert sorted(row[:4] for row in rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in texts
    )


def test_range_filter_on_either_dimension_prunes_shards(spark, out_dir):
    grid = spark.range(4096).selectExpr(
        "id", "pow(id % 64, 3) AS x", "string(id DIV 64 + 10) AS y"
    )
    manifest = write_shards(
        assign_shards(grid, ["x", "y"], 16, key="id"), ["x", "y"], out_dir
    )
    assert collect_sorted(manifest, "shard", "n_rows") == [
        (shard, 256) for shard in range(16)
    ]
    for column, low, high in [("x", 0, 1000), ("y", "30", "35")]:
        result_df = read_shards(spark, out_dir, {column: (low, high)})
        assert collect_sorted(result_df, "id") == collect_sorted(
            grid.filter(col(column).between(low, high)), "id"
        )
        matching_shards = manifest.filter(
            f"lowest.{column} <= '{high}' AND highest.{column} >= '{low}'"
        )
        assert matching_shards.count() == 4


def test_balances_shard_sizes_when_all_rows_share_a_cell(spark):
    df = spark.range(1000).selectExpr(
        "id AS doc_id", "'hot' AS source", "1 + id DIV 10 AS bytes"
    )
    sizes = Counter()
    for row in assign_shards(df, ["source"], 7, size=col("bytes")).collect():
        sizes[row.shard] += row.bytes
    assert all(abs(sizes[shard] - sizes.total() / 7) <= 100 for shard in range(7))


@pytest.mark.parametrize("n_shards", [3, 40])
def test_edge_case_shard_assignment_is_independent_of_partitioning(spark, n_shards):
    def shard_documents(n_partitions: int):
        docs = with_conflicting_columns(
            documents(spark, EDGE_CASE_DOCUMENTS, n_partitions)
        )
        return assign_shards(docs, ["lang", "source", "n_chars"], n_shards)

    rows = shard_documents(2).collect()
    assert sort_rows(row[:5] for row in rows) == sort_rows(EDGE_CASE_DOCUMENTS)
    assert_balanced_contiguous_shards(rows, n_shards)
    assert_conflicting_columns_preserved(rows)
    assert collect_sorted(shard_documents(5)) == sort_rows(rows)


def test_empty_input_can_be_sharded_written_and_read(spark, out_dir):
    sharded_df = assign_shards(documents(spark, []), ["lang"], 4)
    assert write_shards(sharded_df, ["lang"], out_dir).collect() == []
    assert read_shards(spark, out_dir, {"lang": ("a", "z")}).collect() == []
