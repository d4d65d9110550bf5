"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from clipyard.schema.tables import RAW_TABLES
from clipyard.sources.raw import create_local_dataframe
from clipyard.sources.store import Step

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def write_rows(path: Path, table, rows: Iterable[Mapping]) -> None:
    """Write rows to one Parquet file using the table's schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), path
    )


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write all raw tables to ``folder`` and return its path. Unspecified tables are empty."""
    for table in RAW_TABLES:
        write_rows(folder / f"{table.name}.parquet", table, rows.pop(table.name, []))
    assert not rows, f"No such tables: {list(rows)}"
    return str(folder)


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    """Build row dicts from space-separated column names and value tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, with nulls first and floats used only to break ties."""

    def sort_key(row):
        exact_values = [None if isinstance(value, float) else value for value in row]
        return [(value is not None, value) for value in (*exact_values, *row)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(frame: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((frame.select(*columns) if columns else frame).collect())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return connection


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    with closing(connect_duckdb(data_dir)) as connection:
        relation = connection.sql(sql)
        names = relation.columns
        expected = sort_rows(relation.fetchall())
        types = [str(column_type).lower() for column_type in relation.types]
    assert frame.dtypes == list(
        zip(names, (_SPARK_TYPE_NAMES.get(t, t) for t in types))
    )
    actual = collect_sorted(frame)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def evaluate_expression(
    spark, expression, values: Iterable, data_type: str = "string"
) -> list:
    """Apply a single-column function to each value and return the results in input order."""
    df = create_local_dataframe(spark, enumerate(values), f"n int, value {data_type}")
    return [
        result for _, result in collect_sorted(df.select("n", expression(df.value)))
    ]


def read_parquet_bytes(folder: str) -> dict[str, bytes]:
    """Return the contents of all Parquet files under a local folder, keyed by path."""
    root = Path(folder.removeprefix("file:"))
    return {str(path): path.read_bytes() for path in root.rglob("*.parquet")}


def plan_of(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def get_file_scans(frame: DataFrame) -> list[tuple[list[str], bool]]:
    """Return each file scan's input paths and whether its output is shuffled before any join."""

    def iter_scans(node, is_shuffled: bool) -> Iterator[tuple[list[str], bool]]:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            splits = [
                file
                for partition in node.inputRDD().partitions()
                for file in partition.files()
            ]
            yield sorted({split.urlEncodedPath() for split in splits}), is_shuffled
        is_shuffled = node_type == "ShuffleExchangeExec" or (
            is_shuffled and "Join" not in node_type
        )
        for index in range(node.children().size()):
            yield from iter_scans(node.children().apply(index), is_shuffled)

    plan = frame._jdf.queryExecution().executedPlan()
    return list(
        iter_scans(plan.initialPlan() if "Adaptive" in plan.nodeName() else plan, False)
    )


@contextmanager
def watching_actions(see: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``see`` on each DataFrame before it is written, collected or counted, in any thread."""

    def wrap_action(action):
        def wrapper(target, *args, **kwargs):
            see(target._df if isinstance(target, DataFrameWriter) else target)
            return action(target, *args, **kwargs)

        return wrapper

    actions = {
        DataFrameWriter: ("parquet", "insertInto"),
        ClassicDataFrame: ("collect", "count"),
    }
    with ExitStack() as patches:
        for cls, method_names in actions.items():
            for name in method_names:
                patches.enter_context(
                    patch.object(cls, name, wrap_action(getattr(cls, name)))
                )
        yield


class SimulatedFailure(Exception):
    """Injected error that simulates a failure partway through a run."""


@contextmanager
def stopping_at(table: str, skip: int = 0) -> Iterator[None]:
    """Allow ``skip`` writes to ``table``, fail the next one and assert that the block raises."""
    original_write = Step._write
    write_counter = count()

    def write_or_fail(step, name, *args, **kwargs):
        if name == table and next(write_counter) == skip:
            raise SimulatedFailure("stopped on purpose")
        return original_write(step, name, *args, **kwargs)

    # Streaming queries wrap the error in a StreamingQueryException.
    expected_failure = pytest.raises(
        (SimulatedFailure, StreamingQueryException), match="stopped on purpose"
    )
    with patch.object(Step, "_write", write_or_fail), expected_failure:
        yield
