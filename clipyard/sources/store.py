"""A job's output store: Parquet tables updated in named, atomic steps, each applied exactly once.

Spark cannot update a Parquet table in place or write two tables atomically. A step therefore writes
its data to new folders and then adds a small manifest that lists the folders of every table::

    <root>/video_likes/batch-2/9f1c07aa/part-*.parquet
    <root>/like_counters/batch-2/5be0d41c/part-*.parquet
    <root>/_steps/00000002-batch-2.json

Readers use the latest manifest, so an interrupted step has no visible effect, and a rerun skips
the steps that are already committed. Nothing is overwritten or deleted. A store supports only one
writer at a time.

A table's first write fixes its layout: unpartitioned, bucketed by key (``BucketSpec``), or
partitioned by date.
"""

from __future__ import annotations

import json
import logging
import math
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import TypedDict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lower, when
from pyspark.sql.types import StructType

from clipyard.functions.logic import all_not_null
from clipyard.session import get_fixed_partition_count, run_concurrently
from clipyard.sources import files
from clipyard.sources.buckets import BucketedDataset, BucketSpec
from clipyard.sources.days import DatePartitionSpec, parse_partition_date
from clipyard.sources.scratch import make_unique_path

log = logging.getLogger(__name__)

# Reduces rows to one per key. Must give the same result on partially reduced input.
MergeFunction = Callable[[DataFrame], DataFrame]

_STEP_NAME = r"[\w.-]+"
_RECORD_NAME = re.compile(rf"\d+-({_STEP_NAME})\.json")

# Folders up to this size are cheap to rewrite and worth compacting with adjacent folders.
SMALL_FOLDER_BYTES = 64 * 2**20

# Target bucket size. A full rewrite increases the bucket count if the average exceeds it.
BUCKET_BYTES = 128 * 2**20


class _TableMetadata(TypedDict, total=False):
    """A table's manifest entry: its schema and the number of batches in each folder.

    The other fields are optional: the sizes of merged folders, the layout and, for a key index,
    the source folders it covers.
    """

    schema: dict
    folders: dict[str, int]
    sizes: dict[str, int]
    buckets: Sequence
    days: Sequence
    covers: list[str]


def _key_table_name(table: str, key: Sequence[str], lowered: bool) -> str:
    return "_".join([table, "by_lowered" if lowered else "by", *key])


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds rows rejected from ``table``."""
    return f"{table}_quarantine"


class _TableReader:
    """Read access to the tables listed in a manifest."""

    def __init__(
        self, spark: SparkSession, root: str, manifest: dict[str, _TableMetadata]
    ):
        self.spark = spark
        self.root = root
        self._contents = manifest

    def __contains__(self, table: str) -> bool:
        return table in self._contents

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._contents[table]["schema"])

    def folders(self, table: str) -> list[str]:
        """Return the full paths of a table's data folders."""
        return [f"{self.root}/{folder}" for folder in self._contents[table]["folders"]]

    def read(self, table: str, merge_fn: MergeFunction | None = None) -> DataFrame:
        """Read a table. Pass the ``merge_fn`` it was merged with, if any."""
        folders = self._contents[table]["folders"]
        df = self._scan(self.schema(table), folders)
        return merge_fn(df) if merge_fn and len(folders) > 1 else df

    def read_appended(self, table: str, step_name: str) -> DataFrame:
        """Read the rows that one step added to an append-only table."""
        folders = self._contents[table]["folders"]
        return self._scan(
            self.schema(table), [f for f in folders if f.split("/")[1] == step_name]
        )

    def days(self, table: str) -> DatePartitionSpec | None:
        """Return a table's date partition spec, or None if it is not partitioned by date."""
        spec_args = self._contents[table].get("days")
        return spec_args and DatePartitionSpec(*spec_args)

    def stored_days(self, table: str) -> set[str | None]:
        """Return the dates that have data in a date-partitioned table."""
        return {parse_partition_date(folder) for folder in self._day_folders(table)}

    def read_days(self, table: str, days: Collection[str | None]) -> DataFrame:
        """Read the given date partitions without listing files in any other partition."""
        days = set(days)
        folders = [
            folder
            for folder in self._day_folders(table)
            if parse_partition_date(folder) in days
        ]
        return self._scan(self.schema(table), folders)

    def by_key(self, table: str) -> BucketedDataset:
        """Return a table that was merged by key as a bucketed dataset for batch lookups."""
        bucket_spec = BucketSpec(*self._contents[table]["buckets"])
        return BucketedDataset(
            self.spark, self.schema(table), bucket_spec, self.folders(table)
        )

    def _day_folders(self, table: str) -> list[str]:
        if not self.days(table):
            raise ValueError(f"Table {table} is not stored by day")
        return list(self._contents[table]["folders"])

    def _parts_of(self, folder: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.root}/{folder}")
        return [f"{folder}/{name}" for name in names if "=" in name]

    def _scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{f}" for f in folders)
        )


class TableStore(_TableReader):
    """A snapshot of the committed tables under ``root``, loaded on open and updated on commit.

    ``root`` defaults to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(
            spark,
            files.qualify_path(spark, root or make_unique_path(spark, "output")),
            {},
        )
        self._records = f"{self.root}/_steps"
        names = files.list_names(spark, self._records)
        manifest_matches = [
            match for name in names if (match := _RECORD_NAME.fullmatch(name))
        ]
        self._steps = {m.group(1) for m in manifest_matches}
        if manifest_matches:
            latest_path = f"{self._records}/{manifest_matches[-1].string}"
            self._contents = json.loads(files.read_text(spark, latest_path))

    def has_run(self, step_name: str) -> bool:
        return step_name in self._steps

    def has_steps(self) -> bool:
        return bool(self._steps)

    def unused_folders(self) -> list[str]:
        """List obsolete table versions and partitions, and folders orphaned by interrupted steps.

        They are safe to delete when no step is open and no reader still uses an older version.
        """
        current = {
            folder
            for metadata in self._contents.values()
            for folder in metadata["folders"]
        }
        in_use = {"/".join(folder.split("/")[:3]) for folder in current}
        written = (
            f"{table}/{step}/{attempt}"
            for table in self._contents
            for step in files.list_names(self.spark, f"{self.root}/{table}")
            for attempt in files.list_names(self.spark, f"{self.root}/{table}/{step}")
        )
        partitions = (
            p for folder in sorted(in_use - current) for p in self._parts_of(folder)
        )
        unused = [
            *(f for f in written if f not in in_use),
            *(f for f in partitions if f not in current),
        ]
        return [f"{self.root}/{folder}" for folder in unused]

    @contextmanager
    def step(self, name: str) -> Iterator[Step]:
        """Open a step whose writes are committed atomically only if the block succeeds."""
        if not re.fullmatch(_STEP_NAME, name):
            raise ValueError(
                f"A step name takes letters, digits, '_', '.' and '-', not {name!r}"
            )
        if self.has_run(name):
            raise ValueError(f"Step {name!r} has already run in {self.root}")
        manifest = dict(self._contents)
        yield Step(self.spark, self.root, manifest, name)
        self._commit(name, manifest)

    def save(self, name: str, tables: Mapping[str, DataFrame]) -> None:
        """Replace the given tables in one step, unless that step has already run."""
        if not self.has_run(name):
            with self.step(name) as step:
                run_concurrently(
                    self.spark, lambda item: step.replace(*item), tables.items()
                )

    def _commit(self, name: str, manifest: dict[str, _TableMetadata]) -> None:
        # Per-version attempt markers detect a concurrent commit without listing every manifest.
        version = f"{len(self._steps) + 1:08d}"
        manifest_name = f"{version}-{name}.json"
        attempts_dir = f"{self._records}/.tried-{version}"
        files.make_folder(self.spark, f"{attempts_dir}/{manifest_name}")
        for attempted_name in files.list_names(self.spark, attempts_dir):
            if files.exists(self.spark, f"{self._records}/{attempted_name}"):
                raise RuntimeError(
                    f"Another writer has changed {self.root}; open it again"
                )
        temp_path = f"{self._records}/.draft-{uuid.uuid4().hex}"
        files.write_text(self.spark, temp_path, json.dumps(manifest))
        files.rename(self.spark, temp_path, f"{self._records}/{manifest_name}")
        self._steps.add(name)
        self._contents = manifest
        log.info("Completed step %s in %s", name, self.root)


class Step(_TableReader):
    """An open transaction on the store. Different tables may be written concurrently."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        manifest: dict[str, _TableMetadata],
        name: str,
    ):
        super().__init__(spark, root, manifest)
        self._name = name

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        self._record(table, df.schema, {self._write(table, df): 1})
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` without rewriting existing files and return the written rows."""
        existing_folders = self._folders_so_far(table, df.schema)
        folder = self._write(table, df)
        self._record(table, df.schema, {**existing_folders, folder: 1})
        return self._scan(df.schema, [folder])

    def route(
        self, table: str, df: DataFrame, rejected: Column, notes: Sequence[str]
    ) -> DataFrame:
        """Append each row to the table or its quarantine table in a single pass over ``df``.

        The ``notes`` columns hold the rejection reason and appear only in the quarantine table.
        Returns the accepted rows as written.
        """
        verdict = when(rejected, "rejected").otherwise("accepted")
        folder = self._write(
            table, df.withColumn("verdict", verdict), partition_by="verdict"
        )
        accepted_schema = df.drop(*notes).schema
        for target, schema, partition in (
            (table, accepted_schema, f"{folder}/verdict=accepted"),
            (quarantine_table_name(table), df.schema, f"{folder}/verdict=rejected"),
        ):
            files.make_folder(self.spark, f"{self.root}/{partition}")
            self._record(
                target, schema, {**self._folders_so_far(target, schema), partition: 1}
            )
        return self._scan(accepted_schema, [f"{folder}/verdict=accepted"])

    def append_by_day(self, table: str, df: DataFrame, days: DatePartitionSpec) -> None:
        """Append ``df`` partitioned by date. Cluster it first if it spans many dates."""
        existing_folders = self._folders_so_far(table, df.schema, days=days)
        new_folders = dict.fromkeys(
            self._parts_of(self._write(table, df, layout=days)), 1
        )
        self._record(table, df.schema, existing_folders | new_folders, days=days)

    def drop_days(self, table: str, days: Collection[str | None]) -> None:
        """Drop the given date partitions. This is a metadata-only operation."""
        days = set(days)
        retained = {
            folder: 1
            for folder in self._day_folders(table)
            if parse_partition_date(folder) not in days
        }
        self._contents[table] = {**self._contents[table], "folders": retained}

    def merge(
        self,
        table: str,
        df: DataFrame,
        merge_fn: MergeFunction | None = None,
        key: Sequence[str] = (),
    ) -> None:
        """Incrementally merge a batch into a table; ``merge_fn`` combines rows that share a key.

        If ``key`` is given, the table is bucketed by it and supports lookups through ``by_key``.

        Rewriting the whole table for every batch would not scale, so the batch is compacted with
        only the newest folders. After n batches a row has been rewritten about log2(n) times, and a
        reader has about that many folders to merge or search.
        """
        folders = self._folders_so_far(table, df.schema, key=key)
        metadata = self._contents.get(table, {})
        sizes = {
            name: metadata.get("sizes", {}).get(name)
            or files.size(self.spark, f"{self.root}/{name}")
            for name in folders
        }
        folders_to_compact = _select_folders_to_compact(
            folders, sizes, large_too=bool(merge_fn or key)
        )
        n_batches = 1 + sum(map(folders.pop, folders_to_compact))
        n_bytes = sum(map(sizes.pop, folders_to_compact))
        if folders_to_compact:
            df = df.unionByName(self._scan(df.schema, folders_to_compact))
        bucket_spec = None
        if key:
            _, n_buckets = metadata.get(
                "buckets", (key, get_fixed_partition_count(self.spark))
            )
            min_buckets = 0 if folders else math.ceil(n_bytes / BUCKET_BYTES)
            bucket_spec = BucketSpec(list(key), max(n_buckets, min_buckets))
        folders[
            self._write(table, merge_fn(df) if merge_fn else df, layout=bucket_spec)
        ] = n_batches
        self._record(table, df.schema, folders, sizes=sizes, buckets=bucket_spec)

    def keys(
        self, table: str, key: Sequence[str], lowered: bool = False
    ) -> BucketedDataset:
        """Update and return an index of a table's non-null keys, to check a batch against.

        The index is a separate, narrow bucketed table. Each call adds the keys appended since the
        previous call, or rebuilds the index if rows were replaced, so it is never stale.
        Set ``lowered`` for case-insensitive keys, which are stored and must be queried in lowercase.
        """
        index_table = _key_table_name(table, key, lowered)
        folders = list(self._contents[table]["folders"])
        indexed_folders = set(self._contents.get(index_table, {}).get("covers", ()))
        if not indexed_folders.issubset(folders):
            del self._contents[index_table]
            indexed_folders = set()
        new_folders = [folder for folder in folders if folder not in indexed_folders]
        if new_folders or index_table not in self:
            df = self._scan(self.schema(table), new_folders).filter(all_not_null(*key))
            if lowered:
                df = df.withColumns({column: lower(column) for column in key})
            self.merge(index_table, df.select(*key).distinct(), key=key)
            self._contents[index_table] = {
                **self._contents[index_table],
                "covers": folders,
            }
        return self.by_key(index_table)

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        layout: BucketSpec | DatePartitionSpec | None = None,
    ) -> str:
        folder = f"{table}/{self._name}/{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{folder}"
        if layout:
            layout.write(df, path)
        else:
            df.write.parquet(path, partitionBy=partition_by, compression="zstd")
        return folder

    def _record(
        self, table: str, schema: StructType, folders: dict[str, int], **metadata
    ) -> None:
        optional_fields = {name: value for name, value in metadata.items() if value}
        self._contents[table] = {
            "schema": schema.jsonValue(),
            "folders": folders,
            **optional_fields,
        }

    def _folders_so_far(
        self,
        table: str,
        schema: StructType,
        key: Sequence[str] = (),
        days: DatePartitionSpec | None = None,
    ) -> dict[str, int]:
        """Validate that the schema and layout match the table's, and return its current folders."""
        if table not in self:
            return {}
        stored_schema = self.schema(table).simpleString()
        if stored_schema != schema.simpleString():
            raise ValueError(
                f"Table {table} is {stored_schema}, but got {schema.simpleString()}"
            )
        stored_key, _ = self._contents[table].get("buckets", ([], 0))
        if (stored_key, self.days(table)) != (list(key), days):
            raise ValueError(f"Table {table} was first written in another layout")
        return dict(self._contents[table]["folders"])


def _select_folders_to_compact(
    folders: Mapping[str, int], sizes: Mapping[str, int], large_too: bool
) -> list[str]:
    """Select the newest folders, starting at the oldest one no larger than all newer data combined.

    Small folders are compared by batch count and large ones by bytes, so a few new rows never
    trigger a large rewrite. Large folders are eligible only with ``large_too``, since rewriting
    them is wasteful when there is nothing to merge.
    """
    names = list(folders)
    start = len(names)
    newer_batches = 1
    newer_bytes = 0
    for index, name in reversed(list(enumerate(names))):
        is_large = sizes[name] > SMALL_FOLDER_BYTES
        if is_large and not large_too:
            break
        if is_large and sizes[name] <= newer_bytes:
            start = index
        elif not is_large and start == index + 1 and folders[name] <= newer_batches:
            start = index
        newer_batches += folders[name]
        newer_bytes += sizes[name]
    return names[start:]
