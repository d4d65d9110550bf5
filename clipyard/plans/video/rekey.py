"""Remap channel, video, comment and category ids, cascading the changes to foreign keys."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from clipyard.clock import SNAPSHOT_TIME
from clipyard.operators.cascades import cascade_rekey, remap_ids
from clipyard.operators.lookups import (
    attach_counts,
    count_tables_by_key,
    filter_matched,
)
from clipyard.operators.sets import union_all
from clipyard.schema.spec import Table
from clipyard.schema.tables import (
    CATEGORIES,
    CHANNEL_SUBSCRIPTIONS,
    CHANNELS,
    COMMENT_LIKES,
    LIKE_CALLS,
    LOADED_VIDEOS,
    VIDEO_CATEGORY_LINKS,
    VIDEO_COMMENTS,
)
from clipyard.sources.raw import read_tables
from clipyard.sources.runs import resumable
from clipyard.sources.store import TableStore

CONTENT_TABLES = (CHANNELS, LOADED_VIDEOS, VIDEO_COMMENTS, CATEGORIES)
_REFERENCING_TABLES = (
    VIDEO_CATEGORY_LINKS,
    CHANNEL_SUBSCRIPTIONS,
    LIKE_CALLS,
    COMMENT_LIKES,
)


@resumable
def rekey_content(
    spark: SparkSession,
    data_dir: str,
    key_maps: Mapping[str, DataFrame],
    out_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
    follow_replies: bool = False,
) -> DataFrame:
    """Apply each key map to its table and to every foreign key that references that table.

    Rows whose own id changes are timestamped with ``as_of``. ``parent_comment`` is not a foreign
    key and is remapped only if ``follow_replies`` is set. Raises ``ConstraintError`` before any
    write if ids would collide. Writes all eight tables and returns each row of the four content
    tables with counts of the rows that now reference it.
    """
    tables_by_name = {table.name: table for table in CONTENT_TABLES}
    if unknown := key_maps.keys() - tables_by_name.keys():
        raise ValueError(
            f"Key maps apply to {list(tables_by_name)}, not to {sorted(unknown)}"
        )
    store = TableStore(spark, out_dir)
    if not store.has_run("rekey"):
        tables = raw = read_tables(
            spark, data_dir, [*CONTENT_TABLES, *_REFERENCING_TABLES]
        )
        for name, key_map in key_maps.items():
            tables = cascade_rekey(
                tables, tables_by_name[name], key_map, touch_at=as_of
            )
        if follow_replies and VIDEO_COMMENTS.name in key_maps:
            comment_key_map = filter_matched(
                key_maps[VIDEO_COMMENTS.name], "old_id", raw[VIDEO_COMMENTS]
            )
            tables[VIDEO_COMMENTS] = remap_ids(
                tables[VIDEO_COMMENTS], "parent_comment", comment_key_map
            )
        store.save("rekey", {table.name: df for table, df in tables.items()})
    return _summarize_tables(store)


def _summarize_tables(store: TableStore) -> DataFrame:
    def summarize(
        table: Table,
        text_col: str,
        parent_expr: str,
        foreign_key: str,
        **child_tables: Table,
    ) -> DataFrame:
        df = store.read(table.name).select(
            lit(table.name), "id", text_col, expr(parent_expr)
        )
        counts = count_tables_by_key(
            foreign_key,
            **{name: store.read(t.name) for name, t in child_tables.items()},
        )
        df = df.toDF("table_name", "id", "row_text", "parent_id")
        return attach_counts(df, "id", counts.withColumnRenamed(foreign_key, "id"))

    links = {"n_relations": VIDEO_CATEGORY_LINKS}
    links_and_calls = {**links, "n_actions": LIKE_CALLS}
    summaries = [
        summarize(
            LOADED_VIDEOS, "video_name", "channel_id", "video_id", **links_and_calls
        ),
        summarize(
            CHANNELS,
            "channel_name",
            "NULL",
            "channel_id",
            n_actions=CHANNEL_SUBSCRIPTIONS,
        ),
        summarize(
            VIDEO_COMMENTS,
            "comment_text",
            "video_id",
            "comment_id",
            n_actions=COMMENT_LIKES,
        ),
        summarize(CATEGORIES, "category_name", "NULL", "category_id", **links),
    ]
    return union_all(summaries, fill_missing=True).fillna(
        0, ["n_relations", "n_actions"]
    )
