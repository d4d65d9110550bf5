"""Ingest videos into a store from delimited text files or batches with missing columns."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from clipyard.clock import SNAPSHOT_TIME
from clipyard.errors import SQLSTATE_INVALID_CAST
from clipyard.functions.casts import from_text
from clipyard.operators import rules
from clipyard.operators.changes import with_defaults
from clipyard.operators.rules import Rule
from clipyard.schema.spec import Table
from clipyard.schema.tables import LOADED_VIDEOS
from clipyard.sources.store import TableStore
from clipyard.sources.text import MALFORMED_LINE, read_delimited


def convert_text_rows(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast string columns to the table's schema and validate each row.

    A row is rejected if its line is malformed or a cast fails. Rejected rows keep all their
    original text in ``source_text``.
    """
    typed_df = raw_df.select(
        *(
            from_text(col(field.name), field.type).alias(field.name)
            for field in table.fields
        ),
        struct(raw_df.columns).alias("source_text"),
    )
    source = col("source_text")
    malformed_rule = Rule(
        SQLSTATE_INVALID_CAST, MALFORMED_LINE, source[MALFORMED_LINE].isNotNull()
    )
    cast_rules = [
        Rule(
            SQLSTATE_INVALID_CAST,
            f"bad_{name}",
            source[name].isNotNull() & isnull(name),
        )
        for name in table.columns
    ]
    validated_df = rules.reject_where(typed_df, malformed_rule, *cast_rules)
    return validated_df.withColumn("source_text", when(~rules.is_valid(), source))


def import_videos(store: TableStore, step_name: str, text_dir: str) -> None:
    """Append videos from a directory of delimited text, quarantining rows that fail to parse."""
    if store.has_run(step_name):
        return
    raw_df = read_delimited(store.spark, text_dir, LOADED_VIDEOS.columns)
    validated_df = convert_text_rows(raw_df, LOADED_VIDEOS)
    diagnostic_cols = ["source_text", *rules.ERROR_COLUMNS]
    with store.step(step_name) as step:
        step.route(
            LOADED_VIDEOS.name,
            validated_df,
            rejected=~rules.is_valid(),
            notes=diagnostic_cols,
        )


def append_videos(
    store: TableStore, step_name: str, batch: DataFrame, as_of: datetime = SNAPSHOT_TIME
) -> None:
    """Append a batch by column name, filling missing columns with their schema defaults."""
    if not store.has_run(step_name):
        with store.step(step_name) as step:
            step.append(LOADED_VIDEOS.name, with_defaults(batch, LOADED_VIDEOS, as_of))
