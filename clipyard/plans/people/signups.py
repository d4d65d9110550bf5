"""Insert new accounts into the stored users table, enforcing all of its constraints."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, coalesce, col, isnotnull, lit, when

from clipyard.clock import SNAPSHOT_TIME
from clipyard.errors import SQLSTATE_INTEGRITY_VIOLATION
from clipyard.functions.text import IGNORE_CASE_AND_ACCENTS, normalize_unique_key
from clipyard.operators import rules
from clipyard.operators.lookups import flag_matched
from clipyard.operators.rules import OnViolation, Rule
from clipyard.operators.serials import insert_in_order
from clipyard.schema.spec import Table
from clipyard.schema.tables import CHANNELS, USERS
from clipyard.sources.store import TableStore, quarantine_table_name

SIGNUPS = "signups"

# These names are user-chosen, so uniqueness ignores case and accents to reject look-alikes.
COLLATED_USERS = USERS.unique_under(IGNORE_CASE_AND_ACCENTS)
COLLATED_CHANNELS = CHANNELS.unique_under(IGNORE_CASE_AND_ACCENTS)


def validate_signups(
    batch: DataFrame, existing: DataFrame, table: Table = USERS
) -> DataFrame:
    """Validate new users against existing ones; ``error_message`` lists all of a row's violations.

    The rules are ``not_null``, ``too_long`` and ``email_exists``. Among rows that pass those and
    share an email, all but the lowest id are rejected as ``email_repeated``. Emails are compared
    case-insensitively, or using the collation that ``table`` declares for the column.
    """
    email_key = normalize_unique_key(col("email"), table.field("email").collation)
    existing_emails = existing.select(email_key.alias("id"))
    batch = flag_matched(
        batch.withColumn("_email", email_key), "_email", existing_emails, "_taken"
    )
    row_rules = (
        rules.not_null(*table.required_columns),
        rules.within_lengths(table.length_limits),
        Rule(SQLSTATE_INTEGRITY_VIOLATION, "email_exists", col("_taken")),
    )
    error_messages = array_join(rules.violation_messages(*row_rules), ",")
    validated = rules.reject_where(batch, *row_rules).withColumn(
        "error_message", when(~rules.is_valid(), error_messages)
    )
    validated = rules.reject_duplicates(
        validated, [col("_email")], ["id"], "email_repeated"
    )
    return validated.drop("_email", "_taken")


def append_users(
    store: TableStore,
    step_name: str,
    batch: DataFrame,
    on_violation: OnViolation = "quarantine",
    table: Table = USERS,
) -> DataFrame:
    """Append a batch to the store's ``users``, quarantining each invalid row with its violations.

    Returns each row's ``id``, ``violations`` and ``accepted`` (whether it was appended). If the
    whole batch is rejected, its valid rows get the violation ``rolled_back``.

    Unless the column has a collation, existing emails are stored in a bucketed index alongside the
    users. Each batch indexes the emails appended since the previous one, and a small batch then
    reads only the buckets for its own emails.
    """
    if not store.has_run(step_name):
        with (
            store.step(step_name) as step,
            rules.taken_values(
                step, USERS.name, table.field("email"), batch
            ) as existing,
        ):
            rules.validate_and_append(
                step, USERS.name, validate_signups(batch, existing, table), on_violation
            )
    quarantined = store.read_appended(quarantine_table_name(USERS.name), step_name)
    return batch.join(quarantined, "id", "left").select(
        "id",
        coalesce("error_message", lit("")).alias("violations"),
        rules.is_valid().alias("accepted"),
    )


def create_accounts(
    store: TableStore,
    step_name: str,
    signups: DataFrame,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Create an account for each sign-up in ``seq`` order, plus its first channel if requested.

    A sign-up has ``seq``, ``channel_name`` and any users columns except ``id``. An email or name
    that already exists, ignoring case and accents, is rejected; a rejected channel does not roll
    back its account. Both tables, their quarantine tables and the outcomes are written in one
    atomic step, so a batch is safe to retry. Batches must arrive in ascending ``seq`` ranges.

    Returns the batch's rows from the ``signups`` table. ``account_outcome`` and ``channel_outcome``
    are ``ok``, ``not_null``, ``duplicate``, or null if not attempted. ``user_id`` and
    ``channel_id`` hold the new id or the lowest conflicting id.
    """
    if not store.has_run(step_name):
        outcome = coalesce("error_message", lit("ok"))
        with store.step(step_name) as step:
            accounts = signups.drop("channel_name")
            accounts = insert_in_order(step, COLLATED_USERS, accounts, "seq", as_of)
            accounts = accounts.withColumnRenamed("id", "user_id")
            accounts = accounts.select(
                "seq", outcome.alias("account_outcome"), "user_id"
            )
            channel_names = signups.filter(isnotnull("channel_name")).select(
                "seq", "channel_name"
            )
            owners = accounts.filter("account_outcome = 'ok'").select("seq", "user_id")
            channels = owners.join(channel_names, "seq")
            channels = insert_in_order(step, COLLATED_CHANNELS, channels, "seq", as_of)
            channels = channels.select("seq", outcome.alias("channel_outcome"), "id")
            outcomes = accounts.join(channels, "seq", "left").selectExpr(
                "seq",
                "account_outcome",
                "channel_outcome",
                "user_id",
                "id AS channel_id",
            )
            step.append(SIGNUPS, outcomes)
    return store.read_appended(SIGNUPS, step_name)
