"""Reports on the birthdays entered at sign-up. All reports include soft-deleted users."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnotnull, when

from clipyard.clock import SNAPSHOT_TIME, moment
from clipyard.functions import dates
from clipyard.functions.text import is_one_of
from clipyard.schema.tables import USERS
from clipyard.sources.raw import read_table


def parse_birthday(text: Column) -> Column:
    """A birthday in the notation of the sign-up form, ``7.3.1988 9:05``; otherwise null."""
    return dates.parse_datetime(text, dates.DOTTED)


def _read_birthdays(spark: SparkSession, data_dir: str) -> DataFrame:
    users = read_table(spark, data_dir, USERS)
    return users.select(parse_birthday(col("birthday_at")).alias("born"))


def users_born_in_months(
    spark: SparkSession, data_dir: str, months: Sequence[str] = ("may", "august")
) -> DataFrame:
    """List the users whose birth month is one of the given English month names, ignoring case."""
    return (
        read_table(spark, data_dir, USERS)
        .filter(is_one_of(col("month_of_birth"), months))
        .select("id", "username", "month_of_birth")
    )


def average_age(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute the rounded mean birth year and the mean age of users with a parseable birthday."""
    return _read_birthdays(spark, data_dir).agg(
        count("born").alias("n_users"),
        F.round(avg(F.year("born"))).cast("int").alias("average_year"),
        avg(dates.completed_years(col("born"), moment(as_of))).alias("average_age"),
    )


def birthdays_by_weekday(
    spark: SparkSession, data_dir: str, year: int = SNAPSHOT_TIME.year
) -> DataFrame:
    """Count birthdays by the weekday on which they fall in a given year.

    Users without a weekday are grouped under a null ``day_name``. That row counts 29 February
    birthdays in a non-leap year, but not missing or unparseable birthdays.
    """
    day_name = dates.weekday_name(dates.anniversary_date(col("born"), year))
    return (
        _read_birthdays(spark, data_dir)
        .groupBy(day_name.alias("day_name"))
        .agg(count("born").alias("n_birthdays"))
    )


def birthday_text_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse birthday strings in any of the three supported formats into dates.

    ``notation`` is ``dotted``, ``slashed`` or ``iso``, or else ``missing`` or ``invalid``.
    """
    text = col("birthday_at")
    parsed = {
        n.name: dates.parse_date(text, n)
        for n in (dates.DOTTED, dates.SLASHED, dates.ISO)
    }
    notation = when(text.isNull(), "missing")
    for name in parsed:
        notation = notation.when(isnotnull(name), name)
    return (
        read_table(spark, data_dir, USERS)
        .withColumns(parsed)
        .select(
            "id",
            coalesce(*parsed).alias("birthday"),
            notation.otherwise("invalid").alias("notation"),
        )
    )
