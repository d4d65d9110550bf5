"""Strict parsing of user-entered dates, and time-zone-independent calendar arithmetic."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    day,
    hour,
    lit,
    minute,
    month,
    regexp_extract,
    second,
    struct,
    trunc,
    try_make_timestamp_ntz,
    when,
)


@dataclass(frozen=True)
class DateFormat:
    """A date format, defined by a full-match regex and the field name of each capture group."""

    name: str
    pattern: str
    groups: tuple[str, ...]


# 7.3.1988 9:05
DOTTED = DateFormat(
    "dotted",
    r"\A(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{1,2})\z",
    ("day", "month", "year", "hour", "minute"),
)
# 7/3/1988
SLASHED = DateFormat(
    "slashed", r"\A(\d{1,2})/(\d{1,2})/(\d{4})\z", ("day", "month", "year")
)
# 1988-03-07
ISO = DateFormat("iso", r"\A(\d{4})-(\d{2})-(\d{2})\z", ("year", "month", "day"))


def parse_datetime(text: Column, date_format: DateFormat) -> Column:
    """Parse text in the given format as ``timestamp_ntz``, returning null if it is invalid.

    Input is not trimmed or repaired. The value is built from its fields because Spark's parsers
    use the session time zone and shift times that fall into a daylight-saving gap.
    """

    def extract_field(name: str) -> Column:
        if name not in date_format.groups:
            return lit(0)
        group = date_format.groups.index(name) + 1
        return regexp_extract(text, date_format.pattern, group).try_cast("int")

    fields = [
        extract_field(name)
        for name in ("year", "month", "day", "hour", "minute", "second")
    ]
    well_formed = text.rlike(date_format.pattern) & (extract_field("year") > 0)
    return when(well_formed, try_make_timestamp_ntz(*fields))


def parse_date(text: Column, date_format: DateFormat) -> Column:
    """Parse text with ``parse_datetime`` and return only the date."""
    return parse_datetime(text, date_format).cast("date")


def completed_years(start: Column, end: Column) -> Column:
    """Return the number of full years from ``start`` to ``end``, truncated toward zero.

    A year is complete once month, day and time of day are reached, so someone born on 29 February
    has their birthday on 1 March in non-leap years.
    """

    def position_in_year(value: Column) -> Column:
        value = value.cast("timestamp_ntz")
        return struct(
            month(value).alias("month"),
            day(value).alias("day"),
            hour(value).alias("hour"),
            minute(value).alias("minute"),
            second(value).alias("second"),
        )

    years = F.year(end) - F.year(start)
    return (
        when((years > 0) & (position_in_year(end) < position_in_year(start)), years - 1)
        .when(
            (years < 0) & (position_in_year(end) > position_in_year(start)), years + 1
        )
        .otherwise(years)
    )


def anniversary_date(value: Column, year: int) -> Column:
    """Return the date with the same month and day in ``year``, or null if it does not exist."""
    midnight = [lit(0)] * 3
    anniversary = try_make_timestamp_ntz(lit(year), month(value), day(value), *midnight)
    return anniversary.cast("date")


def weekday_name(date: Column) -> Column:
    """Return the full English weekday name, such as ``Monday``."""
    return F.date_format(date, "EEEE")


def month_start(value: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(value.cast("date"), "month")
