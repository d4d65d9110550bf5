from datetime import date, datetime

import pytest

from clipyard.clock import moment
from clipyard.functions import dates
from tests.support import evaluate_expression


def test_dotted_format_accepts_padded_and_unpadded_fields(spark):
    texts = ["20.05.2017 8:10", "7.3.1988 09:5", "29.2.2000 23:59", "5.10.1582 0:00"]
    assert evaluate_expression(
        spark, lambda text: dates.parse_datetime(text, dates.DOTTED), texts
    ) == [
        datetime(2017, 5, 20, 8, 10),
        datetime(1988, 3, 7, 9, 5),
        datetime(2000, 2, 29, 23, 59),
        datetime(1582, 10, 5),
    ]


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    parsed = evaluate_expression(
        spark, lambda t: dates.parse_datetime(t, dates.DOTTED), ["10.3.2019 2:30"]
    )
    assert parsed == [datetime(2019, 3, 10, 2, 30)]


# The invalid dates are synthetic test data.
@pytest.mark.parametrize(
    ("notation", "texts"),
    [
        (
            dates.DOTTED,
            ["31.02.1990 1:00", "1.1.2000 24:00", "1.1.2000", "1.1.0000 0:00", ""],
        ),
        (
            dates.DOTTED,
            [" 1.1.2000 1:00", "1.1.2000 1:00\n", "١.1.2000 1:00", "1.1.20 1:00", None],
        ),
        (dates.SLASHED, ["3/13/1988", "7/3/88", "7/3/1988 9:05"]),
        (dates.ISO, ["1988-3-7", "1988-03-07T00:00", "2001-02-29"]),
    ],
)
def test_invalid_or_malformed_dates_parse_to_null(spark, notation, texts):
    assert set(
        evaluate_expression(spark, lambda text: dates.parse_date(text, notation), texts)
    ) == {None}


@pytest.mark.parametrize(
    ("end", "expected"),
    [
        (datetime(2010, 2, 28, 23), 9),
        (datetime(2010, 3, 1), 10),
        (datetime(2012, 2, 29, 11, 59, 59), 11),
        (datetime(2012, 2, 29, 12), 12),
        (datetime(1999, 3, 1), 0),
        (datetime(1999, 2, 28), -1),
    ],
)
def test_completed_years_increments_at_anniversary_date_and_time(spark, end, expected):
    def age_in_years(birth_ts):
        return dates.completed_years(birth_ts, moment(end))

    assert evaluate_expression(
        spark, age_in_years, [datetime(2000, 2, 29, 12)], "timestamp_ntz"
    ) == [expected]


@pytest.mark.parametrize(
    ("year", "expected"),
    [(2019, ["Monday", None, None]), (2020, ["Wednesday", "Saturday", None])],
)
def test_leap_day_anniversary_has_weekday_only_in_leap_years(spark, year, expected):
    def anniversary_weekday(birth_date):
        return dates.weekday_name(dates.anniversary_date(birth_date, year))

    birth_dates = [date(2017, 5, 20), date(2000, 2, 29), None]
    assert (
        evaluate_expression(spark, anniversary_weekday, birth_dates, "date") == expected
    )
