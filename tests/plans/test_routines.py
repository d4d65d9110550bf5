from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import call_function

from clipyard.plans import routines, video
from clipyard.sources.catalog import drop_function
from tests.support import evaluate_expression, make_records, collect_sorted


def test_greeting_changes_every_six_hours(spark):
    routines.register_greeting(spark)
    timestamps = [*(datetime(2019, 3, 10, hour, 59) for hour in range(24)), None]
    greetings = evaluate_expression(
        spark, lambda t: call_function("greeting", t), timestamps, "timestamp_ntz"
    )
    expected_greetings = ["Доброй ночи", "Доброе утро", "Добрый день", "Добрый вечер"]
    assert greetings == [
        *(greeting for greeting in expected_greetings for _ in range(6)),
        None,
    ]


def test_full_name_function_is_callable_from_view_until_dropped(spark, frame):
    routines.register_full_name(
        frame(
            "id bigint, firstname string, username string, lastname string",
            (1, "Kel", "zeb7", "Oth"),
            (2, None, "zeb7", "Oth"),
            (3, "", "zeb7", None),
            (4, None, "", None),
            (5, "Kel", None, "Oth"),
        )
    )
    spark.sql(
        "CREATE TEMP VIEW named AS SELECT id, full_name_of(id) AS name FROM range(1, 7)"
    )
    names = [row.name for row in spark.table("named").orderBy("id").collect()]
    assert names == ['Kel "zeb7" Oth', '"zeb7" Oth', ' "zeb7"', '""', None, None]

    drop_function(spark, routines.FULL_NAME_OF)
    with pytest.raises(AnalysisException):
        spark.sql("SELECT full_name_of(1)")


def test_stored_functions_persist_across_sessions_and_read_current_users(
    spark, make_data
):
    columns = "id firstname username lastname"
    data = make_data(
        users=make_records(
            columns,
            (1, "Ida", "ida1", None),
            (2, "", "two", "Roe"),
            (3, "A", None, "B"),
        ),
        channels=make_records("id user_id", *((10 + n, n or None) for n in range(5))),
    )
    for _ in range(2):
        video.channel_owners(spark, data, namespace="lasting")
    new_session = spark.newSession()
    expected_owners = [
        (10, None),
        (11, 'Ida "ida1"'),
        (12, ' "two" Roe'),
        (13, None),
        (14, None),
    ]
    assert (
        collect_sorted(new_session.table("lasting.channel_owners").drop("channel_name"))
        == expected_owners
    )
    new_session.sql(
        "INSERT INTO lasting.users (id, username) VALUES (4, 'new'), (NULL, 'nobody')"
    )
    expected_owners[-1] = (14, '"new"')
    assert (
        collect_sorted(new_session.table("lasting.channel_owners").drop("channel_name"))
        == expected_owners
    )

    query = "SELECT lasting.full_name_of(4), lasting.greeting(TIMESTAMP_NTZ '2019-01-01 06:00')"
    assert collect_sorted(new_session.sql(query)) == [('"new"', "Доброе утро")]
    drop_function(spark, "lasting.greeting")
    assert not spark.newSession().catalog.functionExists("lasting.greeting")
