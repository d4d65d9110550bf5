from datetime import datetime

import pytest

from clipyard import cli
from clipyard.plans import people, shop
from clipyard.plans.index import batch_jobs
from clipyard.schema.tables import PRODUCTS
from clipyard.streaming.index import STREAMING_JOBS
from tests.support import make_records, collect_sorted, write_rows


def test_list_command_prints_all_jobs(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[1] for line in lines[::2]] == [*batch_jobs(), *STREAMING_JOBS]


def test_parse_options_casts_to_declared_types():
    assignments = ["out_dir=a=b", "as_of=2020-01-02 03:04:05", "overwrite=false"]
    assert cli.parse_options(people.users_backfill_timestamps, assignments) == {
        "out_dir": "a=b",
        "as_of": datetime(2020, 1, 2, 3, 4, 5),
        "overwrite": False,
    }
    options = cli.parse_options(shop.products_in_listed_order, ["category_ids=3,1"])
    assert options == {"category_ids": [3, 1]}


@pytest.mark.parametrize("option", ["nope=1", "overwrite=maybe", "as_of=soon"])
def test_invalid_option_exits_with_error_message(option):
    with pytest.raises(SystemExit, match="clipyard: "):
        cli.main(["run", "users_backfill_timestamps", option, "--data", "unused"])


def test_run_command_saves_batch_job_result(spark, make_data, out_dir):
    data_dir = make_data(
        users=make_records("id month_of_birth", (1, "may"), (2, "june"))
    )
    cli.main(
        [
            "run",
            "users_born_in_months",
            "months=june",
            "--data",
            data_dir,
            "--save",
            out_dir,
        ]
    )
    assert collect_sorted(spark.read.parquet(out_dir), "id") == [(2,)]


def test_sql_command_prints_query_result(spark, make_data, capsys):
    data_dir = make_data(
        users=make_records("id firstname username", (1, "Kel", "zeb7"))
    )
    cli.main(["sql", "SELECT full_name_of(id) FROM users", "--data", data_dir])
    assert 'Kel "zeb7"' in capsys.readouterr().out


def test_stream_command_processes_available_input_and_exits(
    spark, empty_dir, tmp_path, out_dir
):
    inbox = tmp_path / "inbox"
    write_rows(inbox / "products" / "1.parquet", PRODUCTS, [{"seq": 1}])
    path_args = ["--inbox", str(inbox), "--data", empty_dir, "--out", out_dir]
    cli.main(["stream", "validate_products", *path_args])
    output_df = STREAMING_JOBS["validate_products"].read(spark, out_dir)
    assert collect_sorted(output_df, "seq", "outcome") == [(1, "rejected")]
