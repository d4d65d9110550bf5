import inspect
from datetime import datetime

import pytest

from clipyard.clock import SNAPSHOT_TIME
from clipyard.plans import people
from clipyard.plans.index import batch_jobs
from clipyard.plans.people.accounts import rekey_users
from tests.support import collect_sorted, write_tables


def test_resume_requires_same_job_options_and_inputs(spark, tmp_path, out_dir):
    backfill = people.users_backfill_timestamps
    data_dir, other_dir = (
        write_tables(tmp_path / name, users=[{"id": 1}]) for name in ("one", "other")
    )
    first_result = collect_sorted(backfill(spark, data_dir, out_dir))
    assert (
        collect_sorted(backfill(spark, f"{data_dir}/", out_dir, as_of=SNAPSHOT_TIME))
        == first_result
    )

    with pytest.raises(ValueError, match="differs in data_dir;"):
        backfill(spark, other_dir, out_dir)
    with pytest.raises(ValueError, match="differs in as_of;"):
        backfill(spark, data_dir, out_dir, datetime(2020, 1, 1))
    with pytest.raises(ValueError, match="differs in job"):
        people.users_update_touch(spark, data_dir, out_dir)
    write_tables(tmp_path / "one", users=[{"id": 1}, {"id": 2}])
    with pytest.raises(ValueError, match="differs in input sizes;"):
        backfill(spark, data_dir, out_dir)


def test_dataframe_option_is_compared_by_content(spark, make_data, frame, out_dir):
    def rekey(new_id):
        key_map_df = frame("old_id bigint, new_id bigint", (1, new_id))
        return collect_sorted(rekey_users(spark, data_dir, key_map_df, out_dir), "id")

    data_dir = make_data(users=[{"id": 1}])
    assert rekey(5) == rekey(5) == [(5,)]
    with pytest.raises(ValueError, match="differs in key_map;"):
        rekey(6)


def test_all_resumable_jobs_are_guarded():
    unguarded_jobs = [
        name
        for name, job in batch_jobs().items()
        if "out_dir" in inspect.signature(job).parameters and inspect.unwrap(job) is job
    ]
    # This job needs no guard because it writes to a new directory on every run.
    assert unguarded_jobs == ["orders_insert_select"]
