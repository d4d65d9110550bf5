from datetime import datetime

from clipyard.clock import SNAPSHOT_TIME
from clipyard.plans.video.imports import append_videos, import_videos
from clipyard.schema.tables import LOADED_VIDEOS
from clipyard.sources.raw import read_table
from clipyard.sources.text import write_delimited
from tests.support import collect_sorted


def test_video_export_import_round_trip(spark, odd_dir, store, tmp_path):
    videos_df = read_table(spark, odd_dir, LOADED_VIDEOS)
    write_delimited(videos_df, str(tmp_path / "dump"))
    import_videos(store, "import", str(tmp_path / "dump"))
    assert collect_sorted(store.read("videos")) == collect_sorted(videos_df)


def test_unparseable_rows_are_quarantined_with_source_text(store, tmp_path):
    # The lines after the first are deliberately corrupted for the test.
    valid_line = (
        r'"1","2","clip","\N","token","30","60","0","\N","2019-03-07 09:05:00","\N","1"'
    )
    lines = [
        valid_line,
        valid_line.replace('"30"', '"many"'),
        valid_line.replace("03-07", "02-30"),
        '"4","2"',
    ]
    (tmp_path / "dump.csv").write_text("\n".join([*lines, valid_line + ',"extra"']))
    import_videos(store, "import", str(tmp_path / "dump.csv"))

    created_at = datetime(2019, 3, 7, 9, 5)
    assert collect_sorted(store.read("videos")) == [
        (1, 2, "clip", None, "token", 30, 60, 0, None, created_at, None, True)
    ]
    assert collect_sorted(
        store.read("videos_quarantine"), "error_message", "source_text.viewcount"
    ) == [
        ("bad_created_at", "30"),
        ("bad_viewcount", "many"),
        ("malformed_line", ""),
        ("malformed_line", "30"),
    ]


def test_batch_append_is_idempotent_and_applies_defaults(store, frame):
    append_videos(store, "first", frame("likes_count bigint, id bigint", (7, 1)))
    for _ in range(2):
        append_videos(
            store, "second", frame("is_deleted boolean, id bigint", (None, 2))
        )
    assert collect_sorted(
        store.read("videos"), "id", "likes_count", "created_at", "is_deleted"
    ) == [
        (1, 7, SNAPSHOT_TIME, False),
        (2, 0, SNAPSHOT_TIME, None),
    ]
