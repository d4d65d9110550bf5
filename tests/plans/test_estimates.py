"""Compare the approximate distinct count and quantile reports with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from clipyard.plans import video
from tests.support import connect_duckdb, collect_sorted, write_tables


def test_approx_audience_is_exact_at_low_cardinality(spark, odd_dir):
    exact_counts = connect_duckdb(odd_dir).sql("""
        SELECT channel_id, count(DISTINCT user_id)
        FROM (SELECT user_id, video_id FROM like_calls
              UNION SELECT user_id, video_id FROM video_comments)
        JOIN videos ON id = video_id
        WHERE channel_id IS NOT NULL AND user_id IS NOT NULL
        GROUP BY channel_id
    """)
    assert collect_sorted(video.approx_channel_audience(spark, odd_dir)) == sorted(
        exact_counts.fetchall()
    )


def test_large_audience_estimate_is_within_tolerance_and_ignores_duplicates(
    spark, tmp_path
):
    videos = [{"id": n, "channel_id": 1} for n in range(7)]
    events = [{"user_id": n, "video_id": n % 7} for n in range(100_000)]
    unique_dir = write_tables(tmp_path / "once", videos=videos, like_calls=events)
    duplicates_dir = write_tables(
        tmp_path / "again",
        videos=videos,
        like_calls=events[::-1] * 2,
        video_comments=events[::3],
    )
    estimate = video.approx_channel_audience(spark, unique_dir).first().n_users
    assert estimate == pytest.approx(100_000, rel=0.05)
    assert (
        video.approx_channel_audience(spark, duplicates_dir).first().n_users == estimate
    )


def test_approx_percentiles_are_input_values_within_rank_tolerance(spark, make_data):
    views = {
        "en": [n * 7919 % 30_011 - 5 for n in range(40_000)],
        "EN": [2**40],
        None: [3, 3, 1],
    }
    channels = [
        {"id": n, "primary_language": language} for n, language in enumerate(views)
    ]
    videos = [
        {"channel_id": channel["id"], "viewcount": count}
        for channel in channels
        for count in (*views[channel["primary_language"]], None)
    ]
    data_dir = make_data(channels=channels, videos=videos)
    estimates = collect_sorted(video.approx_view_quantiles(spark, data_dir))
    assert len(estimates) == len(views)
    for language, n_videos, *percentiles in estimates:
        sorted_views = sorted(views[language])
        assert n_videos == len(sorted_views) and set(percentiles) <= set(sorted_views)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            tolerance = 0.001 * n_videos + 1
            min_rank = bisect_left(sorted_views, value) + 1
            max_rank = bisect_right(sorted_views, value)
            assert min_rank - tolerance <= quantile * n_videos <= max_rank + tolerance
