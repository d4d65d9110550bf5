"""Video site jobs: table loading and reports on videos, channels and comments."""

from clipyard.plans.video.channels import (
    approx_channel_audience,
    channel_overview,
    channels_language_names,
)
from clipyard.plans.video.comments import (
    comment_reply_totals,
    comment_threads,
    comments_delete_subtrees,
    comments_delete_where,
    top_comments_per_video,
)
from clipyard.plans.video.feed import subscription_feed
from clipyard.plans.video.load import video_db_load
from clipyard.plans.video.owners import channel_owners
from clipyard.plans.video.reports import (
    approx_view_quantiles,
    video_stats,
    videos_by_category,
    visible_rows,
)
from clipyard.plans.video.site import video_site_build
from clipyard.plans.video.subscriptions import (
    approx_similar_channels,
    channel_audience_profile,
    channel_subscriber_history,
    subscriptions_merge,
)

__all__ = [
    "approx_channel_audience",
    "approx_similar_channels",
    "approx_view_quantiles",
    "channel_audience_profile",
    "channel_overview",
    "channel_owners",
    "channel_subscriber_history",
    "channels_language_names",
    "comment_reply_totals",
    "comment_threads",
    "comments_delete_subtrees",
    "comments_delete_where",
    "subscription_feed",
    "subscriptions_merge",
    "top_comments_per_video",
    "video_db_load",
    "video_site_build",
    "video_stats",
    "videos_by_category",
    "visible_rows",
]
