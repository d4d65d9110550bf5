"""Ingestion and reporting jobs for reactions to videos and comments."""

from clipyard.plans.likes.comments import add_comment_likes, comment_reaction_tally
from clipyard.plans.likes.counters import (
    add_likes_counters,
    likes_counter_reconcile,
    likes_counter_repair,
)
from clipyard.plans.likes.intake import add_likes
from clipyard.plans.likes.reports import (
    approx_frequent_videos,
    daily_top_videos,
    likes_by_gender,
    likes_received_under_ten,
    video_reaction_tally,
)

__all__ = [
    "add_comment_likes",
    "add_likes",
    "add_likes_counters",
    "approx_frequent_videos",
    "comment_reaction_tally",
    "daily_top_videos",
    "likes_by_gender",
    "likes_counter_reconcile",
    "likes_counter_repair",
    "likes_received_under_ten",
    "video_reaction_tally",
]
