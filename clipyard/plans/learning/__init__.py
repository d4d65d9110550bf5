"""Machine learning jobs based on user likes and subscriptions."""

from clipyard.plans.learning.predictions import (
    dislike_prediction,
    unsubscribe_prediction,
)
from clipyard.plans.learning.recommendations import video_recommendations
from clipyard.plans.learning.segments import viewer_segments

__all__ = [
    "dislike_prediction",
    "unsubscribe_prediction",
    "video_recommendations",
    "viewer_segments",
]
