"""Jobs for friendships and messages."""

from clipyard.plans.social.build import social_network_build
from clipyard.plans.social.friends import (
    friend_circles,
    friend_distance,
    friend_pairs,
    mutual_friends,
)
from clipyard.plans.social.messages import (
    busiest_senders,
    greeting_by_hour,
    message_full_names,
    top_correspondent,
)
from clipyard.plans.social.retention import messages_day_rewrite

__all__ = [
    "busiest_senders",
    "friend_circles",
    "friend_distance",
    "friend_pairs",
    "greeting_by_hour",
    "message_full_names",
    "messages_day_rewrite",
    "mutual_friends",
    "social_network_build",
    "top_correspondent",
]
