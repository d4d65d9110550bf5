"""Jobs for user accounts and profiles."""

from clipyard.plans.people.accounts import merge_duplicate_accounts, users_move
from clipyard.plans.people.activity import sole_channel_lookup, user_activity
from clipyard.plans.people.birthdays import (
    average_age,
    birthday_text_to_date,
    birthdays_by_weekday,
    users_born_in_months,
)
from clipyard.plans.people.erasure import soft_deleted_purge, users_cascade_delete
from clipyard.plans.people.profiles import full_user_info, gender_aggregate_info
from clipyard.plans.people.repairs import (
    users_backfill_timestamps,
    users_migrate_birthday,
    users_update_touch,
)

__all__ = [
    "average_age",
    "birthday_text_to_date",
    "birthdays_by_weekday",
    "full_user_info",
    "gender_aggregate_info",
    "merge_duplicate_accounts",
    "soft_deleted_purge",
    "sole_channel_lookup",
    "user_activity",
    "users_backfill_timestamps",
    "users_born_in_months",
    "users_cascade_delete",
    "users_migrate_birthday",
    "users_move",
    "users_update_touch",
]
