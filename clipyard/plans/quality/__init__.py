"""Read-only data quality jobs that validate the raw tables against their declared constraints."""

from clipyard.plans.quality.checks import (
    check_foreign_keys,
    check_metadata_json,
    check_primary_keys,
    check_required_columns,
    check_social_references,
    check_unique_values,
    check_value_limits,
)

__all__ = [
    "check_foreign_keys",
    "check_metadata_json",
    "check_primary_keys",
    "check_required_columns",
    "check_social_references",
    "check_unique_values",
    "check_value_limits",
]
