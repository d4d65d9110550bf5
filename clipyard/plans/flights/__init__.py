"""Jobs for flights and the cities they connect."""

from clipyard.plans.flights.build import flights_build
from clipyard.plans.flights.cities import (
    cities_restrict_delete,
    cities_restrict_relabel,
)

__all__ = ["cities_restrict_delete", "cities_restrict_relabel", "flights_build"]
