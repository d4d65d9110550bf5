"""City deletes and label updates, subject to RESTRICT foreign keys on both flight endpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, trim

from clipyard.functions.text import ascii_lower
from clipyard.operators.lookups import child_key, count_tables_by_key, parent_key
from clipyard.operators.restrictions import (
    delete_unreferenced,
    rejected_deletes_table_name,
    rejected_updates_table_name,
    update_unreferenced,
)
from clipyard.operators.skew import splittable_join
from clipyard.schema.tables import CITIES, FLIGHTS
from clipyard.sources.raw import read_table
from clipyard.sources.runs import resumable
from clipyard.sources.store import TableStore


def _with_flight_counts(cities: DataFrame, flights: DataFrame) -> DataFrame:
    """Add departure, arrival and total flight counts by label; the total counts a flight once."""
    endpoint_fields = FLIGHTS.field("from_label"), FLIGHTS.field("to_label")
    origin, destination = map(child_key, endpoint_fields)
    flight_counts = count_tables_by_key(
        "_label",
        n_departures=flights.select(origin.alias("_label")),
        n_arrivals=flights.select(destination.alias("_label")),
        n_round_trips=flights.filter(origin == destination).select(
            origin.alias("_label")
        ),
    )
    return (
        splittable_join(
            cities.withColumn("_label", parent_key(endpoint_fields[0])),
            flight_counts,
            "_label",
            "left",
        )
        .fillna(0, flight_counts.columns[1:])
        .withColumn("n_flights", expr("n_departures + n_arrivals - n_round_trips"))
        .drop("_label", "n_round_trips")
    )


@resumable
def cities_restrict_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Purge soft-deleted cities whose label is not referenced by any flight.

    Label matching ignores ASCII case, and a flight blocks the deletion of every matching city.
    Writes the remaining cities, ``cities_refused_deletes`` and ``cities_blockers`` in one step.
    Returns every city with its flight counts, a ``deleted`` flag and, if rejected, the error code.
    """
    cities = read_table(spark, data_dir, CITIES)
    flights = read_table(spark, data_dir, FLIGHTS)
    store = TableStore(spark, out_dir)
    store.save("open-cities", {CITIES.name: cities})
    if not store.has_run("purge-cities"):
        with store.step("purge-cities") as step:
            delete_unreferenced(step, CITIES, col("is_deleted"), {FLIGHTS: flights})

    remaining = store.read(CITIES.name).select("seq", lit(False).alias("deleted"))
    rejected = store.read(rejected_deletes_table_name(CITIES.name)).select(
        "seq", "error_code"
    )
    return (
        _with_flight_counts(cities.select("seq", "label"), flights)
        .join(remaining, "seq", "left")
        .fillna({"deleted": True})
        .join(rejected, "seq", "left")
    )


@resumable
def cities_restrict_relabel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Trim and lowercase each city's label, unless the update would orphan a flight.

    Label matching ignores ASCII case, so only trimming can be rejected. Writes the cities,
    ``cities_refused_updates`` and ``cities_blockers`` in one step. Returns every city with its old
    and new label and, for rejected updates, the error code and number of blocking flight endpoints.
    """
    cities = read_table(spark, data_dir, CITIES)
    flights = read_table(spark, data_dir, FLIGHTS)
    store = TableStore(spark, out_dir)
    store.save("open-cities", {CITIES.name: cities})
    if not store.has_run("relabel-cities"):
        updates = {"label": ascii_lower(trim("label"))}
        with store.step("relabel-cities") as step:
            update_unreferenced(step, CITIES, lit(True), updates, {FLIGHTS: flights})

    n_blockers = expr("aggregate(map_values(blocked_by), 0L, (total, n) -> total + n)")
    rejected = store.read(rejected_updates_table_name(CITIES.name))
    return (
        cities.select("seq", col("label").alias("old_label"))
        .join(store.read(CITIES.name).select("seq", "label"), "seq")
        .join(
            rejected.select("seq", "error_code", n_blockers.alias("n_blockers")),
            "seq",
            "left",
        )
    )
