"""End-to-end build of the flight list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit

from clipyard.operators import rules
from clipyard.operators.lookups import child_key, parent_key, lookup_unique_match
from clipyard.operators.sets import union_all
from clipyard.schema.tables import CITIES, FLIGHTS
from clipyard.sources.catalog import publish_tables
from clipyard.sources.raw import read_table
from clipyard.sources.runs import resumable
from clipyard.sources.scratch import materialized_for
from clipyard.sources.store import Step, TableStore, quarantine_table_name

FLIGHT_LIST = "flight_list"
AMBIGUOUS_FLIGHTS = "ambiguous_flights"


def _load_tables(step: Step, data_dir: str) -> None:
    cities, flights = (
        read_table(step.spark, data_dir, table) for table in (CITIES, FLIGHTS)
    )
    cities = rules.reject_where(cities, rules.within_lengths(CITIES.length_limits))
    parent_tables = {CITIES.name: rules.validate_and_append(step, CITIES.name, cities)}
    rules.validate_and_append(
        step, FLIGHTS.name, rules.reject_orphans(flights, FLIGHTS, parent_tables)
    )


def match_endpoint_cities(flights: DataFrame, cities: DataFrame) -> DataFrame:
    """Add each endpoint's city match count (``n_from``, ``n_to``) and, if unique, the city name."""
    for endpoint in ("from", "to"):
        field = FLIGHTS.field(f"{endpoint}_label")
        key_col = f"_{endpoint}"
        name_col = f"{endpoint}_name"
        city_names = cities.select(parent_key(field), "name").toDF(key_col, name_col)
        matched = lookup_unique_match(
            flights.withColumn(key_col, child_key(field)), city_names, key_col, name_col
        )
        flights = matched.withColumnRenamed("n_matches", f"n_{endpoint}").drop(key_col)
    return flights


def _write_flight_list(store: TableStore) -> None:
    matched = match_endpoint_cities(store.read(FLIGHTS.name), store.read(CITIES.name))
    is_ambiguous = greatest("n_from", "n_to") > 1
    with materialized_for(store.spark, matched) as matched:
        ambiguous = matched.filter(is_ambiguous).drop("from_name", "to_name")
        store.save(
            "list",
            {FLIGHT_LIST: matched.filter(~is_ambiguous), AMBIGUOUS_FLIGHTS: ambiguous},
        )


@resumable
def flights_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str = "airline",
) -> DataFrame:
    """Load cities and flights, and build the flight list with origin and destination names.

    Cities whose label or name exceeds its length limit are quarantined, as are flights with a
    non-null endpoint that matches no loaded city label (ignoring ASCII case). Labels need not be
    unique: if an endpoint matches several cities, the flight is written to ``ambiguous_flights``
    without names.

    Returns every flight with its city match counts and its ``outcome``: ``unknown_from``,
    ``unknown_to``, ``ambiguous`` or ``listed``. Only listed flights have city names.
    """
    store = TableStore(spark, out_dir)
    if not store.has_run("load"):
        with store.step("load") as step:
            _load_tables(step, data_dir)
    if not store.has_run("list"):
        _write_flight_list(store)
    publish_tables(
        store, namespace, [CITIES.name, FLIGHTS.name, FLIGHT_LIST, AMBIGUOUS_FLIGHTS]
    )

    quarantined = match_endpoint_cities(
        store.read(quarantine_table_name(FLIGHTS.name)), store.read(CITIES.name)
    )
    outcomes = [
        store.read(FLIGHT_LIST).withColumn("outcome", lit("listed")),
        store.read(AMBIGUOUS_FLIGHTS).withColumn("outcome", lit("ambiguous")),
        quarantined.selectExpr("id", "n_from", "n_to", "error_message AS outcome"),
    ]
    return union_all(outcomes, fill_missing=True).select(
        "id", "n_from", "n_to", "outcome", "from_name", "to_name"
    )
