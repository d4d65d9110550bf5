"""City display name lookup for flights."""

from pyspark.sql import DataFrame

from clipyard.operators.lookups import translate


def resolve_city_names(flights: DataFrame, cities: DataFrame) -> DataFrame:
    """Replace each flight's ``from`` and ``to`` city labels with ``from_name`` and ``to_name``.

    ``cities`` must have ``label`` and ``name``. An unknown label yields a null name, and a label
    matching multiple cities fails the query, so flights are never dropped or duplicated.
    """
    column_mapping = {"from": "from_name", "to": "to_name"}
    return translate(flights, cities, "label", "name", column_mapping).drop(
        *column_mapping
    )
