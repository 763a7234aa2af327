"""Taxi families (fleets) and their fleet-specific column names."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cabcart.errors import BatchRejected


@dataclass(frozen=True)
class Family:
    """A fleet that publishes trip files.

    ``time_formats`` are fallback Spark datetime patterns for non-ISO timestamp strings.
    """

    name: str
    pickup: str
    dropoff: str
    time_formats: tuple[str, ...] = ()


YELLOW = Family("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime")
GREEN = Family("green", "lpep_pickup_datetime", "lpep_dropoff_datetime")
FAMILIES = {family.name: family for family in (YELLOW, GREEN)}

# A run contains the trips for one pickup weekday (Monday=1 to Sunday=7).
RUN_IDS = range(1, 8)


def detect_family(trips_df: DataFrame) -> Family:
    """Recognise a family by its pickup column."""
    columns = {name.lower() for name in trips_df.columns}
    for family in FAMILIES.values():
        if family.pickup in columns:
            return family
    raise BatchRejected(f"no pickup column among {sorted(columns)}")
