"""Jobs on scheduled flights, which are delivered as comma CSV with a header."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.operators import flights
from tallyforge.sources.datasets import read_flights


def find_long_haul_airlines(
    spark: SparkSession,
    flights_path: str,
    *,
    min_distance: int = flights.LONG_HAUL_MILES,
    k: int = 3,
) -> DataFrame:
    """Find the airlines with the most long-haul flights."""
    return flights.top_long_haul_airlines(
        read_flights(spark, flights_path), min_distance, k
    )


def find_worst_delays(
    spark: SparkSession, flights_path: str, *, k: int = 3
) -> DataFrame:
    """Find the (airline, weekday) pairs with the highest total departure delay."""
    return flights.top_airline_day_delays(read_flights(spark, flights_path), k)


def find_cancellation_days(
    spark: SparkSession, flights_path: str, *, k: int = 1
) -> DataFrame:
    """Find the weekday with the highest cancellation rate."""
    return flights.top_cancellation_days(read_flights(spark, flights_path), k)


def find_one_stop_routes(
    spark: SparkSession,
    flights_path: str,
    *,
    origin: str = "LAX",
    destination: str = "JFK",
) -> DataFrame:
    """Count the connecting flight pairs between two airports, grouped by hub."""
    return flights.one_stop_routes(
        read_flights(spark, flights_path), origin, destination
    )
