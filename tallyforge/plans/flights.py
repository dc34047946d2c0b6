"""Queries on ``flights``."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.jobs import flights as jobs
from tallyforge.operators import flights
from tallyforge.sources.tables import read_table, table_path

FLIGHTS = "flights"


def top_long_haul_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 airlines by number of flights of at least 2,500 miles."""
    return jobs.find_long_haul_airlines(spark, table_path(data_dir, FLIGHTS))


def top_airline_day_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 (airline, day of week) pairs by total departure delay."""
    return jobs.find_worst_delays(spark, table_path(data_dir, FLIGHTS))


def top_delays_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 airlines by total departure delay for each day of the week."""
    return flights.top_delays_per_day(read_table(spark, data_dir, FLIGHTS))


def top_cancellation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the week with the highest cancellation rate."""
    return jobs.find_cancellation_days(spark, table_path(data_dir, FLIGHTS))


def one_stop_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the connecting flight pairs at each hub on one-stop routes from LAX to JFK."""
    return jobs.find_one_stop_routes(spark, table_path(data_dir, FLIGHTS))


def one_stop_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport pair's one-stop connection count and the hub with most connections."""
    return flights.one_stop_route_matrix(read_table(spark, data_dir, FLIGHTS))
