"""Queries on ``taxi_trips``."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.jobs import ingest, taxi
from tallyforge.operators import fare_models, trips
from tallyforge.runtime import scratch_folder
from tallyforge.sources.tables import read_table, table_path

TRIPS = "taxi_trips"


def taxi_trips_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return trips with parseable numeric fields, and quarantine the rest."""
    output_dir = scratch_folder(spark, "trips")
    path = table_path(data_dir, TRIPS)
    return ingest.ingest_trips(
        spark, path, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    )


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid trips used for the rankings."""
    return trips.clean_trips(read_table(spark, data_dir, TRIPS))


def clean_trips_for_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tolled trips for fare model training, without duration, distance or fare outliers."""
    return trips.clean_trips_for_regression(read_table(spark, data_dir, TRIPS))


def top_active_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 taxis by number of valid trips."""
    return trips.top_active_taxis(clean_trips(spark, data_dir))


def top_earning_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 taxi drivers by mean earnings per minute, with their trip counts."""
    return trips.top_earning_drivers(clean_trips(spark, data_dir))


def top_taxis_by_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 taxis by number of distinct drivers."""
    return trips.top_taxis_by_drivers(clean_trips(spark, data_dir))


def taxi_rankings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the top taxis by trip count and top drivers by earnings per minute."""
    output_dir = scratch_folder(spark, "rankings")
    path = table_path(data_dir, TRIPS)
    return taxi.rank_taxis_and_drivers(
        spark, path, f"{output_dir}/taxis", f"{output_dir}/drivers"
    )


def taxi_fare_ols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return the OLS regression of fare on distance."""
    output_dir = scratch_folder(spark, "fare-line")
    return taxi.fit_fare_line(spark, table_path(data_dir, TRIPS), output_dir)


def fare_lines_per_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress fare on distance for each taxi to help identify anomalous meters."""
    trips_df = read_table(spark, data_dir, TRIPS).dropna(subset=["medallion"])
    return fare_models.fare_line(trips_df, "medallion")


def taxi_fare_descent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress fare on distance with 10 iterations of gradient descent.

    Return the cost, slope and intercept at each iteration.
    """
    return taxi.descend_to_fare_line(spark, table_path(data_dir, TRIPS))


def taxi_total_bold_driver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model total amount with 50 gradient descent iterations and a bold driver learning rate."""
    return taxi.descend_to_total_paid(spark, table_path(data_dir, TRIPS))


def glm_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Gaussian GLM of total amount, giving the optimum that gradient descent approaches."""
    return fare_models.fit_total_paid_glm(read_table(spark, data_dir, TRIPS))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly MAE and MSE of the fare regression."""
    return fare_models.monthly_fare_errors(read_table(spark, data_dir, TRIPS))
