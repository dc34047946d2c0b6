"""Taxi trip jobs: leaderboards and fare models.

Lines without exactly 17 fields and records with unparseable numbers are dropped. A header line
fails numeric parsing too, so headers are optional.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators import fare_models, trips
from tallyforge.operators.least_squares import gradient_descent
from tallyforge.runtime import materialize
from tallyforge.sources.datasets import read_trips
from tallyforge.sources.local import create_local_df
from tallyforge.sources.reports import format_pair, write_report


def rank_taxis_and_drivers(
    spark: SparkSession,
    trips_path: str,
    taxis_folder: str,
    drivers_folder: str,
    *,
    k: int = 10,
) -> DataFrame:
    """Write rankings of the busiest taxis and the drivers with the highest earnings per minute.

    Each folder gets one text file with a ``(code, score)`` line per rank. Returns both rankings
    as ``(ranking, rank, code, score)``.
    """
    valid_trips = trips.clean_trips(read_trips(spark, trips_path))
    rankings = materialize(trips.leaderboards(trips.leaderboard_totals(valid_trips), k))
    taxis, drivers = (
        rankings.filter(F.col("ranking") == name) for name in ("taxis", "drivers")
    )
    write_report(
        taxis, format_pair(F.col("code"), F.col("score").cast("long")), taxis_folder
    )
    write_report(drivers, format_pair(F.col("code"), F.col("score")), drivers_folder)
    return rankings


def fit_fare_line(
    spark: SparkSession, trips_path: str, output_folder: str
) -> DataFrame:
    """Fit a linear regression of fare on distance, and write the slope and intercept.

    The folder gets one text file with two lines, both "null" if the fit is undefined.
    """
    model = materialize(fare_models.fare_line(read_trips(spark, trips_path)))
    values = model.select(
        F.posexplode(F.array("slope", "intercept")).alias("position", "value")
    )
    write_report(
        values, F.format_string("%s", "value"), output_folder, order_by="position"
    )
    return model


def descend_to_fare_line(
    spark: SparkSession,
    trips_path: str,
    *,
    steps: int = 10,
    learning_rate: float = 1e-6,
) -> DataFrame:
    """Regress fare on distance by gradient descent, using trips of up to 100 miles.

    Returns ``(iteration, cost, slope, intercept)`` for the initial state and after each step.
    """
    valid_trips = trips.clean_trips_for_regression(
        read_trips(spark, trips_path), max_distance=100
    )
    history = gradient_descent(
        valid_trips, ["trip_distance"], "fare_amount", steps, learning_rate
    )
    rows = [(step.iteration, step.cost, *step.coefficients) for step in history]
    return create_local_df(
        spark, rows, "iteration int, cost double, slope double, intercept double"
    )


def descend_to_total_paid(
    spark: SparkSession,
    trips_path: str,
    *,
    steps: int = 50,
    learning_rate: float = 1e-6,
) -> DataFrame:
    """Regress total paid on minutes, distance, fare and surcharge with an adaptive learning rate.

    Returns the cost, learning rate and coefficients for the initial state and after each step.
    """
    examples = fare_models.total_paid_examples(read_trips(spark, trips_path))
    history = gradient_descent(
        examples,
        fare_models.TOTAL_FEATURES,
        "label",
        steps,
        learning_rate,
        bold_driver=True,
    )
    rows = [
        (step.iteration, step.cost, step.learning_rate, *step.coefficients)
        for step in history
    ]
    slope_fields = ", ".join(f"b_{name} double" for name in fare_models.TOTAL_FEATURES)
    schema = f"iteration int, cost double, learning_rate double, {slope_fields}, intercept double"
    return create_local_df(spark, rows, schema)
