"""Taxi fare regression models. Each takes raw trips and filters out those invalid for training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators import estimators
from tallyforge.operators.least_squares import simple_ols
from tallyforge.operators.metrics import regression_metrics
from tallyforge.operators.trips import clean_trips_for_regression
from tallyforge.runtime import materialize
from tallyforge.sources.local import create_local_df

# Features used to predict the total amount paid.
TOTAL_FEATURES = ("minutes", "distance", "fare", "surcharge")


def fare_line(trips: DataFrame, *by: str) -> DataFrame:
    """Regress fare on distance and return ``(*by, n_trips, slope, intercept)``.

    Also supports streaming DataFrames.
    """
    valid_trips = clean_trips_for_regression(trips, keep=by)
    return simple_ols(
        valid_trips, "trip_distance", "fare_amount", *by
    ).withColumnRenamed("n", "n_trips")


def monthly_fare_errors(trips: DataFrame) -> DataFrame:
    """Return ``(pickup_month, n_trips, mae, mse)`` for one fare regression fitted on all months."""
    valid_trips = clean_trips_for_regression(trips, keep=["pickup_datetime"])
    month = F.trunc(F.col("pickup_datetime").cast("date"), "month").alias(
        "pickup_month"
    )
    examples = materialize(
        valid_trips.select(month, "trip_distance", F.col("fare_amount").alias("label"))
    )
    fit = simple_ols(examples, "trip_distance", "label").first()
    prediction = F.col("trip_distance") * fit.slope + fit.intercept
    errors = regression_metrics(
        examples.withColumn("prediction", prediction).dropna(), "pickup_month"
    )
    return errors.withColumnRenamed("n", "n_trips")


def total_paid_examples(trips: DataFrame) -> DataFrame:
    """Select ``TOTAL_FEATURES`` and the total paid (``label``), dropping incomplete trips."""
    valid_trips = clean_trips_for_regression(trips).dropna(
        subset=["surcharge", "total_amount"]
    )
    return valid_trips.select(
        (F.col("trip_secs") / 60).alias("minutes"),
        F.col("trip_distance").alias("distance"),
        F.col("fare_amount").alias("fare"),
        "surcharge",
        F.col("total_amount").alias("label"),
    )


def fit_total_paid_glm(trips: DataFrame, family: str = "gaussian") -> DataFrame:
    """Fit a GLM for the total amount paid.

    Returns one row: ``n_trips``, a ``b_`` coefficient per feature, ``intercept`` and ``deviance``.
    """
    examples = materialize(total_paid_examples(trips))
    stat_names = [*(f"b_{name}" for name in TOTAL_FEATURES), "intercept", "deviance"]
    n_trips = examples.count()
    stats = [None] * len(stat_names)
    if n_trips:
        vectors = estimators.with_dense_features(examples, TOTAL_FEATURES)
        model = estimators.glm_regression(family).fit(vectors)
        stats = [*model.coefficients.tolist(), model.intercept, model.summary.deviance]
    ddl = ", ".join(["n_trips long", *(f"{name} double" for name in stat_names)])
    return create_local_df(trips.sparkSession, [(n_trips, *stats)], ddl)
