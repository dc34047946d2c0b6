"""Taxi trip validation, and taxi and driver rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.numbers import all_of, as_number, is_number
from tallyforge.operators.ranking import (
    score_desc,
    most_frequent,
    top_k,
    top_k_per_group,
)

NUMERIC_FIELDS = (
    "trip_secs",
    "trip_distance",
    "fare_amount",
    "surcharge",
    "tolls_amount",
    "total_amount",
)


def all_numeric(columns: Sequence[str]) -> Column:
    """Check whether all the string ``columns`` parse as numbers. The result is never null."""
    return all_of(is_number(F.col(name)) for name in columns)


def filter_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose string ``columns`` all parse as numbers, and cast those columns to double."""
    return df.filter(all_numeric(columns)).withColumns(
        {name: _try_cast_double(name) for name in columns}
    )


def filter_non_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exactly the rows that :func:`filter_numeric` drops, unchanged."""
    return df.filter(~all_numeric(columns))


def clean_trips(trips: DataFrame) -> DataFrame:
    """Keep valid trips: over a minute, over 0.10 miles, and with fare and total over $0.10."""
    lower_bounds = {
        "trip_secs": 60,
        "trip_distance": 0.10,
        "fare_amount": 0.10,
        "total_amount": 0.10,
    }
    valid_trips = trips.filter(
        all_of(_try_cast_double(name) > bound for name, bound in lower_bounds.items())
    )
    return filter_numeric(valid_trips, list(lower_bounds)).select(
        "medallion", "hack_license", "pickup_datetime", *lower_bounds
    )


def clean_trips_for_regression(
    trips: DataFrame,
    max_distance: float = 50,
    keep: Sequence[str] = ("medallion", "hack_license"),
    paid: str = "tolls_amount",
) -> DataFrame:
    """Remove duration, distance and fare outliers for fare models, and require ``paid`` >= $3.

    Returns the ``keep`` columns and the six numeric columns. Numeric columns that are not validated
    are null where they cannot be parsed.
    """
    valid_trips = trips.filter(
        (_try_cast_double(paid) >= 3)
        & _try_cast_double("trip_secs").between(120, 3600)
        & _try_cast_double("fare_amount").between(3, 200)
        & _try_cast_double("trip_distance").between(1, max_distance)
    )
    required_cols = ["trip_secs", "trip_distance", "fare_amount", paid]
    optional_casts = {
        name: as_number(F.col(name))
        for name in NUMERIC_FIELDS
        if name not in required_cols
    }
    return (
        filter_numeric(valid_trips, required_cols)
        .withColumns(optional_casts)
        .select(*keep, *NUMERIC_FIELDS)
    )


def earnings_per_minute() -> Column:
    """Compute a cleaned trip's earnings in dollars per minute."""
    return F.col("total_amount") / (F.col("trip_secs") / 60)


def top_active_taxis(cleaned_trips: DataFrame, k: int = 10) -> DataFrame:
    """Return ``(rank, medallion, n_trips)`` for the ``k`` taxis with the most trips."""
    return most_frequent(cleaned_trips, "medallion", k, "n_trips")


def earnings_totals(cleaned_trips: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_trips`` and ``per_minute_sum`` per non-null key, both additive across batches."""
    return (
        cleaned_trips.filter(all_of(F.col(key).isNotNull() for key in keys))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_trips"),
            F.sum(earnings_per_minute()).alias("per_minute_sum"),
        )
    )


def mean_earnings(totals: DataFrame) -> DataFrame:
    """Replace the sum from :func:`earnings_totals` with ``per_minute``, the mean across trips."""
    mean = F.col("per_minute_sum") / F.col("n_trips")
    return totals.withColumn("per_minute", mean).drop("per_minute_sum")


def top_earning_drivers(cleaned_trips: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``(rank, hack_license, n_trips, per_minute)`` by mean earnings per minute."""
    earnings = mean_earnings(earnings_totals(cleaned_trips, "hack_license"))
    return top_k(earnings, k, score_desc("per_minute"), "hack_license")


def top_taxis_by_drivers(cleaned_trips: DataFrame, k: int = 10) -> DataFrame:
    """Return ``(rank, medallion, n_drivers, n_trips)`` for the top taxis by distinct drivers."""
    taxis = (
        cleaned_trips.filter(F.col("medallion").isNotNull())
        .groupBy("medallion")
        .agg(
            F.count_distinct("hack_license").alias("n_drivers"),
            F.count("*").alias("n_trips"),
        )
    )
    return top_k(taxis, k, F.desc("n_drivers"), "medallion")


def leaderboard_totals(cleaned_trips: DataFrame) -> DataFrame:
    """Compute :func:`earnings_totals` per ``(ranking, code)`` for taxis and drivers in one pass."""
    codes = F.stack(
        F.lit(2), F.lit("taxis"), "medallion", F.lit("drivers"), "hack_license"
    )
    unpivoted = cleaned_trips.select(
        codes.alias("ranking", "code"), "trip_secs", "total_amount"
    )
    return earnings_totals(unpivoted, "ranking", "code")


def leaderboards(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return ``(ranking, rank, code, score)``: taxis by trips, drivers by earnings per minute."""
    score = F.when(F.col("ranking") == "taxis", F.col("n_trips")).otherwise(
        F.col("per_minute")
    )
    scores = mean_earnings(totals).select("ranking", "code", score.alias("score"))
    return top_k_per_group(scores, "ranking", k, score_desc("score"), "code")


def _try_cast_double(name: str) -> Column:
    return F.col(name).try_cast("double")
