"""Delays, cancellations and one-stop connections of scheduled flights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.ranking import most_frequent, top_k, top_k_per_group
from tallyforge.operators.skew import fan_out_join
from tallyforge.runtime import materialize

LONG_HAUL_MILES = 2500


def top_long_haul_airlines(
    flights: DataFrame, min_distance: int = LONG_HAUL_MILES, k: int = 3
) -> DataFrame:
    """Find the ``k`` airlines with the most flights of at least ``min_distance`` miles.

    Returns ``(rank, airline, n_flights)``.
    """
    long_haul = flights.filter(F.col("distance") >= min_distance)
    return most_frequent(long_haul, "airline", k, "n_flights")


def top_airline_day_delays(flights: DataFrame, k: int = 3) -> DataFrame:
    """Return ``(rank, airline, day_of_week, total_delay)`` for the ``k`` largest totals overall."""
    return top_k(
        _sum_delays_by_airline_day(flights),
        k,
        F.desc("total_delay"),
        "airline",
        "day_of_week",
    )


def top_delays_per_day(flights: DataFrame, k: int = 3) -> DataFrame:
    """Return ``(day_of_week, rank, airline, total_delay)`` for the ``k`` largest totals per day."""
    return top_k_per_group(
        _sum_delays_by_airline_day(flights),
        "day_of_week",
        k,
        F.desc("total_delay"),
        "airline",
    )


def top_cancellation_days(flights: DataFrame, k: int = 1) -> DataFrame:
    """Find the ``k`` days of the week with the highest cancellation rate.

    Returns ``(day_of_week, n_cancelled, n_flights, ratio)``.
    """
    return (
        flights.filter(F.col("day_of_week").isNotNull())
        .groupBy("day_of_week")
        .agg(_count_cancelled(), F.count("*").alias("n_flights"))
        .withColumn("ratio", F.col("n_cancelled") / F.col("n_flights"))
        .orderBy(F.desc("ratio"), "day_of_week")
        .limit(k)
    )


def weekday_stats(flights: DataFrame) -> DataFrame:
    """Aggregate flights, long-haul flights, delays and cancellations by airline and day of week.

    Supports streaming DataFrames.
    """
    return (
        flights.filter(F.col("airline").isNotNull() & F.col("day_of_week").isNotNull())
        .groupBy("airline", "day_of_week")
        .agg(
            F.count("*").alias("n_flights"),
            F.count_if(F.col("distance") >= LONG_HAUL_MILES).alias("n_long_haul"),
            F.sum("departure_delay").alias("total_delay"),
            _count_cancelled(),
        )
        .withColumn("ratio", F.col("n_cancelled") / F.col("n_flights"))
    )


def one_stop_routes(flights: DataFrame, origin: str, destination: str) -> DataFrame:
    """Count connecting flight pairs per hub, returning ``(origin, hub, destination, n_pairs)``.

    The count is arrivals times departures, computed in one scan without enumerating the pairs.
    """
    is_inbound = F.col("origin_airport") == origin
    is_outbound = F.col("destination_airport") == destination
    hubs = F.array(
        F.when(is_inbound, F.col("destination_airport")),
        F.when(is_outbound, F.col("origin_airport")),
    )
    return (
        flights.filter(is_inbound | is_outbound)
        .select(F.posexplode(hubs).alias("leg", "hub"))
        .filter(F.col("hub").isNotNull())
        .groupBy("hub")
        .agg(
            (F.count_if(F.col("leg") == 0) * F.count_if(F.col("leg") == 1)).alias(
                "n_pairs"
            )
        )
        .filter(F.col("n_pairs") > 0)
        .withColumns({"origin": F.lit(origin), "destination": F.lit(destination)})
        .select("origin", "hub", "destination", "n_pairs")
    )


def one_stop_route_matrix(flights: DataFrame) -> DataFrame:
    """Return ``(origin, destination, n_hubs, n_pairs, best_hub)`` for all one-stop airport pairs.

    Flights are pre-aggregated by route, so the join scales with routes rather than flight volume.
    """
    routes = materialize(
        flights.dropna(subset=["origin_airport", "destination_airport"])
        .groupBy("origin_airport", "destination_airport")
        .count()
    )
    first_legs = routes.toDF("origin", "hub", "n_first")
    second_legs = routes.toDF("hub", "destination", "n_second")
    n_pairs = F.col("n_first") * F.col("n_second")
    return (
        fan_out_join(first_legs, second_legs, "hub")
        .filter(F.col("origin") != F.col("destination"))
        .groupBy("origin", "destination")
        .agg(
            F.count("*").alias("n_hubs"),
            F.sum(n_pairs).alias("n_pairs"),
            F.min_by("hub", F.struct(-n_pairs, "hub")).alias("best_hub"),
        )
    )


def _sum_delays_by_airline_day(flights: DataFrame) -> DataFrame:
    return (
        flights.dropna(subset=["airline", "day_of_week", "departure_delay"])
        .groupBy("airline", "day_of_week")
        .agg(F.sum("departure_delay").alias("total_delay"))
    )


def _count_cancelled() -> Column:
    return F.sum(F.coalesce("cancelled", F.lit(0))).alias("n_cancelled")
