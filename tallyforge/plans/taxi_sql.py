"""DuckDB SQL equivalents of the taxi queries."""

from tallyforge.plans.sql_parts import number, top_k_sql

_NUMERIC_FIELDS = (
    "trip_secs",
    "trip_distance",
    "fare_amount",
    "surcharge",
    "tolls_amount",
    "total_amount",
)

_TYPED_TRIPS = f"""
SELECT * REPLACE ({", ".join(f"{number(name)} AS {name}" for name in _NUMERIC_FIELDS)}) FROM taxi_trips
"""


def _regression_trips_sql(max_distance: int = 50) -> str:
    return f"""
    SELECT * FROM ({_TYPED_TRIPS})
    WHERE trip_secs BETWEEN 120 AND 3600 AND fare_amount BETWEEN 3 AND 200
      AND trip_distance BETWEEN 1 AND {max_distance} AND tolls_amount >= 3"""


TAXI_TRIPS_INGEST = (
    f"SELECT * FROM ({_TYPED_TRIPS}) WHERE COLUMNS({list(_NUMERIC_FIELDS)}) IS NOT NULL"
)

CLEAN_TRIPS = f"""
SELECT medallion, hack_license, pickup_datetime, trip_secs, trip_distance, fare_amount, total_amount
FROM ({_TYPED_TRIPS})
WHERE trip_secs > 60 AND trip_distance > 0.10 AND fare_amount > 0.10 AND total_amount > 0.10
"""

CLEAN_TRIPS_FOR_REGRESSION = f"""
SELECT medallion, hack_license, {", ".join(_NUMERIC_FIELDS)} FROM ({_regression_trips_sql()})
"""

TOP_ACTIVE_TAXIS = top_k_sql(
    f"""SELECT medallion, count(*) AS n_trips
    FROM ({CLEAN_TRIPS}) WHERE medallion IS NOT NULL GROUP BY medallion""",
    "n_trips DESC, medallion",
    10,
)

TOP_EARNING_DRIVERS = top_k_sql(
    f"""SELECT hack_license, count(*) AS n_trips, avg(total_amount / (trip_secs / 60)) AS per_minute
    FROM ({CLEAN_TRIPS}) WHERE hack_license IS NOT NULL GROUP BY hack_license""",
    "round(per_minute, 9) DESC, hack_license",
    10,
)

TOP_TAXIS_BY_DRIVERS = top_k_sql(
    f"""SELECT medallion, count(DISTINCT hack_license) AS n_drivers, count(*) AS n_trips
    FROM ({CLEAN_TRIPS}) WHERE medallion IS NOT NULL GROUP BY medallion""",
    "n_drivers DESC, medallion",
    10,
)

TAXI_RANKINGS_JOB = f"""
SELECT 'taxis' AS ranking, rank, medallion AS code, n_trips::DOUBLE AS score
FROM ({TOP_ACTIVE_TAXIS})
UNION ALL
SELECT 'drivers', rank, hack_license, per_minute FROM ({TOP_EARNING_DRIVERS})
"""

_OLS_AGGREGATES = """
count(*) AS n_trips,
if(count(DISTINCT trip_distance) > 1, regr_slope(fare_amount, trip_distance), NULL) AS slope,
if(count(DISTINCT trip_distance) > 1, regr_intercept(fare_amount, trip_distance), NULL) AS intercept
"""

TAXI_FARE_OLS_JOB = f"SELECT {_OLS_AGGREGATES} FROM ({_regression_trips_sql()})"

FARE_LINES_PER_TAXI = f"""
SELECT medallion, {_OLS_AGGREGATES} FROM ({_regression_trips_sql()}) WHERE medallion IS NOT NULL GROUP BY medallion
"""

REGRESSION_METRICS = f"""
SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, count(*) AS n_trips,
       avg(abs(miss)) AS mae, avg(miss * miss) AS mse
FROM (
    SELECT pickup_datetime, fare_amount - (SELECT intercept FROM ({TAXI_FARE_OLS_JOB}))
           - trip_distance * (SELECT slope FROM ({TAXI_FARE_OLS_JOB})) AS miss
    FROM ({_regression_trips_sql()}))
WHERE pickup_datetime IS NOT NULL AND miss IS NOT NULL GROUP BY pickup_month
"""

# Both gradient descent queries compute each iteration explicitly, with a full pass over the trips.
TAXI_FARE_DESCENT_JOB = f"""
WITH RECURSIVE points AS MATERIALIZED (
    SELECT trip_distance AS x, fare_amount AS y FROM ({_regression_trips_sql(100)})
), steps (iteration, slope, intercept) AS (
    SELECT 0, 0::DOUBLE, 0::DOUBLE
    UNION ALL
    SELECT iteration + 1, slope + 1e-6 * avg(x * (y - slope * x - intercept)),
           intercept + 1e-6 * avg(y - slope * x - intercept)
    FROM steps JOIN points ON iteration < 10 GROUP BY iteration, slope, intercept)
SELECT iteration, (SELECT sum((y - slope * x - intercept) ^ 2) FROM points) AS cost,
       slope, intercept
FROM steps WHERE EXISTS (FROM points)
"""

TAXI_TOTAL_BOLD_DRIVER_JOB = f"""
WITH RECURSIVE points AS MATERIALIZED (
    SELECT [trip_secs / 60, trip_distance, fare_amount, surcharge, 1] AS x, total_amount AS y
    FROM ({_regression_trips_sql()}) WHERE surcharge IS NOT NULL AND total_amount IS NOT NULL
), steps (iteration, cost, rate, b, next_b) AS (
    SELECT -1, NULL::DOUBLE, 1e-6, NULL::DOUBLE[], [0, 0, 0, 0, 0]::DOUBLE[]
    UNION ALL
    SELECT iteration + 1, new_cost, new_rate, next_b,
           list_transform(range(1, 6), lambda i: next_b[i] + new_rate * pull[i])
    FROM (
        SELECT iteration, next_b, sum(r * r) AS new_cost,
               rate * CASE WHEN cost IS NULL THEN 1 WHEN sum(r * r) < cost THEN 1.05 ELSE 0.5 END
                   AS new_rate,
               [avg(x[1] * r), avg(x[2] * r), avg(x[3] * r), avg(x[4] * r), avg(r)] AS pull
        FROM (SELECT *, y - list_dot_product(x, next_b) AS r
              FROM steps JOIN points ON iteration < 50)
        GROUP BY iteration, cost, rate, next_b))
SELECT iteration, cost, rate AS learning_rate, b[1] AS b_minutes, b[2] AS b_distance,
       b[3] AS b_fare, b[4] AS b_surcharge, b[5] AS intercept
FROM steps WHERE iteration >= 0
"""
