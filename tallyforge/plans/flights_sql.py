"""DuckDB SQL equivalents of the flight queries."""

from tallyforge.plans.sql_parts import top_k_sql

TOP_LONG_HAUL_AIRLINES = top_k_sql(
    """SELECT airline, count(*) AS n_flights
    FROM flights WHERE distance >= 2500 AND airline IS NOT NULL GROUP BY airline""",
    "n_flights DESC, airline",
    3,
)

_DELAYS = """
SELECT airline, day_of_week, sum(departure_delay)::BIGINT AS total_delay FROM flights
WHERE airline IS NOT NULL AND day_of_week IS NOT NULL AND departure_delay IS NOT NULL GROUP BY ALL
"""

TOP_AIRLINE_DAY_DELAYS = top_k_sql(_DELAYS, "total_delay DESC, airline, day_of_week", 3)

TOP_DELAYS_PER_DAY = top_k_sql(
    _DELAYS, "total_delay DESC, airline", 3, within="day_of_week"
)

TOP_CANCELLATION_DAYS = """
SELECT day_of_week, sum(coalesce(cancelled, 0))::BIGINT AS n_cancelled, count(*) AS n_flights,
       n_cancelled / n_flights AS ratio
FROM flights WHERE day_of_week IS NOT NULL GROUP BY day_of_week
ORDER BY ratio DESC, day_of_week LIMIT 1
"""

_CONNECTIONS = """
WITH routes AS (SELECT origin_airport, destination_airport, count(*) AS n FROM flights GROUP BY ALL)
SELECT a.origin_airport AS origin, a.destination_airport AS hub,
       b.destination_airport AS destination, a.n * b.n AS n_pairs
FROM routes a JOIN routes b ON a.destination_airport = b.origin_airport
"""

ONE_STOP_ROUTES = (
    f"SELECT * FROM ({_CONNECTIONS}) WHERE origin = 'LAX' AND destination = 'JFK'"
)

ONE_STOP_ROUTE_MATRIX = f"""
SELECT origin, destination, count(*) AS n_hubs, sum(n_pairs)::BIGINT AS n_pairs,
       first(hub ORDER BY n_pairs DESC, hub) AS best_hub
FROM ({_CONNECTIONS}) WHERE origin <> destination GROUP BY origin, destination
"""
