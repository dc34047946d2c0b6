"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from tallyforge.plans import taxi_sql, wiki_sql

STREAM_CLEAN_TRIPS = taxi_sql.CLEAN_TRIPS

STREAM_TAXI_RANKINGS = taxi_sql.TAXI_RANKINGS_JOB

STREAM_FARE_OLS = taxi_sql.TAXI_FARE_OLS_JOB

STREAM_DAILY_TAXI_ACTIVITY = f"""
SELECT medallion, pickup_datetime::DATE AS pickup_date, count(*) AS n_trips,
       sum(total_amount) AS takings
FROM ({taxi_sql.CLEAN_TRIPS}) WHERE medallion IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY ALL
"""

STREAM_FLIGHT_WEEKDAY_STATS = """
SELECT airline, day_of_week, count(*) AS n_flights,
       count(*) FILTER (distance >= 2500) AS n_long_haul,
       sum(departure_delay)::BIGINT AS total_delay,
       sum(coalesce(cancelled, 0))::BIGINT AS n_cancelled, n_cancelled / n_flights AS ratio
FROM flights WHERE airline IS NOT NULL AND day_of_week IS NOT NULL GROUP BY airline, day_of_week
"""

STREAM_WORD_COUNTS = f"""
SELECT term, count(*) AS n, count(DISTINCT line_no) AS n_lines
FROM (SELECT line_no, unnest(tokens) AS term FROM ({wiki_sql.TOKENIZE_LETTERS})) GROUP BY term
"""

STREAM_POST_ACTIVITY = """
SELECT post_id, person_id, count(*) FILTER (is_like) AS n_likes,
       count(*) FILTER (NOT is_like) AS n_replies, count(*) AS activity
FROM (SELECT post_id, true AS is_like FROM person_likes
      UNION ALL SELECT post_id, false FROM comment_replies)
JOIN post_creators USING (post_id) GROUP BY ALL
"""
