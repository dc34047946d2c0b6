"""DuckDB SQL equivalents of the social network queries, without their pruning optimisations."""

from tallyforge.plans.sql_parts import top_k_sql

TOP_ACTIVE_USERS = top_k_sql(
    """SELECT person_id, count(*) AS activity FROM (
        SELECT person_id FROM post_creators UNION ALL SELECT person_id FROM comment_creators
        UNION ALL SELECT person_id FROM person_likes UNION ALL SELECT person_id FROM person_knows)
    WHERE person_id IS NOT NULL GROUP BY person_id""",
    "activity DESC, person_id",
    10,
)


def _top_posts_sql(activity_table: str) -> str:
    activity_sql = f"""
    SELECT post_id, count(*) AS activity
    FROM (SELECT post_id FROM {activity_table} UNION ALL SELECT post_id FROM comment_replies)
    GROUP BY post_id"""
    ranked_sql = top_k_sql(activity_sql, "activity DESC, post_id", 10)
    return f"SELECT * FROM ({ranked_sql}) JOIN post_creators USING (post_id)"


TOP_ACTIVE_POSTS = _top_posts_sql("person_likes")

TOP_REPLIED_POSTS = _top_posts_sql("post_creators")

ACTIVITY_CORRELATION = """
SELECT count(*) AS n_people,
       if(count(DISTINCT posts) > 1 AND count(DISTINCT likes) > 1, corr(posts, likes), NULL)
           AS correlation
FROM (SELECT person_id, count(*) AS posts FROM post_creators GROUP BY person_id)
JOIN (SELECT person_id, count(*) AS likes FROM person_likes GROUP BY person_id) USING (person_id)
"""

_PARTICIPATIONS = """
SELECT * FROM (
    SELECT post_id, person_id FROM post_creators
    UNION SELECT post_id, person_id FROM person_likes
    UNION SELECT post_id, person_id FROM comment_replies JOIN comment_creators USING (comment_id))
WHERE person_id IS NOT NULL
"""

POST_PARTICIPANTS = f"""
SELECT post_id, list(person_id ORDER BY person_id) AS members, count(*) AS n_members
FROM ({_PARTICIPATIONS}) GROUP BY post_id
"""

_POST_PAIRS = f"""
WITH busy AS (
    SELECT *, count(*) OVER (PARTITION BY post_id) AS n FROM ({_PARTICIPATIONS}) QUALIFY n > 12)
SELECT a.post_id AS post_a, b.post_id AS post_b, count(*) AS n_shared,
       a.n + b.n - count(*) AS n_union, n_shared / n_union AS jaccard
FROM busy a JOIN busy b ON a.person_id = b.person_id AND a.post_id < b.post_id
GROUP BY a.post_id, b.post_id, a.n, b.n
"""

TOP_JACCARD_PAIRS = top_k_sql(_POST_PAIRS, "jaccard DESC, post_a, post_b", 10)

ALL_SIMILAR_POSTS = (
    f"SELECT post_a, post_b, jaccard FROM ({_POST_PAIRS}) WHERE jaccard >= 0.4"
)

_PATHS = """
SELECT DISTINCT a.person_id, a.friend_id AS via, b.friend_id
FROM person_knows a JOIN person_knows b ON a.friend_id = b.person_id
"""

EXACT_TWO_HOP_REACH = f"""
SELECT person_id, count(*) AS n_reach, list(friend_id ORDER BY friend_id) AS members
FROM (SELECT person_id, friend_id FROM ({_PATHS}) UNION FROM person_knows) GROUP BY person_id
"""

TOP_TWO_HOP_REACH = top_k_sql(EXACT_TWO_HOP_REACH, "n_reach DESC, person_id", 10)

FRIEND_SUGGESTIONS = top_k_sql(
    f"""SELECT person_id, friend_id AS candidate_id, count(*) AS n_via
    FROM ({_PATHS}) ANTI JOIN person_knows USING (person_id, friend_id)
    WHERE person_id <> friend_id GROUP BY ALL""",
    "n_via DESC, candidate_id",
    10,
    within="person_id",
)

FRIEND_HOP_DISTANCES = """
WITH RECURSIVE reached (source_id, person_id, hops) USING KEY (person_id) AS (
    (SELECT person_id, person_id, 0 FROM person_knows GROUP BY person_id
     ORDER BY count(DISTINCT friend_id) DESC, person_id LIMIT 1)
    UNION ALL
    SELECT DISTINCT source_id, friend_id, hops + 1 FROM reached JOIN person_knows USING (person_id)
    WHERE friend_id NOT IN (SELECT person_id FROM recurring.reached))
SELECT * FROM reached
"""

FRIEND_CLUSTERING = """
WITH edges AS (SELECT DISTINCT * FROM person_knows WHERE person_id <> friend_id),
links AS (
    SELECT a.person_id, count(*) AS n FROM edges a JOIN edges b USING (person_id)
    JOIN edges c ON c.person_id = a.friend_id AND c.friend_id = b.friend_id GROUP BY ALL)
SELECT person_id, n_friends, coalesce(n, 0) AS n_links,
       n_links / nullif(n_friends * (n_friends - 1), 0) AS clustering
FROM (SELECT person_id, count(*) AS n_friends FROM edges GROUP BY ALL)
LEFT JOIN links USING (person_id)
"""

SOCIAL_NETWORK_REPORT = f"""
SELECT 'users' AS question, rank, person_id AS id_a, NULL::BIGINT AS id_b,
       activity::DOUBLE AS score FROM ({TOP_ACTIVE_USERS})
UNION ALL SELECT 'posts', rank, post_id, person_id, activity FROM ({TOP_ACTIVE_POSTS})
UNION ALL SELECT 'reach', rank, person_id, NULL, n_reach FROM ({TOP_TWO_HOP_REACH})
UNION ALL SELECT 'correlation', 1, NULL, NULL, correlation FROM ({ACTIVITY_CORRELATION})
UNION ALL SELECT 'similar', rank, post_a, post_b, jaccard FROM ({TOP_JACCARD_PAIRS})
"""
