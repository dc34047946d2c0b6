"""Queries on the five social network tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.jobs.social import MIN_POST_PARTICIPANTS, report_on_network
from tallyforge.operators import activity, graph, set_similarity, standing
from tallyforge.sources.social import read_network
from tallyforge.sources.tables import read_table

KNOWS = "person_knows"
AS_POSTS = {"set_a": "post_a", "set_b": "post_b"}


def social_network_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most active users and posts, widest reach, post-like correlation and most similar posts."""
    return report_on_network(spark, data_dir)


def top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users by total number of posts, comments, likes and friendships."""
    return activity.top_active_users(read_network(spark, data_dir))


def top_active_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 posts by total likes and replies, with their authors."""
    return activity.top_active_posts(read_network(spark, data_dir))


def top_replied_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 posts by thread length, with their authors."""
    return activity.top_replied_posts(read_network(spark, data_dir))


def activity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between posts written and likes given per user."""
    return activity.activity_correlation(read_network(spark, data_dir))


def post_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who wrote, replied to or liked each post."""
    return activity.post_participants(read_network(spark, data_dir))


def top_jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 post pairs by Jaccard similarity of their participants.

    Only posts that meet the ``MIN_POST_PARTICIPANTS`` threshold are compared.
    """
    memberships_df = activity.participations(read_network(spark, data_dir))
    pairs_df = set_similarity.top_jaccard_pairs(memberships_df, MIN_POST_PARTICIPANTS)
    return pairs_df.withColumnsRenamed(AS_POSTS)


def approx_similar_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find post pairs whose participants have a Jaccard similarity of at least 0.4.

    Only posts that meet the ``MIN_POST_PARTICIPANTS`` threshold are compared.
    """
    memberships_df = activity.participations(read_network(spark, data_dir))
    pairs_df = set_similarity.find_similar_pairs(
        memberships_df, 0.4, MIN_POST_PARTICIPANTS
    )
    return pairs_df.select("set_a", "set_b", "jaccard").withColumnsRenamed(AS_POSTS)


def top_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users by two-hop reach, with the users reachable from each."""
    return graph.list_top_two_hop_reach(read_table(spark, data_dir, KNOWS))


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's two-hop reach (number of friends and friends of friends)."""
    return graph.estimate_two_hop_reach(read_table(spark, data_dir, KNOWS))


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 non-friends, ranked by number of two-hop paths to them."""
    return graph.friend_suggestions(read_table(spark, data_dir, KNOWS))


def friend_hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest path lengths from the highest-degree user to all reachable users."""
    return graph.hop_distances(read_table(spark, data_dir, KNOWS))


def person_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank in the friendship graph."""
    return standing.influence(read_table(spark, data_dir, KNOWS))


def friend_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's local clustering coefficient in the friendship graph."""
    return standing.clustering(read_table(spark, data_dir, KNOWS))
