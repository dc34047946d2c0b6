"""Job that builds the social network analytics report."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators import activity
from tallyforge.operators.graph import top_two_hop_reach
from tallyforge.operators.set_similarity import top_jaccard_pairs
from tallyforge.runtime import materialize, run_concurrently
from tallyforge.sources.social import read_network

# Minimum number of participants for a post to be included in the similarity comparison.
MIN_POST_PARTICIPANTS = 13


def report_on_network(spark: SparkSession, folder: str, *, k: int = 10) -> DataFrame:
    """Run five analytics queries on a folder of social network relation files.

    Returns ``(question, rank, id_a, id_b, score)``: the most active "users", the most active
    "posts" with their authors, the largest two-hop "reach", the "correlation" of posts written and
    likes given, and the most "similar" pairs of posts.
    """
    network = read_network(spark, folder)

    def rank_users() -> DataFrame:
        return _format_answer(
            "users", activity.top_active_users(network, k), "activity", "person_id"
        )

    def rank_posts() -> DataFrame:
        ranking = activity.top_active_posts(network, k)
        return _format_answer("posts", ranking, "activity", "post_id", "person_id")

    def rank_reach() -> DataFrame:
        return _format_answer(
            "reach", top_two_hop_reach(network.person_knows, k), "n_reach", "person_id"
        )

    def correlate() -> DataFrame:
        correlation_df = activity.activity_correlation(network).withColumn(
            "rank", F.lit(1)
        )
        return _format_answer("correlation", correlation_df, "correlation")

    def find_similar() -> DataFrame:
        pairs = top_jaccard_pairs(
            activity.participations(network), MIN_POST_PARTICIPANTS, k
        )
        return _format_answer("similar", pairs, "jaccard", "set_a", "set_b")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, rank_users, rank_posts, rank_reach, correlate, find_similar
        ),
    )


def _format_answer(
    question: str,
    ranking: DataFrame,
    score: str,
    id_a: str | None = None,
    id_b: str | None = None,
) -> DataFrame:
    def get_id_column(name: str | None) -> Column:
        return F.col(name) if name else F.lit(None).cast("long")

    return materialize(
        ranking.select(
            F.lit(question).alias("question"),
            "rank",
            get_id_column(id_a).alias("id_a"),
            get_id_column(id_b).alias("id_b"),
            F.col(score).cast("double").alias("score"),
        )
    )
