"""Activity metrics for users and posts in a social network."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.numbers import has_multiple_values
from tallyforge.operators.ranking import most_frequent
from tallyforge.operators.skew import broadcast_or_salted_join
from tallyforge.sources.social import SocialNetwork


def top_active_users(network: SocialNetwork, k: int = 10) -> DataFrame:
    """Return the top ``k`` users as ``(rank, person_id, activity)``.

    Activity counts posts, comments, likes and outgoing friendships.
    """
    actions = _union_frames(
        ["person_id"],
        network.post_creators,
        network.comment_creators,
        network.person_likes,
        network.person_knows,
    )
    return most_frequent(actions, "person_id", k, "activity")


def top_active_posts(network: SocialNetwork, k: int = 10) -> DataFrame:
    """Rank the top ``k`` posts by likes and replies.

    Returns ``(rank, post_id, activity, person_id)``, where ``person_id`` is the author.
    """
    return _top_posts(network, k, network.person_likes, network.comment_replies)


def top_replied_posts(network: SocialNetwork, k: int = 10) -> DataFrame:
    """Rank the top ``k`` posts by thread length (the post plus its replies).

    Returns ``(rank, post_id, activity, person_id)``.
    """
    return _top_posts(network, k, network.post_creators, network.comment_replies)


def activity_correlation(
    network: SocialNetwork, *, fill_zero: bool = False
) -> DataFrame:
    """Compute the Pearson correlation between posts written and likes given per person.

    Returns one row, ``(n_people, correlation)``, with a null correlation if it is undefined. Only
    people with both posts and likes are included, unless ``fill_zero`` treats a missing count as 0.
    """
    actions = _union_frames(
        ["person_id", "is_post"],
        network.post_creators.withColumn("is_post", F.lit(True)),
        network.person_likes.withColumn("is_post", F.lit(False)),
    )
    person_counts = (
        actions.filter(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            F.count_if("is_post").alias("posts"),
            F.count_if(~F.col("is_post")).alias("likes"),
        )
    )
    if not fill_zero:
        person_counts = person_counts.filter(
            (F.col("posts") > 0) & (F.col("likes") > 0)
        )
    r = F.try_divide(
        F.covar_pop("posts", "likes"), F.stddev_pop("posts") * F.stddev_pop("likes")
    )
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return person_counts.agg(
        F.count("*").alias("n_people"),
        F.when(
            has_multiple_values("posts") & has_multiple_values("likes"), clamped
        ).alias("correlation"),
    )


def participations(network: SocialNetwork) -> DataFrame:
    """Return distinct ``(post_id, person_id)`` pairs for post authors, likers and repliers."""
    repliers = network.comment_replies.join(network.comment_creators, "comment_id")
    participants = _union_frames(
        ["post_id", "person_id"], network.post_creators, network.person_likes, repliers
    )
    return participants.dropna().distinct()


def post_participants(network: SocialNetwork) -> DataFrame:
    """Return ``(post_id, members, n_members)``, with each post's participants as a sorted array.

    Each array must fit in one row. Use :func:`participations` for further processing.
    """
    return collect_member_lists(participations(network), "post_id", "person_id")


def collect_member_lists(pairs: DataFrame, key: str, member: str) -> DataFrame:
    """Aggregate distinct ``(key, member)`` rows into ``(key, members, n_members)``.

    Partial aggregation builds one array per group in each task, so the final step only merges them.
    """
    lists = pairs.groupBy(key).agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
    return lists.withColumn("n_members", F.size("members").cast("long"))


def _top_posts(network: SocialNetwork, k: int, *actions: DataFrame) -> DataFrame:
    """Rank posts before joining authors, so an unmatched post leaves a gap in the ranks."""
    ranked = most_frequent(
        _union_frames(["post_id"], *actions), "post_id", k, "activity"
    )
    with_authors = broadcast_or_salted_join(network.post_creators, ranked, "post_id", k)
    return with_authors.select("rank", "post_id", "activity", "person_id")


def _union_frames(columns: list[str], *frames: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, (frame.select(*columns) for frame in frames))
