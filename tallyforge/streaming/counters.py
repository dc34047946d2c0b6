"""Streaming aggregations of flights, word counts and post activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyforge.operators.flights import weekday_stats
from tallyforge.operators.vocabulary import word_and_line_counts
from tallyforge.runtime import ensure_min_partitions
from tallyforge.sources.lines import parse_documents
from tallyforge.sources.stored_table import BatchId, StoredTable
from tallyforge.streaming.sinks import for_each_batch, publish_aggregate


def keep_weekday_stats(
    flights: DataFrame, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain flight, long-haul, delay and cancellation statistics per airline and weekday."""
    return publish_aggregate(weekday_stats(flights), folder, every)


def keep_word_counts(
    lines: DataFrame, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain ``(term, n, n_lines)`` for a stream of tagged pages. Terms are never evicted."""

    def process_batch(batch: DataFrame, batch_id: BatchId) -> None:
        counts = word_and_line_counts(ensure_min_partitions(batch))
        StoredTable(batch.sparkSession, folder).add(counts, ["term"], batch_id)

    return for_each_batch(
        parse_documents(lines).select("text"), process_batch, folder, every
    )


def start_post_activity_stream(
    likes: DataFrame, replies: DataFrame, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain ``(post_id, n_likes, n_replies, activity)`` from the like and reply streams.

    Micro-batches never read the posts table. Join it at read time with :func:`with_authors`.
    """

    def process_batch(batch: DataFrame, batch_id: BatchId) -> None:
        counts = batch.groupBy("post_id").agg(
            F.count_if("is_like").alias("n_likes"),
            F.count_if(~F.col("is_like")).alias("n_replies"),
            F.count("*").alias("activity"),
        )
        StoredTable(batch.sparkSession, folder).add(counts, ["post_id"], batch_id)

    like_events = likes.select("post_id", F.lit(True).alias("is_like"))
    reply_events = replies.select("post_id", F.lit(False).alias("is_like"))
    return for_each_batch(like_events.union(reply_events), process_batch, folder, every)


def with_authors(activity: DataFrame, post_creators: DataFrame) -> DataFrame:
    """Join post activity to each author's ``person_id``, dropping unmatched posts."""
    return post_creators.select("post_id", "person_id").join(activity, "post_id")
