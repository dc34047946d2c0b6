"""Streaming jobs that ingest new files and incrementally update a stored table.

Each job processes the files added since its last run on the same output folder, and returns the
table. With a trigger interval ``every``, such as "1 minute", it runs until it is stopped. If no
data has arrived yet, the job returns its result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyforge.operators.fare_models import fare_line
from tallyforge.operators.flights import weekday_stats
from tallyforge.operators.trips import clean_trips
from tallyforge.sources.local import create_local_df
from tallyforge.sources.social import read_relation
from tallyforge.sources.stored_table import StoredTable
from tallyforge.streaming import classifier, counters, trips
from tallyforge.streaming.arrivals import read_file_stream, read_corpus_stream
from tallyforge.streaming.sinks import read_appended

LEADERBOARD_COLUMNS = "ranking string, rank int, code string, score double"
DAILY_COLUMNS = "medallion string, pickup_date date, n_trips long, takings double"
WORD_COLUMNS = "term string, n long, n_lines long"
ACTIVITY_COLUMNS = "post_id long, n_likes long, n_replies long, activity long"
PREDICTION_COLUMNS = "line_no long, doc_id string, margin double, prediction int"
MODEL_COLUMNS = "term string, term_index int, coefficient double"


def follow_clean_trips(
    spark: SparkSession, trips_path: str, folder: str, *, every: str | None = None
) -> DataFrame:
    """Append valid incoming trips to a table with exactly-once semantics."""
    trips_df = read_file_stream(spark, trips_path, "taxi_trips")
    trips.start_clean_trips_stream(trips_df, folder, every=every).awaitTermination()
    return read_appended(spark, folder, clean_trips(trips_df).schema)


def follow_leaderboards(
    spark: SparkSession,
    trips_path: str,
    folder: str,
    *,
    k: int = 10,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the leaderboards of busiest taxis and top-earning drivers."""
    trips_df = read_file_stream(spark, trips_path, "taxi_trips")
    query = trips.keep_leaderboards(trips_df, folder, k=k, every=every)
    return _read_result_or_default(
        query, folder, create_local_df(spark, [], LEADERBOARD_COLUMNS)
    )


def follow_daily_activity(
    spark: SparkSession, trips_path: str, folder: str, *, every: str | None = None
) -> DataFrame:
    """Incrementally update daily trips and revenue per taxi, including arbitrarily late data."""
    trips_df = read_file_stream(spark, trips_path, "taxi_trips")
    query = trips.keep_daily_activity(trips_df, folder, every=every)
    return _read_result_or_default(
        query, folder, create_local_df(spark, [], DAILY_COLUMNS)
    )


def follow_fare_line(
    spark: SparkSession, trips_path: str, folder: str, *, every: str | None = None
) -> DataFrame:
    """Incrementally update the least-squares regression of fare on distance."""
    trips_df = read_file_stream(spark, trips_path, "taxi_trips")
    query = trips.keep_fare_line(trips_df, folder, every=every)
    return _read_result_or_default(query, folder, fare_line(_empty_like(trips_df)))


def follow_flights(
    spark: SparkSession, flights_path: str, folder: str, *, every: str | None = None
) -> DataFrame:
    """Incrementally update delay, cancellation and long-haul stats per airline and weekday."""
    flights_df = read_file_stream(spark, flights_path, "flights")
    query = counters.keep_weekday_stats(flights_df, folder, every=every)
    return _read_result_or_default(
        query, folder, weekday_stats(_empty_like(flights_df))
    )


def follow_word_counts(
    spark: SparkSession, pages_path: str, folder: str, *, every: str | None = None
) -> DataFrame:
    """Incrementally update each word's total count and the number of lines containing it."""
    lines_df = read_file_stream(spark, pages_path, "wiki_lines")
    query = counters.keep_word_counts(lines_df, folder, every=every)
    return _read_result_or_default(
        query, folder, create_local_df(spark, [], WORD_COLUMNS)
    )


def follow_post_activity(
    spark: SparkSession,
    likes_path: str,
    replies_path: str,
    network_folder: str,
    folder: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update likes and replies per post, and join authors from ``network_folder``."""
    likes = read_file_stream(spark, likes_path, "person_likes")
    replies = read_file_stream(spark, replies_path, "comment_replies")
    authors = read_relation(spark, network_folder, "post_creators")
    query = counters.start_post_activity_stream(likes, replies, folder, every=every)
    activity = _read_result_or_default(
        query, folder, create_local_df(spark, [], ACTIVITY_COLUMNS)
    )
    return counters.with_authors(activity, authors)


def follow_scoring(
    spark: SparkSession,
    test_path: str,
    model_folder: str,
    folder: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Classify incoming documents with a stored model, appending each prediction exactly once."""
    docs_df = read_corpus_stream(spark, test_path, "test")
    query = classifier.score_documents(docs_df, model_folder, folder, every=every)
    return _read_result_or_default(
        query, folder, create_local_df(spark, [], PREDICTION_COLUMNS)
    )


def follow_training(
    spark: SparkSession, train_path: str, folder: str, *, every: str | None = None
) -> DataFrame:
    """Incrementally train the rulings classifier on a stream of labelled documents.

    Returns ``(term, term_index, coefficient)``. The intercept comes last and has a null term.
    """
    docs_df = read_corpus_stream(spark, train_path, "train")
    query = classifier.keep_training(docs_df, folder, every=every)
    model = _read_result_or_default(
        query, folder, create_local_df(spark, [], MODEL_COLUMNS)
    )
    return model.select("term", "term_index", "coefficient")


def _read_result_or_default(
    query: StreamingQuery, folder: str, default_df: DataFrame
) -> DataFrame:
    query.awaitTermination()
    table = StoredTable(default_df.sparkSession, folder)
    return table.read() if table.exists() else default_df


def _empty_like(df: DataFrame) -> DataFrame:
    return create_local_df(df.sparkSession, [], df.schema.toDDL())
