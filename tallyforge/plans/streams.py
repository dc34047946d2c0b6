"""Queries that run a streaming job over a table's files and return its stored output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyforge.jobs import streams
from tallyforge.jobs.rulings import fit_model
from tallyforge.runtime import scratch_folder
from tallyforge.sources.local import create_local_df
from tallyforge.sources.stored_table import StoredTable
from tallyforge.sources.tables import table_path


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the trip stream and append valid trips to the output."""
    return _run_streaming_job(
        spark, streams.follow_clean_trips, table_path(data_dir, "taxi_trips")
    )


def stream_taxi_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally rank taxis by trip count and drivers by earnings per minute."""
    return _run_streaming_job(
        spark, streams.follow_leaderboards, table_path(data_dir, "taxi_trips")
    )


def stream_daily_taxi_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily trip counts and revenue per taxi, updating them for late-arriving trips."""
    return _run_streaming_job(
        spark, streams.follow_daily_activity, table_path(data_dir, "taxi_trips")
    )


def stream_fare_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the OLS regression of fare on distance as trips arrive."""
    return _run_streaming_job(
        spark, streams.follow_fare_line, table_path(data_dir, "taxi_trips")
    )


def stream_flight_weekday_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate delays, cancellations and long hauls by airline and day of week."""
    return _run_streaming_job(
        spark, streams.follow_flights, table_path(data_dir, "flights")
    )


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count each word's occurrences and the lines that contain it."""
    return _run_streaming_job(
        spark, streams.follow_word_counts, table_path(data_dir, "wiki_lines")
    )


def stream_post_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likes and replies per post from two streams and join each post's author."""
    likes_path = table_path(data_dir, "person_likes")
    replies_path = table_path(data_dir, "comment_replies")
    return _run_streaming_job(
        spark, streams.follow_post_activity, likes_path, replies_path, data_dir
    )


def stream_document_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a full-batch classifier, then use it to score the stream of test lines."""
    path = table_path(data_dir, "corpus_lines")
    model_dir = scratch_folder(spark, "model")
    model = fit_model(spark, path)
    if model is None:
        return create_local_df(spark, [], streams.PREDICTION_COLUMNS)
    StoredTable(spark, model_dir).replace(model.as_table(spark))
    return _run_streaming_job(spark, streams.follow_scoring, path, model_dir)


def stream_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier incrementally on the training stream and return its coefficients."""
    return _run_streaming_job(
        spark, streams.follow_training, table_path(data_dir, "corpus_lines")
    )


def _run_streaming_job(
    spark: SparkSession, job: Callable[..., DataFrame], *paths: str
) -> DataFrame:
    return job(spark, *paths, scratch_folder(spark, job.__name__))
