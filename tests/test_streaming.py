"""Tests that streaming jobs match batch results despite shuffled input and restarts."""

import random
from collections import Counter
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tallyforge.jobs import streams as jobs
from tallyforge.operators.logistic import TrainingSchedule
from tallyforge.plans import streams, streams_sql
from tallyforge.sources.filesystem import Folder
from tallyforge.sources.stored_table import StoredTable
from tallyforge.sources.tables import read_table, table_path
from tallyforge.streaming import classifier, counters, trips
from tallyforge.streaming.arrivals import read_file_stream
from tallyforge.streaming.sinks import read_appended
from tests import brute_force
from tests import delivered_files as files
from tests.awkward_tables import make_trip
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    collect_sorted_rows,
    stop_before_publishing,
    write_rows,
)


class FileStreamSimulator:
    """Simulate a file source by writing a table's shuffled rows to three files, one at a time."""

    def __init__(self, spark, folder, dataset, rows):
        self._spark, self._dataset = spark, dataset
        self._folder = Path(folder, f"{dataset}.parquet")
        random.Random(0).shuffle(rows)
        self._pending = [rows[start::3] for start in range(3)]

    def receive(self):
        batch = self._pending.pop()
        write_rows(
            self._folder / f"piece-{len(self._pending)}.parquet", self._dataset, batch
        )
        return self

    def stream(self):
        return read_file_stream(
            self._spark, str(self._folder), self._dataset, files_per_batch=1
        )


@contextmanager
def stop_after_publishing():
    """Interrupt a stream after a batch is committed to its table but before it is checkpointed."""
    original_publish = Folder.publish_text

    def publish_and_interrupt(*args):
        original_publish(*args)
        raise InterruptedError("stopped")

    with mock.patch.object(Folder, "publish_text", publish_and_interrupt):
        yield


def run_with_restarts(start_query, *sources):
    """Process all batches, interrupting the stream once after and once before a table commit."""

    def write_next_batch():
        for source in sources:
            source.receive()

    def run_query():
        start_query(*(source.stream() for source in sources)).awaitTermination()

    for inject_failure in (stop_after_publishing, stop_before_publishing):
        write_next_batch()
        with inject_failure(), pytest.raises(StreamingQueryException, match="stopped"):
            run_query()
    write_next_batch()
    run_query()


def read_corpus_rows(data_dir, split):
    return [
        row for row in read_rows(data_dir, "corpus_lines") if row["split_name"] == split
    ]


@pytest.mark.parametrize(
    ("job", "dataset", "sql"),
    [
        (trips.keep_leaderboards, "taxi_trips", streams_sql.STREAM_TAXI_RANKINGS),
        (
            trips.keep_daily_activity,
            "taxi_trips",
            streams_sql.STREAM_DAILY_TAXI_ACTIVITY,
        ),
        (trips.keep_fare_line, "taxi_trips", streams_sql.STREAM_FARE_OLS),
        (
            counters.keep_weekday_stats,
            "flights",
            streams_sql.STREAM_FLIGHT_WEEKDAY_STATS,
        ),
        (counters.keep_word_counts, "wiki_lines", streams_sql.STREAM_WORD_COUNTS),
    ],
    ids=["leaderboards", "daily activity", "fare line", "weekday stats", "word counts"],
)
def test_aggregates_match_batch_results_after_restarts(
    spark, tiny_dir, tmp_path, job, dataset, sql
):
    folder = str(tmp_path / "out")
    source = FileStreamSimulator(spark, tmp_path, dataset, read_rows(tiny_dir, dataset))
    run_with_restarts(lambda rows: job(rows, folder), source)
    assert_matches_sql(StoredTable(spark, folder).read(), sql, tiny_dir)


def test_two_stream_query_matches_batch_result_after_restarts(
    spark, tiny_dir, tmp_path
):
    folder = str(tmp_path / "out")
    authors = read_table(spark, tiny_dir, "post_creators")
    datasets = ("person_likes", "comment_replies")
    sources = [
        FileStreamSimulator(spark, tmp_path, name, read_rows(tiny_dir, name))
        for name in datasets
    ]
    run_with_restarts(
        lambda *stream_dfs: counters.start_post_activity_stream(*stream_dfs, folder),
        *sources,
    )
    activity = counters.with_authors(StoredTable(spark, folder).read(), authors)
    assert_matches_sql(activity, streams_sql.STREAM_POST_ACTIVITY, tiny_dir)


def test_rejects_existing_table_without_checkpoint(spark, tiny_dir, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(spark.range(1))
    lines = read_file_stream(spark, table_path(tiny_dir, "wiki_lines"), "wiki_lines")
    with pytest.raises(ValueError, match="progress"):
        counters.keep_word_counts(lines, str(tmp_path))


def test_replayed_batch_is_appended_exactly_once(spark, tiny_dir, tmp_path):
    folder = tmp_path / "out"
    source = FileStreamSimulator(
        spark, tmp_path, "taxi_trips", read_rows(tiny_dir, "taxi_trips")
    )
    for batch_id in range(3):
        trips.start_clean_trips_stream(
            source.receive().stream(), str(folder)
        ).awaitTermination()
        # Delete the checkpoint's commit file to simulate a mid-batch failure.
        for commit_file in (folder / "progress" / "commits").glob(f"*{batch_id}*"):
            commit_file.unlink()
    assert_matches_sql(
        read_appended(spark, str(folder)), streams_sql.STREAM_CLEAN_TRIPS, tiny_dir
    )


@pytest.mark.parametrize(
    ("job", "dataset", "deliver", "sql"),
    [
        (
            trips.keep_fare_line,
            "taxi_trips",
            files.trip_file,
            streams_sql.STREAM_FARE_OLS,
        ),
        (
            counters.keep_weekday_stats,
            "flights",
            files.flight_file,
            streams_sql.STREAM_FLIGHT_WEEKDAY_STATS,
        ),
        (
            counters.keep_word_counts,
            "wiki_lines",
            lambda folder, data_dir: files.write_line_file(
                folder, data_dir, "wiki_lines"
            ),
            streams_sql.STREAM_WORD_COUNTS,
        ),
    ],
    ids=["headerless CSV", "CSV with a header", "text"],
)
def test_running_stream_ingests_new_files(
    spark, tiny_dir, tmp_path, job, dataset, deliver, sql
):
    input_dir = tmp_path / "inbox"
    folder = str(tmp_path / "out")
    input_dir.mkdir()
    query = job(
        read_file_stream(spark, str(input_dir), dataset),
        folder,
        every="100 milliseconds",
    )
    try:
        Path(deliver(tmp_path, tiny_dir)).rename(input_dir / "arrived")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(StoredTable(spark, folder).read(), sql, tiny_dir)


def test_lines_are_scored_independently_with_stored_model(spark, awkward_dir):
    reference = brute_force.DenseClassifier(awkward_dir)
    theta, _ = reference.train("rmsprop")
    expected = []
    for line_no, doc_id, text in brute_force.read_corpus_documents(awkward_dir, "test"):
        margin = float(reference.vector(Counter(brute_force.words(text))) @ theta)
        expected.append((line_no, doc_id, margin, int(margin > 0)))
    assert_same_rows(
        streams.stream_document_scoring(spark, awkward_dir).collect(), expected
    )


def test_resumed_training_matches_uninterrupted_training(spark, tiny_dir, tmp_path):
    def set_up_training(name):
        source = FileStreamSimulator(
            spark, tmp_path / name, "corpus_lines", read_corpus_rows(tiny_dir, "train")
        )
        folder = str(tmp_path / name / "model")
        schedule = TrainingSchedule(2, batch_size=None)
        return (
            source,
            folder,
            partial(classifier.keep_training, folder=folder, schedule=schedule),
        )

    source, baseline_dir, start_query = set_up_training("steady")
    for _ in range(3):
        start_query(source.receive().stream()).awaitTermination()
    source, resumed_dir, start_query = set_up_training("stopped")
    run_with_restarts(start_query, source)

    expected = StoredTable(spark, baseline_dir).read().collect()
    assert expected[0].steps == 6
    assert_same_rows(StoredTable(spark, resumed_dir).read().collect(), expected)


def test_stream_trained_model_classifies_held_out_lines(spark, small_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    predictions_dir = str(tmp_path / "verdicts")
    train = FileStreamSimulator(
        spark, tmp_path / "train", "corpus_lines", read_corpus_rows(small_dir, "train")
    )
    test = FileStreamSimulator(
        spark, tmp_path / "test", "corpus_lines", read_corpus_rows(small_dir, "test")
    )
    for _ in range(3):
        classifier.keep_training(train.receive().stream(), model_dir).awaitTermination()
    for _ in range(3):
        classifier.score_documents(
            test.receive().stream(), model_dir, predictions_dir
        ).awaitTermination()
    rows = StoredTable(spark, predictions_dir).read().collect()
    assert len(rows) == len(brute_force.read_corpus_documents(small_dir, "test"))
    labels, predictions = zip(*(("AU" in row.doc_id, row.prediction) for row in rows))
    assert (
        brute_force.balanced_accuracy(
            *brute_force.confusion_counts(labels, predictions)
        )
        > 0.85
    )


def test_vocabulary_and_model_are_fitted_on_all_batches(spark, small_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    model_dir = str(tmp_path / "model")
    predictions_dir = str(tmp_path / "verdicts")
    first, *rest = (
        row for row in read_corpus_rows(small_dir, "train") if "</doc>" in str(row)
    )
    files.write_text(input_dir / "1.txt", [first])
    assert jobs.follow_training(spark, str(input_dir), model_dir).collect() == []
    files.write_text(input_dir / "2.txt", rest[:40])
    initial_model_size = jobs.follow_training(spark, str(input_dir), model_dir).count()
    ingested = [first, *rest[:40]]
    files.write_text(
        input_dir / "3.txt",
        [r for r in read_corpus_rows(small_dir, "train") if r not in ingested],
    )
    jobs.follow_training(spark, str(input_dir), model_dir)

    reference = brute_force.DenseClassifier(small_dir)
    model_rows = StoredTable(spark, model_dir).read().orderBy("term_index").collect()
    assert [row.term for row in model_rows] == [
        *reference.terms,
        None,
    ] and initial_model_size < len(model_rows)
    assert model_rows[0].negatives + model_rows[0].positives >= len(reference.ids)

    lines = read_corpus_rows(small_dir, "test")
    for batch_index, batch in enumerate((lines[:100], lines[100:])):
        files.write_text(tmp_path / "unseen" / f"{batch_index}.txt", batch)
        rows = jobs.follow_scoring(
            spark, str(tmp_path / "unseen"), model_dir, predictions_dir
        ).collect()
    valid_positions = (
        n for n, row in enumerate(lines, 1) if brute_force.parse_line(row["raw_line"])
    )
    expected_line_nos = [
        n if n <= 100 else classifier.LINES_PER_BATCH + n - 100 for n in valid_positions
    ]
    assert sorted(row.line_no for row in rows) == expected_line_nos
    labels, predictions = zip(*(("AU" in row.doc_id, row.prediction) for row in rows))
    assert (
        brute_force.balanced_accuracy(
            *brute_force.confusion_counts(labels, predictions)
        )
        > 0.85
    )


def test_unchanged_driver_ranks_first_when_leader_mean_drops(spark, tmp_path):
    input_dir = tmp_path / "trips.parquet"
    folder = str(tmp_path / "boards")
    batches = [[("A", "30"), ("B", "20"), ("C", "5")], [("C", "6")], [("A", "1")]]
    leaders = []
    for batch_index, batch in enumerate(batches):
        rows = [
            make_trip(hack_license=code, total_amount=amount) for code, amount in batch
        ]
        write_rows(input_dir / f"{batch_index}.parquet", "taxi_trips", rows)
        leaderboards = jobs.follow_leaderboards(spark, str(input_dir), folder, k=1)
        leaders += collect_sorted_rows(
            leaderboards.filter("ranking = 'drivers'").select("code")
        )
    assert leaders == [("A",), ("A",), ("B",)]


@pytest.mark.parametrize(
    ("job", "dataset", "rows"),
    [
        (jobs.follow_clean_trips, "taxi_trips", []),
        (jobs.follow_leaderboards, "taxi_trips", []),
        (jobs.follow_daily_activity, "taxi_trips", []),
        (jobs.follow_fare_line, "taxi_trips", [(0, None, None)]),
        (jobs.follow_flights, "flights", []),
        (jobs.follow_word_counts, "wiki_lines", []),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_empty_input_directory_is_treated_as_empty_dataset(
    spark, empty_dir, tmp_path, job, dataset, rows
):
    (tmp_path / "inbox").mkdir()
    result = job(spark, str(tmp_path / "inbox"), str(tmp_path / "out"))
    assert collect_sorted_rows(result) == rows
    assert (
        result.dtypes
        == job(spark, table_path(empty_dir, dataset), str(tmp_path / "b")).dtypes
    )
