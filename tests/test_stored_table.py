"""Tests for stored tables and the jobs that merge incremental batches into them."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyforge.jobs.upserts import list_superseded, merge_earnings, merge_term_index
from tallyforge.sources.filesystem import Folder
from tallyforge.sources.local import create_local_df
from tallyforge.sources.stored_table import BatchId, StoredTable
from tests.awkward_tables import make_trip
from tests.support import (
    collect_sorted_rows,
    stop_before_publishing,
    make_document_line,
    write_rows,
)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


@pytest.fixture
def add(spark, table):
    def add_batch(rows, source, sequence=0):
        totals = create_local_df(spark, rows, "key int, n long")
        table.add(totals, ["key"], BatchId(source, sequence))

    return add_batch


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_add_increments_existing_keys_and_inserts_new_keys(table, add):
    add([(1, 10), (2, 20)], "monday")
    add([], "tuesday")
    add([(2, 1), (3, 5)], "wednesday")
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 21), (3, 5)]


def test_batch_replay_is_idempotent(table, add):
    for source, sequence in [("a", 0), ("b", 0), ("a", 0), ("b", 1), ("b", 0)]:
        add([(1, 1)], source, sequence)
    assert collect_sorted_rows(table.read()) == [(1, 3)]


def test_merge_writes_only_batch_rows_and_preserves_reader_snapshots(spark, table, add):
    table.add(
        spark.range(200_000).selectExpr("int(id) key", "1L n"), ["key"], BatchId("all")
    )
    snapshot = table.read()
    add([(4000 * n, 1) for n in range(50)], "few")
    new_files = set(table.read().inputFiles()) - set(snapshot.inputFiles())
    assert (
        spark.read.parquet(*new_files).count() == 50
        and table.superseded_folders() == []
    )
    assert collect_sorted_rows(snapshot.groupBy("n").count()) == [(1, 200_000)]
    assert collect_sorted_rows(table.read().groupBy("n").count()) == [
        (1, 199_950),
        (2, 50),
    ]


def test_compaction_merges_small_runs_and_skips_large_run(spark, table, add, tmp_path):
    table.add(
        spark.range(50_000).selectExpr("int(id) AS key", "0L AS n"),
        ["key"],
        BatchId("all"),
    )
    large_run_files = set(table.read().inputFiles())
    for day in [*range(12), 0, 7]:
        add([(day % 3, 1), (9, 1)], f"day {day}")
    files = set(table.read().inputFiles())
    assert large_run_files <= files and len({Path(name).parent for name in files}) <= 6
    assert collect_sorted_rows(table.read().filter("n > 0")) == [
        (0, 4),
        (1, 4),
        (2, 4),
        (9, 12),
    ]
    superseded = [
        path for (path,) in list_superseded(spark, str(tmp_path / "table")).collect()
    ]
    assert superseded and not any(path in name for path in superseded for name in files)
    assert (
        max((tmp_path / "table" / "versions").glob("*.json")).read_text().count("day")
        == 1
    )


def test_read_returns_latest_version(spark, table):
    for version in range(10):
        table.replace(create_local_df(spark, [(version,)], "key int"))
        assert collect_sorted_rows(table.read()) == [(version,)]


def test_compaction_preserves_latest_revision_and_all_appended_rows(
    spark, table, tmp_path
):
    log_table = StoredTable(spark, str(tmp_path / "log"))
    for sequence, revision in enumerate([2, 6, 1, 4, 3, 5]):
        batch_df = create_local_df(spark, [("a", revision)], "key string, revision int")
        table.upsert(batch_df, "key", "revision", BatchId("stream", sequence))
        log_table.append(batch_df, BatchId("stream", sequence))
    assert table.superseded_folders() and collect_sorted_rows(table.read()) == [
        ("a", 6)
    ]
    assert collect_sorted_rows(log_table.read()) == [
        ("a", revision) for revision in range(1, 7)
    ]


def test_merge_succeeds_after_replace(spark, table, add):
    table.replace(create_local_df(spark, [(1, 1), (2, 2)], "key int, n long"))
    add([(2, 1)], "monday")
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 3)]


def test_failed_write_preserves_previous_version(spark, table, add):
    add([(1, 10)], "monday")
    with pytest.raises(Exception, match="task lost"):
        table.replace(
            spark.range(4).select(F.raise_error("task lost").cast("int").alias("key"))
        )
    assert collect_sorted_rows(table.read()) == [(1, 10)]


def test_published_version_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("versions/1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("versions/1.json", "second")
    assert folder.read_text("versions/1.json") == "first"


def test_merge_earnings_weights_trips_equally_and_recovers_from_interruption(
    spark, tmp_path
):
    folder = str(tmp_path / "earnings")
    slow_trip = make_trip(total_amount="10")
    fast_trip = make_trip(total_amount="10", trip_secs="120")
    first_path = write_rows(
        tmp_path / "1.parquet", "taxi_trips", [slow_trip, slow_trip, slow_trip]
    )
    new_driver_trip = {**fast_trip, "hack_license": "D2"}
    second_path = write_rows(
        tmp_path / "2.parquet", "taxi_trips", [fast_trip, new_driver_trip]
    )
    merge_earnings(spark, first_path, "first", folder)
    with stop_before_publishing(), pytest.raises(InterruptedError):
        merge_earnings(spark, second_path, "second", folder)
    assert collect_sorted_rows(merge_earnings(spark, first_path, "first", folder)) == [
        ("D1", 3, 1.0)
    ]
    for _ in range(2):
        merged = merge_earnings(spark, second_path, "second", folder)
        assert collect_sorted_rows(merged) == [("D1", 4, 2.0), ("D2", 1, 5.0)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0, 1)])
def test_merge_term_index_keeps_latest_revision_regardless_of_batch_order(
    spark, tmp_path, order
):
    batches = [
        [
            (1, make_document_line("a", "old words")),
            (2, make_document_line("b", "soon gone")),
            (3, "broken"),
        ],
        [
            (4, make_document_line("a", "draft")),
            (5, make_document_line("a", "new new words")),
        ],
        [(6, make_document_line("b", "1984")), (7, make_document_line("c", "fresh"))],
    ]
    for file_index, batch_index in enumerate(order):
        path = write_rows(
            tmp_path / f"{file_index}.parquet", "wiki_lines", batches[batch_index]
        )
        index = merge_term_index(spark, path, Path(path).name, str(tmp_path / "index"))
    assert collect_sorted_rows(index) == [
        ("a", "new", 5, 2),
        ("a", "words", 5, 1),
        ("c", "fresh", 7, 1),
    ]


def test_merge_term_index_requires_line_numbers(spark, tmp_path):
    with pytest.raises(ValueError, match="line numbers"):
        merge_term_index(spark, "dump.txt", "first", str(tmp_path))
