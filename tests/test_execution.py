"""Test physical plans, recovery from executor loss, and shared folder configuration."""

import re
from unittest import mock

import pytest

from tallyforge import runtime
from tallyforge.operators.trips import clean_trips
from tallyforge.plans import flights, social, social_sql, taxi, wiki, wiki_sql
from tallyforge.sources.datasets import read_trips
from tallyforge.sources.tables import read_table
from tests.delivered_files import trip_file
from tests.support import assert_matches_sql, physical_plan


def session_without_shared_folder(master):
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = physical_plan(flights.top_long_haul_airlines(spark, tiny_dir))
    assert "GreaterThanOrEqual(distance,2500)" in plan
    assert "ReadSchema: struct<airline:string,distance:int>" in plan


def test_top_k_shuffles_once_and_avoids_global_sort(spark, tiny_dir):
    plan = physical_plan(taxi.top_earning_drivers(spark, tiny_dir))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "TakeOrderedAndProject" in plan


def test_window_group_limit_is_applied_before_shuffle(spark, tiny_dir):
    plan = physical_plan(social.friend_suggestions(spark, tiny_dir))
    assert "row_number(), 10, Partial" in plan


def test_trip_csv_is_parsed_once_despite_multiple_filters(spark, tiny_dir, tmp_path):
    plan = physical_plan(clean_trips(read_trips(spark, trip_file(tmp_path, tiny_dir))))
    assert plan.count("from_csv(") == 1


def test_approx_frequent_words_avoids_shuffle_by_term(spark, tiny_dir):
    plan = physical_plan(wiki.approx_frequent_words(spark, tiny_dir))
    assert "hashpartitioning(term" not in plan


def test_only_inputs_with_few_files_are_repartitioned(spark, tiny_dir, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    single_file_df = read_table(spark, tiny_dir, "category_lines")
    assert runtime.ensure_min_partitions(single_file_df).rdd.getNumPartitions() == cores
    single_file_df.repartition(cores).write.parquet(str(tmp_path / "many"))
    multi_file_df = spark.read.parquet(str(tmp_path / "many"))
    assert runtime.ensure_min_partitions(multi_file_df) is multi_file_df


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (social.friend_hop_distances, social_sql.FRIEND_HOP_DISTANCES),
        (social.top_jaccard_pairs, social_sql.TOP_JACCARD_PAIRS),
        (wiki.tag_uncategorised_pages, wiki_sql.TAG_UNCATEGORISED_PAGES),
    ],
    ids=["distances", "similar posts", "tags"],
)
def test_recovers_from_executor_loss_after_each_checkpoint(
    spark, tiny_dir, monkeypatch, query, sql
):
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def checkpoint_and_simulate_executor_loss(df):
        checkpointed_df = checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for cached_rdd in spark._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_simulate_executor_loss)
    assert_matches_sql(query(spark, tiny_dir), sql, tiny_dir)


def test_scratch_folder_uses_configured_shared_folder():
    session = session_without_shared_folder("yarn")
    session.conf.get.return_value = "hdfs:///shared/"
    first, second = (runtime.scratch_folder(session, "model") for _ in range(2))
    assert first.startswith("hdfs:///shared/tallyforge/model-") and first != second
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_temp_folder_fallback_requires_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(session_without_shared_folder("yarn"))
    local_session = session_without_shared_folder("local[2]")
    runtime.get_shared_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()
