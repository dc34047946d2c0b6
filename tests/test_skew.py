"""Tests that salted joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from tallyforge.operators.skew import (
    HotKey,
    fan_out_join,
    find_hot_keys,
    salted_lookup_join,
    selective_join,
    broadcast_or_salted_join,
)
from tallyforge.runtime import BROADCAST_ROWS_SETTING, ROWS_PER_KEY_SETTING
from tests.support import physical_plan, collect_sorted_rows


@pytest.fixture(autouse=True)
def behave_like_a_large_join(configure):
    configure(ROWS_PER_KEY_SETTING, 20)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def make_skewed_df(spark, num_rows, value_col):
    """Build a DataFrame in which every second row has key 0 and one row has a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") > 1, F.col("id"))
    return spark.range(num_rows).select(key.alias("key"), F.col("id").alias(value_col))


def largest_partition_fraction(df):
    sizes = [len(rows) for rows in df.rdd.glom().collect()]
    return max(sizes) / sum(sizes)


def test_hot_keys_are_detected_by_join_output_size(spark):
    left = make_skewed_df(spark, 12, "a")
    right = make_skewed_df(spark, 8, "b")
    assert find_hot_keys("key", left) == []
    assert find_hot_keys("key", left, right) == [HotKey(0, 6, 4)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    df = make_skewed_df(spark, 600, "a")
    lookup = spark.range(50).select(F.col("id").alias("key"), "id")
    assert collect_sorted_rows(
        salted_lookup_join(df, lookup, "key", how)
    ) == collect_sorted_rows(df.join(lookup, "key", how))


@pytest.mark.parametrize(("left_size", "right_size"), [(200, 200), (2, 900), (900, 2)])
def test_fan_out_join_matches_plain_join_and_reduces_skew(spark, left_size, right_size):
    left = make_skewed_df(spark, left_size, "a")
    right = make_skewed_df(spark, right_size, "b")
    plain = left.join(right, "key")
    salted = fan_out_join(left, right, "key")
    assert collect_sorted_rows(salted) == collect_sorted_rows(plain)
    assert largest_partition_fraction(salted) < 0.4 < largest_partition_fraction(plain)


@pytest.mark.parametrize(
    ("limit", "strategy"), [(50, "BroadcastHashJoin"), (49, "SortMergeJoin")]
)
def test_selective_join_broadcasts_only_within_row_limit(
    spark, configure, limit, strategy
):
    configure(BROADCAST_ROWS_SETTING, limit)
    left = make_skewed_df(spark, 100, "a")
    right = make_skewed_df(spark, 50, "b")
    joined = selective_join(left, right, "key")
    assert strategy in physical_plan(joined)
    assert collect_sorted_rows(joined) == collect_sorted_rows(left.join(right, "key"))


def test_lookup_above_broadcast_limit_falls_back_to_salting(spark, configure):
    configure(BROADCAST_ROWS_SETTING, 100)
    lookup = spark.range(900).toDF("key")
    joined = broadcast_or_salted_join(
        make_skewed_df(spark, 900, "a").coalesce(1), lookup, "key", 900
    )
    assert joined.count() == 899
    assert largest_partition_fraction(joined) < 0.4
