"""Test row indices and prefix sums over a global sort order."""

from itertools import accumulate

from pyspark.sql import functions as F

from tallyforge.operators.ordering import (
    with_row_index,
    with_group_row_index,
    with_exclusive_prefix_sum,
)
from tests.support import collect_sorted_rows


def test_prefix_sum_accumulates_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(500).selectExpr("(id * 7919) % 500 AS key", "id % 9 AS value")
    keys, values, prefix_sums = zip(
        *collect_sorted_rows(with_exclusive_prefix_sum(df, ["key"], "value", "before"))
    )
    assert keys == tuple(range(500))
    assert prefix_sums == tuple(accumulate(values[:-1], initial=0))


def test_row_index_splits_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    indexed_df = with_row_index(
        spark.range(4000).select(F.lit("hot").alias("key")), ["key"], "place"
    )
    rows = indexed_df.select("place", F.spark_partition_id()).collect()
    assert sorted(row_index for row_index, _ in rows) == list(range(4000))
    assert len({partition_id for _, partition_id in rows}) >= 4


def test_row_index_starts_at_zero_in_each_group(spark):
    df = spark.range(300).selectExpr("id", "id % 3 AS kind")
    indexed_df = with_group_row_index(df, "kind", [F.desc("id")], "place").select(
        "id", "place"
    )
    assert collect_sorted_rows(indexed_df) == [(n, (299 - n) // 3) for n in range(300)]
