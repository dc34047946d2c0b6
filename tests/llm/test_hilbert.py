"""Tests for Hilbert curve adjacency, shard balance and per-shard value ranges."""

import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyforge.llm.hilbert import (
    assign_hilbert_shards,
    shard_ranges,
    with_curve_index,
    write_shards,
)
from tallyforge.llm.queries import document_shards
from tests.llm.corpora import EDGE_CASE_ROWS, table
from tests.support import physical_plan, collect_sorted_rows


def assert_shards_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert set(sizes) <= set(range(num_shards))
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    expected_slots = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    coordinates = [F.shiftright("id", bits * i) % 2**bits for i in range(dimensions)]
    grid_df = with_curve_index(spark.range(2 ** (bits * dimensions)), coordinates, bits)
    path = np.array(collect_sorted_rows(grid_df.select("curve_index", *coordinates)))
    assert path[:, 0].tolist() == list(range(len(path)))
    assert (np.abs(np.diff(path[:, 1:], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_either_skewed_column_skips_most_shards(spark, tmp_path):
    df = spark.range(4096).selectExpr(
        "exp(id % 64) AS price", "chr(48 + id div 64) AS brand"
    )
    sharded_df = assign_hilbert_shards(df, ["price", "brand"], 16)
    ranges = shard_ranges(sharded_df, ["price", "brand"]).collect()
    assert (
        sum(shard.min_price <= np.exp(20) <= shard.max_price for shard in ranges) == 4
    )
    assert sum(shard.min_brand <= "Z" <= shard.max_brand for shard in ranges) == 4
    write_shards(sharded_df, str(tmp_path / "out"))
    written_df = spark.read.parquet(str(tmp_path / "out")).select(*sharded_df.columns)
    assert collect_sorted_rows(written_df) == collect_sorted_rows(sharded_df)


def test_hot_cell_is_split_evenly_regardless_of_partitioning(spark):
    df = spark.range(1003).selectExpr("id", "if(id % 3 > 0, 7, id) AS a", "'same' AS b")
    sharded_rows = assign_hilbert_shards(
        df, ["a", "b"], 16, ties=["id"], bits=4
    ).collect()
    assert_shards_balanced_and_contiguous(sharded_rows, 16)
    repartitioned_df = assign_hilbert_shards(
        df.repartition(3), ["a", "b"], 16, ties=["id"], bits=4
    )
    assert sorted(repartitioned_df.collect()) == sorted(sharded_rows)


def test_sample_corpus_is_sharded_in_curve_order_without_python_udfs(spark, small_dir):
    sharded_df = document_shards(spark, small_dir)
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert_shards_balanced_and_contiguous(rows, 16)
    assert all(
        first.curve_index <= second.curve_index for first, second in pairwise(rows)
    )
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in table(small_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert not re.search("Python|Arrow|Pandas", physical_plan(sharded_df))


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    null_lang_df = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    rows = assign_hilbert_shards(
        null_lang_df, ["source", "lang", "n_chars"], 16, bits=3
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {(row.position, row.axis_0, row.range_id) for row in rows} == {
        ("extra",) * 3
    }
    assert_shards_balanced_and_contiguous(rows, 16)
    assert (
        assign_hilbert_shards(no_docs, ["source", "n_chars"], 16, bits=3).collect()
        == []
    )
    with pytest.raises(ValueError, match="62 bits"):
        assign_hilbert_shards(no_docs, ["source"] * 8, 16)
