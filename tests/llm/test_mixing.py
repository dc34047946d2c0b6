"""Tests for mixture targets against a water-filling reference, and for stream proportions."""

import re
from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from tallyforge.llm.mixing import cyclic_weights, build_weighted_mixture, word_count
from tallyforge.llm.queries import source_mix
from tallyforge.runtime import BROADCAST_ROWS_SETTING
from tallyforge.sources.local import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, table
from tests.support import assert_same_rows, physical_plan


def reference_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([3, 1, 2]),
        )
    )
    targets = {}
    while weights:
        rate = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if rate * weights[source] > 2 * source_sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(rate * weights.pop(source), 2 * source_sizes[source])
    return targets


def test_sample_corpus_meets_targets_without_python_udfs(spark, small_dir):
    source_sizes = Counter()
    sampled_sizes = Counter()
    mixture_df = source_mix(spark, small_dir)
    for doc in table(small_dir, "documents"):
        source_sizes[doc["source"]] += len(doc["text"].encode().split())
    rows = mixture_df.collect()
    targets = reference_targets(source_sizes)
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    max_doc_size = max(row.size for row in rows)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_size
        for source in source_sizes
    )
    assert 0 <= sampled_sizes.total() - 1.5 * source_sizes.total() < max_doc_size
    assert not re.search("Python|Arrow|Pandas", physical_plan(mixture_df))


def test_stream_prefixes_match_weights_regardless_of_partitioning(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    source_expr = "elt(least(id % 10, 3) + 1, 'a', 'b', 'unweighted', 'hot') AS source"
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", source_expr, "id % 7 + 1 AS tokens"
    )
    weights_df = create_local_df(
        spark, [("a", 2), ("b", 1), ("hot", 1)], "source string, weight int"
    )
    stream_rows = (
        build_weighted_mixture(docs_df, weights_df, F.col("tokens"), 0.3, 2)
        .stream()
        .orderBy("offset")
        .collect()
    )
    offsets = list(accumulate((row.size for row in stream_rows), initial=0))
    assert [row.offset for row in stream_rows] == offsets[:-1]
    token_counts = Counter()
    expected_shares = {"a": 0.5, "b": 0.25, "hot": 0.25}
    for row in stream_rows:
        token_counts[row.source] += row.size
        assert (
            abs(
                token_counts[row.source]
                - expected_shares[row.source] * token_counts.total()
            )
            <= 7
        )
    epochs = [row.epoch for row in stream_rows if row.source == "a"]
    assert epochs == sorted(epochs) and epochs.count(0) == 300 < len(epochs)

    configure(BROADCAST_ROWS_SETTING, 0)
    repartitioned_df = build_weighted_mixture(
        docs_df.repartition(3), weights_df, F.col("tokens"), 0.3, 2
    ).stream()
    assert repartitioned_df.orderBy("offset").collect() == stream_rows


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    def collect_mixture(docs_df):
        weights_df = cyclic_weights(docs_df, (3.0, 1.0, 2.0))
        return (
            build_weighted_mixture(docs_df, weights_df, word_count("text"), 1.5, 2)
            .documents()
            .collect()
        )

    expected = [
        (row[0], row[3], len((row[1] or "").encode().split())) for row in EDGE_CASE_ROWS
    ]
    rows = collect_mixture(odd_docs)
    source_sizes = Counter()
    assert_same_rows((row[:3] for row in rows), expected)
    for _, source, size in expected:
        source_sizes[source] += size
    assert {row.source: row.target for row in rows} == pytest.approx(
        reference_targets(source_sizes)
    )
    assert all(
        row.copies == 2 * (row.size > 0) for row in rows if row.source != "books"
    )
    assert collect_mixture(no_docs) == []
