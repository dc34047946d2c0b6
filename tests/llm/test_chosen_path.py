"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyforge.llm import chosen_path, linking, queries_sql
from tallyforge.llm.chosen_path import find_near_duplicates
from tallyforge.llm.queries import near_duplicate_classes
from tests.llm.corpora import (
    brute_force_clusters,
    documents,
    mutate_text,
    random_text,
    words,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows


def shingles(text, length=3):
    tokens = text.split()
    return {tuple(tokens[i : i + length]) for i in range(len(tokens) - length + 1)}


def test_sample_corpus_matches_reference_sql(spark, small_dir):
    actual = near_duplicate_classes(spark, small_dir)
    assert_matches_sql(actual, queries_sql.NEAR_DUPLICATE_CLASSES, small_dir)


def test_dense_nodes_spanning_many_blocks_match_brute_force(spark):
    base = random_text("family", 150)
    variants = [mutate_text(base, n, n % 7) for n in range(120)]
    subvariants = [
        mutate_text(text, -n - 0.5, 1) for n, text in enumerate(variants[::6])
    ]
    sliding_windows = [
        " ".join(words("drift", 400)[start : start + 150]) for start in range(0, 200, 9)
    ]
    # Sharing 34 of 40 shingles is exactly at the 85% threshold, and 33 is below it.
    borderline = [
        " ".join(words(n, 42)[:count]) for n in range(40) for count in (42, 35 + n % 2)
    ]
    texts = variants + subvariants + sliding_windows + borderline
    actual = find_near_duplicates(
        documents(spark, texts), 3, 0.85, leaf_size=4, block_elements=8000
    )
    expected = brute_force_clusters([*map(shingles, texts)], 85)
    assert collect_sorted_rows(actual.select("doc_id", "component_id")) == list(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    ("own_words", "classes"), [(1, 1), (14, 6000)], ids=["copies", "forms"]
)
def test_many_similar_documents_require_linear_work(
    spark, monkeypatch, own_words, classes
):
    row_counts = []
    original_links = linking.JaccardLinker._links

    def links_spy(linker, cells, payloads):
        row_counts.append(cells.count())
        return original_links(linker, cells, payloads)

    monkeypatch.setattr(linking.JaccardLinker, "_links", links_spy)
    suffix_words = (
        F.format_string(f"%d-{i}", F.col("id") % 6000) for i in range(own_words)
    )
    text = F.concat_ws(" ", F.lit(random_text("hot", 100)), *suffix_words)
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), text.alias("text"))
    actual = find_near_duplicates(docs, block_elements=100_000)
    assert actual.filter(f"component_id = doc_id % {classes}").count() == 9000
    assert sum(row_counts) < 3 * 6000


def test_required_tree_count_meets_target_recall():
    rng = np.random.default_rng(0)
    shared_paths = np.ones(200_000, int)
    for _ in range(chosen_path.MAX_DEPTH):
        shared_paths = rng.binomial(
            shared_paths + rng.binomial(shared_paths, 1 / 0.8 - 1), 0.8
        )
    miss_rate = (shared_paths == 0).mean()
    n_trees = chosen_path.required_tree_count(0.8, 0.99)
    assert miss_rate**n_trees <= 0.0105 < miss_rate ** (n_trees - 2)
    assert chosen_path.required_tree_count(1.0, 0.99) == 1


def test_intersection_sizes_accumulate_across_matrix_chunks(monkeypatch):
    monkeypatch.setattr(linking, "MATRIX_COLUMNS", 7)
    sets = [np.unique(np.random.default_rng(n).integers(60, size=30)) for n in range(6)]
    counts = linking.intersection_sizes(sets)
    assert all(
        counts[i, j] == len({*sets[i]} & {*sets[j]}) for i in range(6) for j in range(i)
    )


def test_handles_edge_case_and_empty_input(odd_docs, no_docs):
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 76, 5),
        (5, 76, 5),
        (6, 76, 5),
    ]
    expected += [
        (7, 66, 7),
        (7, 66, 7),
        (None, 56, None),
        (-8, 59_996, -8),
        (2**62, 1, 2**62),
    ]
    actual = find_near_duplicates(odd_docs).drop("text_hash").collect()
    assert_same_rows(actual, [(*row, row[0] != 6) for row in expected])
    assert find_near_duplicates(no_docs).collect() == []


def test_rejects_zero_threshold(no_docs):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(no_docs, threshold=0)
