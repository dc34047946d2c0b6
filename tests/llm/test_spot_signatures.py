"""Tests for spot signatures against unhashed word chains, and matching against brute force."""

import random
import re
from itertools import filterfalse, groupby, islice

import pytest

from tallyforge.llm.queries import signature_classes
from tallyforge.llm.spot_signatures import COMMON_WORDS, SpotSignatures, size_partition
from tallyforge.sources.local import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    brute_force_clusters,
    mutate_text,
    table,
    words,
)
from tests.support import collect_sorted_rows


def reference_signatures(text):
    tokens = re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower())
    anchor_positions = []
    for is_stop_word, run in groupby(
        range(len(tokens)), lambda i: tokens[i] in COMMON_WORDS
    ):
        run = list(run)
        if is_stop_word or len(run) >= 16 or len(run) == len(tokens):
            anchor_positions += run

    def build_chain(start):
        return tuple(islice(filterfalse(COMMON_WORDS.__contains__, tokens[start:]), 3))

    return {(tokens[i], build_chain(i + 1)) for i in anchor_positions} | {
        (None, build_chain(0))
    }


def random_text_with_stop_words(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        rng.choice([word, word, "the", "Of"]) for word in words(seed, num_words)
    )


def test_similarity_equals_jaccard_index_of_signatures(spark):
    pairs = [
        (
            random_text_with_stop_words(n, 200),
            mutate_text(random_text_with_stop_words(n, 200), n, 4 * n),
        )
        for n in range(8)
    ]
    pairs += [
        ("red green blue pink", "red green blue grey"),
        (random_text_with_stop_words(0, 200), random_text_with_stop_words(1, 200)),
    ]
    pairs_df = create_local_df(spark, pairs, "text string, earlier string")
    for row in SpotSignatures().fingerprint(pairs_df, against=["earlier"]).collect():
        signatures = reference_signatures(row.text)
        earlier_signatures = reference_signatures(row.earlier)
        assert row.n_signatures == len(signatures)
        assert row.near_earlier == len(signatures & earlier_signatures) / len(
            signatures | earlier_signatures
        )
        assert (row.fingerprint == row.earlier_fingerprint) == (
            signatures == earlier_signatures
        )


def test_detects_edits_in_long_runs_around_isolated_stop_word(spark):
    tokens = [*words("before", 16), "the", *words("after", 100)]
    variants = (
        [*tokens[:pos], "changed", *tokens[pos + 1 :]] for pos in range(len(tokens))
    )
    pairs = [(" ".join(tokens), " ".join(variant)) for variant in variants]
    pairs_df = create_local_df(spark, pairs, "text string, other string")
    for row in SpotSignatures().fingerprint(pairs_df, against=["other"]).collect():
        assert row.n_signatures == len(tokens) + 1 and 0.9 < row.near_other < 1


def test_similarity_tolerates_navigation_text_and_prunes_size_mismatches(spark):
    pairs = [
        (
            random_text_with_stop_words(1, 300),
            f"Home News Login {random_text_with_stop_words(1, 300)}",
        ),
        (random_text_with_stop_words(1, 9), random_text_with_stop_words(1, 9000)),
    ]
    pairs_df = create_local_df(spark, pairs, "text string, other string")
    navigation_row, size_mismatch_row = (
        SpotSignatures().fingerprint(pairs_df, against=["other"], floor=0.5).collect()
    )
    assert navigation_row.near_other > 0.95 and size_mismatch_row.near_other == 0


@pytest.mark.parametrize("percent", [30, 50, 80, 100])
def test_candidate_sets_fall_in_same_or_adjacent_size_partitions(percent):
    for size in range(1, 3000):
        max_match_size = size * 100 // percent
        assert (
            size_partition(max_match_size, percent / 100)
            - size_partition(size, percent / 100)
            <= 1
        )


def test_clusters_match_brute_force(spark, small_dir):
    docs = sorted(table(small_dir, "documents"), key=lambda doc: doc["doc_id"])
    signature_sets = [reference_signatures(doc["text"]) for doc in docs]
    clusters = brute_force_clusters(signature_sets, 80)
    expected = [
        (d["doc_id"], len(s), docs[c]["doc_id"])
        for d, s, c in zip(docs, signature_sets, clusters)
    ]
    assert len(set(clusters)) < len(
        {frozenset(signatures) for signatures in signature_sets}
    )
    assert collect_sorted_rows(signature_classes(spark, small_dir)) == expected


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = SpotSignatures().fingerprint(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.item for row in rows} == {"extra"}
    assert all(row.n_signatures for row in rows)
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    duplicates_df = (
        SpotSignatures()
        .match(odd_docs)
        .filter("doc_id != component_id")
        .drop("n_signatures")
    )
    assert collect_sorted_rows(duplicates_df) == [(2, 1), (6, 5)]
    assert SpotSignatures().match(no_docs).collect() == []
