"""Tests for chaining against a quadratic reference, and passage removal against exact n-grams."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyforge.llm.chaining import Alignment, align_chain, collinear_chains, minimizers
from tallyforge.llm.passages import PassageFinder
from tallyforge.llm.queries import repeated_passages
from tallyforge.llm.words import hash_ngrams, hash_text_words
from tallyforge.runtime import BROADCAST_ROWS_SETTING
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    random_text,
    table,
    words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def find_duplicate_ngram_positions(docs, ngram_size):
    """Map each doc_id to the word positions covered by n-grams seen in an earlier document."""
    seen, positions_by_doc = set(), {}
    for doc in sorted(docs, key=lambda doc: doc["doc_id"]):
        tokens = doc["text"].encode().lower().split()
        ngram_hashes = [
            hash(tuple(tokens[i : i + ngram_size]))
            for i in range(len(tokens) - ngram_size + 1)
        ]
        starts = [i for i, ngram_hash in enumerate(ngram_hashes) if ngram_hash in seen]
        positions_by_doc[doc["doc_id"]] = {
            i + j for i in starts for j in range(ngram_size)
        }
        seen.update(ngram_hashes)
    return positions_by_doc


@settings(deadline=None)
@given(st.dictionaries(st.integers(0, 60), st.integers(0, 60), min_size=1))
def test_first_chain_has_optimal_score(source_positions):
    anchors = sorted(source_positions.items())
    best_scores = []
    for x, y in anchors:
        candidate_scores = (
            s - (x - u + y - v) / 128
            for (u, v), s in zip(anchors, best_scores)
            if v < y
        )
        best_scores.append(1 + max([0, *candidate_scores]))
    chains = list(collinear_chains(anchors, max_gap=64))
    first_chain = chains[0]
    assert len(first_chain) - (
        sum(first_chain[-1]) - sum(first_chain[0])
    ) / 128 == pytest.approx(max(best_scores))
    assert sorted(anchor for chain in chains for anchor in chain) == anchors


def test_minimizers_select_smallest_kmer_in_each_window():
    hashes = hash_text_words(random_text(0, 500).encode())
    kmers = hash_ngrams(hashes, 6)
    expected = {
        start + kmers[start : start + 12].argmin() for start in range(len(kmers) - 11)
    }
    assert minimizers(hashes, 6, 12)[0].tolist() == sorted(expected)


def test_alignment_counts_substitutions_insertions_and_deletions():
    source = list(range(100))
    copy = [
        -1,
        -2,
        *source[10:30],
        -3,
        *source[31:50],
        -4,
        *source[50:70],
        *source[72:90],
        -5,
    ]
    assert align_chain(copy, source, [(32, 40)], 50, 0.8) == [
        Alignment(2, 81, 10, 90, 4)
    ]
    assert align_chain(copy, source, [(32, 40)], 80, 0.8) == []


@pytest.mark.parametrize("broadcast_rows", [0, 10**6], ids=["shuffled", "broadcast"])
def test_removes_later_duplicates_and_preserves_other_text(
    spark, configure, broadcast_rows
):
    configure(BROADCAST_ROWS_SETTING, broadcast_rows)
    passage = random_text("passage", 150)
    short_passage = random_text("short", 49)
    min_length_passage = random_text("exact", 50)
    fillers = [random_text(n, 60) for n in range(12)]
    cases = [
        (
            f"{fillers[0]} {passage}\n{fillers[1]} {short_passage} {fillers[2]} {min_length_passage}",
            None,
        ),
        (
            f" {fillers[3]}  {passage.upper()}\t{fillers[4]} ",
            f" {fillers[3]}\n{fillers[4]} ",
        ),
        (f"{fillers[5]} {short_passage} {fillers[6]}", None),
        (f"{min_length_passage} {fillers[7]} {min_length_passage}", fillers[7]),
        (
            " ".join(
                [fillers[8], *passage.split()[:70], "new words", *passage.split()[75:]]
            ),
            fillers[8],
        ),
        ("spam " * 400, None),
        (f"{fillers[9]} " + "spam " * 300, fillers[9]),
        (f"{fillers[10]} {fillers[10]}", None),
        (LONG_TEXT, None),
        (f"{fillers[11]} {LONG_TEXT}", fillers[11]),
    ]
    deduplicated_df = PassageFinder().remove(
        documents(spark, [text for text, _ in cases])
    )
    actual = [
        text
        for _, text in collect_sorted_rows(deduplicated_df.select("doc_id", "text"))
    ]
    assert actual == [
        text if expected is None else expected for text, expected in cases
    ]


def test_removes_repeated_passage_composed_of_earlier_phrases(spark):
    passage_words = words("patchwork", 70)
    phrases = [
        f"{random_text(n, 60)} {' '.join(passage_words[n : n + 25])}"
        for n in (0, 15, 30, 45)
    ]
    fillers = [random_text(f"own {n}", 60) for n in range(5)]
    texts = [*phrases, *(" ".join([text, *passage_words]) for text in fillers[:2])]
    texts += [
        text + " spam" * count for text, count in zip(fillers[2:], (20, 300, 200))
    ]
    deduplicated_df = PassageFinder().remove(documents(spark, texts))
    actual = [
        text
        for _, text in collect_sorted_rows(deduplicated_df.select("doc_id", "text"))
    ]
    assert actual == [*texts[:5], fillers[1], *texts[6:8], fillers[4]]


def test_edited_copies_of_composite_passage_align_with_first_full_occurrence(spark):
    phrases, sources, copies = [], [], []
    for n in range(30):
        # The phrases extend past both ends of the copy so that they contain all of its seeds.
        passage_words = words(f"patchwork {n}", 110)
        phrases += [
            " ".join(words(f"{n} {i}", 30) + passage_words[i : i + 30])
            for i in range(0, 90, 10)
        ]
        sources.append(" ".join(passage_words))
        replacement = [["changed"], [], ["inserted", passage_words[55]]][n % 3]
        copies.append(
            " ".join([*passage_words[20:55], *replacement, *passage_words[56:90]])
        )
    matches_df = PassageFinder().find(documents(spark, phrases + sources + copies))
    expected = [(n + 30, n, 1) for n in range(len(phrases), len(phrases) + 30)]
    full_matches_df = matches_df.filter("source_start = 20 AND source_end = 90")
    assert (
        collect_sorted_rows(full_matches_df.select("doc_id", "source_id", "edits"))
        == expected
    )
    assert matches_df.count() == 30


def test_detects_passages_with_scattered_edits(spark):
    sources = [random_text(n, 120) for n in range(40)]
    copies = [
        f"{random_text(-n - 0.5, 30)} {mutate_text(text, n, 6)}"
        for n, text in enumerate(sources)
    ]
    deduplicated_df = PassageFinder().remove(documents(spark, sources + copies))
    removed_counts = np.array(
        [
            n
            for _, n in collect_sorted_rows(
                deduplicated_df.select("doc_id", "removed_words")
            )
        ]
    )
    assert not removed_counts[:40].any() and removed_counts.max() <= 120
    assert (removed_counts[40:] >= 100).mean() >= 0.95


def test_detects_every_edited_copy_with_shared_seed_and_valid_alignment(spark):
    cases = [
        (size, size * percent // 100)
        for size in (50, 60, 100)
        for percent in (10, 15, 20)
    ]
    sources, copies, expected = [], [], set()
    for n, (size, edits) in enumerate(cases * 30):
        sources.append(random_text(n, size))
        copies.append(mutate_text(sources[n], n, edits))
        source, copy = (
            hash_text_words(texts[n].encode()) for texts in (sources, copies)
        )
        source_positions = {seed: pos for pos, seed in zip(*minimizers(source, 6, 12))}
        anchors = [
            (pos, source_positions[seed])
            for pos, seed in zip(*minimizers(copy, 6, 12))
            if seed in source_positions
        ]
        chains = collinear_chains(anchors, max_gap=48)
        if any(
            align_chain(copy.tolist(), source.tolist(), chain, 50, 0.8)
            for chain in chains
        ):
            expected.add(n)
    matches = PassageFinder().find(documents(spark, sources + copies)).collect()
    assert len(expected) > 100
    assert {row.doc_id - len(sources) for row in matches} == expected


def test_removes_entire_copy_from_isolated_seed(spark):
    sizes = [60, 300, 3000]
    sources = [words(size, size) for size in sizes]
    copies = [
        [
            "changed" if pos % 6 == 0 and pos >= 17 else word
            for pos, word in enumerate(source)
        ]
        for source in sources
    ]
    texts = [
        " ".join(tokens[::step]) for step in (1, -1) for tokens in sources + copies
    ]
    deduplicated_df = PassageFinder().remove(documents(spark, texts))
    assert [
        n
        for _, n in collect_sorted_rows(
            deduplicated_df.select("doc_id", "removed_words")
        )
    ] == [0, 0, 0, *sizes] * 2


def test_passage_shared_by_all_documents_matches_once_per_duplicate(spark):
    rng = random.Random(0)
    passage = random_text("everywhere", 60)
    docs_df = documents(
        spark, [f"{rng.random()} {passage} {rng.random()}" for _ in range(3000)]
    )
    match_counts_df = (
        PassageFinder().find(docs_df).groupBy("source_id", "start", "end").count()
    )
    assert collect_sorted_rows(match_counts_df) == [(0, 1, 61, 2999)]


def test_removes_long_duplicates_from_sample_corpus_and_preserves_unrelated_text(
    spark, small_dir
):
    docs = table(small_dir, "documents")
    required_removals = find_duplicate_ngram_positions(docs, 50)
    allowed_removals = find_duplicate_ngram_positions(docs, 4)
    assert sum(map(len, required_removals.values())) > 10_000
    for row in repeated_passages(spark, small_dir).collect():
        removed_positions = {
            i for passage in row.passages for i in range(passage.start, passage.end)
        }
        assert (
            required_removals[row.doc_id] <= removed_positions
            and len(removed_positions) == row.removed_words
        )
        assert len(removed_positions & allowed_removals[row.doc_id]) >= 0.7 * len(
            removed_positions
        )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    deduplicated_df = PassageFinder().remove(odd_docs)
    expected = [
        (doc_id, "" if doc_id == 6 else text, 80 * (doc_id == 6))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    preserved_df = deduplicated_df.filter(F.col("text_hash") == "extra")
    assert_same_rows(
        preserved_df.select("doc_id", "text", "removed_words").collect(), expected
    )
    assert PassageFinder().remove(no_docs).collect() == []
