"""Tests for tokenization against the reference tokenizer, and for lossless sequence packing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyforge.llm import packing
from tallyforge.llm.queries import packed_sequences
from tallyforge.llm.token_pieces import (
    DEFAULT_TOKENIZER,
    ID_TYPE,
    Encoder,
    tokenize_into_pieces,
)
from tallyforge.sources.local import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, table, with_clashing_columns, words
from tests.support import collect_sorted_rows

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 4), max_size=5)


def load(filename):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = load(DEFAULT_TOKENIZER)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    tokenizer = load(name)
    encoder = Encoder(tokenizer.to_str())
    fragments = st.sampled_from(
        [*" \n\t\r\x1c\x85\xa0 aZé×漢1.,'s\U0001f642", "<|endoftext|>", "the"]
    )

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1))
    def assert_token_ids_match(texts):
        actual = [
            ids.tolist() for ids in encoder.encode([text.encode() for text in texts])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_token_ids_match()


def test_encoding_many_distinct_words_matches_reference_tokenizer():
    tokenizer = load(DEFAULT_TOKENIZER)
    rng = random.Random(0)
    separators = [
        " ",
        "  ",
        ", ",
        ".\n",
        "...",
        "\n\n",
        "é. ",
        "'s ",
        ",1",
        " <|endoftext|>.",
    ]
    texts = [
        "".join(word + rng.choice(separators) for word in words(n, n))
        for n in (20_000, 0, 1, 256)
    ]
    actual = Encoder(tokenizer.to_str()).encode([text.encode() for text in texts])
    for text, ids in zip(texts, actual, strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@settings(deadline=None)
@given(HISTOGRAMS, st.integers(0, 60))
def test_subset_sum_matches_brute_force_optimum(counts, capacity):
    sums = (
        np.dot(multiplicities, [*counts])
        for multiplicities in product(*(range(n + 1) for n in counts.values()))
    )
    subset = packing.solve_subset_sum(counts, capacity)
    assert subset <= Counter(counts)
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)


def test_packing_patterns_cover_large_histogram_exactly():
    counts = {length: 10**9 + 7 * length for length in range(1, 257)}
    patterns = list(packing.minimum_slack_patterns(counts, 256))
    packed_counts = Counter()
    for pattern, repeats in patterns:
        assert sum(pattern.elements()) <= 256
        packed_counts.update({length: n * repeats for length, n in pattern.items()})
    assert packed_counts == counts and len(patterns) < 1000


def test_sample_corpus_is_fully_packed_with_little_padding(spark, small_dir, plain_ids):
    ids_by_doc = {
        doc["doc_id"]: plain_ids(doc["text"]) for doc in table(small_dir, "documents")
    }
    pieces = packed_sequences(spark, small_dir).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces):
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length], ID_TYPE
        )
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids)
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in ids_by_doc.items()}
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == 1024
    )
    assert sequence_lengths.total() > 0.99 * 1024 * len(sequence_lengths)


def test_edge_case_rows_round_trip_through_packing(odd_docs, no_docs, plain_ids):
    packed_df = packing.pack_pieces(tokenize_into_pieces(odd_docs, 64, end_id=0), 64)
    unpacked_pieces = defaultdict(list)
    for sequence in packing.assemble_sequences(packed_df, 64, pad_id=9).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        unpadded_length = sum(piece.length for piece in sequence.pieces)
        assert ids[unpadded_length:] == [9] * (64 - unpadded_length)
        for piece in sequence.pieces:
            unpacked_pieces[piece.doc_id, piece.start].append(
                ids[piece.offset :][: piece.length]
            )
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids = plain_ids(text)
        for start in range(0, len(ids), 64):
            unpacked_pieces[doc_id, start].remove(ids[start : start + 64])
    assert not any(unpacked_pieces.values())
    assert (
        packing.packing_plan(tokenize_into_pieces(no_docs, 64, end_id=0), 64).collect()
        == []
    )


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    pieces_df = with_clashing_columns(spark.range(200)).withColumn(
        "length", F.expr("id % 7 + 1")
    )
    packed_rows = collect_sorted_rows(
        packing.pack_pieces(pieces_df, 8).select("id", "sequence_id", "offset", "rank")
    )
    repartitioned_df = packing.pack_pieces(pieces_df.repartition(3), 8)
    assert (
        collect_sorted_rows(
            repartitioned_df.select("id", "sequence_id", "offset", "run")
        )
        == packed_rows
    )


def test_token_ids_are_checkpointed_only_once(odd_docs, monkeypatch):
    original_checkpoint = type(odd_docs).checkpoint
    checkpointed_columns = []

    def checkpoint_spy(df):
        checkpointed_columns.extend(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(type(odd_docs), "checkpoint", checkpoint_spy)
    pieces_df = tokenize_into_pieces(odd_docs, 64, end_id=0).withColumn(
        "piece_id", F.lit("extra")
    )
    packed_df = packing.pack_pieces(pieces_df, 64)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert collect_sorted_rows(
        packed_df.select(pieces_df.columns)
    ) == collect_sorted_rows(pieces_df)
    assert checkpointed_columns.count("ids") == 1


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack_pieces(create_local_df(spark, [(length,)], "length long"), 8)
