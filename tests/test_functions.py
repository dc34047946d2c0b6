"""Test column expressions and executor-side helpers."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from tallyforge.functions.distributions import chi_square_tail
from tallyforge.functions.numbers import as_number, is_number
from tallyforge.functions.sparse import SparseBlock, inner_products
from tallyforge.functions.text import (
    content_tokens,
    label_from_id,
    letter_tokens,
    whitespace_tokens,
)
from tallyforge.functions.vectors import (
    bag_of_words,
    count_terms,
    dot_products,
    normalize,
    apply_weights,
)
from tallyforge.sources.local import create_local_df
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.brute_force import words


def apply_to_texts(spark, column_fn, texts):
    df = create_local_df(spark, zip(texts), "text string")
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def test_as_number_parses_decimal_strings(spark):
    cases = {"7": 7, " 7.50 ": 7.5, "+.5": 0.5, "-3.": -3, "1.2e+01": 12, "1E-2": 0.01}
    assert apply_to_texts(spark, as_number, cases) == list(cases.values())


def test_is_number_rejects_invalid_and_non_finite_values(spark):
    texts = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "$7",
        "7d",
        "0x1p3",
        "1e999",
        "1e",
        "7\n",
        "٧",
    ]
    assert apply_to_texts(spark, is_number, texts) == [False] * len(texts)


def test_letter_tokens_keeps_only_ascii_letters(spark):
    texts = ["Don't x2y", "\N{KELVIN SIGN}elvin İs café", "", "12"]
    expected = [["don", "t", "x", "y"], ["elvin", "s", "caf"], [], []]
    assert apply_to_texts(spark, letter_tokens, texts) == expected


def test_letter_tokens_splits_on_all_characters_except_ascii_letters(spark):
    characters = (chr(code) for code in range(0x20000) if not 0xD800 <= code <= 0xDFFF)
    text = "Ab".join(characters)
    assert apply_to_texts(spark, letter_tokens, [text]) == [words(text)]


def test_whitespace_and_content_tokens_match_mllib(spark):
    texts = [*EDGE_CASE_TEXTS, "a  b", " a", "a \t", "no\N{NO-BREAK SPACE}break"]
    tokenizer = Tokenizer(inputCol="text", outputCol="tokens")
    remover = StopWordsRemover(inputCol="tokens", outputCol="content", locale="en_US")
    df = create_local_df(spark, zip(texts), "text string")
    expected = remover.transform(tokenizer.transform(df)).collect()
    assert apply_to_texts(spark, whitespace_tokens, texts) == [
        row.tokens for row in expected
    ]
    assert apply_to_texts(spark, content_tokens, texts) == [
        row.content for row in expected
    ]


def test_label_is_derived_from_id_marker(spark):
    ids = ["AU1", "XAU1", "au1", "1"]
    assert apply_to_texts(spark, label_from_id, ids) == [1, 0, 0, 0]
    assert apply_to_texts(
        spark, lambda doc_id: label_from_id(doc_id, anywhere=True), ids
    ) == [1, 1, 0, 0]


@pytest.mark.parametrize("rows_per_batch", [1, 100])
def test_vector_functions_match_hand_computed_values(spark, configure, rows_per_batch):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    texts = create_local_df(
        spark, zip([None, "c a c x b c", "", "x"]), "text string"
    ).coalesce(1)
    tokens = letter_tokens(F.col("text"))
    counts = count_terms(tokens, pa.array(["a", "b", "c"]))
    null_row, known_terms_row, empty_row, unknown_term_row = texts.select(
        counts,
        normalize(apply_weights(counts, np.array([4.0, 0.0, 1.0])), order=2),
        dot_products(counts, np.array([[1.0, 1.0, 1.0], [0.0, 0.0, -2.0]])),
        bag_of_words(tokens),
    ).collect()
    assert known_terms_row[:3] == (
        ([0, 1, 2], [1, 1, 3]),
        ([0, 2], [0.8, 0.6]),
        [5, -6],
    )
    assert dict(known_terms_row[3]) == {"a": 1, "b": 1, "c": 3, "x": 1}
    assert null_row == empty_row == (([], []), ([], []), [0, 0], [])
    assert unknown_term_row == (*empty_row[:3], [("x", 1)])


@pytest.mark.parametrize(
    ("statistic", "dof", "tail"),
    [
        (3.841459, 1, 0.05),
        (5.991465, 2, 0.05),
        (11.344867, 3, 0.01),
        (29.588298, 10, 0.001),
        (124.342113, 100, 0.05),
        (0.0, 4, 1.0),
        (5.0, 0, 1.0),
        (1e6, 7, 0.0),
    ],
)
def test_chi_square_tail_matches_reference_values(statistic, dof, tail):
    assert chi_square_tail(statistic, dof) == pytest.approx(tail, rel=1e-5)


@settings(max_examples=60, deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 60), st.integers(1, 60))
def test_sparse_inner_products_match_dense(seed, n_left_rows, n_right_rows):
    rng = np.random.default_rng(seed)

    def make_random_matrix(n_rows):
        nonzero_mask = rng.random((n_rows, 80)) < 1 / np.arange(1, 81)
        return rng.random((n_rows, 80)) * nonzero_mask

    def to_sparse_block(dense):
        indices = pa.array([np.flatnonzero(row) for row in dense], pa.list_(pa.int32()))
        values = pa.array([row[row > 0] for row in dense], pa.list_(pa.float64()))
        return SparseBlock.from_arrow(
            pa.StructArray.from_arrays([indices, values], ["i", "v"])
        )

    left = make_random_matrix(n_left_rows)
    right = make_random_matrix(n_right_rows)
    np.testing.assert_allclose(
        inner_products(to_sparse_block(left), to_sparse_block(right)), left @ right.T
    )
