"""Tests for the string kernel against its definition, and for the classifier on held-out texts.

The toxic sentences are synthetic test data.
"""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyforge.llm import string_kernel
from tallyforge.llm.queries import toxicity_scores
from tallyforge.llm.string_kernel import LandmarkKernel, Sentences
from tallyforge.llm.toxicity import ToxicityModel, train_svm
from tallyforge.sources.local import create_local_df
from tests.brute_force import pairwise_auc
from tests.llm.corpora import EDGE_CASE_ROWS, documents, table, words
from tests.support import collect_sorted_rows

INSULTS = ("nitwit", "buffoon", "dunce")
VOCABULARY = words("everyday", 300)


def sentence(seed, *extra_words):
    rng = random.Random(seed)
    tokens = rng.choices(VOCABULARY, k=8)
    return " ".join([*tokens[:4], *extra_words, *tokens[4:]]) + "."


def plain_features(word):
    padded_word, weights = f"^{word}$", Counter()
    for indices in combinations(range(len(padded_word)), 4):
        if (skipped := indices[-1] - indices[0] - 3) <= string_kernel.MAX_SKIPPED:
            weights[tuple(padded_word[i] for i in indices)] += (
                string_kernel.DECAY**skipped
            )
    norm = np.linalg.norm([*weights.values()])
    return Counter({feature: weight / norm for feature, weight in weights.items()})


@pytest.fixture(scope="module")
def model(spark):
    train_rows = [(sentence(n, INSULTS[n % 3]), 1) for n in range(300)]
    train_rows += [(sentence(n), 0) for n in range(300, 900)] + [
        (None, 1),
        ("dunce", None),
        ("", 1),
    ]
    return ToxicityModel.fit(
        create_local_df(spark, train_rows, "text string, toxic int")
    )


@settings(deadline=None)
@given(st.lists(st.text("abé", max_size=9), min_size=1, max_size=5))
def test_kernel_matches_reference_implementation(texts):
    features = [*map(plain_features, texts)]
    cosines = np.array(
        [[sum(a[key] * b[key] for key in a) for b in features] for a in features]
    )
    np.testing.assert_allclose(
        LandmarkKernel(texts).matrix(texts), cosines**string_kernel.DEGREE
    )


def test_sentences_deduplicate_words_and_respect_text_boundaries():
    sentences = Sentences.of(["One, two ONE! f o o l\nlast a b", "c", ""])
    actual = [sentences.words_of(i) for i in range(sentences.text_bounds[-1])]
    assert actual == [["one", "two"], ["fool"], ["a", "b", "last"], ["c"], []]
    assert sentences.text_bounds.tolist() == [0, 3, 4, 5]


def test_svm_minimizes_regularized_squared_hinge_loss():
    features = np.random.default_rng(0).normal(size=(200, 5))
    labels = np.sign(features[:, 0] + features[:, 1] ** 2 - 0.5)
    weights, bias = train_svm(features, labels, cost=3.0)
    dual_coefs = 3.0 * labels * np.maximum(1 - labels * (features @ weights + bias), 0)
    np.testing.assert_allclose(
        [*weights, bias], [*(dual_coefs @ features), dual_coefs.sum()], atol=1e-6
    )


def test_detects_obfuscated_insults_anywhere_in_text(spark, model):
    insult_variants = [
        "nitwit",
        "NIT-WIT",
        "b.u.f.f.o.o.n",
        "d u n c e",
        "nitxwit",
        "buffooon",
        "dunzce",
    ]
    clean_sentences = [sentence(n) for n in range(1000, 3000)]
    toxic_texts = [sentence("new", word) for word in insult_variants] + [
        " ".join([*clean_sentences, "Dunce!"])
    ]
    scored_df = model.score(documents(spark, [*toxic_texts, " ".join(clean_sentences)]))
    assert [
        row[1] for row in collect_sorted_rows(scored_df.select("doc_id", "predicted"))
    ] == [1] * 8 + [0]
    assert scored_df.filter("doc_id = 7").first().evidence == "dunce"


def test_duplicate_training_rows_do_not_raise_landmark_threshold(spark):
    train_rows = [(sentence(n), 0) for n in range(100)]
    train_rows += [(sentence(n, INSULTS[n % 3]), 1) for n in range(100, 109)]
    baseline_model, model_with_duplicates = (
        ToxicityModel.fit(
            create_local_df(
                spark,
                train_rows + train_rows[-1:] * num_duplicates,
                "text string, toxic int",
            )
        )
        for num_duplicates in (0, 1500)
    )
    assert set(INSULTS) <= set(model_with_duplicates.kernel.landmarks)
    np.testing.assert_allclose(
        model_with_duplicates.coefficients, baseline_model.coefficients
    )


def test_held_out_auc_and_f1(spark, medium_dir):
    true_labels = {row["doc_id"]: row["toxic"] for row in table(medium_dir, "labels")}
    rows = toxicity_scores(spark, medium_dir).filter("held_out").collect()
    labelled_rows = [
        (true_labels[row.doc_id], *row[2:]) for row in rows if row.doc_id in true_labels
    ]
    labels, scores, predictions = np.array(labelled_rows).T
    # In about 5% of toxic documents, text corruption has destroyed every insult.
    assert pairwise_auc(labels, scores) > 0.94
    assert 2 * labels @ predictions / (labels.sum() + predictions.sum()) > 0.88


def test_handles_edge_case_rows_and_empty_input(model, odd_docs, no_docs):
    rows = model.score(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.label for row in rows} == {"extra"}
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert (
        len({(row.score, row.predicted) for row in rows if row.doc_id in (1, 2, 3, 4)})
        == 1
    )
    assert model.score(no_docs).collect() == []


@pytest.mark.parametrize("label", [None, 0, 1])
def test_predicts_non_toxic_unless_trained_on_both_classes(odd_docs, label):
    model = ToxicityModel.fit(odd_docs.withColumn("toxic", F.lit(label)))
    assert collect_sorted_rows(model.score(odd_docs).groupBy("predicted").count()) == [
        (0, len(EDGE_CASE_ROWS))
    ]
