"""Toxicity classification using a support vector machine with a subsequence string kernel.

Sentence similarity is the sum of the kernel over all word pairs, so an insult still matches when
obfuscated with extra letters or spaces. The Nystroem approximation projects sentences onto a few
hundred landmark words, and a linear SVM is trained on those features. The decision function is then
a sum of per-word scores, so a task evaluates the kernel only once per distinct word in each chunk.
A text's score is that of its most toxic sentence.
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.frames import sample_texts
from tallyforge.llm.string_kernel import LandmarkKernel, Sentences
from tallyforge.llm.tasks import annotate, batch_by_weight, map_partitions
from tallyforge.llm.words import distinct
from tallyforge.runtime import materialize

CHUNK_CHARS = 8 << 20
ROW_OVERHEAD_CHARS = 100
EMBEDDED_WORDS = 4096

# A landmark must be this many times more likely in a toxic text than in a clean one.
MIN_LIFT = 2
MINING_PASSES = 3
SENTENCES_PER_TOXIC_TEXT = 8
NEWTON_STEPS = 30


@dataclass(frozen=True)
class ToxicityModel:
    """Kernel SVM with one coefficient per landmark. ``bias`` is the margin of an empty sentence."""

    kernel: LandmarkKernel
    coefficients: np.ndarray
    bias: float = -1.0

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        text: str = "text",
        label: str = "toxic",
        sample_size: int = 2000,
        n_landmarks: int = 256,
        cost: float = 3.0,
    ) -> Self:
        """Train on at most ``sample_size`` full texts per label (1 is toxic, 0 is clean).

        A text may be one sentence or a document. Every sentence of a clean text is clean, while a
        toxic text has at least one toxic sentence (multiple-instance learning). Each pass mines
        the highest-scoring sentences under the current model and retrains on them, along with the
        clean sentences from earlier passes. Each toxic sentence is augmented with a copy that has
        a random letter inserted into every word.

        Rows with a null text or any other label are ignored, and duplicates count once. If either
        class is empty or no word is indicative of toxicity, the model always predicts clean.
        """
        rows = labelled.select(
            F.col(label).cast("int").alias("label"), F.col(text).alias("text")
        )
        cores = labelled.sparkSession.sparkContext.defaultParallelism
        sample = materialize(
            sample_texts(rows.dropna(), (0, 1), sample_size).repartition(cores)
        )
        counts = dict(sample.groupBy("label").count().collect())
        n_clean, n_toxic = (counts.get(value, 0) for value in (0, 1))
        odds = (
            _top_toxic_words(sample, n_landmarks, MIN_LIFT * n_toxic / n_clean)
            if n_clean
            else {}
        )
        kernel = LandmarkKernel(list(odds))
        if not odds:
            return cls(kernel, np.empty(0))

        whitening = _inverse_sqrt(kernel.matrix(kernel.landmarks))
        clean = {""}
        model = cls(kernel, whitening @ whitening.T @ np.log1p([*odds.values()]))
        texts = sample.select(_sanitize_text("text"), "label")
        for _ in range(MINING_PASSES):
            mined = sorted(
                map_partitions(
                    texts, model._mine, "sentence string, label int"
                ).collect()
            )
            clean |= {row.sentence for row in mined if not row.label}
            toxic = [row.sentence for row in mined if row.label]
            sentences = [*toxic, *map(_insert_random_letters, toxic), *sorted(clean)]
            targets = np.repeat([1.0, -1.0], [2 * len(toxic), len(clean)])
            weights, bias = train_svm(
                _embed(kernel, sentences) @ whitening, targets, cost
            )
            model = cls(kernel, whitening @ weights, bias)
        return model

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` and ``evidence`` (the most toxic sentence's words).

        The score is the sigmoid of that sentence's margin, so 0.5 is the decision boundary. Ties
        go to the first sentence. A null or empty text is scored as an empty sentence. All rows and
        other columns are preserved; existing columns with the output names are replaced.
        """
        scored = annotate(
            docs, [_sanitize_text(text)], self._judge, "score double, evidence string"
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def _judge(self, rows: Iterator[tuple[str]]) -> Iterator[tuple[float, str]]:
        for _, [(margin, sentence)] in self._worst_sentences(rows, 1):
            yield (1 + np.tanh(margin / 2)) / 2, sentence

    def _mine(self, rows: Iterator[tuple[str, int]]) -> Iterator[tuple[str, int]]:
        """Yield each text's top sentence and, for toxic texts, runners-up with a margin above 1."""
        for (_, label), top_sentences in self._worst_sentences(
            rows, SENTENCES_PER_TOXIC_TEXT
        ):
            for rank, (margin, sentence) in enumerate(top_sentences):
                if rank == 0 or (label and margin > 1):
                    yield sentence, label

    def _worst_sentences(
        self, rows: Iterator[tuple], k: int
    ) -> Iterator[tuple[tuple, list]]:
        """Yield each row with ``(margin, words)`` for the top ``k`` sentences of ``row[0]``."""
        for chunk in _chunk_rows(rows):
            sentences = Sentences.of([row[0] for row in chunk])
            word_scores = self.kernel.combine(sentences.words, self.coefficients)
            margins = sentences.sums(word_scores) + self.bias
            for row, (start, end) in zip(chunk, pairwise(sentences.text_bounds)):
                top_ids = start + np.argsort(-margins[start:end], kind="stable")[:k]
                yield row, [
                    (margins[i], " ".join(sentences.words_of(i))) for i in top_ids
                ]


def train_svm(
    features: np.ndarray, targets: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias under squared hinge loss using Newton's method (Chapelle, 2007)."""
    points = np.column_stack([features, np.ones(len(targets))])
    points *= targets[:, None]

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + cost * np.square(np.maximum(1 - points @ weights, 0)).sum()
        )

    weights = np.zeros(points.shape[1])
    for _ in range(NEWTON_STEPS):
        support_vectors = points[points @ weights < 1]
        hessian = np.eye(len(weights)) / cost + support_vectors.T @ support_vectors
        step = np.linalg.solve(hessian, support_vectors.sum(axis=0)) - weights
        if np.abs(step).max() < 1e-9:
            break
        weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=objective
        )
    return weights[:-1], float(weights[-1])


def _top_toxic_words(sample: DataFrame, k: int, min_odds: float) -> dict[str, float]:
    """Return ``{word: odds}`` for the top ``k`` words by odds of occurring in a toxic text."""

    def count_doc_frequencies(rows: Iterator[tuple[str, int]]) -> Iterator[tuple]:
        for chunk in _chunk_rows(rows):
            texts, labels = zip(*chunk)
            words, entry_sentence, entry_word, bounds = Sentences.of(texts)
            entry_text = np.searchsorted(bounds, entry_sentence, side="right") - 1
            text_ids, word_ids = np.divmod(
                distinct(entry_text * len(words) + entry_word), len(words)
            )
            is_toxic = np.array(labels, bool)[text_ids]
            yield words, *(
                np.bincount(word_ids[mask], minlength=len(words))
                for mask in (is_toxic, ~is_toxic)
            )

    ddl = "word array<string>, toxic array<long>, clean array<long>"
    counts = map_partitions(
        sample.select(_sanitize_text("text"), "label"), count_doc_frequencies, ddl
    )
    counts = counts.select(F.inline(F.arrays_zip(*counts.columns))).filter("word != ''")
    odds = counts.groupBy("word").agg(
        (F.sum("toxic") / (F.sum("clean") + 1)).alias("odds")
    )
    return dict(
        odds.filter(F.col("odds") > min_odds).orderBy(F.desc("odds"), "word").take(k)
    )


def _embed(kernel: LandmarkKernel, sentences: list[str]) -> np.ndarray:
    """Compute the kernel matrix between sentences and landmarks."""
    rows = []
    for chunk in batch_by_weight(map(str.split, sentences), len, EMBEDDED_WORDS):
        matrix = kernel.matrix([word for words in chunk for word in words])
        bounds = np.cumsum([0, *map(len, chunk)])
        rows += [matrix[start:end].sum(axis=0) for start, end in pairwise(bounds)]
    return np.array(rows)


def _inverse_sqrt(gram: np.ndarray) -> np.ndarray:
    """Compute the Nystroem map, under which dot products of kernel rows approximate the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
        eigenvalues[eigenvalues > 1e-8]
    )


def _insert_random_letters(sentence: str) -> str:
    rng = random.Random(sentence)
    words = sentence.split()
    positions = (rng.randint(1, max(len(word) - 1, 1)) for word in words)
    return " ".join(
        w[:i] + rng.choice(ascii_lowercase) + w[i:] for w, i in zip(words, positions)
    )


def _chunk_rows(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    return batch_by_weight(
        rows, lambda row: len(row[0]) + ROW_OVERHEAD_CHARS, CHUNK_CHARS
    )


def _sanitize_text(text: str) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))
