"""Brute-force Python reference implementations for results that SQL cannot express."""

import re
from collections import Counter, defaultdict

import numpy as np

from tests.support import read_rows


def parse_line(line):
    """Parse a line into ``(doc_id, text)``, or return ``None`` if it is malformed."""
    _, _, rest = (line or "").partition('id="')
    doc_id, _, rest = rest.partition('" url=')
    _, _, rest = rest.partition('">')
    return (doc_id, rest[:-6]) if len(rest) >= 6 else None


def words(text):
    return [token.lower() for token in re.findall("[a-zA-Z]+", text)]


def read_corpus_documents(data_dir, split):
    """Return ``(line_no, doc_id, text)`` for each well-formed line in ``split``."""
    rows = (
        row for row in read_rows(data_dir, "corpus_lines") if row["split_name"] == split
    )
    parsed = ((row["line_no"], parse_line(row["raw_line"])) for row in rows)
    return [(line_no, *document) for line_no, document in parsed if document]


def count_terms_by_document(documents):
    term_counts = defaultdict(Counter)
    for _, doc_id, text in documents:
        term_counts[doc_id].update(words(text))
    return term_counts


class DenseClassifier:
    """Dense term-frequency classifier that computes each update from the full gradient history."""

    def __init__(self, data_dir):
        term_counts = count_terms_by_document(read_corpus_documents(data_dir, "train"))
        totals = Counter()
        for counts in term_counts.values():
            totals.update(counts)
        self.terms = sorted(totals, key=lambda term: (-totals[term], term))[:10_000]
        self._slots = {term: index for index, term in enumerate(self.terms)}
        self.ids = sorted(
            doc_id
            for doc_id in term_counts
            if not self._slots.keys().isdisjoint(term_counts[doc_id])
        )
        self._x = np.array([self.vector(term_counts[doc_id]) for doc_id in self.ids])
        self._y = np.array(["AU" in doc_id for doc_id in self.ids], dtype=int)
        self._w = len(self.ids) / (2 * np.bincount(self._y)[self._y])

    def vector(self, counts):
        counts_by_index = {
            self._slots[term]: n for term, n in counts.items() if term in self._slots
        }
        vector = np.zeros(len(self.terms))
        vector[list(counts_by_index)] = list(counts_by_index.values())
        return np.append(vector / max(vector.sum(), 1), 1)

    def held_out_margins(self, theta, data_dir):
        term_counts = count_terms_by_document(read_corpus_documents(data_dir, "test"))
        return {
            doc_id: self.vector(counts) @ theta
            for doc_id, counts in term_counts.items()
        }

    def train(self, update_rule, batches=None):
        """Return the trained coefficients and a per-iteration ``(cost, intercept, norm)`` list."""
        rate = 0.05 if update_rule == "rmsprop" else 0.01
        theta = 0.1 * np.random.RandomState(0).standard_normal(self._x.shape[1])
        gradients, history = [], []
        for batch in batches or [self.ids] * 50:
            sample_weights = np.isin(self.ids, batch) * self._w / len(batch)
            z = self._x @ theta
            cost = (
                sample_weights @ (np.log1p(np.exp(z)) - self._y * z)
                + rate * theta @ theta
            )
            errors = sample_weights * (1 / (1 + np.exp(-z)) - self._y)
            gradients.append(errors @ self._x + 2 * rate * theta)
            theta = theta - rate * _update_direction(update_rule, np.array(gradients))
            history.append((cost, theta[-1], np.linalg.norm(theta)))
            if len(history) > 1 and abs(history[-1][0] - history[-2][0]) < 1e-7:
                break
        return theta, history


def _update_direction(update_rule, gradients):
    def decayed_sum(values, decay):
        return decay ** np.arange(len(values))[::-1] @ values

    def decayed_mean(values, decay):
        return decayed_sum(values, decay) / decayed_sum(np.ones(len(values)), decay)

    gradient = gradients[-1]
    squared_grads = gradients**2
    if update_rule == "momentum":
        return decayed_sum(gradients, 0.9)
    if update_rule == "nesterov":
        return gradient + 0.9 * decayed_sum(gradients[:-2], 0.9)
    if update_rule == "adam":
        return decayed_mean(gradients, 0.9) / (
            decayed_mean(squared_grads, 0.999) ** 0.5 + 1e-7
        )
    if update_rule == "adagrad":
        return gradient / (squared_grads.sum(axis=0) ** 0.5 + 1e-7)
    if update_rule == "rmsprop":
        prev_mean_square = squared_grads[:-1].sum(axis=0) / len(squared_grads)
        return (
            gradient / (0.9 * prev_mean_square + 0.1 * squared_grads[-1] + 1e-7) ** 0.5
        )
    return gradient


def confusion_counts(labels, predictions):
    """Return the confusion matrix counts as ``[tp, fp, fn, tn]``."""
    pairs = Counter(zip(map(int, labels), map(int, predictions)))
    return [pairs[1, 1], pairs[0, 1], pairs[1, 0], pairs[0, 0]]


def balanced_accuracy(tp, fp, fn, tn):
    return (tp / (tp + fn) + tn / (tn + fp)) / 2


def pairwise_auc(labels, scores):
    """Return the fraction of positive-negative pairs in which the positive scores higher."""
    labels = np.array(labels, dtype=bool)
    scores = np.array(scores)
    return (scores[labels][:, None] > scores[~labels]).mean()
