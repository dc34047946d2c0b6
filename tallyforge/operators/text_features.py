"""Count and TF-IDF features of labelled lines for the MLlib classifiers.

These intentionally differ from the search index: each line is a separate document, text is split
on whitespace with stop words removed, and the inverse document frequency is smoothed.
"""

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.text import content_tokens, label_from_id
from tallyforge.functions.vectors import as_ml_vectors, explode_vector
from tallyforge.operators.estimators import training_set
from tallyforge.operators.features import (
    ClassSizes,
    chi_square_select,
    with_class_weights,
)
from tallyforge.operators.term_matrix import document_frequencies
from tallyforge.operators.vocabulary import Vocabulary
from tallyforge.runtime import materialize

VOCABULARY_SIZE = 5000


class TextFeatures:
    """Term counts of ``(split_name, line_no, doc_id, text)`` rows.

    The vocabulary and all statistics are computed from the "train" split only.
    """

    def __init__(self, docs: DataFrame, vocabulary_size: int = VOCABULARY_SIZE) -> None:
        self.vocabulary = Vocabulary.fit(
            _filter_split(docs, "train"), vocabulary_size, content_tokens
        )
        label = label_from_id(F.col("doc_id")).alias("label")
        self._lines = materialize(
            docs.select(
                "line_no", "split_name", "doc_id", label, self.vocabulary.count_vector()
            )
        )

    @cached_property
    def classes(self) -> ClassSizes:
        """The number of training lines in each class."""
        return ClassSizes.of(_filter_split(self._lines, "train"))

    @cached_property
    def idf(self) -> np.ndarray:
        """The smoothed inverse document frequency of each term, ``ln((N + 1) / (df + 1))``."""
        doc_freqs = document_frequencies(
            _filter_split(self._lines, "train"), self.vocabulary.size
        )
        return np.log((self.classes.total + 1) / (doc_freqs + 1))

    def counts(self) -> DataFrame:
        """Return ``(line_no, split_name, term_index, term, n)`` per vocabulary term in a line."""
        with_terms = self.vocabulary.describe(self._entries())
        return with_terms.select("line_no", "split_name", "term_index", "term", "n")

    def weights(self) -> DataFrame:
        """Return ``(line_no, split_name, term_index, weight)``, where the weight is ``n * idf``."""
        with_terms = self.vocabulary.describe(self._entries(), idf=self.idf)
        weight = (F.col("n") * F.col("idf")).alias("weight")
        return with_terms.select("line_no", "split_name", "term_index", weight)

    def select_terms(self, k: int = 200) -> DataFrame:
        """Run a chi-square test of each term against the training labels to pick the top ``k``."""
        results = chi_square_select(
            _filter_split(self._entries(), "train"), self.classes, k
        )
        return self.vocabulary.describe(results).select("term", *results.columns)

    def examples(self, split: str) -> DataFrame:
        """Return ``(line_no, doc_id, label, features)`` for a split, including empty lines."""
        return as_ml_vectors(
            _filter_split(self._lines, split).drop("split_name"), self.idf
        )

    def training_set(self) -> DataFrame | None:
        """Return the training examples, each weighted by the proportion of the opposite class.

        Returns ``None`` if either class is empty.
        """
        if not self.classes.both_present:
            return None
        weighted = with_class_weights(
            self.examples("train"), self.classes.complement_weights()
        )
        return training_set(weighted, "line_no", self.classes.total)

    def _entries(self) -> DataFrame:
        entries = self._lines.select("*", explode_vector(F.col("vector")))
        return entries.withColumn("n", F.col("value").cast("long"))


def _filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(F.col("split_name") == split)
