"""A linear classifier that separates court rulings from other documents by term frequency."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.text import label_from_id
from tallyforge.functions.vectors import dot_products, normalize
from tallyforge.operators.features import ClassSizes, with_class_weights
from tallyforge.operators.logistic import Fit, TrainingSchedule, train_logistic
from tallyforge.operators.optimizers import Optimizer, TrainingState
from tallyforge.operators.ranking import top_k
from tallyforge.operators.skew import selective_join
from tallyforge.operators.term_matrix import pool
from tallyforge.operators.vocabulary import Vocabulary
from tallyforge.runtime import materialize
from tallyforge.sources.local import create_local_df

DICTIONARY_SIZE = 10_000
COMMON_TERMS = 8


def with_ruling_label(docs: DataFrame) -> DataFrame:
    """Add ``label``: 1 if ``doc_id`` contains the court ruling marker anywhere, else 0."""
    return docs.withColumn("label", label_from_id(F.col("doc_id"), anywhere=True))


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add ``prediction``: 1 if ``margin`` is positive, else 0."""
    return scored.withColumn("prediction", (F.col("margin") > 0).cast("int"))


def predict_linear(
    docs: DataFrame, dictionary: Vocabulary, models: Sequence[np.ndarray]
) -> DataFrame:
    """Return ``(model, doc_id, label, margin, prediction)`` for several models in a single pass.

    Each model is an array with one coefficient per dictionary term followed by the intercept, and
    is identified by its index in ``models``. Rows with the same ``doc_id`` are merged. The margin
    of a document with no dictionary terms is the intercept.
    """
    matrix = np.array([np.ones(dictionary.size), *(model[:-1] for model in models)])
    sums = docs.select(
        "doc_id", dot_products(dictionary.count_vector(), matrix).alias("sums")
    )
    model_sums = F.posexplode(F.slice("sums", 2, len(models))).alias(
        "model", "weighted"
    )
    linear_term = F.coalesce(
        F.try_divide(F.sum("weighted"), F.sum("n_terms")), F.lit(0.0)
    )
    intercept = F.lit([float(model[-1]) for model in models])[F.col("model")]
    margins = (
        with_ruling_label(
            sums.select("doc_id", F.col("sums")[0].alias("n_terms"), model_sums)
        )
        .groupBy("model", "doc_id", "label")
        .agg((linear_term + intercept).alias("margin"))
    )
    return with_prediction(margins)


@dataclass(frozen=True)
class TextModel:
    """A linear model with one coefficient per dictionary term, followed by the intercept."""

    dictionary: Vocabulary
    coefficients: np.ndarray

    @classmethod
    def from_table(cls, table: DataFrame) -> "TextModel":
        """Load a model from the output of :meth:`as_table`."""
        entries = (
            table.select("term", "term_index", "coefficient")
            .toArrow()
            .sort_by("term_index")
        )
        terms = entries["term"].drop_null().combine_chunks()
        return cls(Vocabulary(terms), np.asarray(entries["coefficient"]))

    def as_table(self, spark: SparkSession, **more: np.ndarray) -> DataFrame:
        """Return ``(term, term_index, coefficient, *more)``. The intercept row has a null term."""
        terms = pa.concat_arrays(
            [self.dictionary.terms, pa.nulls(1, self.dictionary.terms.type)]
        )
        return Vocabulary(terms).table(spark, coefficient=self.coefficients, **more)

    def top_terms(self, spark: SparkSession, k: int = 5) -> DataFrame:
        """Return ``(term, coefficient, rank)`` for the ``k`` terms with highest coefficients."""
        terms = self.dictionary.table(spark, coefficient=self.coefficients[:-1])
        return top_k(terms, k, F.desc("coefficient"), "term").select(
            "term", "coefficient", "rank"
        )

    def margin(self) -> Column:
        """Compute the margin of each row's ``text`` independently. Also supports streaming."""
        frequencies = normalize(self.dictionary.count_vector(), order=1)
        weights = self.coefficients[np.newaxis, :-1]
        intercept = float(self.coefficients[-1])
        return (dot_products(frequencies, weights)[0] + intercept).alias("margin")

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, label, margin, prediction)`` for each document."""
        return predict_linear(docs, self.dictionary, [self.coefficients]).drop("model")


class TrainingCorpus:
    """Training examples from ``(doc_id, text)`` rows: one per document with a dictionary term.

    Only the ids are materialized. Vectors are built on demand for the examples sampled in training.
    """

    def __init__(self, docs: DataFrame, dictionary: Vocabulary | None = None) -> None:
        self.dictionary = dictionary or Vocabulary.fit(docs, DICTIONARY_SIZE)
        self._docs = docs
        self._ids = materialize(
            docs.filter(_has_dictionary_term(self.dictionary))
            .select("doc_id")
            .distinct()
        )
        self.classes = ClassSizes.of(with_ruling_label(self._ids))

    def train(
        self, optimizers: Sequence[Optimizer], schedule: TrainingSchedule
    ) -> list[Fit]:
        """Return one class-balanced fit per optimizer, or no fits if either class is empty."""
        if not self.classes.both_present:
            return []
        initial_state = TrainingState.initial(self.dictionary.size + 1)
        fits = [Fit(optimizer, initial_state) for optimizer in optimizers]
        self.advance(fits, self.classes.balanced_weights(), schedule)
        return fits

    def advance(
        self,
        fits: Sequence[Fit],
        class_weights: tuple[float, float],
        schedule: TrainingSchedule,
    ) -> None:
        """Continue training ``fits`` on term frequencies. Does nothing if there are no examples."""
        docs, n_examples = self._docs, self.classes.total
        if n_examples == 0:
            return
        if (
            schedule.batch_size
            and schedule.iterations * schedule.batch_size < n_examples
        ):
            sampled_ids = (
                schedule.draw(self._ids, n_examples).select("doc_id").distinct()
            )
            docs = selective_join(docs, sampled_ids, "doc_id")
        counts = pool(
            materialize(docs.select("doc_id", self.dictionary.count_vector())), "doc_id"
        )
        examples = with_ruling_label(counts.filter(F.size("vector.indices") > 0))
        frequencies = examples.withColumn("vector", normalize(F.col("vector"), order=1))
        train_logistic(
            with_class_weights(frequencies, class_weights), n_examples, fits, schedule
        )

    def model(self, fit: Fit) -> TextModel:
        """Build a model from the coefficients of ``fit`` and the corpus dictionary."""
        return TextModel(self.dictionary, fit.state.coefficients)

    def training_log(
        self, fits: Sequence[Fit], schedule: TrainingSchedule
    ) -> DataFrame:
        """Return the mini-batch training log as ``(iteration, batch, cost, intercept, norm)``.

        ``batch`` lists the ids sampled in each iteration, so a run can be audited and replayed.
        """
        if schedule.batch_size is None:
            raise ValueError("only batches of a limited size can be listed")
        history = create_local_df(
            self._ids.sparkSession,
            [entry for fit in fits for entry in fit.history],
            "iteration int, cost double, intercept double, norm double",
        )
        batches = (
            schedule.draw(self._ids, self.classes.total)
            .groupBy("iteration")
            .agg(F.sort_array(F.collect_list("doc_id")).alias("batch"))
        )
        return batches.join(history, "iteration")


def _has_dictionary_term(dictionary: Vocabulary) -> Column:
    """Check ``text`` for a dictionary term. A regex fast path on common terms covers most rows."""
    common_pattern = (
        "|".join(map(re.escape, dictionary.terms[:COMMON_TERMS].to_pylist())) or "(?!)"
    )
    has_common_term = F.col("text").rlike(f" (?:{common_pattern}) ")
    unmatched_text = F.when(has_common_term, "").otherwise(F.col("text"))
    return has_common_term | (
        F.size(dictionary.count_vector(unmatched_text)["indices"]) > 0
    )
