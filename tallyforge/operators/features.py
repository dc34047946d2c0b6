"""Preparing examples for learning: feature vectors, class weights and feature selection."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.distributions import chi_square_p_value
from tallyforge.functions.numbers import all_of, is_finite
from tallyforge.operators.ranking import top_k
from tallyforge.operators.skew import broadcast_or_salted_join
from tallyforge.runtime import materialize

# Smaller p-values are clamped to this value, with ties broken by the larger test statistic.
MIN_P_VALUE = 1e-12
STATISTIC_DECIMALS = 6


class ClassSizes(NamedTuple):
    """The number of examples with label 0 and with label 1."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, examples: DataFrame) -> "ClassSizes":
        """Count the negative and positive examples in the ``label`` column."""
        return cls(
            *examples.agg(*(F.count_if(F.col("label") == y) for y in (0, 1))).first()
        )

    @property
    def total(self) -> int:
        """The total number of examples."""
        return self.negatives + self.positives

    @property
    def both_present(self) -> bool:
        """Whether both classes have at least one example."""
        return self.negatives > 0 and self.positives > 0

    def balanced_weights(self) -> tuple[float, float]:
        """Return weights for labels 0 and 1 so that each class sums to half the example count."""
        return self.total / (2 * max(self.negatives, 1)), self.total / (
            2 * max(self.positives, 1)
        )

    def complement_weights(self) -> tuple[float, float]:
        """Return weights for labels 0 and 1, each equal to the other class's proportion."""
        return self.positives / max(self.total, 1), self.negatives / max(self.total, 1)


def with_class_weights(examples: DataFrame, weights: tuple[float, float]) -> DataFrame:
    """Add a ``weight`` column: ``weights[0]`` for label 0 and ``weights[1]`` for label 1."""
    neg_weight, pos_weight = weights
    return examples.withColumn(
        "weight", F.when(F.col("label") == 1, pos_weight).otherwise(neg_weight)
    )


def class_distribution(examples: DataFrame, label: str = "label") -> DataFrame:
    """Return ``(label, n, share)`` for each distinct label, including null."""
    counts = examples.groupBy(label).agg(F.count("*").alias("n"))
    return counts.withColumn("share", F.col("n") / counts.agg(F.sum("n")).scalar())


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of the numeric ``columns``."""
    return df.filter(all_of(is_finite(F.col(name)) for name in columns))


def assemble_features(
    df: DataFrame, columns: Sequence[str], *, intercept: bool = False
) -> DataFrame:
    """Combine ``columns`` into a ``features`` array, appending a 1 if ``intercept`` is set.

    Rows with a missing or infinite value are dropped. A column may be listed more than once.
    """
    feature_cols = [F.col(name).cast("double") for name in columns] + [
        F.lit(1.0)
    ] * intercept
    return drop_incomplete_rows(df, columns).withColumn(
        "features", F.array(*feature_cols)
    )


def chi_square_select(
    term_counts: DataFrame, class_sizes: ClassSizes, k: int = 200
) -> DataFrame:
    """Select terms using Pearson's chi-square test of term count against label.

    ``term_counts`` has one ``(label, term_index, n)`` row per document and vocabulary term it
    contains, and ``class_sizes`` covers all documents. Each distinct count of a term is a category.
    Documents without the term are counted by subtraction, so the matrix stays sparse.

    Returns ``(term_index, statistic, dof, selected)``, where ``selected`` flags the ``k`` terms
    with the smallest p-values.
    """
    pos_rate = class_sizes.positives / max(class_sizes.total, 1)

    def chi2_contribution(n_docs: Column, n_positive: Column) -> Column:
        ratio = F.try_divide(
            (n_positive - n_docs * pos_rate) ** 2, n_docs * pos_rate * (1 - pos_rate)
        )
        return F.coalesce(ratio, F.lit(0.0))

    contingency = term_counts.groupBy("term_index", "n").agg(
        F.count("*").alias("documents"), F.sum("label").alias("positives")
    )
    n_absent = class_sizes.total - F.sum("documents")
    chi2_absent = chi2_contribution(
        n_absent, class_sizes.positives - F.sum("positives")
    )
    chi2_present = F.sum(chi2_contribution(F.col("documents"), F.col("positives")))
    n_categories = F.count("*") + (n_absent > 0).cast("int")
    term_stats = materialize(
        contingency.groupBy("term_index").agg(
            (chi2_present + chi2_absent).alias("statistic"),
            ((n_categories - 1) * int(class_sizes.both_present))
            .cast("int")
            .alias("dof"),
        )
    )
    statistic = F.round("statistic", STATISTIC_DECIMALS)
    p_value = F.greatest(chi_square_p_value(statistic, "dof"), F.lit(MIN_P_VALUE))
    top_terms = top_k(
        term_stats.withColumn("p_value", p_value),
        k,
        "p_value",
        statistic.desc(),
        "term_index",
    )
    selected = top_terms.select("term_index", F.lit(True).alias("selected"))
    return broadcast_or_salted_join(
        term_stats, selected, "term_index", k, "left"
    ).fillna(False, ["selected"])
