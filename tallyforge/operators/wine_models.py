"""Binary classifiers that predict wine quality from laboratory measurements."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators import estimators
from tallyforge.operators.features import ClassSizes, with_class_weights

# Feature vector columns, in order. "sulphates" appears twice to match the established layout.
FEATURES = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "sulphates",
    "alcohol",
    "red",
)

ESTIMATORS = {
    "logistic": partial(estimators.logistic_regression, iterations=5),
    "svm": partial(estimators.linear_svm, iterations=10),
    "gbt": partial(estimators.gbt_classification, trees=50),
}


def wine_examples(wines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``(sample_id, label, *extra_cols, features)`` for complete rows with a 0/1 label."""
    labelled = wines.filter(F.col("label").isin(0, 1))
    examples = estimators.with_dense_features(labelled, FEATURES)
    return examples.select("sample_id", "label", *extra_cols, "features")


class WineTrainer:
    """Trains classifiers on valid samples, weighted by the proportion of the opposite class."""

    def __init__(self, wines: DataFrame) -> None:
        examples = wine_examples(wines)
        self.classes = ClassSizes.of(examples)
        weighted = with_class_weights(examples, self.classes.complement_weights())
        self._examples = estimators.training_set(
            weighted, "sample_id", self.classes.total
        )

    def classify(
        self, estimator_name: str, wines: DataFrame, *extra_cols: str
    ) -> DataFrame:
        """Fit one of ``ESTIMATORS`` and return ``(sample_id, label, score, prediction)`` per wine.

        ``extra_cols`` are passed through. The result is empty if a class has no training samples.
        """
        model = (
            ESTIMATORS[estimator_name]().fit(self._examples)
            if self.classes.both_present
            else None
        )
        return estimators.classify(model, wine_examples(wines, *extra_cols))
