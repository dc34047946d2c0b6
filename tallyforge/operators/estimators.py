"""Helpers to fit and apply MLlib models on the ``features``, ``label`` and ``weight`` columns."""

import math

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.features import assemble_features
from tallyforge.runtime import materialize

SEED = 200

# Training makes many short passes, so overhead dominates in tasks with fewer rows than this.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 1_000_000
# At this task count, tasks grow to MAX_ROWS_PER_TASK before more are added.
MAX_SMALL_TASKS = 64


def logistic_regression(iterations: int) -> LogisticRegression:
    """Create a weighted, unregularised logistic regression estimator with an intercept."""
    return LogisticRegression(weightCol="weight", maxIter=iterations, family="binomial")


def linear_svm(iterations: int) -> LinearSVC:
    """Create a weighted, unregularised linear SVM with hinge loss."""
    return LinearSVC(weightCol="weight", maxIter=iterations)


def gbt_classification(trees: int = 50, depth: int = 5) -> GBTClassifier:
    """Create a weighted gradient-boosted tree classifier with logistic loss."""
    return GBTClassifier(weightCol="weight", maxIter=trees, maxDepth=depth, seed=SEED)


def glm_regression(
    family: str = "gaussian", iterations: int = 50
) -> GeneralizedLinearRegression:
    """Create an unregularised generalised linear model with the family's canonical link."""
    return GeneralizedLinearRegression(family=family, maxIter=iterations)


def tree_regression(depth: int = 5, bins: int = 5) -> DecisionTreeRegressor:
    """Create a decision tree regressor with squared error loss."""
    return DecisionTreeRegressor(maxDepth=depth, maxBins=bins, seed=SEED)


def gbt_regression(trees: int = 4, depth: int = 5, bins: int = 5) -> GBTRegressor:
    """Create a gradient-boosted tree regressor with squared error loss."""
    return GBTRegressor(maxIter=trees, maxDepth=depth, maxBins=bins, seed=SEED)


def with_dense_features(df: DataFrame, feature_cols: tuple[str, ...]) -> DataFrame:
    """Assemble ``feature_cols`` into the MLlib vector ``features``, dropping incomplete rows."""
    return assemble_features(df, feature_cols).withColumn(
        "features", array_to_vector("features")
    )


def training_set(examples: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Materialize examples for iterative training, evenly partitioned and sorted by unique ``key``.

    Trees choose split thresholds from a sample, so reproducible models need fixed partitioning and
    row order. The partition count therefore depends only on ``n_rows``, not on cluster size.
    """
    n_small_tasks = min(math.ceil(n_rows / MIN_ROWS_PER_TASK), MAX_SMALL_TASKS)
    n_partitions = max(n_small_tasks, math.ceil(n_rows / MAX_ROWS_PER_TASK), 1)
    return materialize(
        examples.repartition(n_partitions, key).sortWithinPartitions(key)
    )


def training_progress(
    model: LogisticRegressionModel | LinearSVCModel,
) -> tuple[int, float]:
    """Return the iteration count and final loss, which show whether training stopped early."""
    summary = model.summary() if isinstance(model, LinearSVCModel) else model.summary
    return summary.totalIterations, summary.objectiveHistory[-1]


def classify(model: Model | None, examples: DataFrame) -> DataFrame:
    """Replace ``features`` with ``score`` and a ``prediction`` of 0 or 1.

    The score is the probability of label 1 if the model provides one, otherwise the margin.
    Returns no rows if ``model`` is None, which happens when a training class is empty.
    """
    if model is None:
        scored = examples.limit(0)
        score = F.lit(0.0)
        threshold = 0.0
    elif model.hasParam("probabilityCol"):
        scored = model.transform(examples)
        score = vector_to_array("probability")[1]
        threshold = 0.5
    else:
        scored = model.transform(examples)
        score = vector_to_array("rawPrediction")[1]
        threshold = 0.0
    passthrough_cols = [name for name in examples.columns if name != "features"]
    scores = scored.select(*passthrough_cols, score.alias("score"))
    return scores.withColumn("prediction", (F.col("score") > threshold).cast("int"))
