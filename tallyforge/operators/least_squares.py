"""Least-squares linear regression.

The cost and gradient depend on the data only through its means and covariances, so a single
aggregation supports both the closed-form solution and any number of gradient descent steps.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.numbers import has_multiple_values

# Relative variation below this is treated as floating-point noise.
NUMERICAL_TOLERANCE = 1e-12

# Bold-driver learning rate multipliers: increase when the cost falls, decrease otherwise.
RATE_INCREASE_FACTOR = 1.05
RATE_DECREASE_FACTOR = 0.5


def simple_ols(df: DataFrame, x: str, y: str, *group_cols: str) -> DataFrame:
    """Fit a least-squares line per group, returning ``(*group_cols, n, slope, intercept)``.

    Slope and intercept are null unless ``x`` has at least two distinct values. Supports streaming
    DataFrames.
    """
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.when(has_multiple_values(x), F.regr_slope(y, x)).alias("slope"),
        F.when(has_multiple_values(x), F.regr_intercept(y, x)).alias("intercept"),
    )


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariances of the features and label (ordered last)."""

    n: int
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str], label: str) -> "Moments | None":
        """Return the moments, or ``None`` if ``df`` is empty. Rows must have no missing values."""
        columns = [*features, label]
        upper_indices = np.triu_indices(len(columns))
        n, means, upper_values = df.agg(
            F.count("*"),
            F.array(*(F.avg(name) for name in columns)),
            F.array(
                *(F.covar_pop(columns[i], columns[j]) for i, j in zip(*upper_indices))
            ),
        ).first()
        if n == 0:
            return None
        covariances = np.empty((len(columns), len(columns)))
        covariances[upper_indices] = covariances.T[upper_indices] = upper_values
        return cls(n, np.array(means), covariances)

    def residuals(self, coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        """Return ``sum(r^2)`` and ``mean(x * r)`` for residuals ``r``, with the intercept last."""
        weights = np.append(-coefficients[:-1], 1.0)
        residual_mean = self.means @ weights - coefficients[-1]
        residual_cov = self.covariances @ weights
        cost = self.n * (weights @ residual_cov + residual_mean**2)
        return float(cost), np.append(
            residual_cov[:-1] + self.means[:-1] * residual_mean, residual_mean
        )


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model: coefficients keyed by feature name, and an intercept."""

    coefficients: dict[str, float]
    intercept: float

    def prediction(self) -> Column:
        """Return the prediction as an expression over the feature columns."""
        terms = (F.col(name) * weight for name, weight in self.coefficients.items())
        return sum(terms, F.lit(self.intercept))


def linear_regression(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearFit | None:
    """Fit an unregularized least-squares model, or return ``None`` if ``df`` is empty.

    Collinear features share their effect, and a constant feature gets a zero coefficient.
    """
    moments = Moments.of(df, features, label)
    if moments is None:
        return None
    means = moments.means[:-1]
    feature_cov = moments.covariances[:-1, :-1]
    stddevs = np.sqrt(np.abs(feature_cov.diagonal()))
    scale = 1 / np.where(stddevs > NUMERICAL_TOLERANCE * np.abs(means), stddevs, np.inf)
    correlations = feature_cov * np.outer(scale, scale)
    label_cov = moments.covariances[:-1, -1] * scale
    slopes = (
        np.linalg.lstsq(correlations, label_cov, rcond=NUMERICAL_TOLERANCE)[0] * scale
    )
    intercept = float(moments.means[-1] - means @ slopes)
    return LinearFit(dict(zip(features, slopes.tolist())), intercept)


class DescentStep(NamedTuple):
    """Coefficients and cost after ``iteration`` steps, and the learning rate for the next step."""

    iteration: int
    cost: float
    learning_rate: float
    coefficients: list[float]


def gradient_descent(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    steps: int,
    learning_rate: float = 1e-6,
    *,
    bold_driver: bool = False,
) -> Iterator[DescentStep]:
    """Run full-batch gradient descent from zero, with the intercept as the last coefficient.

    Yields the initial model and the model after each step, or nothing if ``df`` is empty. With
    ``bold_driver``, the learning rate grows slightly when the cost falls and is halved otherwise.
    """
    moments = Moments.of(df, features, label)
    if moments is None:
        return
    coefficients = np.zeros(len(features) + 1)
    prev_cost = None
    for iteration in range(steps + 1):
        cost, descent_direction = moments.residuals(coefficients)
        if bold_driver and prev_cost is not None:
            learning_rate *= (
                RATE_INCREASE_FACTOR if cost < prev_cost else RATE_DECREASE_FACTOR
            )
        yield DescentStep(iteration, cost, learning_rate, coefficients.tolist())
        coefficients = coefficients + learning_rate * descent_direction
        prev_cost = cost
