"""Models that predict a market's basic subscription price from the size of its library."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators import estimators
from tallyforge.operators.features import drop_incomplete_rows
from tallyforge.operators.least_squares import LinearFit, linear_regression
from tallyforge.operators.sampling import train_test_split

log = logging.getLogger(__name__)

FEATURES = ("total_library_size", "num_tv_shows", "num_movies")

ESTIMATORS = {
    "glm": estimators.glm_regression,
    "tree": estimators.tree_regression,
    "gbt": estimators.gbt_regression,
}


def split_markets(prices: DataFrame) -> DataFrame:
    """Return ``(country_code, *FEATURES, label, is_train)`` for markets without missing values."""
    markets = prices.select(
        "country_code", *FEATURES, F.col("cost_per_month_basic").alias("label")
    )
    return train_test_split(
        drop_incomplete_rows(markets, [*FEATURES, "label"]), "country_code"
    )


def predict_prices(markets: DataFrame, model_type: str) -> DataFrame:
    """Fit a model on the training split and return ``(country_code, label, is_train, prediction)``.

    ``model_type`` is "linear" or a key of ``ESTIMATORS``. Linear models log their coefficients.
    Predictions are null if the training split is empty.
    """
    predictions = (
        _predict_with_least_squares(markets)
        if model_type == "linear"
        else _predict_with_estimator(markets, model_type)
    )
    if predictions is None:
        predictions = markets.withColumn("prediction", F.lit(None).cast("double"))
    return predictions.select("country_code", "label", "is_train", "prediction")


def _predict_with_least_squares(markets: DataFrame) -> DataFrame | None:
    fit = linear_regression(markets.filter("is_train"), FEATURES, "label")
    if fit is None:
        return None
    _log_coefficients("linear", fit)
    return markets.withColumn("prediction", fit.prediction())


def _predict_with_estimator(markets: DataFrame, model_type: str) -> DataFrame | None:
    examples = estimators.with_dense_features(markets, FEATURES)
    train = examples.filter("is_train")
    n_train = train.count()
    if n_train == 0:
        return None
    model = ESTIMATORS[model_type]().fit(
        estimators.training_set(train, "country_code", n_train)
    )
    if model_type == "glm":
        _log_coefficients(
            model_type,
            LinearFit(
                dict(zip(FEATURES, model.coefficients.tolist())), model.intercept
            ),
        )
    return model.transform(examples)


def _log_coefficients(model_type: str, fit: LinearFit) -> None:
    log.info(
        "%s model: coefficients %s, intercept %s",
        model_type,
        fit.coefficients,
        fit.intercept,
    )
