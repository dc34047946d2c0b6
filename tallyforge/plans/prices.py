"""Queries on ``plan_prices``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.jobs.comparisons import compare_price_models
from tallyforge.operators import sampling
from tallyforge.operators.price_models import predict_prices, split_markets
from tallyforge.sources.tables import read_table, table_path

PRICES = "plan_prices"


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 70/30 train/test split of the markets."""
    markets_df = sampling.train_test_split(
        read_table(spark, data_dir, PRICES), "country_code"
    )
    split_name = F.when(F.col("is_train"), "train").otherwise("test")
    return markets_df.select("country_code", split_name.alias("split_name"))


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each market's basic price by least squares on collinear library size features."""
    return _predict(spark, data_dir, "linear")


def tree_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each market's basic price with a small regression tree."""
    return _predict(spark, data_dir, "tree")


def gbt_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each market's basic price with four gradient-boosted trees."""
    return _predict(spark, data_dir, "gbt")


def price_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test errors of the linear, generalised linear and tree models."""
    return compare_price_models(spark, table_path(data_dir, PRICES))


def _predict(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return predict_prices(split_markets(read_table(spark, data_dir, PRICES)), kind)
