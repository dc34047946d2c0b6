"""Queries on the ``wines`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.jobs.comparisons import compare_wine_models
from tallyforge.operators import features, metrics
from tallyforge.operators.wine_models import FEATURES, WineTrainer
from tallyforge.sources.datasets import read_wines
from tallyforge.sources.tables import read_table, table_path

WINES = "wines"


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a feature vector for each wine with no missing measurements."""
    assembled_df = features.assemble_features(
        read_table(spark, data_dir, WINES), FEATURES
    )
    return assembled_df.select("sample_id", "split_name", "label", "features")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of training samples per label."""
    return features.class_distribution(_read_split(spark, data_dir, "train"))


def complement_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight training samples by the other class's proportion to upweight the rare good wines."""
    samples_df = _read_split(spark, data_dir, "train").select("sample_id", "label")
    labelled_df = samples_df.filter(F.col("label").isin(0, 1))
    weights = features.ClassSizes.of(labelled_df).complement_weights()
    return features.with_class_weights(labelled_df, weights)


def wine_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test wine's probability of being good by class-weighted logistic regression."""
    return _classify(spark, data_dir, "logistic").withColumnRenamed(
        "score", "probability"
    )


def wine_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test wine's margin and class with a class-weighted linear SVM."""
    return _classify(spark, data_dir, "svm").withColumnRenamed("score", "margin")


def wine_gbt_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test wine's probability of being good with a class-weighted GBT classifier."""
    return _classify(spark, data_dir, "gbt").withColumnRenamed("score", "probability")


def wine_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test metrics for the logistic regression, SVM and GBT classifiers."""
    path = table_path(data_dir, WINES)
    return compare_wine_models(spark, path, path)


def wine_metrics_by_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic classifier's test metrics between red and white wines."""
    return metrics.classification_metrics(
        _classify(spark, data_dir, "logistic", "red"), "red"
    )


def _read_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return read_wines(spark, table_path(data_dir, WINES), split)


def _classify(spark: SparkSession, data_dir: str, kind: str, *keep: str) -> DataFrame:
    trainer = WineTrainer(_read_split(spark, data_dir, "train"))
    return trainer.classify(kind, _read_split(spark, data_dir, "test"), *keep)
