"""Evaluation metrics that compare a ``prediction`` column with a ``label`` column.

Each summary uses a single aggregation and returns one row per group in ``group_cols``, or a single
row if none are given. Undefined ratios are null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.ordering import with_row_index, with_exclusive_prefix_sum
from tallyforge.operators.ranking import SCORE_DECIMALS
from tallyforge.runtime import materialize


def with_outcome(
    predictions: DataFrame, *, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Add an ``outcome`` column: "tp", "fp", "fn" or "tn", with 1 as the positive class."""
    correctness = F.when(F.col(prediction) == F.col(label), "t").otherwise("f")
    predicted_class = F.when(F.col(prediction) == 1, "p").otherwise("n")
    return predictions.withColumn("outcome", F.concat(correctness, predicted_class))


def confusion_matrix(
    predictions: DataFrame,
    *group_cols: str,
    positive: int = 1,
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``."""
    actual = F.col(label) == positive
    predicted = F.col(prediction) == positive
    return predictions.groupBy(*group_cols).agg(
        F.count_if(actual & predicted).alias("tp"),
        F.count_if(~actual & predicted).alias("fp"),
        F.count_if(actual & ~predicted).alias("fn"),
        F.count_if(~actual & ~predicted).alias("tn"),
    )


def classification_metrics(
    predictions: DataFrame,
    *group_cols: str,
    positive: int = 1,
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute class counts, the confusion matrix, accuracy, precision, recall and F1."""
    tp, fp, fn, tn = (F.col(name) for name in ("tp", "fp", "fn", "tn"))
    matrix = confusion_matrix(
        predictions, *group_cols, positive=positive, label=label, prediction=prediction
    )
    return matrix.select(
        *group_cols,
        (tp + fn).alias("n_positive"),
        (fp + tn).alias("n_negative"),
        tp,
        fp,
        fn,
        tn,
        F.try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(tp, tp + (fp + fn) / 2).alias("f1"),
    )


def threshold_curve(
    scored: DataFrame, *, label: str = "label", score: str = "margin"
) -> DataFrame:
    """Compute the ROC and precision-recall curves, one row per rounded ``score``, highest first.

    Each row has the ``rank``, ``threshold``, ``tp``, ``fp``, ``precision``, ``recall``, ``fp_rate``
    and ``f1`` when scores at or above the threshold are predicted positive. ``best`` flags the
    first row with the maximum F1, and ``auc`` is the area under the ROC curve. The result is empty
    unless both classes are present.
    """
    score_counts = scored.groupBy(F.round(score, SCORE_DECIMALS).alias("level")).agg(
        F.min(score).alias("threshold"),
        F.count_if(F.col(label) == 1).alias("ones"),
        F.count_if(F.col(label) == 0).alias("zeros"),
    )
    curve = with_row_index(score_counts, [F.desc("level")], "place")
    curve = with_exclusive_prefix_sum(curve, ["place"], "ones", "ones_above")
    curve = materialize(
        with_exclusive_prefix_sum(curve, ["place"], "zeros", "zeros_above")
    )
    concordant_pairs = F.col("zeros") * (F.col("ones_above") + F.col("ones") / 2)
    n_positive, n_negative, u_statistic = curve.agg(
        F.sum("ones"), F.sum("zeros"), F.sum(concordant_pairs)
    ).first()
    if not n_positive or not n_negative:
        curve = curve.limit(0)
        n_positive = 1
        n_negative = 1
        u_statistic = 0.0

    tp = F.col("ones_above") + F.col("ones")
    fp = F.col("zeros_above") + F.col("zeros")
    f1 = 2 * tp / (tp + fp + n_positive)
    best_level = curve.agg(F.max(F.struct(f1, "level"))["level"]).first()[0]
    return curve.select(
        (F.col("place") + 1).alias("rank"),
        "threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        (tp / (tp + fp)).alias("precision"),
        (tp / n_positive).alias("recall"),
        (fp / n_negative).alias("fp_rate"),
        f1.alias("f1"),
        (F.col("level") == best_level).alias("best"),
        F.lit(u_statistic / n_positive / n_negative).alias("auc"),
    )


def regression_metrics(
    predictions: DataFrame,
    *group_cols: str,
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute the row count ``n``, mean absolute error ``mae`` and mean squared error ``mse``."""
    error = F.col(label) - F.col(prediction)
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error * error).alias("mse"),
    )
