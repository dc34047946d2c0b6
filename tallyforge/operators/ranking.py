"""Top-k rankings and group size statistics.

Callers end every ordering with a tie-breaking key, so rankings never depend on partitioning.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_DECIMALS = 9


def score_desc(score_col: str) -> Column:
    """Sort by descending score, rounded because the last digits depend on summation order."""
    return F.round(score_col, SCORE_DECIMALS).desc()


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with a leading one-based ``rank`` column.

    Each task keeps only its local top ``k`` rows, which avoids a full sort.
    """
    top_rows = df.orderBy(*order_by).limit(k)
    # The window holds only k rows. A constant key avoids Spark's unpartitioned window warning.
    window = Window.partitionBy(F.hash(df.columns[0]).bitwiseAND(0)).orderBy(*order_by)
    return top_rows.select(F.row_number().over(window).alias("rank"), "*")


def top_k_per_group(
    df: DataFrame, group_col: str, k: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, as ``(group_col, rank, ...)``.

    Spark limits each group to ``k`` rows per task before the shuffle, so hot keys cause no skew.
    This holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
    """
    rank = (
        F.row_number()
        .over(Window.partitionBy(group_col).orderBy(*order_by))
        .alias("rank")
    )
    other_cols = [name for name in df.columns if name != group_col]
    return df.select(group_col, rank, *other_cols).filter(F.col("rank") <= k)


def group_sizes(df: DataFrame, key: str, count_col: str = "n") -> DataFrame:
    """Count the rows for each non-null ``key``."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias(count_col))
    )


def most_frequent(df: DataFrame, key: str, k: int, count_col: str = "n") -> DataFrame:
    """Return ``(rank, key, count_col)`` for the ``k`` most frequent non-null keys; ties sort by key."""
    return top_k(group_sizes(df, key, count_col), k, F.desc(count_col), key)


def group_size_stats(sizes: DataFrame, relative_error: float = 0.0) -> DataFrame:
    """Summarise column ``n`` of :func:`group_sizes` as ``(n_groups, max, mean, stddev, median)``.

    Uses the population standard deviation and the lower median. By default the median is exact,
    computed from a histogram of the distinct sizes (at most sqrt(2n) for n rows). A non-zero
    ``relative_error`` uses a fixed-size quantile sketch with that rank error instead.
    """
    if relative_error:
        median = F.percentile_approx("n", 0.5, math.ceil(1 / relative_error))
    else:
        median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY n)").cast("long")
    return sizes.agg(
        F.count("*").alias("n_groups"),
        F.max("n").alias("max"),
        F.avg("n").alias("mean"),
        F.stddev_pop("n").alias("stddev"),
        median.alias("median"),
    )
