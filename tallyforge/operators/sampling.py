"""Deterministic sampling based on a hash of each row's key and a seed.

Results are stable across runs, input partitioning and task retries. For rows without a key, pass
"*" to hash all columns; exact duplicates are then sampled together.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform(key: Column, seed: Column) -> Column:
    """Return a uniform pseudorandom value in [0, 1) for each key and seed."""
    return F.shiftrightunsigned(F.xxhash64(seed, key), 11) / 2**53


def train_test_split(
    df: DataFrame, key: str, train_fraction: float = 0.7, seed: int = 200
) -> DataFrame:
    """Add ``is_train``, which is true with probability ``train_fraction`` for each ``key`` value."""
    return df.withColumn(
        "is_train", uniform(_key_column(df, key), F.lit(seed)) < train_fraction
    )


def minibatch_sample(
    df: DataFrame,
    key: str,
    n_rows: int,
    batch_size: int = 512,
    n_batches: int = 50,
    seed: int = 1,
) -> DataFrame:
    """Sample all mini-batches in one pass, emitting a row once per ``iteration`` that selects it.

    Iteration i uses ``seed + i`` and samples each of the ``n_rows`` rows with equal probability,
    so a batch has about ``batch_size`` rows, or every row if the input is no larger than that.
    """
    if n_batches < 1:
        raise ValueError(f"cannot draw {n_batches} batches")
    iterations = F.explode(F.sequence(F.lit(0), F.lit(n_batches - 1))).alias(
        "iteration"
    )
    random_value = uniform(_key_column(df, key), F.col("iteration") + seed)
    return df.select(iterations, "*").filter(random_value < batch_size / max(n_rows, 1))


def _key_column(df: DataFrame, key: str) -> Column:
    return F.struct(*df.columns) if key == "*" else F.col(key)
