"""Probability distributions that Spark has no built-in function for."""

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return the chi-square survival function, ``P(X >= statistic)``.

    For integer degrees of freedom this is a finite sum (Abramowitz and Stegun, 26.4.4 and 26.4.5).
    """
    if dof == 0 or statistic <= 0:
        return 1.0
    half = statistic / 2
    powers = (dof / 2 - step for step in range(1, dof // 2 + 1))
    tail = sum(math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers)
    return min(1.0, tail + (math.erfc(math.sqrt(half)) if dof % 2 else 0.0))


@F.pandas_udf(DoubleType())
def chi_square_p_value(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    """Compute :func:`chi_square_tail` for each row as a pandas UDF."""
    return pd.Series(map(chi_square_tail, statistic, dof), dtype="float64")
