"""Parse and validate numbers in untrusted text without raising on malformed input."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits with optional sign, decimal point, exponent and surrounding spaces. A plain cast
# would also accept "NaN", "Infinity", "7d" and hexadecimal floats.
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def is_finite(value: Column) -> Column:
    """Check that a numeric value is neither infinite nor NaN. Spark sorts NaN above infinity."""
    return F.abs(value.cast("double")) < math.inf


def is_number(text: Column) -> Column:
    """Check whether ``text`` is a valid finite decimal. Returns false for null."""
    matches_pattern = text.cast("string").rlike(DECIMAL_PATTERN)
    return text.isNotNull() & matches_pattern & is_finite(text.try_cast("double"))


def as_number(text: Column) -> Column:
    """Cast ``text`` to double, or return null if it is not a valid finite decimal."""
    return F.when(is_number(text), text.try_cast("double"))


def has_multiple_values(column_name: str) -> Column:
    """Check whether a group has more than one distinct value. Exact, unlike a variance check."""
    return F.min(column_name) < F.max(column_name)
