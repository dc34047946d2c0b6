"""Writers for plain text reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Escape sequences needed to write a name as a single-line, single-quoted string literal.
ESCAPES = {"\\": "\\\\", "'": "\\'", "\n": "\\n", "\r": "\\r"}


def format_pair(name: Column, value: Column) -> Column:
    """Format a pair as ``('name', value)``, which ``ast.literal_eval`` can parse."""
    for character, escaped in ESCAPES.items():
        name = F.replace(name, F.lit(character), F.lit(escaped))
    return F.format_string("('%s', %s)", name, value.cast("string"))


def write_lines(df: DataFrame, line: Column, folder: str) -> None:
    """Write one text line per row, in parallel. The folder must not exist yet."""
    df.select(line).write.text(folder)


def write_report(
    df: DataFrame, line: Column, folder: str, order_by: str = "rank"
) -> None:
    """Write a result of bounded size, such as a ranking, to a single sorted text file."""
    write_lines(df.repartition(1).sortWithinPartitions(order_by), line, folder)
