"""Number the rows of text files by file name and position, regardless of input splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.ordering import with_exclusive_prefix_sum
from tallyforge.operators.skew import broadcast_or_salted_join
from tallyforge.runtime import materialize

FILE_SPLIT_COLUMN = "file_split"


def with_file_split(df: DataFrame) -> DataFrame:
    """Add each row's source file path and split offset to a file scan. Supports streaming."""
    return df.withColumn(
        FILE_SPLIT_COLUMN, F.struct("_metadata.file_path", "_metadata.file_block_start")
    )


def with_row_numbers(df: DataFrame, column: str, first: int = 1) -> DataFrame:
    """Set ``column`` to consecutive row numbers starting at ``first``.

    ``df`` must come from :func:`with_file_split` and must not have been shuffled. Rows are
    checkpointed in their existing order, and only the per-split counts are sorted.
    """
    indexed_df = materialize(df.withColumn(column, F.monotonically_increasing_id()))
    aggregates = [F.count("*").alias("n"), F.min(column).alias("first_id")]
    splits_df = materialize(indexed_df.groupBy(FILE_SPLIT_COLUMN).agg(*aggregates))
    offset = (F.col("before") - F.col("first_id") + first).alias("row_shift")
    offsets_df = with_exclusive_prefix_sum(
        splits_df, [FILE_SPLIT_COLUMN], "n", "before"
    ).select(FILE_SPLIT_COLUMN, offset)
    joined_df = broadcast_or_salted_join(
        indexed_df, offsets_df, FILE_SPLIT_COLUMN, splits_df.count()
    )
    return joined_df.withColumn(column, F.col(column) + F.col("row_shift")).select(
        *indexed_df.columns
    )
