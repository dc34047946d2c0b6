"""Global row indices and prefix sums without moving all rows to a single partition.

Rows are range-partitioned, sorted and materialized. Per-partition totals then give the offsets.
Results do not depend on the partition boundaries, and the input is computed only once.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.runtime import repartition_round_robin, materialize

# Number of low bits of monotonically_increasing_id() that hold the row's offset in its partition.
ROW_OFFSET_BITS = 33


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row index as ``output_col``. Tied rows get consecutive indices."""
    partition_col = unique_column_name(df, "range_id")
    sorted_df = _range_partition_and_sort(df, order_by, partition_col, output_col)
    offset, _ = _partition_offset(sorted_df, partition_col, F.count("*"))
    return sorted_df.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND((1 << ROW_OFFSET_BITS) - 1)
    ).drop(partition_col)


def with_group_row_index(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based index within each non-null group as ``output_col``. Groups may be any size."""
    offset_col = unique_column_name(df, "group_start")
    indexed = with_row_index(df, [group_col, *order_by], output_col)
    offsets = materialize(
        indexed.groupBy(group_col).agg(F.min(output_col).alias(offset_col))
    )
    return (
        indexed.join(offsets, group_col)
        .withColumn(output_col, F.col(output_col) - F.col(offset_col))
        .drop(offset_col)
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of the non-null integer ``value_col`` over all preceding rows."""
    partition_col = unique_column_name(df, "range_id")
    sorted_df = _range_partition_and_sort(df, order_by, partition_col, output_col)
    offset, n_partitions = _partition_offset(sorted_df, partition_col, F.sum(value_col))
    window = (
        Window.partitionBy(partition_col)
        .orderBy(output_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = offset + F.sum(value_col).over(window) - F.col(value_col)
    return (
        repartition_round_robin(sorted_df, partition_col, n_partitions)
        .withColumn(output_col, prefix_sum)
        .drop(partition_col)
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], partition_col: str, row_id_col: str
) -> DataFrame:
    """Return sorted, materialized rows with a partition id and a monotonically increasing id.

    An initial id breaks ties, so equal rows can span partitions. It is materialized before the
    shuffle, so that a retried task sends every row to the same partition.
    """
    with_ids = materialize(df.withColumn(row_id_col, F.monotonically_increasing_id()))
    sorted_df = with_ids.repartitionByRange(*order_by, row_id_col).sortWithinPartitions(
        *order_by
    )
    id_columns = {
        partition_col: F.spark_partition_id(),
        row_id_col: F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_columns))


def _partition_offset(
    sorted_df: DataFrame, partition_col: str, agg_expr: Column
) -> tuple[Column, int]:
    """Return ``agg_expr`` summed over each row's preceding partitions, and the partition count."""
    totals = dict(sorted_df.groupBy(partition_col).agg(agg_expr).collect())
    offsets = [
        0,
        *accumulate(
            totals.get(partition_id, 0)
            for partition_id in range(max(totals, default=0))
        ),
    ]
    literals = ", ".join(f"{offset}L" for offset in offsets)
    return F.expr(f"array({literals})")[F.col(partition_col)], len(offsets)
