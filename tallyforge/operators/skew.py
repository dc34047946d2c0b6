"""Skew-aware joins for data in which a few keys account for many of the rows.

Adaptive query execution (AQE) splits large shuffle partitions on the input to a join. It cannot
detect a key with a small input but a huge output, and it skips a join if one side was just
aggregated on the join key. These helpers count rows per key first and salt only the hot keys.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.runtime import (
    CHUNKS_PER_TASK,
    fits_broadcast,
    compute_num_partitions,
    materialize,
    get_parallelism,
    rows_per_key,
)
from tallyforge.sources.local import create_local_df

# Maximum number of rows cached per task for repeated lookups.
MAX_BUFFERED_ROWS_PER_TASK = 2_000_000


class HotKey(NamedTuple):
    """A join key value with its row count on each side of the join."""

    value: Any
    left_rows: int
    right_rows: int = 1


def count_rows_per_key(
    key: str, left: DataFrame, right: DataFrame | None = None
) -> DataFrame:
    """Return ``(key, left_rows, right_rows, output)`` for a join. A missing side counts as 1."""
    tagged_keys = left.select(key, F.lit(True).alias("is_left"))
    if right is not None:
        tagged_keys = tagged_keys.unionByName(
            right.select(key, F.lit(False).alias("is_left"))
        )
    key_counts = tagged_keys.groupBy(key).agg(
        F.greatest(F.count_if("is_left"), F.lit(1)).alias("left_rows"),
        F.greatest(F.count_if(~F.col("is_left")), F.lit(1)).alias("right_rows"),
    )
    return key_counts.withColumn(
        "output", F.col("left_rows").cast("double") * F.col("right_rows")
    )


def find_hot_keys(
    key: str, left: DataFrame, right: DataFrame | None = None
) -> list[HotKey]:
    """Return the join keys that would overload a task, in descending order of output size.

    Without ``right``, the other side is assumed to have one row per key. The result is capped:
    keys past the cap each produce less than one chunk of a task's work, so salting would not help.
    """
    spark = left.sparkSession
    hot = count_rows_per_key(key, left, right).filter(
        F.col("output") > rows_per_key(spark)
    )
    top_keys = hot.orderBy(F.desc("output"), key).limit(
        CHUNKS_PER_TASK * get_parallelism(spark)
    )
    return [HotKey(*row) for row in top_keys.drop("output").collect()]


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: Sequence[HotKey] | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with unique keys, salting each hot key across several tasks.

    ``how`` must be "inner" or a left join type. The salt is a hash of the row, so exact duplicates
    should be aggregated first. Pass ``hot`` to skip hot key detection.
    """
    if hot is None:
        hot = find_hot_keys(key, rows)
    rows, lookup, join_keys = _salt_join_sides(
        rows, lookup, key, [HotKey(k.value, k.left_rows) for k in hot]
    )
    return rows.join(lookup, join_keys, how).drop("cell")


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner :func:`salted_lookup_join` of materialized ``rows`` to lookup tables.

    The rows are salted, partitioned and cached once, so each join shuffles only its lookup table.
    Using few partitions makes map-side aggregation after the join more effective.
    """
    hot = find_hot_keys(key, rows)
    num_partitions = compute_num_partitions(
        rows.sparkSession, rows.count(), MAX_BUFFERED_ROWS_PER_TASK
    )
    salted, _, join_keys = _salt_join_sides(rows, rows, key, hot)
    cached = salted.repartition(num_partitions, *join_keys).persist()

    def join_lookup(lookup: DataFrame) -> DataFrame:
        _, lookup, _ = _salt_join_sides(rows, lookup, key, hot)
        return cached.join(
            lookup.repartition(num_partitions, *join_keys).hint("shuffle_hash"),
            join_keys,
        ).drop("cell")

    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        cached.count()
        yield join_lookup
    finally:
        cached.unpersist()


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, hot: Sequence[HotKey] | None = None
) -> DataFrame:
    """Perform a many-to-many inner join, balancing partitions by output size.

    The partition count is fixed because AQE would derive it from the small input.
    Neither side is ever broadcast.
    """
    if hot is None:
        hot = find_hot_keys(key, left, right)
    left, right, join_keys = _salt_join_sides(left, right, key, hot)
    num_partitions = get_parallelism(left.sparkSession)
    left = left.repartition(num_partitions, *join_keys)
    right = right.repartition(num_partitions, *join_keys)
    return left.join(right.hint("merge"), join_keys).drop("cell")


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_row_count: int,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if the lookup table is small enough, otherwise a salted join."""
    if fits_broadcast(rows.sparkSession, lookup_row_count):
        return rows.join(F.broadcast(lookup), key, how)
    return salted_lookup_join(rows, lookup, key, how)


def selective_join(rows: DataFrame, selection: DataFrame, key: str) -> DataFrame:
    """Inner join ``rows`` to ``selection``, which is usually small and may have duplicate keys.

    ``selection`` is counted first. If it can be broadcast, ``rows`` is not shuffled.
    """
    selection = materialize(selection)
    if fits_broadcast(rows.sparkSession, selection.count()):
        return rows.join(F.broadcast(selection), key)
    return fan_out_join(rows, selection, key)


def _salt_join_sides(
    left: DataFrame, right: DataFrame, key: str, hot: Sequence[HotKey]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt each hot key over a 2D grid of cells, and return both sides and the join keys.

    Each left row is replicated across one grid row and each right row across one grid column, so
    every left/right pair matches in exactly one cell.
    """
    spark = left.sparkSession
    rows_per_cell = rows_per_key(spark)
    max_cells = CHUNKS_PER_TASK * get_parallelism(spark)
    shapes = [(k.value, *_salt_grid_shape(k, rows_per_cell, max_cells)) for k in hot]
    shapes = [
        (value, height, width) for value, height, width in shapes if height * width > 1
    ]
    if not shapes:
        return left, right, [key]

    key_type = left.schema[key].dataType.simpleString()
    grids = create_local_df(
        spark, shapes, f"{key} {key_type}, grid_height long, grid_width long"
    )
    height = F.coalesce("grid_height", F.lit(1))
    width = F.coalesce("grid_width", F.lit(1))
    grid_row = F.pmod(F.xxhash64(*left.columns), height)
    grid_col = F.pmod(F.xxhash64(*right.columns), width)
    left_salt = F.explode(
        F.sequence(grid_row * width, (grid_row + 1) * width - 1)
    ).alias("cell")
    right_salt = F.explode(
        F.sequence(grid_col, grid_col + (height - 1) * width, width)
    ).alias("cell")
    return (
        left.join(F.broadcast(grids), key, "left").select(*left.columns, left_salt),
        right.join(F.broadcast(grids), key, "left").select(*right.columns, right_salt),
        [key, "cell"],
    )


def _salt_grid_shape(
    key: HotKey, rows_per_cell: int, max_cells: int
) -> tuple[int, int]:
    """Return the grid height and width that give enough cells with minimal row replication."""
    n_cells = min(math.ceil(key.left_rows * key.right_rows / rows_per_cell), max_cells)
    width = min(
        max(1, round(math.sqrt(n_cells * key.right_rows / key.left_rows))), n_cells
    )
    return math.ceil(n_cells / width), width
