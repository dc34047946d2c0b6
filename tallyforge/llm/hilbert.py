"""Hilbert curve sharding, which enables data skipping for filters on any of several columns.

Each column is quantised by rank, which gives skewed and string columns a uniform grid. Rows are
sorted by their cell's Hilbert index and split into equal-sized shards. Points that are close on
the curve are close in every dimension, so each shard covers a narrow range of each column.
Everything is a Spark expression; only the cell boundaries, ``2 ** bits`` per column, are collected.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.ordering import (
    with_row_index,
    with_exclusive_prefix_sum,
    unique_column_name,
)

INDEX_BITS = 62


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    ties: Sequence[str] = (),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the contiguous 0-based row index in the shard.

    Shard sizes differ by at most one row, however many rows share a cell. Rows in a cell are
    ordered by the dimensions and then by the tie-breaker columns ``ties``; rows still tied get
    consecutive slots. Nulls sort first. Other columns are preserved, unless overwritten by a new
    column of the same name. Empty input produces empty output. The dimensions are scanned twice.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) <= INDEX_BITS:
        raise ValueError(
            f"a curve needs a shard, a dimension, and {INDEX_BITS} bits at most"
        )
    n_rows = max(df.count(), 1)
    boundaries = _compute_cell_boundaries(df, dimensions, n_rows, bits)
    cells = [
        _cell_index(F.col(name), bounds, bits)
        for name, bounds in zip(dimensions, boundaries)
    ]
    position_col = unique_column_name(df, "position")
    sort_cols = ["curve_index", *dimensions, *ties]
    ordered = with_row_index(with_curve_index(df, cells, bits), sort_cols, position_col)
    shard = F.expr(f"int({position_col} * {n_shards} div {n_rows})")
    slot = F.expr(
        f"{position_col} - (shard * {n_rows}L + {n_shards - 1}) div {n_shards}"
    )
    return (
        ordered.withColumn("shard", shard).withColumn("slot", slot).drop(position_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, in curve order, so that statistics can prune reads."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def shard_ranges(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and each dimension's ``min_`` and ``max_`` per shard, for pruning."""
    agg_funcs = {"min": F.min, "max": F.max}
    bounds = [
        agg_funcs[stat](name).alias(f"{stat}_{name}")
        for name in dimensions
        for stat in agg_funcs
    ]
    return sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)


def with_curve_index(df: DataFrame, cells: Sequence[Column], bits: int) -> DataFrame:
    """Add the Hilbert ``curve_index`` for coordinates of ``bits`` bits each (Skilling, 2004).

    Each step is a separate projection, because nesting them would double the expression size at
    every step.
    """
    names = [unique_column_name(df, f"axis_{i}") for i in range(len(cells))]
    axes = [F.col(name) for name in names]
    df = df.withColumns({name: cell.cast("long") for name, cell in zip(names, cells)})
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for name, axis in zip(names, axes):
            is_bit_set = axis.bitwiseAND(1 << level) != 0
            swap_mask = axes[0].bitwiseXOR(axis).bitwiseAND(low_mask)
            updated_axes = {
                name: axis.bitwiseXOR(F.when(is_bit_set, 0).otherwise(swap_mask)),
                names[0]: axes[0].bitwiseXOR(
                    F.when(is_bit_set, low_mask).otherwise(swap_mask)
                ),
            }
            df = df.withColumns(updated_axes)

    index_bits = [
        F.shiftleft(F.shiftright(axis, level).bitwiseAND(1), level * len(axes) + offset)
        for level in range(bits)
        for offset, axis in enumerate(reversed(axes))
    ]
    df = df.withColumn(
        "curve_index", reduce(lambda left, right: left.bitwiseOR(right), index_bits)
    )
    # The interleaved bits form a Gray code; decode it with a prefix XOR.
    index = F.col("curve_index")
    for power in range((len(index_bits) - 1).bit_length()):
        df = df.withColumn(
            "curve_index", index.bitwiseXOR(F.shiftright(index, 1 << power))
        )
    return df.drop(*names)


def _compute_cell_boundaries(
    df: DataFrame, dimensions: Sequence[str], n_rows: int, bits: int
) -> list[Column]:
    """Return one array per dimension, holding the minimum value in each cell or any later cell.

    A value's cell is its midrank among all rows, scaled to the grid.
    """
    names = [f"value_{i}" for i in range(len(dimensions))]
    values = df.select(*dimensions).toDF(*names)
    dimension = sum(i * (1 - F.grouping(name)) for i, name in enumerate(names)).alias(
        "dimension"
    )
    counts = values.groupingSets([[name] for name in names], *names).agg(
        dimension, F.count("*").alias("n")
    )
    ranked = with_exclusive_prefix_sum(counts, ["dimension", *names], "n", "before")
    cell = F.expr(f"(before % {n_rows} + n div 2) * {1 << bits} div {n_rows}").alias(
        "cell"
    )
    cell_minima = ranked.groupBy("dimension", cell).agg(
        *(F.min(name).alias(name) for name in names)
    )
    cell_minima = sorted(cell_minima.collect(), key=lambda row: row.cell)

    boundaries = [[] for _ in names]
    for row in cell_minima:
        bounds, value = boundaries[row.dimension], row[names[row.dimension]]
        if value is not None:
            bounds += [F.lit(value)] * (row.cell + 1 - len(bounds))
    dtypes = [field.dataType.simpleString() for field in values.schema]
    return [
        F.array(*bounds).cast(f"array<{dtype}>")
        for bounds, dtype in zip(boundaries, dtypes)
    ]


def _cell_index(value: Column, bounds: Column, bits: int) -> Column:
    """Binary search for the index of the last boundary <= ``value``, or 0 if there is none."""

    def advance(cell: Column, step: Column) -> Column:
        return F.when(F.get(bounds, cell + step) <= value, cell + step).otherwise(cell)

    return F.aggregate(
        F.lit([1 << level for level in reversed(range(bits))]), F.lit(0), advance
    )
