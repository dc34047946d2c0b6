"""Helpers for applying Python functions to DataFrame rows in small Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyforge.operators.ordering import unique_column_name
from tallyforge.runtime import get_parallelism

ROW_BATCH_SIZE = 256

# The executor and its Python worker hold several copies of each batch. Unless the session sets its
# own limit, override Spark's 64 MB default, which batches of full documents would reach.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 << 20


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], ddl: str
) -> DataFrame:
    """Flat-map ``func`` over rows, passing fields as arguments and arrays as NumPy arrays."""
    return map_partitions(
        df, lambda rows: (output for row in rows for output in func(*row)), ddl
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list], Iterable[tuple]],
    ddl: str,
) -> DataFrame:
    """Flat-map ``func`` over groups, passing each as a list of tuples of its non-key columns.

    The caller must bound the group size.
    """
    n_keys = len(keys)

    def apply_to_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, key=lambda row: row[:n_keys]):
            yield from func([row[n_keys:] for row in group])

    partitioned = df.repartition(
        get_parallelism(df.sparkSession), *keys
    ).sortWithinPartitions(*keys)
    return map_partitions(
        partitioned.select(*keys, *df.drop(*keys).columns), apply_to_groups, ddl
    )


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator and return the rows it yields."""
    schema, arrow_schema = _prepare_schemas(df.sparkSession, ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in _iter_rows(batch.columns))
        for rows in batched(func(input_rows), ROW_BATCH_SIZE):
            yield _to_record_batch(rows, arrow_schema)
        release_memory()

    return df.mapInArrow(process_batches, schema)


def annotate(
    docs: DataFrame,
    inputs: Sequence[Column],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    ddl: str,
) -> DataFrame:
    """Add or replace the columns in ``ddl``. ``func`` must yield one tuple per input tuple."""
    schema, arrow_schema = _prepare_schemas(docs.sparkSession, ddl)

    @F.arrow_udf(schema)
    def annotate_batch(*columns: pa.Array) -> pa.Array:
        batches = batched(func(_iter_rows(columns)), ROW_BATCH_SIZE)
        arrays = [
            _to_record_batch(rows, arrow_schema).to_struct_array() for rows in batches
        ]
        release_memory()
        return pa.concat_arrays(arrays)

    # Mark the UDF nondeterministic so a later filter on the new columns does not run it twice.
    result_col = unique_column_name(docs, "annotation")
    docs = docs.withColumn(result_col, annotate_batch.asNondeterministic()(*inputs))
    return docs.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def batch_by_weight[T](
    items: Iterable[T], weight: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group items into batches, yielding each as soon as its total weight reaches ``limit``."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        total += weight(item)
        if total >= limit:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _prepare_schemas(spark: SparkSession, ddl: str) -> tuple[StructType, pa.Schema]:
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    schema = StructType.fromDDL(ddl)
    return schema, to_arrow_schema(schema)


def _iter_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    for start in range(0, len(columns[0]), ROW_BATCH_SIZE):
        yield from zip(
            *(
                _column_to_list(column.slice(start, ROW_BATCH_SIZE))
                for column in columns
            )
        )


def _column_to_list(column: pa.Array) -> list:
    if column.null_count and pa.types.is_primitive(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
