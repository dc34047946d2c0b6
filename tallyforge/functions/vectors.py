"""Column functions on sparse vectors: structs of ascending ``indices`` and their ``values``.

This format keeps one row per document, so terms are counted and weighted without a shuffle. Spark
has no built-in functions for it, so most of these are vectorized Arrow UDFs. Chained calls run in
a single round trip to the Python worker.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyforge.functions.sparse import SparseBlock

VECTOR_TYPE = "struct<indices: array<int>, values: array<double>>"


def count_terms(tokens: Column, terms: pa.Array) -> Column:
    """Return the term count vector of ``tokens``, ignoring tokens that are not in ``terms``."""

    @F.arrow_udf(VECTOR_TYPE)
    def count_terms_udf(documents: pa.Array) -> pa.Array:
        return SparseBlock.from_tokens(documents, terms).to_arrow()

    return count_terms_udf(tokens)


def bag_of_words(tokens: Column) -> Column:
    """Return the distinct ``tokens`` and their counts as an array of ``(term, n)``."""

    @F.arrow_udf("array<struct<term: string, n: bigint>>")
    def bag_of_words_udf(documents: pa.Array) -> pa.Array:
        terms = pc.unique(pc.list_flatten(documents))
        block = SparseBlock.from_tokens(documents, terms)
        fields = [terms.take(block.columns), block.values.astype(np.int64)]
        return block.per_row(pa.StructArray.from_arrays(fields, ["term", "n"]))

    return bag_of_words_udf(tokens)


def apply_weights(vector: Column, weights: np.ndarray) -> Column:
    """Multiply each entry by the weight of its index, and drop those that become zero."""

    @F.arrow_udf(VECTOR_TYPE)
    def apply_weights_udf(vectors: pa.Array) -> pa.Array:
        return SparseBlock.from_arrow(vectors).weighted(weights).to_arrow()

    return apply_weights_udf(vector)


def normalize(vector: Column, order: int) -> Column:
    """Scale a vector of positive values to unit L1 (``order`` 1) or L2 (``order`` 2) norm."""

    @F.arrow_udf(VECTOR_TYPE)
    def normalize_udf(vectors: pa.Array) -> pa.Array:
        block = SparseBlock.from_arrow(vectors)
        norms = block.row_sums(block.values**order) ** (1 / order)
        return block._replace(values=block.values / norms[block.rows]).to_arrow()

    return normalize_udf(vector)


def dot_products(vector: Column, matrix: np.ndarray) -> Column:
    """Return an array of the vector's dot products with each row of a dense ``matrix``."""

    @F.arrow_udf("array<double>")
    def dot_products_udf(vectors: pa.Array) -> pa.Array:
        block = SparseBlock.from_arrow(vectors)
        sums = np.column_stack([block.dot(weights) for weights in matrix])
        return pa.ListArray.from_arrays(
            np.arange(block.height + 1) * len(matrix), sums.ravel()
        )

    return dot_products_udf(vector)


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def explode_vector(vector: Column) -> Column:
    """Explode a sparse vector into one ``(term_index, value)`` row per entry."""
    return F.inline(F.arrays_zip(vector["indices"], vector["values"])).alias(
        "term_index", "value"
    )


def collect_vector() -> Column:
    """Aggregate a group's ``(term_index, value)`` rows into a sparse ``vector``."""
    entries = F.sort_array(F.collect_list(F.struct("term_index", "value")))
    fields = [entries["term_index"].alias("indices"), entries["value"].alias("values")]
    return F.struct(*fields).alias("vector")


def as_ml_vectors(df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Replace ``vector`` with sparse MLlib ``features``, weighted as in :func:`apply_weights`.

    MLlib stores a vector as a struct, but SQL cannot cast to ``VectorUDT``. Returning the struct
    through Arrow with that type converts it in the same pass that applies the weights.
    """
    passthrough_df = df.drop("vector")
    size_col = F.lit(max(len(weights), 1)).alias("size")
    udt_col = F.struct(F.lit(0).cast("byte").alias("type"), size_col, "vector.*").alias(
        "features"
    )

    def apply_batch_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector_type, size, *entries = batch["features"].flatten()
            vectors = pa.StructArray.from_arrays(entries, ["indices", "values"])
            block = SparseBlock.from_arrow(vectors)
            fields = [vector_type, size, *block.weighted(weights).to_arrow().flatten()]
            features = pa.StructArray.from_arrays(fields, batch["features"].type.names)
            yield batch.set_column(batch.num_columns - 1, "features", features)

    schema = StructType([*passthrough_df.schema, StructField("features", VectorUDT())])
    return df.select(*passthrough_df.columns, udt_col).mapInArrow(
        apply_batch_weights, schema
    )
