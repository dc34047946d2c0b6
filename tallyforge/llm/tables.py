"""Readers for training corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.runtime import ensure_min_partitions
from tallyforge.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` as is."""
    return spark.read.parquet(table_path(data_dir, table))


def read_columns(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table, with enough partitions to use every core."""
    return ensure_min_partitions(read_table(spark, data_dir, table).select(*columns))
