"""Locate and read datasets stored as ``<name>.parquet`` files or folders in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.sources.schemas import TABLES

TABLE_SUFFIX = ".parquet"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}{TABLE_SUFFIX}"


def is_parquet_path(path: str) -> bool:
    """Return whether ``path`` has the suffix of a Parquet table, as opposed to raw text files."""
    return path.rstrip("/").endswith(TABLE_SUFFIX)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
