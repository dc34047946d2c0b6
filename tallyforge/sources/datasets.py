"""One reader per dataset.

A path points to raw files or, if it ends in ``.parquet``, to a table of their raw content.
For trips, pages, links and the corpus it may also point to a table written by an ingest job.
Readers return the same columns in each case. Lines of text files are numbered only if
``first_line_no`` is given, because numbering requires a checkpoint; otherwise ``line_no`` is null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.runtime import ensure_min_partitions
from tallyforge.sources import schemas
from tallyforge.sources.delimited import read_csv, read_positional_csv
from tallyforge.sources.lines import parse_documents, parse_links, read_text_lines
from tallyforge.sources.stored_table import StoredTable
from tallyforge.sources.tables import is_parquet_path


def read_trips(spark: SparkSession, path: str, *, header: bool = False) -> DataFrame:
    """Read taxi trips. Raw input is 17-field CSV; lines with any other field count are dropped."""
    if ingested_table := _find_ingested_table(spark, path):
        return ingested_table.read()
    if is_parquet_path(path):
        return spark.read.schema(schemas.TAXI_TRIPS).parquet(path)
    return read_positional_csv(spark, path, schemas.TAXI_TRIPS, header=header)


def read_flights(
    spark: SparkSession, path: str, *, multi_line: bool = True
) -> DataFrame:
    """Scheduled flights, delivered as comma CSV with a header."""
    return _read_records(spark, path, schemas.FLIGHTS, multi_line=multi_line)


def read_prices(
    spark: SparkSession, path: str, *, multi_line: bool = True
) -> DataFrame:
    """Library sizes and subscription prices per market, delivered as comma CSV with a header."""
    return _read_records(spark, path, schemas.PLAN_PRICES, multi_line=multi_line)


def read_wines(spark: SparkSession, path: str, split: str) -> DataFrame:
    """The wine samples of one split. Each split is delivered as its own CSV with a header."""
    wines_df = _read_records(spark, path, schemas.WINES, place="sample_id")
    return _filter_split(wines_df, split).select(schemas.WINES.names)


def read_pages(
    spark: SparkSession, path: str, *, first_line_no: int | None = None
) -> DataFrame:
    """Read pages as ``(line_no, doc_id, text)``. Raw input has one tagged page per line."""
    if ingested_table := _find_ingested_table(spark, path):
        return ensure_min_partitions(ingested_table.read())
    return parse_documents(
        ensure_min_partitions(_read_lines(spark, path, schemas.LINES, first_line_no))
    )


def read_links(
    spark: SparkSession, path: str, *, first_line_no: int | None = None
) -> DataFrame:
    """Read links as ``(line_no, doc_id, category)``. Raw input is quoted CSV with no header."""
    if ingested_table := _find_ingested_table(spark, path):
        return ingested_table.read()
    return parse_links(_read_lines(spark, path, schemas.LINES, first_line_no))


def read_corpus(
    spark: SparkSession,
    path: str,
    split: str | None = None,
    *,
    first_line_no: int | None = None,
) -> DataFrame:
    """Read one split of the labelled corpus as ``(line_no, split_name, doc_id, text)``.

    Raw input is one file of tagged documents per split. A table contains all splits and is read
    in full if ``split`` is not given.
    """
    if ingested_table := _find_ingested_table(spark, path):
        docs_df = ingested_table.read().select(
            "line_no", "split_name", "doc_id", "text"
        )
        return ensure_min_partitions(_filter_split(docs_df, split))
    lines_df = _read_lines(spark, path, schemas.CORPUS_LINES, first_line_no)
    return parse_documents(ensure_min_partitions(_filter_split(lines_df, split)))


def is_raw_path(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` points to raw files rather than a Parquet or ingested table."""
    return not is_parquet_path(path) and not _find_ingested_table(spark, path)


def _find_ingested_table(spark: SparkSession, path: str) -> StoredTable | None:
    if is_parquet_path(path):
        return None
    table = StoredTable(spark, path)
    return table if table.exists() else None


def _read_records(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    if is_parquet_path(path):
        return spark.read.schema(schema).parquet(path)
    return read_csv(spark, path, schema, **options)


def _read_lines(
    spark: SparkSession, path: str, schema: StructType, first_line_no: int | None
) -> DataFrame:
    if is_parquet_path(path):
        return spark.read.schema(schema).parquet(path)
    return read_text_lines(spark, path, first_line_no)


def _filter_split(df: DataFrame, split: str | None) -> DataFrame:
    if "split_name" not in df.columns:
        return df.withColumn("split_name", F.lit(split).cast("string"))
    return df if split is None else df.filter(F.col("split_name") == split)
