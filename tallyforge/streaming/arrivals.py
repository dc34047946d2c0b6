"""Streaming file sources that use each dataset's declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.sources.delimited import CSV_DIALECT, parse_positional
from tallyforge.sources.places import with_file_split
from tallyforge.sources.schemas import TABLES
from tallyforge.sources.social import RELATION_FILES, SEPARATOR
from tallyforge.sources.tables import is_parquet_path


def read_file_stream(
    spark: SparkSession, path: str, dataset: str, *, files_per_batch: int = 1000
) -> DataFrame:
    """Read the files arriving at ``path`` as a streaming DataFrame of ``dataset``.

    A path ending in ``.parquet`` is read as Parquet. Any other path is read in the dataset's raw
    format, with columns in schema order. Text lines have a null line number and dataset split,
    but include file split metadata. A CSV file with a header is read by a single task because its
    values may contain line breaks.
    """
    schema = TABLES[dataset]
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if is_parquet_path(path):
        # Streaming sources reject a single-file path but accept a glob matching only that file.
        base_path = path.rstrip("/")
        return reader.schema(schema).parquet(f"{base_path[:-1]}[{base_path[-1]}]")
    if dataset == "taxi_trips":
        return parse_positional(reader.text(path), schema)
    if "raw_line" in schema.names:
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in schema
        }
        lines = with_file_split(reader.text(path))
        return lines.withColumns({**null_columns, "raw_line": F.col("value")}).drop(
            "value"
        )
    if dataset in RELATION_FILES:
        return reader.csv(path, schema, header=True, sep=SEPARATOR, **CSV_DIALECT)
    return reader.csv(
        path, schema, header=True, enforceSchema=False, multiLine=True, **CSV_DIALECT
    )


def read_corpus_stream(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Stream the corpus lines of ``split``. Lines from text files are assumed to belong to it."""
    lines = read_file_stream(spark, path, "corpus_lines")
    return lines.filter(F.col("split_name").isNull() | (F.col("split_name") == split))
