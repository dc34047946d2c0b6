"""Jobs that ingest raw files into stored tables.

Each run overwrites its table with a complete new version, so reruns never duplicate rows.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.text import label_from_id
from tallyforge.operators.trips import (
    NUMERIC_FIELDS,
    all_numeric,
    filter_numeric,
    filter_non_numeric,
)
from tallyforge.runtime import run_concurrently
from tallyforge.sources.datasets import (
    is_raw_path,
    read_corpus,
    read_links,
    read_pages,
    read_trips,
)
from tallyforge.sources.delimited import read_data_lines, field_count, parse_fields
from tallyforge.sources.schemas import TAXI_TRIPS
from tallyforge.sources.social import RELATION_FILES, read_relation_file
from tallyforge.sources.stored_table import overwrite_table


def ingest_trips(
    spark: SparkSession, trips_path: str, table_folder: str, quarantine_folder: str
) -> DataFrame:
    """Ingest trips whose numeric fields are all valid, and quarantine the rest unchanged.

    For CSV input, the quarantine table stores each rejected ``raw_line``, including lines with
    the wrong field count.
    """
    trips = read_trips(spark, trips_path)
    rejected = filter_non_numeric(trips, NUMERIC_FIELDS)
    if is_raw_path(spark, trips_path):
        lines = parse_fields(
            read_data_lines(spark, trips_path).toDF("record"), TAXI_TRIPS
        )
        is_valid = (field_count(F.col("record")) == len(TAXI_TRIPS)) & all_numeric(
            NUMERIC_FIELDS
        )
        rejected = lines.filter(~is_valid).select(F.col("record").alias("raw_line"))
    accepted, _ = run_concurrently(
        spark,
        lambda: overwrite_table(filter_numeric(trips, NUMERIC_FIELDS), table_folder),
        lambda: overwrite_table(rejected, quarantine_folder),
    )
    return accepted


def ingest_pages(spark: SparkSession, pages_path: str, table_folder: str) -> DataFrame:
    """Ingest the well-formed pages of a dump as ``(line_no, doc_id, text)``."""
    return overwrite_table(read_pages(spark, pages_path, first_line_no=1), table_folder)


def ingest_links(spark: SparkSession, links_path: str, table_folder: str) -> DataFrame:
    """Ingest the well-formed category links as ``(line_no, doc_id, category)``."""
    return overwrite_table(read_links(spark, links_path, first_line_no=1), table_folder)


def ingest_corpus(
    spark: SparkSession, train_path: str, test_path: str, table_folder: str
) -> DataFrame:
    """Ingest the training and test documents with labels derived from their ids.

    ``label`` is 1 if the id starts with the ruling marker, and ``label_anywhere`` is 1 if it
    contains the marker. Text file lines are numbered from 1, with test lines after training lines.
    """
    if train_path == test_path:
        docs = read_corpus(spark, train_path, first_line_no=1)
    else:
        train = read_corpus(spark, train_path, "train", first_line_no=1)
        max_line = train.agg(F.max("line_no")).first()[0] or 0
        docs = train.unionByName(
            read_corpus(spark, test_path, "test", first_line_no=max_line + 1)
        )
    labelled = docs.select(
        "line_no",
        "split_name",
        "doc_id",
        label_from_id(F.col("doc_id")).alias("label"),
        label_from_id(F.col("doc_id"), anywhere=True).alias("label_anywhere"),
        "text",
    )
    return overwrite_table(labelled, table_folder)


def load_relation_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the id pairs from all five social network files, with their source column names.

    Returns ``(relation, first_name, second_name, first_id, second_id)``.
    """

    def read_id_pairs(relation: str) -> DataFrame:
        df = read_relation_file(spark, folder, relation)
        src_col, dst_col = df.columns[:2]
        pairs = df.select(
            F.lit(relation), F.lit(src_col), F.lit(dst_col), src_col, dst_col
        )
        return pairs.toDF(
            "relation", "first_name", "second_name", "first_id", "second_id"
        )

    return reduce(DataFrame.union, map(read_id_pairs, RELATION_FILES))
