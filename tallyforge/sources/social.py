"""Readers for the five social network relations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tallyforge.runtime import materialize
from tallyforge.sources.delimited import CSV_DIALECT, normalize_names, read_header
from tallyforge.sources.filesystem import Folder
from tallyforge.sources.schemas import TABLES
from tallyforge.sources.tables import TABLE_SUFFIX, read_table

SEPARATOR = "|"

# Raw file name for each relation.
RELATION_FILES = {
    "post_creators": "post_hasCreator_person.csv.bz2",
    "comment_creators": "comment_hasCreator_person.csv.bz2",
    "comment_replies": "comment_replyOf_post.csv.bz2",
    "person_knows": "person_knows_person.csv.bz2",
    "person_likes": "person_likes_post.csv.bz2",
}


@dataclass(frozen=True)
class SocialNetwork:
    """DataFrames for post and comment authorship, replies, friendships and likes."""

    post_creators: DataFrame
    comment_creators: DataFrame
    comment_replies: DataFrame
    person_knows: DataFrame
    person_likes: DataFrame


def read_relation_file(spark: SparkSession, folder: str, relation: str) -> DataFrame:
    """Read a pipe-delimited relation file using its declared types and normalized header names.

    ``Post.id|Person.id`` gives ``Post_id`` and ``Person_id``, and ``Person.id|Person.id`` gives
    ``Person_id0`` and ``Person_id1``.
    """
    path = f"{folder}/{RELATION_FILES[relation]}"
    names = normalize_names(read_header(spark, path, SEPARATOR))
    fields = [
        StructField(name, field.dataType)
        for name, field in zip(names, TABLES[relation])
    ]
    return spark.read.csv(
        path, StructType(fields), header=True, sep=SEPARATOR, **CSV_DIALECT
    )


def read_relation(spark: SparkSession, folder: str, relation: str) -> DataFrame:
    """Read a relation with its declared column names, preferring Parquet over the raw file.

    Raw input is checkpointed because bzip2 is slow and most analyses read a relation twice.
    """
    if Folder(spark, folder).holds(relation + TABLE_SUFFIX):
        return read_table(spark, folder, relation)
    df = read_relation_file(spark, folder, relation)
    return materialize(df.toDF(*TABLES[relation].names[: len(df.columns)]))


def read_network(spark: SparkSession, folder: str) -> SocialNetwork:
    """Read all five relations from ``folder``."""
    return SocialNetwork(
        **{name: read_relation(spark, folder, name) for name in RELATION_FILES}
    )
