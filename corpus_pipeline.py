"""Five-stage pipeline that turns raw documents into packed training windows.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return only the columns of ``documents``. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.chosen_path import drop_near_duplicates
from tallyforge.llm.language import LanguageModel
from tallyforge.llm.mixing import cyclic_weights, mix_documents
from tallyforge.llm.packing import pack_pieces
from tallyforge.llm.passages import PassageFinder
from tallyforge.llm.queries import (
    BUDGET_SHARE,
    END_ID,
    MAX_EPOCHS,
    SOURCE_WEIGHTS,
    WINDOW_TOKENS,
)
from tallyforge.llm.tables import DOCUMENT_COLUMNS, read_columns
from tallyforge.llm.token_pieces import tokenize_into_pieces
from tallyforge.runtime import scratch_folder, ensure_min_partitions


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop documents it cannot confidently classify.

    Also drops null texts and texts with no letters. Other rows, including duplicates, are kept.
    """
    predictions = LanguageModel.fit(docs).classify(docs.select(*DOCUMENT_COLUMNS))
    return predictions.filter("NOT rejected").select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% five-word shingle similarity).

    Duplicate rows are kept once. Texts with no words never match other texts and are kept.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and update ``n_chars``.

    Documents emptied by the removal are dropped. Rows with no duplicate passages are unchanged.
    """
    deduplicated = PassageFinder().remove(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = F.col("removed_words") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    result = deduplicated.filter(is_unchanged | (F.col("text") != "")).withColumn(
        "n_chars", n_chars
    )
    return result.select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the source weights.

    Rows are deduplicated by id and text. Texts with no words are never sampled.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mix_documents(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS
    )


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ``ids`` and window position.

    A null text produces only the end-of-document token.
    """
    packed = pack_pieces(
        tokenize_into_pieces(docs, WINDOW_TOKENS, END_ID), WINDOW_TOKENS
    )
    piece_columns = [
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return packed.select(*piece_columns, "sequence_id", "offset", "ids")


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared folder."""
    folder = scratch_folder(spark, "corpus")
    docs = read_columns(spark, sf_dir, "documents", *DOCUMENT_COLUMNS)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        result = spark.read.parquet(f"{folder}/{name}")
        docs = ensure_min_partitions(result)
    return result
