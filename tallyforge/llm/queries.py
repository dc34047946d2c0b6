"""Queries that run each operator on a data directory's tables. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.chosen_path import find_near_duplicates
from tallyforge.llm.frames import prepare_join_lookup, utf8
from tallyforge.llm.hilbert import assign_hilbert_shards
from tallyforge.llm.language import LanguageModel
from tallyforge.llm.mixing import cyclic_weights, build_weighted_mixture, word_count
from tallyforge.llm.multi_index import MultiIndex
from tallyforge.llm.packing import packing_plan
from tallyforge.llm.passages import PassageFinder
from tallyforge.llm.site_templates import extract_main_text
from tallyforge.llm.spot_signatures import SpotSignatures
from tallyforge.llm.tables import read_columns, read_table
from tallyforge.llm.token_pieces import tokenize_into_pieces
from tallyforge.llm.toxicity import ToxicityModel
from tallyforge.runtime import materialize

NUM_SHARDS = 16
WINDOW_TOKENS, END_ID = 1024, 0
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its site template."""
    return extract_main_text(
        read_columns(spark, data_dir, "pages", "page_id", "url", "html")
    )


def signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum ID in its connected component of signature matches."""
    return SpotSignatures().match(
        read_columns(spark, data_dir, "documents", "doc_id", "text")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing document pieces into 1024-token windows."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    return packing_plan(
        tokenize_into_pieces(docs, WINDOW_TOKENS, END_ID), WINDOW_TOKENS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that duplicate text in an earlier document."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    return (
        PassageFinder()
        .remove(docs)
        .select("doc_id", "removed_words", "passages", "text")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates using three-word shingles and a Jaccard threshold of 0.85."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    return find_near_duplicates(docs, shingle_words=3, threshold=0.85).drop("text_hash")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text", "lang")
    docs = docs.withColumn("held_out", _in_fold(2, folds=4))
    predictions = LanguageModel.fit(docs.filter(~F.col("held_out"))).classify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = _in_fold(0, folds=5)
    model = ToxicityModel.fit(
        docs.join(prepare_join_lookup(labels.filter(~held_out).distinct()), "doc_id")
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose ID is divisible by 20."""
    vectors = read_columns(spark, data_dir, "embeddings", "vec_id", "embedding")
    return MultiIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count, clustered by source, language and size."""
    docs = read_table(spark, data_dir, "documents")
    size = (F.octet_length(utf8("text")).cast("long") + 1).alias("size")
    metadata = docs.select(
        "doc_id", "lang", "source", size, F.crc32(utf8("text")).alias("text_crc32")
    )
    dimensions = ["source", "lang", "size"]
    tiebreakers = ["text_crc32", "doc_id"]
    sharded = assign_hilbert_shards(
        materialize(metadata), dimensions, NUM_SHARDS, tiebreakers
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    assignment_cols = ["shard", "slot", grown_shard, "curve_index"]
    return sharded.select("doc_id", "size", "text_crc32", strategy, *assignment_cols)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mixture 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    weights = cyclic_weights(docs, SOURCE_WEIGHTS)
    mixture = build_weighted_mixture(
        docs, weights, word_count("text"), BUDGET_SHARE, MAX_EPOCHS
    ).documents()
    doc_id = F.col("key").alias("doc_id")
    sampled_words = F.expr("size * copies AS taken")
    return mixture.select(
        doc_id, "size", "source_size", "target", sampled_words, "source", "copies"
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
