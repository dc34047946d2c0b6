"""Approximate nearest neighbours of every document, in time linear in the corpus size.

Each document gets a few anchor terms as blocking keys: terms with a high weight both in the
document and across the corpus. An anchor's documents are sorted by their top-scoring other anchor
and split into fixed-size tiles, and documents are compared only within a tile. A frequent anchor,
or a large group of duplicates, produces more tiles rather than larger ones.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.vectors import apply_weights, explode_vector
from tallyforge.operators.matching import top_k_matches, match_schema
from tallyforge.operators.ranking import score_desc, top_k_per_group
from tallyforge.operators.term_matrix import TfIdfIndex
from tallyforge.runtime import repartition_round_robin, materialize

# Anchored documents are sorted in shards of about TILES_PER_SHARD tiles. An anchor stays in one
# shard unless its document frequency exceeds MAX_ANCHOR_SIZE.
TILES_PER_SHARD = 4
MAX_ANCHOR_SIZE = 50_000

QUERY_COLUMN_MAPPING = {"doc_id": "query_id"}


def find_related_documents(
    index: TfIdfIndex, k: int = 10, anchors: int = 6, tile_size: int = 512
) -> DataFrame:
    """Return ``(doc_id, neighbour_id, rank, cosine)`` for up to ``k`` neighbours per document.

    Cosine scores are exact, but a closer document may be missed. Increasing ``anchors`` or
    ``tile_size`` improves recall, and the cost grows in proportion to both.
    """
    vectors = materialize(index.document_vectors())
    anchored = _assign_anchors(vectors, index.vocabulary.size, anchors)
    postings = index.vocabulary.describe(anchored, df=index.df)

    def search_tile(tile: pa.Table) -> pa.Table:
        encoded_ids = tile["doc_id"].combine_chunks().dictionary_encode().indices
        unique_docs = tile.take(np.unique(encoded_ids, return_index=True)[1])
        return pa.concat_tables(
            top_k_matches(
                unique_docs.rename_columns(QUERY_COLUMN_MAPPING), [unique_docs], k + 1
            )
        )

    matches = (
        _assign_tiles(postings, index.n_rows * anchors, tile_size)
        .groupBy("shard", "tile")
        .applyInArrow(
            search_tile,
            match_schema(vectors.withColumnsRenamed(QUERY_COLUMN_MAPPING), vectors),
        )
        .toDF("doc_id", "neighbour_id", "cosine")
        .filter(F.col("doc_id") != F.col("neighbour_id"))
        .groupBy("doc_id", "neighbour_id")
        .agg(F.max("cosine").alias("cosine"))
    )
    top_matches = top_k_per_group(
        matches, "doc_id", k, score_desc("cosine"), "neighbour_id"
    )
    return top_matches.select("doc_id", "neighbour_id", "rank", "cosine")


def _assign_tiles(
    postings: DataFrame, estimated_rows: int, tile_size: int
) -> DataFrame:
    """Assign each document-anchor row to a tile, returning ``(shard, tile, doc_id, vector)``.

    Each shard is sorted by one task, so anchors that might not fit in one shard are salted.
    """
    n_shards = max(math.ceil(estimated_rows / (TILES_PER_SHARD * tile_size)), 1)
    salt = F.pmod(F.xxhash64("doc_id", "term"), F.ceil(F.col("df") / MAX_ANCHOR_SIZE))
    sharded = postings.withColumn(
        "shard", F.pmod(F.xxhash64("term", salt), F.lit(n_shards))
    )
    window = Window.partitionBy("shard").orderBy(
        "term", "companion", F.xxhash64("doc_id")
    )
    tile = F.floor((F.row_number().over(window) - 1) / tile_size).alias("tile")
    return repartition_round_robin(sharded, "shard", n_shards).select(
        "shard", tile, "doc_id", "vector"
    )


def _assign_anchors(vectors: DataFrame, vocab_size: int, n_anchors: int) -> DataFrame:
    """Return ``(doc_id, vector, term_index, companion)`` for each anchor of each document."""
    term_stats = (
        vectors.select(explode_vector(F.col("vector")))
        .groupBy("term_index")
        .agg(
            F.count("*").alias("df"),
            F.sum(F.col("value") * F.col("value")).alias("mass"),
        )
        .filter(F.col("df") > 1)
        .toArrow()
    )
    term_norms = np.zeros(vocab_size)
    term_norms[np.asarray(term_stats["term_index"])] = np.sqrt(term_stats["mass"])
    scored = vectors.withColumn("scores", apply_weights(F.col("vector"), term_norms))
    ranked_terms = F.sort_array(
        F.arrays_zip("scores.values", "scores.indices"), asc=False
    )
    anchored = scored.withColumn(
        "anchors", F.slice(ranked_terms["indices"], 1, n_anchors)
    ).select(
        "doc_id",
        "vector",
        "anchors",
        F.posexplode_outer("anchors").alias("place", "term_index"),
    )
    secondary_anchor = F.get("anchors", F.when(F.col("place") == 0, 1).otherwise(0))
    return anchored.select(
        "doc_id", "vector", "term_index", secondary_anchor.alias("companion")
    )
