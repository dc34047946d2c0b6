"""Exact k-nearest-neighbour search by cosine similarity.

Documents and queries each have a sparse, L2-normalised ``vector`` with positive values, so cosine
similarity is a dot product. Only positive scores count, and ties go to the lowest ``doc_id``.

As in a search engine, the corpus is partitioned by document rather than by term. Each task scores
queries against its own documents and emits only its local top k, so other pairs are never
shuffled, and neither frequent terms nor duplicates cause skew. A join on terms would instead
shuffle a row for every term that a query and a document share.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.matching import top_k_matches, match_schema
from tallyforge.operators.ranking import score_desc, top_k_per_group
from tallyforge.operators.search_shards import entry_count, search_in_shards
from tallyforge.operators.skew import salted_lookup_join
from tallyforge.runtime import fits_broadcast, materialize

# Deduplicate queries before searching if the fraction of distinct vectors is below this ratio.
MIN_DISTINCT_RATIO = 0.8


def cosine_knn(
    documents: DataFrame, queries: DataFrame, k: int = 10, *, exclude_self: bool = False
) -> DataFrame:
    """Return ``(query_id, rank, doc_id, cosine)`` for the ``k`` nearest documents to each query.

    Queries that are small enough to broadcast take one scan of the documents. Larger query sets
    use a sharded search with pruning. ``exclude_self`` drops matches with the query's own id.
    """
    queries = materialize(queries).filter(F.size("vector.indices") > 0)
    n_queries, n_distinct = queries.agg(
        F.count("*"), F.approx_count_distinct(_vector_fingerprint())
    ).first()
    search = (
        _search_distinct_queries
        if n_distinct < MIN_DISTINCT_RATIO * n_queries
        else _search
    )
    scores = search(documents, queries, k + 1 if exclude_self else k)
    if exclude_self:
        scores = scores.filter(F.col("doc_id") != F.col("query_id"))
    return top_k_per_group(scores, "query_id", k, score_desc("cosine"), "doc_id")


def _search(documents: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    n_entries = queries.agg(F.sum(entry_count())).first()[0] or 0
    if fits_broadcast(queries.sparkSession, n_entries):
        return _broadcast_search(documents, queries, k)
    return search_in_shards(documents, queries, k)


def _search_distinct_queries(
    documents: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Search once per distinct query vector, then join the matches back to all queries."""
    distinct_queries = queries.select(
        _vector_fingerprint().alias("query_id"), "vector"
    ).dropDuplicates(["query_id"])
    scores = _search(documents, materialize(distinct_queries), k)
    matches_by_digest = (
        top_k_per_group(scores, "query_id", k, score_desc("cosine"), "doc_id")
        .groupBy(F.col("query_id").alias("digest"))
        .agg(F.collect_list(F.struct("doc_id", "cosine")).alias("matches"))
    )
    query_digests = queries.select("query_id", _vector_fingerprint().alias("digest"))
    return salted_lookup_join(query_digests, matches_by_digest, "digest").select(
        "query_id", F.inline("matches")
    )


def _broadcast_search(documents: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    broadcast_queries = documents.sparkSession.sparkContext.broadcast(queries.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matches in top_k_matches(
            broadcast_queries.value, map(pa.table, batches), k
        ):
            yield from matches.to_batches()

    return documents.mapInArrow(search_partition, match_schema(queries, documents))


def _vector_fingerprint() -> Column:
    """Return a 128-bit fingerprint of ``vector``."""
    return F.concat_ws(
        ":", *(F.xxhash64(F.lit(salt), "vector") for salt in ("high", "low"))
    )
