"""Exact search with shard pruning, for query sets that are too large to broadcast.

Documents are sharded by their highest-weighted term, and each shard is summarised by its maximum
weight per term. A query first searches its primary shard, that of its own highest-weighted term.
The k-th best score there is a lower bound (``floor``), and shards that cannot reach it are pruned.

Shards and query blocks are materialized once. Each task reads one block and streams through one
directory (a group of shards), so searching a shard needs no shuffle: even if no shard can be
pruned, each document is shuffled once and each query twice.
"""

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.sparse import SparseBlock
from tallyforge.operators.matching import top_k_matches, init_top_scores, match_schema
from tallyforge.operators.ordering import with_exclusive_prefix_sum
from tallyforge.operators.ranking import SCORE_DECIMALS, score_desc, top_k_per_group
from tallyforge.operators.skew import broadcast_or_salted_join
from tallyforge.runtime import compute_num_partitions, materialize

log = logging.getLogger(__name__)

# Every vector has a fixed search overhead, so each counts as at least this many entries.
MIN_ENTRIES = 32

# Target entries per shard or query block (about 6 MB), and the maximum shards read per task.
SHARD_ENTRIES = 500_000
SHARDS_PER_DIRECTORY = 200

# Maps (documents, queries, is_primary, lower_bounds) to a mask of the queries to run on a shard.
QuerySelector = Callable[[pa.Table, pa.Table, np.ndarray, np.ndarray], np.ndarray]


def entry_count() -> Column:
    """Return the search cost of ``vector``: its entry count, but at least ``MIN_ENTRIES``."""
    return F.greatest(F.size("vector.indices"), F.lit(MIN_ENTRIES))


def search_in_shards(documents: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return ``(query_id, doc_id, cosine)`` rows that include each query's top ``k`` matches."""
    schema = match_schema(queries, documents)
    documents, queries, n_shards = _assign_shards(documents, queries)
    n_partitions = compute_num_partitions(
        documents.sparkSession, n_shards, SHARDS_PER_DIRECTORY
    )
    document_shards = _store_groups(documents, "shard", n_shards).coalesce(n_partitions)
    n_queries, n_entries = queries.agg(
        F.count("*"), F.greatest(F.sum(entry_count()), F.lit(1))
    ).first()
    n_blocks = math.ceil(n_entries / SHARD_ENTRIES)
    block_id = F.pmod(F.xxhash64("query_id", "vector"), F.lit(n_blocks)).cast("int")
    secondary_search_count = documents.sparkSession.sparkContext.accumulator(0)

    def run_search_pass(pass_queries: DataFrame, choose: QuerySelector) -> DataFrame:
        query_blocks = _store_groups(
            pass_queries.withColumn("block", block_id), "block", n_blocks
        )
        query_blocks = query_blocks.toDF("block", "queries").hint(
            "shuffle_replicate_nl"
        )
        shard_block_pairs = document_shards.toDF("shard", "documents").crossJoin(
            query_blocks
        )
        matches = shard_block_pairs.mapInArrow(
            partial(_search_shard_batches, choose, k), schema
        )
        return materialize(
            top_k_per_group(matches, "query_id", k, score_desc("cosine"), "doc_id")
        )

    def select_secondary_queries(
        shard: pa.Table,
        query_block: pa.Table,
        is_primary: np.ndarray,
        lower_bounds: np.ndarray,
    ) -> np.ndarray:
        mask = ~is_primary & (_cosine_upper_bounds(shard, query_block) > lower_bounds)
        secondary_search_count.add(int(mask.sum()))
        return mask

    initial_queries = queries.withColumn("floor", F.lit(0.0))
    primary_matches = run_search_pass(
        initial_queries, lambda shard, query_block, is_primary, lower_bounds: is_primary
    )
    lower_bounds = primary_matches.filter(F.col("rank") == k).select(
        "query_id", F.col("cosine").alias("floor")
    )
    secondary_matches = run_search_pass(
        queries.join(lower_bounds, "query_id", "left"), select_secondary_queries
    )
    log.info(
        "%d of %d further shard visits are needed",
        secondary_search_count.value,
        n_queries * (n_shards - 1),
    )
    return primary_matches.union(secondary_matches).drop("rank")


def _assign_shards(
    documents: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Shard documents and queries by top term, sizing each term's range by its document entries."""
    top_term = F.array_max(F.arrays_zip("vector.values", "vector.indices"))["indices"]
    documents = materialize(documents.withColumn("anchor", top_term)).filter(
        "anchor IS NOT NULL"
    )
    anchor_sizes = materialize(
        documents.groupBy("anchor").agg(F.sum(entry_count()).alias("width"))
    )
    n_anchors, n_entries = anchor_sizes.agg(
        F.count("*"), F.greatest(F.sum("width"), F.lit(1))
    ).first()
    anchor_ranges = with_exclusive_prefix_sum(
        anchor_sizes, ["anchor"], "width", "start"
    )
    shard_entries = math.ceil(
        n_entries
        / compute_num_partitions(documents.sparkSession, n_entries, SHARD_ENTRIES)
    )

    def with_shard_id(vectors: DataFrame, key: str) -> DataFrame:
        shard_id = F.expr(
            f"int(nvl((start + pmod(xxhash64({key}), width)) div {shard_entries}, 0))"
        )
        joined = broadcast_or_salted_join(
            vectors, anchor_ranges, "anchor", n_anchors, "left"
        )
        return joined.select(key, "vector", shard_id.alias("shard"))

    queries = with_shard_id(queries.withColumn("anchor", top_term), "query_id")
    return (
        with_shard_id(documents, "doc_id"),
        queries,
        math.ceil(n_entries / shard_entries),
    )


def _store_groups(vectors: DataFrame, key: str, n_groups: int) -> DataFrame:
    """Materialize ``(key, rows)``, with each numbered group as Arrow IPC bytes in its own partition."""

    def serialize_group(table: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table.combine_chunks())
        return pa.table(
            {key: table[key].slice(0, 1), "rows": [sink.getvalue().to_pybytes()]}
        )

    partitioned = vectors.repartitionById(n_groups, F.col(key))
    return materialize(
        partitioned.groupBy(key).applyInArrow(
            serialize_group, f"{key} int, rows binary"
        )
    )


def _search_shard_batches(
    choose: QuerySelector, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search ``(shard, documents, block, queries)`` rows, tightening lower bounds after each shard."""
    top_scores_by_block = {}
    for shard_id, documents, block_id, queries in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        documents = pa.ipc.open_stream(documents.as_buffer()).read_all()
        queries = pa.ipc.open_stream(queries.as_buffer()).read_all()
        initial_scores = init_top_scores(np.asarray(queries["floor"].fill_null(0)), k)
        top_scores = top_scores_by_block.setdefault(block_id.as_py(), initial_scores)
        lower_bounds = top_scores[:, 0] / 10**SCORE_DECIMALS - 10 ** (
            1 - SCORE_DECIMALS
        )
        is_primary = np.asarray(queries["shard"]) == shard_id.as_py()
        selected_indices = np.flatnonzero(
            choose(documents, queries, is_primary, np.maximum(lower_bounds, 0))
        )
        if len(selected_indices):
            selected_scores = top_scores[selected_indices]
            for matches in top_k_matches(
                queries.take(selected_indices), [documents], k, selected_scores
            ):
                yield from matches.to_batches()
            top_scores[selected_indices] = selected_scores


def _cosine_upper_bounds(documents: pa.Table, queries: pa.Table) -> np.ndarray:
    """Bound each query's cosine by its dot product with the max weights and its norm on shard terms."""
    shard, query_block = (
        SparseBlock.from_arrow(table["vector"]) for table in (documents, queries)
    )
    max_weights = np.zeros(
        1 + max(shard.columns.max(initial=0), query_block.columns.max(initial=0))
    )
    np.maximum.at(max_weights, shard.columns, shard.values)
    query_norms = np.sqrt(
        query_block._replace(values=query_block.values**2).dot(np.sign(max_weights))
    )
    return np.minimum(query_block.dot(max_weights), query_norms)
