"""Nearest neighbours by inner product with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and the pair of codes identifies its cell.
A query scans cells, nearest centroid pair first, until it reaches its candidate budget. The
candidates are then reranked by exact score. The budget is calibrated by measuring recall against
brute force on a sample of the queries, so it adapts to how clustered the vectors are.

Consecutive cells form shards of bounded size, and a large cell spans several. Queries are routed
only to the shards holding their cells and are streamed, so neither side has to fit in memory.
"""

import heapq
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.frames import deduplicate_by_key
from tallyforge.llm.tasks import map_rows, map_partitions
from tallyforge.llm.words import concat_ranges, run_starts
from tallyforge.operators.ranking import top_k_per_group
from tallyforge.runtime import repartition_round_robin, materialize
from tallyforge.sources.local import create_local_df

log = logging.getLogger(__name__)

ENTRIES_PER_CELL = 16
MAX_CENTROIDS = 512
LLOYD_STEPS = 12
SHARD_VALUES = 1 << 22
VECTORS_AT_A_TIME = 4096

ENTRY_SCHEMA = "vec_id long, vector array<double>, cell int"
VISIT_SCHEMA = "shard int, vec_id long, vector array<double>, cells array<int>"
MATCH_SCHEMA = "query_id long, vec_id long, score double, cell int"


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the vectors."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> Self:
        """Run k-means separately on each half of the sampled vectors."""
        return cls(
            *(
                _k_means(half, num_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        front, back = np.array_split(vectors, 2, axis=1)
        return _nearest_centroids(front, self.front) * len(
            self.back
        ) + _nearest_centroids(back, self.back)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by increasing summed distance (negated inner product) from the query.

        This is the multi-sequence algorithm: a heap holds the frontier of the two sorted lists.
        """
        halves = zip((self.front, self.back), np.array_split(query, 2))
        distances = [-(centroids @ half) for centroids, half in halves]
        front_codes, back_codes = (
            np.argsort(half, kind="stable").tolist() for half in distances
        )
        front_dists, back_dists = (np.sort(half).tolist() for half in distances)
        frontier = [(front_dists[0] + back_dists[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield front_codes[i] * len(back_codes) + back_codes[j]
            if j + 1 < len(back_codes):
                heapq.heappush(frontier, (front_dists[i] + back_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(front_codes):
                heapq.heappush(frontier, (front_dists[i + 1] + back_dists[0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """An index of ``(vec_id, vector, cell)`` entries, with its codebooks and per-cell counts."""

    entries: DataFrame
    codebooks: Codebooks
    sizes: np.ndarray

    @classmethod
    def build(cls, vectors: DataFrame, sample_size: int = 20_000) -> Self:
        """Index every valid ``(vec_id, embedding)`` row, fitting codebooks on a bounded sample.

        Rows are dropped if their id is null, or if their vector is null, zero, not of the most
        common dimension, or has a null or non-finite component. Rows are deduplicated by id,
        keeping the vector that sorts first. Other columns are ignored.
        """
        valid_df = _filter_valid_vectors(vectors)
        dim_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
        dim, total = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
        valid_df = valid_df.filter(F.size("vector") == dim)
        sample = np.array(
            list(_sample_vectors(valid_df, total, sample_size).values())
            or [np.ones(dim)]
        )
        num_centroids = min(
            math.isqrt(total // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS, len(sample)
        )
        codebooks = Codebooks.fit(sample, num_centroids)

        def assign_cells(rows: Iterator[tuple]) -> Iterator[tuple]:
            for batch in batched(rows, VECTORS_AT_A_TIME):
                ids, embeddings = zip(*batch)
                yield from zip(
                    ids, embeddings, codebooks.cells_of(np.array(embeddings)).tolist()
                )

        entries = materialize(map_partitions(valid_df, assign_cells, ENTRY_SCHEMA))
        counts = entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(num_centroids**2, np.int64)
        sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        return cls(entries, codebooks, sizes)

    def search(
        self, queries: DataFrame, k: int, recall: float = 0.95, probes: int = 256
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` matches found per query.

        Queries are ``(vec_id, embedding)`` rows, validated like entries, and never match their
        own id. The candidate budget is the smallest that reaches ``recall`` on ``probes`` sampled
        queries, and is always enough for ``k`` results if there are that many entries. Scores are
        exact double-precision inner products, and ties go to the smaller id. An empty index
        returns no rows.
        """
        dim = self.codebooks.front.shape[1] + self.codebooks.back.shape[1]
        queries = materialize(
            _filter_valid_vectors(queries).filter(F.size("vector") == dim)
        )
        budget = max(
            self._budget(_sample_vectors(queries, queries.count(), probes), k, recall),
            k + 1,
        )
        log.info(
            "a recall of %s takes %s of %s entries", recall, budget, self.sizes.sum()
        )
        matches = map_partitions(
            self._meet(queries, budget), lambda rows: _rerank(rows, k), MATCH_SCHEMA
        )
        return top_k_per_group(
            matches.drop("cell"), "query_id", k, F.desc("score"), "vec_id"
        )

    def _budget(self, probes: dict[int, np.ndarray], k: int, recall: float) -> int:
        """Estimate how many entries a query must scan to reach the target ``recall``."""

        def brute_force_search(rows: Iterator[tuple]) -> Iterator[tuple]:
            for batch in batched(rows, VECTORS_AT_A_TIME):
                columns = [*map(np.array, zip(*batch))]
                for query_id, query in probes.items():
                    yield from _top_k_matches(query_id, query, *columns, k)

        exact = map_partitions(self.entries, brute_force_search, MATCH_SCHEMA)
        exact = top_k_per_group(exact, "query_id", k, F.desc("score"), "vec_id")
        required_budgets = []
        for query_id, neighbours in groupby(
            sorted(exact.collect()), key=lambda row: row.query_id
        ):
            neighbour_cells = [row.cell for row in neighbours]
            pending_cells, scanned = set(neighbour_cells), 0
            for cell in self.codebooks.walk(probes[query_id]):
                if cell in pending_cells:
                    required_budgets += [scanned + 1] * neighbour_cells.count(cell)
                    pending_cells.remove(cell)
                if not pending_cells:
                    break
                scanned += self.sizes[cell]
        return (
            int(np.quantile(required_budgets, recall, method="higher"))
            if required_budgets
            else 0
        )

    def _meet(self, queries: DataFrame, budget: int) -> DataFrame:
        """Co-partition index entries and queries by shard.

        Each shard's entries come first, sorted by cell, then its queries with their cells to scan.
        """
        spark = queries.sparkSession
        codebooks = self.codebooks
        sizes = self.sizes
        starts = np.cumsum(sizes) - sizes
        total = max(int(sizes.sum()), 1)
        max_shard_rows = SHARD_VALUES // (2 * codebooks.front.shape[1]) + 1
        shard_rows = min(
            max_shard_rows, math.ceil(total / spark.sparkContext.defaultParallelism)
        )

        def route_query(query_id: int, query: np.ndarray) -> Iterator[tuple]:
            cells, scanned = [], 0
            for cell in codebooks.walk(query):
                if scanned >= budget:
                    break
                if size := sizes.item(cell):
                    cells.append(cell)
                    scanned += size
            cells = np.sort(np.array(cells, np.int32))
            first_shards = starts[cells] // shard_rows
            shard_counts = (
                (starts[cells] + sizes[cells] - 1) // shard_rows - first_shards + 1
            )
            shards = concat_ranges(first_shards, shard_counts)
            cells = np.repeat(cells, shard_counts)
            bounds = np.flatnonzero(run_starts(shards))
            for shard, query_cells in zip(
                shards[bounds].tolist(), np.split(cells, bounds[1:])
            ):
                yield shard, query_id, query, query_cells

        routed_queries = map_rows(queries, route_query, VISIT_SCHEMA)
        cells = zip(range(len(sizes)), starts.tolist(), sizes.tolist())
        layout = create_local_df(spark, cells, "cell int, start long, size long")
        shard = F.expr(
            f"(start + pmod(xxhash64(vec_id), size)) div {shard_rows}"
        ).alias("shard")
        entries = self.entries.join(F.broadcast(layout), "cell")
        entries = entries.select(shard, *self.entries.columns)
        combined = entries.unionByName(routed_queries, allowMissingColumns=True)
        partitioned = repartition_round_robin(
            combined, "shard", math.ceil(total / shard_rows)
        )
        return partitioned.sortWithinPartitions("shard", F.col("cell").asc_nulls_last())


def _rerank(rows: Iterator[tuple], k: int) -> Iterator[tuple]:
    """Yield each shard's top ``k`` matches per query, holding one shard in memory at a time."""
    loaded_shard = None
    for (shard, is_entry), group in groupby(
        rows, key=lambda row: (row[0], row[4] is None)
    ):
        if is_entry:
            loaded_shard, (ids, vectors, cells) = shard, map(
                np.array, zip(*(row[1:4] for row in group))
            )
        elif loaded_shard == shard:
            for _, query_id, query, _, query_cells in group:
                starts = np.searchsorted(cells, query_cells)
                idx = concat_ranges(
                    starts, np.searchsorted(cells, query_cells, side="right") - starts
                )
                yield from _top_k_matches(
                    query_id, query, ids[idx], vectors[idx], cells[idx], k
                )


def _top_k_matches(
    query_id: int,
    query: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    cells: np.ndarray,
    k: int,
) -> Iterator[tuple]:
    # Unlike a BLAS product, this sums every row in the same order, so that equal vectors tie.
    scores = np.einsum("nd,d->n", vectors, query)
    candidates = np.flatnonzero(ids != query_id)
    if len(candidates) > k:
        candidates = candidates[
            scores[candidates] >= np.partition(scores[candidates], -k)[-k]
        ]
    top_k = candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]
    for match in zip(
        ids[top_k].tolist(), scores[top_k].tolist(), cells[top_k].tolist()
    ):
        yield query_id, *match


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    non_zero = F.exists("vector", lambda value: value != 0)
    return deduplicate_by_key(
        rows.filter(F.col("vec_id").isNotNull() & finite & non_zero), "vec_id"
    )


def _sample_vectors(rows: DataFrame, total: int, size: int) -> dict[int, np.ndarray]:
    """Sample at most ``size`` of ``total`` vectors, keyed by id.

    Rows are prefiltered by hash to limit how many are gathered in a single task.
    """
    sampled = rows.filter(F.pmod(F.xxhash64("vec_id"), max(total, 1)) < 2 * size)
    table = sampled.orderBy(F.hash("vec_id"), "vec_id").limit(size).toArrow()
    return dict(zip(table["vec_id"].to_pylist(), table["vector"].to_numpy()))


def _k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm from the first distinct points. Empty clusters keep their centroid."""
    unique_indices = np.sort(np.unique(points, axis=0, return_index=True)[1])
    centroids = points[np.resize(unique_indices, num_centroids)]
    for _ in range(LLOYD_STEPS):
        codes = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(codes, minlength=num_centroids)
        np.add.at(sums, codes, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
