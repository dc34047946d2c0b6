"""Top-k similarity search of sparse query vectors against documents within a single task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyforge.functions.sparse import SparseBlock, inner_products
from tallyforge.operators.ranking import SCORE_DECIMALS

# Vectors are scored in tiles of at most this many queries by this many documents.
TILE = 1024


def top_k_matches(
    queries: pa.Table,
    doc_batches: Iterable[pa.Table],
    k: int,
    top_scores: np.ndarray | None = None,
) -> Iterator[pa.Table]:
    """Yield ``(query_id, doc_id, cosine)`` candidates that include each query's top ``k`` matches.

    ``doc_batches`` is streamed, and a document is emitted only if it ranks in the running top
    ``k``. To resume a search, pass ``top_scores`` from :func:`init_top_scores`; the array is
    updated in place.
    """
    if top_scores is None:
        top_scores = init_top_scores(np.zeros(len(queries)), k)
    query_tiles = [
        (
            tile["query_id"],
            SparseBlock.from_arrow(tile["vector"]),
            top_scores[i * TILE :][:TILE],
        )
        for i, tile in enumerate(split_into_tiles(queries))
    ]
    for documents in (
        tile.sort_by("doc_id")
        for batch in doc_batches
        for tile in split_into_tiles(batch)
    ):
        doc_block = SparseBlock.from_arrow(documents["vector"])
        for query_ids, query_block, tile_top_scores in query_tiles:
            cosines = inner_products(query_block, doc_block)
            rows, columns = _update_top_scores(cosines, tile_top_scores)
            ids = {
                "query_id": query_ids.take(rows),
                "doc_id": documents["doc_id"].take(columns),
            }
            yield pa.table({**ids, "cosine": cosines[rows, columns]})


def init_top_scores(lower_bounds: np.ndarray, k: int) -> np.ndarray:
    """Initialize each query's top ``k`` scores from a lower bound on its top ``k`` cosines."""
    return np.floor(lower_bounds * 10**SCORE_DECIMALS)[:, np.newaxis].repeat(k, axis=1)


def match_schema(queries: DataFrame, documents: DataFrame) -> str:
    """Return the output schema of :func:`top_k_matches`, using the ID types of the inputs."""
    query_type = dict(queries.dtypes)["query_id"]
    doc_type = dict(documents.dtypes)["doc_id"]
    return f"query_id {query_type}, doc_id {doc_type}, cosine double"


def split_into_tiles(vectors: pa.Table) -> Iterator[pa.Table]:
    """Split ``vectors`` into tiles of at most ``TILE`` rows, small enough for pairwise scoring."""
    return (vectors.slice(start, TILE) for start in range(0, len(vectors), TILE))


def _update_top_scores(
    cosines: np.ndarray, top_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Update ``top_scores`` in place and return the indices of cosines that enter or tie with it.

    ``top_scores`` holds each row's running top scores in ascending order, scaled to whole numbers.
    """
    k = top_scores.shape[1]
    n_docs = cosines.shape[1]
    scale = 10**SCORE_DECIMALS
    active_rows = np.flatnonzero(
        np.rint(cosines.max(axis=1) * scale) >= top_scores[:, 0]
    )
    scores = np.rint(cosines[active_rows] * scale)
    # Encode the ranking as a single sort key: descending score, then column index.
    best_cols = np.argpartition(
        np.arange(n_docs) - scores * n_docs, min(k, n_docs) - 1, axis=1
    )[:, :k]
    best_scores = np.take_along_axis(scores, best_cols, axis=1)
    top_scores[active_rows] = np.sort(
        np.hstack([top_scores[active_rows], best_scores]), axis=1
    )[:, -k:]
    is_positive = cosines[active_rows[:, np.newaxis], best_cols] > 0
    rows, positions = np.nonzero(
        is_positive & (best_scores >= top_scores[active_rows, :1])
    )
    return active_rows[rows], best_cols[rows, positions]
