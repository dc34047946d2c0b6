"""Jobs that process a wiki dump and its page-to-category links."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators import categories
from tallyforge.operators.term_matrix import SEARCH_VOCABULARY_SIZE, TfIdfIndex
from tallyforge.runtime import materialize
from tallyforge.sources.datasets import read_links, read_pages
from tallyforge.sources.local import create_local_df
from tallyforge.sources.reports import format_pair, write_report

log = logging.getLogger(__name__)

# Default query texts for category prediction.
SEARCH_TEXTS = (
    "Sport Basketball Volleyball Soccer",
    "What is the capital city of Australia?",
    "How many goals Vancouver score last year?",
)


def create_queries(
    spark: SparkSession, texts: Sequence[str] = SEARCH_TEXTS
) -> DataFrame:
    """Create a ``(query_id, text)`` DataFrame with IDs starting at 1."""
    return create_local_df(
        spark, enumerate(texts, start=1), "query_id int, text string"
    )


def predict_text_categories(
    spark: SparkSession,
    pages_path: str,
    links_path: str,
    output_folders: Sequence[str],
    *,
    texts: Sequence[str] = SEARCH_TEXTS,
    k: int = 10,
    vocabulary_size: int = SEARCH_VOCABULARY_SIZE,
) -> DataFrame:
    """Predict and write each text's categories using k-nearest-neighbour voting over pages.

    Each text has its own output folder, which gets one file of ``(category, votes)`` lines.
    Returns ``(query_id, rank, category, votes)``.
    """
    if len(output_folders) != len(texts):
        raise ValueError(
            f"{len(texts)} texts need as many folders, not {len(output_folders)}"
        )
    index = TfIdfIndex.fit(read_pages(spark, pages_path), vocabulary_size)
    _log_index_summary(index)
    links = read_links(spark, links_path)
    queries = create_queries(spark, texts)
    votes = materialize(categories.predict_categories(index, links, queries, k))
    line = format_pair(F.col("category"), F.col("votes"))
    for query_id, folder in enumerate(output_folders, start=1):
        write_report(votes.filter(F.col("query_id") == query_id), line, folder)
    return votes


def summarize_categories(
    spark: SparkSession, links_path: str, *, k: int = 10, rank_error: float = 0.01
) -> DataFrame:
    """Return the most frequent categories, with statistics on the number of categories per page.

    Every row repeats the maximum, mean, population standard deviation and approximate median.
    """
    return categories.category_statistics(read_links(spark, links_path), k, rank_error)


def _log_index_summary(index: TfIdfIndex) -> None:
    terms = index.vocabulary.terms.to_pylist()
    occurrences = index.vocabulary.occurrences.tolist()
    log.info("documents: %d", index.n_rows)
    log.info("most frequent terms: %s", list(zip(terms, occurrences))[:10])
    log.info(
        "last vocabulary entries: %s", [(term, i) for i, term in enumerate(terms)][-20:]
    )
