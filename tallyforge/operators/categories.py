"""Page category prediction and statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.operators.neighbours import cosine_knn
from tallyforge.operators.ranking import (
    score_desc,
    group_size_stats,
    group_sizes,
    most_frequent,
    top_k,
    top_k_per_group,
)
from tallyforge.operators.skew import (
    fan_out_join,
    find_hot_keys,
    salted_lookup_join,
    selective_join,
    broadcast_or_salted_join,
)
from tallyforge.operators.term_matrix import TfIdfIndex
from tallyforge.runtime import materialize

# With at most this many neighbour rows, the join fan-out on a page's links stays small.
SMALL_NEIGHBOURHOOD_SIZE = 100


def top_categories(links: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` categories as ``(rank, category, n_links)``. Duplicate links count."""
    return most_frequent(links, "category", k, "n_links")


def category_statistics(
    links: DataFrame, k: int = 10, rank_error: float = 0.0
) -> DataFrame:
    """Return :func:`top_categories` with ``{max,mean,stddev,median}_per_page`` link statistics.

    Links are counted per category and per page in a single pass.
    """
    stacked_keys = F.stack(F.lit(2), F.lit(True), "doc_id", F.lit(False), "category")
    keyed = links.select(stacked_keys.alias("is_page", "key"))
    counts = materialize(keyed.groupBy("is_page", "key").agg(F.count("*").alias("n")))
    per_category = (
        counts.filter(~F.col("is_page")).select("key", "n").toDF("category", "n_links")
    )
    ranking = top_k(per_category, k, F.desc("n_links"), "category")
    stats = ("max", "mean", "stddev", "median")
    per_page = group_size_stats(counts.filter("is_page"), rank_error).select(
        F.struct(*stats)
    )
    return ranking.withColumn("per_page", per_page.scalar()).select(
        *ranking.columns,
        *(F.col("per_page")[name].alias(f"{name}_per_page") for name in stats),
    )


def knn_categories(neighbours: DataFrame, links: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` categories per query as ``(query_id, rank, category, votes)``.

    Each category link of each neighbour counts as one vote.
    """
    pairs = materialize(neighbours.select("query_id", "doc_id"))
    n_pairs = pairs.count()
    neighbour_links = broadcast_or_salted_join(
        links, pairs.select("doc_id").distinct(), "doc_id", n_pairs
    )
    link_counts = neighbour_links.groupBy("doc_id", "category").count()
    if n_pairs <= SMALL_NEIGHBOURHOOD_SIZE:
        partial_votes = link_counts.join(F.broadcast(pairs), "doc_id")
    elif find_hot_keys("doc_id", pairs, link_counts := materialize(link_counts)):
        partial_votes = _candidate_category_votes(pairs, link_counts, k)
    else:
        partial_votes = fan_out_join(pairs, link_counts, "doc_id", hot=[])
    votes = partial_votes.groupBy("query_id", "category").agg(
        F.sum("count").alias("votes")
    )
    return top_k_per_group(votes, "query_id", k, F.desc("votes"), "category")


def predict_categories(
    index: TfIdfIndex, links: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Predict ``(query_id, rank, category, votes)`` from each query's ``k`` nearest pages."""
    neighbours = cosine_knn(index.document_vectors(), index.query_vectors(queries), k)
    return knn_categories(neighbours, links, k)


def tag_uncategorised_pages(
    index: TfIdfIndex, links: DataFrame, k: int = 10
) -> DataFrame:
    """Predict ``(doc_id, rank, category, votes)`` by kNN for pages without category links."""
    pages = materialize(index.document_vectors())
    links = materialize(links)
    untagged = pages.select("doc_id").subtract(links.select("doc_id"))
    queries = selective_join(pages, untagged, "doc_id").withColumnRenamed(
        "doc_id", "query_id"
    )
    neighbours = cosine_knn(pages, queries, k, exclude_self=True)
    return knn_categories(neighbours, links, k).withColumnRenamed("query_id", "doc_id")


def prediction_accuracy(
    neighbours: DataFrame, links: DataFrame, k: int = 10
) -> DataFrame:
    """Return category prediction accuracy per rank as ``(rank, n_pages, n_right, accuracy)``.

    ``neighbours`` maps pages (``query_id``) to other pages (``doc_id``), so a page's own labels do
    not leak into its prediction. Only pages with category links are evaluated.
    """
    labels = materialize(
        links.select(F.col("doc_id").alias("query_id"), "category").distinct()
    )
    eval_neighbours = neighbours.join(labels.select("query_id").distinct(), "query_id")
    return (
        knn_categories(eval_neighbours, links, k)
        .join(labels.withColumn("right", F.lit(True)), ["query_id", "category"], "left")
        .groupBy("rank")
        .agg(F.count("*").alias("n_pages"), F.count("right").alias("n_right"))
        .withColumn("accuracy", F.col("n_right") / F.col("n_pages"))
    )


def category_top_terms(
    index: TfIdfIndex, links: DataFrame, n_categories: int = 10, k: int = 10
) -> DataFrame:
    """Rank terms by total TF-IDF weight across the pages of each top category.

    Returns ``(category, rank, term, score)``.
    """
    categories = top_categories(links, n_categories).select("category")
    pages = broadcast_or_salted_join(
        links.select("doc_id", "category"), categories, "category", n_categories
    )
    scores = (
        index.weights(index.counts.join(pages.distinct(), "doc_id"))
        .groupBy("category", "term")
        .agg(F.sum("weight").alias("score"))
        .filter(F.col("score") > 0)
    )
    return top_k_per_group(scores, "category", k, score_desc("score"), "term")


def _candidate_category_votes(
    pairs: DataFrame, link_counts: DataFrame, k: int
) -> DataFrame:
    """Count votes only for categories that can reach the top ``k``, to limit skewed join fan-out.

    For each query, the neighbour with the most categories contributes only its own top ``k`` and
    those it shares with another neighbour. Its remaining categories always rank below its top ``k``.
    """
    with_sizes = salted_lookup_join(
        pairs, group_sizes(link_counts, "doc_id", "width"), "doc_id"
    )
    widest = F.max_by("doc_id", F.struct("width", "doc_id")).over(
        Window.partitionBy("query_id")
    )
    pairs = materialize(with_sizes.withColumn("widest", widest))
    is_widest = F.col("doc_id") == F.col("widest")
    top_links = top_k_per_group(link_counts, "doc_id", k, F.desc("count"), "category")
    widest_top_k = fan_out_join(
        pairs.filter(is_widest), top_links.select("doc_id", "category"), "doc_id"
    )
    candidates = (
        fan_out_join(pairs.filter(~is_widest), link_counts, "doc_id")
        .unionByName(widest_top_k, allowMissingColumns=True)
        .groupBy("query_id", F.col("widest").alias("doc_id"), "category")
        .agg(F.sum("count").alias("from_others"))
    )
    with_counts = candidates.join(link_counts, ["doc_id", "category"], "left")
    return with_counts.withColumn(
        "count", F.zeroifnull("count") + F.zeroifnull("from_others")
    )
