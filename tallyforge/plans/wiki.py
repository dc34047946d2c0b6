"""Queries on the wiki tables (``wiki_lines``, ``category_lines``) and plain-text ``documents``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.text import letter_tokens
from tallyforge.jobs import ingest, wiki
from tallyforge.operators import categories, neighbours, ranking, vocabulary
from tallyforge.operators.related import find_related_documents
from tallyforge.operators.term_matrix import SEARCH_VOCABULARY_SIZE, TfIdfIndex
from tallyforge.runtime import scratch_folder, ensure_min_partitions
from tallyforge.sources.datasets import read_links, read_pages
from tallyforge.sources.tables import read_table, table_path

PAGES = "wiki_lines"
LINKS = "category_lines"


def wiki_pages_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the ID and text of each well-formed page."""
    return ingest.ingest_pages(
        spark, table_path(data_dir, PAGES), scratch_folder(spark, "pages")
    )


def category_links_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the page ID and category of each well-formed link."""
    return ingest.ingest_links(
        spark, table_path(data_dir, LINKS), scratch_folder(spark, "links")
    )


def category_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories by link count, with statistics on categories per page."""
    return wiki.summarize_categories(spark, table_path(data_dir, LINKS))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories by link count."""
    return categories.top_categories(_links(spark, data_dir))


def group_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact max, mean, standard deviation and median of category counts per page."""
    stats_df = ranking.group_size_stats(
        ranking.group_sizes(_links(spark, data_dir), "doc_id")
    )
    return stats_df.toDF(
        "n_pages", *(f"{name}_per_page" for name in stats_df.columns[1:])
    )


def group_size_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact lower median of category counts per page."""
    return group_size_stats(spark, data_dir).select("n_pages", "median_per_page")


def tokenize_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each page into lowercase alphabetic tokens."""
    tokens = letter_tokens(F.col("text")).alias("tokens")
    return _read_pages(spark, data_dir).select("line_no", "doc_id", tokens)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all pages."""
    return vocabulary.word_counts(_read_pages(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that account for at least 0.1% of all tokens, with approximate counts."""
    return vocabulary.frequent_words(_read_pages(spark, data_dir))


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-indexed vocabulary of the 20,000 most frequent words."""
    return vocabulary.build_vocabulary(
        word_counts(spark, data_dir), SEARCH_VOCABULARY_SIZE
    )


def document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document frequency and IDF of each vocabulary term."""
    return _fit_tfidf_index(spark, data_dir).terms()


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF matrix, with one row per page and vocabulary term."""
    return _fit_tfidf_index(spark, data_dir).weights().drop("term")


def cosine_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pages by cosine similarity for each of the three predefined queries."""
    index = _fit_tfidf_index(spark, data_dir)
    query_vectors = index.query_vectors(wiki.create_queries(spark))
    return neighbours.cosine_knn(index.document_vectors(), query_vectors)


def wiki_category_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return k-NN category predictions for the search queries."""
    output_dir = scratch_folder(spark, "predictions")
    output_paths = [f"{output_dir}/text-{i + 1}" for i in range(len(wiki.SEARCH_TEXTS))]
    pages_path = table_path(data_dir, PAGES)
    links_path = table_path(data_dir, LINKS)
    return wiki.predict_text_categories(spark, pages_path, links_path, output_paths)


def tag_uncategorised_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for each uncategorised page by a vote of its 10 nearest neighbours."""
    return categories.tag_uncategorised_pages(
        _fit_tfidf_index(spark, data_dir), _links(spark, data_dir)
    )


def category_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 terms by total TF-IDF weight for each of the 10 most used categories."""
    return categories.category_top_terms(
        _fit_tfidf_index(spark, data_dir), _links(spark, data_dir)
    )


def approx_related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 approximate nearest neighbours for each page."""
    return find_related_documents(_fit_tfidf_index(spark, data_dir))


def approx_category_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-rank accuracy of categories predicted from approximate nearest neighbours."""
    related_df = approx_related_pages(spark, data_dir).select("doc_id", "neighbour_id")
    neighbours_df = related_df.toDF("query_id", "doc_id")
    return categories.prediction_accuracy(neighbours_df, _links(spark, data_dir))


def cosine_knn_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 ``documents`` by cosine similarity for each query in ``benchmark``."""
    index = TfIdfIndex.fit(_read_documents(spark, data_dir))
    queries_df = read_table(spark, data_dir, "benchmark").withColumnRenamed(
        "item_id", "query_id"
    )
    neighbours_df = neighbours.cosine_knn(
        index.document_vectors(), index.query_vectors(queries_df)
    )
    return neighbours_df.withColumnRenamed("query_id", "item_id")


def vocabulary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the index of each query term in the ``documents`` vocabulary.

    Out-of-vocabulary terms have a null index and are ignored by search.
    """
    term_counts_df = vocabulary.word_counts(_read_documents(spark, data_dir))
    vocab_df = vocabulary.build_vocabulary(term_counts_df, SEARCH_VOCABULARY_SIZE)
    query_terms_df = vocabulary.word_counts(read_table(spark, data_dir, "benchmark"))
    return vocabulary.vocabulary_lookup(
        query_terms_df, vocab_df, SEARCH_VOCABULARY_SIZE
    )


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages(spark, table_path(data_dir, PAGES))


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_links(spark, table_path(data_dir, LINKS))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))


def _fit_tfidf_index(spark: SparkSession, data_dir: str) -> TfIdfIndex:
    return TfIdfIndex.fit(_read_pages(spark, data_dir))
