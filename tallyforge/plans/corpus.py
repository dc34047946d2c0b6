"""Feature engineering queries on the labelled corpus (``corpus_lines``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.text import content_tokens, whitespace_tokens
from tallyforge.jobs import ingest, rulings
from tallyforge.operators import sampling, term_matrix
from tallyforge.operators.features import ClassSizes, with_class_weights
from tallyforge.operators.text_classifier import DICTIONARY_SIZE, with_ruling_label
from tallyforge.operators.text_features import TextFeatures
from tallyforge.operators.vocabulary import Vocabulary
from tallyforge.runtime import materialize, scratch_folder
from tallyforge.sources.datasets import read_corpus
from tallyforge.sources.tables import table_path

CORPUS = "corpus_lines"


def labelled_corpus_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the documents, with labels derived from their IDs."""
    path = table_path(data_dir, CORPUS)
    return ingest.ingest_corpus(spark, path, path, scratch_folder(spark, "corpus"))


def corpus_dictionary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the indices of six predefined words in the 10,000-term training vocabulary."""
    return rulings.look_up_words(spark, table_path(data_dir, CORPUS))


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document on whitespace into lowercase tokens, preserving punctuation."""
    tokens = whitespace_tokens(F.col("text")).alias("tokens")
    return _read_documents(spark, data_dir).select("line_no", "doc_id", tokens)


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and remove English stop words."""
    tokens = content_tokens(F.col("text")).alias("tokens")
    return _read_documents(spark, data_dir).select("line_no", "doc_id", tokens)


def count_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of the 5,000 most frequent terms in the training split."""
    return TextFeatures(_read_documents(spark, data_dir)).counts()


def tfidf_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for all documents, using smoothed IDF fitted on the training split."""
    return TextFeatures(_read_documents(spark, data_dir)).weights()


def chi_square_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vocabulary term against the label by chi-square and select the top 200."""
    return TextFeatures(_read_documents(spark, data_dir, "train")).select_terms()


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document relative frequencies of the 10,000 most frequent training terms."""
    vocab = Vocabulary.fit(_read_documents(spark, data_dir, "train"), DICTIONARY_SIZE)
    doc_key = F.struct("split_name", "doc_id").alias("document")
    vectors_df = materialize(
        _read_documents(spark, data_dir).select(doc_key, vocab.count_vector())
    )
    counts_df = term_matrix.pool(vectors_df, "document").select("document.*", "vector")
    return term_matrix.term_frequencies(counts_df)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the training documents so that rulings and other pages have equal total weight."""
    labelled_df = with_ruling_label(_read_training_ids(spark, data_dir))
    return with_class_weights(
        labelled_df, ClassSizes.of(labelled_df).balanced_weights()
    )


def minibatch_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 50 reproducible mini-batches of about 512 training documents each."""
    ids_df = _read_training_ids(spark, data_dir)
    return sampling.minibatch_sample(ids_df, "doc_id", ids_df.count())


def _read_documents(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    return read_corpus(spark, table_path(data_dir, CORPUS), split)


def _read_training_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        _read_documents(spark, data_dir, "train").select("doc_id").distinct()
    )
