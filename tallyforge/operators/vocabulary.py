"""Term counting, and vocabularies that index the most frequent terms."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.text import letter_tokens
from tallyforge.functions.vectors import bag_of_words, count_terms
from tallyforge.operators.ranking import top_k
from tallyforge.operators.skew import broadcast_or_salted_join
from tallyforge.runtime import fits_broadcast, materialize, get_parallelism

Tokenizer = Callable[[Column], Column]

# Every task holds the vocabulary in memory, so its size is capped.
MAX_VOCABULARY_SIZE = 2**21

# Per-partition sketches are merged into this many groups before the final merge.
SKETCH_GROUPS = 256


def word_counts(
    docs: DataFrame,
    tokenizer: Tokenizer = letter_tokens,
    *,
    text: str = "text",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the occurrences of each token in the ``text`` column, as ``(*by, term, n)``."""
    words = docs.select(*by, F.explode(tokenizer(F.col(text))).alias("term"))
    return words.groupBy(*by, "term").agg(F.count("*").alias("n"))


def word_and_line_counts(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Count each word's occurrences and the rows that contain it, as ``(term, n, n_lines)``."""
    words = docs.select(F.inline(bag_of_words(letter_tokens(F.col(text)))))
    return words.groupBy("term").agg(
        F.sum("n").alias("n"), F.count("*").alias("n_lines")
    )


def build_vocabulary(term_counts: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` terms with the highest ``n``, indexed from 0, breaking ties by term.

    Each partition sends its top ``size`` terms to a single task for ranking. If that would be too
    many rows, a histogram of the counts is used to pre-filter by the minimum qualifying count.
    """
    spark = term_counts.sparkSession
    if not fits_broadcast(spark, size * get_parallelism(spark)):
        term_counts = materialize(term_counts)
        histogram = sorted(term_counts.groupBy("n").count().collect(), reverse=True)
        cumulative_terms = accumulate(n_terms for _, n_terms in histogram)
        min_count = next(
            (
                n
                for (n, _), n_terms in zip(histogram, cumulative_terms)
                if n_terms >= size
            ),
            0,
        )
        term_counts = term_counts.filter(F.col("n") >= min_count)
    ranked = top_k(term_counts, size, F.desc("n"), "term")
    return ranked.select("term", (F.col("rank") - 1).alias("term_index"), "n")


def vocabulary_lookup(terms: DataFrame, vocabulary: DataFrame, size: int) -> DataFrame:
    """Add ``term_index`` from a vocabulary of at most ``size`` terms, or null for unknown terms."""
    return broadcast_or_salted_join(
        terms, vocabulary.select("term", "term_index"), "term", size, "left"
    )


@dataclass(frozen=True)
class Vocabulary:
    """Terms in index order, the tokenizer that produced them, and optional occurrence counts."""

    terms: pa.Array
    tokenizer: Tokenizer = letter_tokens
    occurrences: np.ndarray | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_size: int,
        tokenizer: Tokenizer = letter_tokens,
        text: str = "text",
    ) -> "Vocabulary":
        """Build a vocabulary from the most frequent tokens in the ``text`` column."""
        return cls.from_counts(
            word_counts(docs, tokenizer, text=text), max_size, tokenizer
        )

    @classmethod
    def from_counts(
        cls, term_counts: DataFrame, max_size: int, tokenizer: Tokenizer = letter_tokens
    ) -> "Vocabulary":
        """Build a vocabulary from the most frequent terms in ``(term, n)`` rows."""
        if max_size > MAX_VOCABULARY_SIZE:
            raise ValueError(f"a vocabulary holds at most {MAX_VOCABULARY_SIZE} terms")
        entries = (
            build_vocabulary(term_counts, max_size).toArrow().sort_by("term_index")
        )
        return cls(
            entries["term"].combine_chunks(), tokenizer, np.asarray(entries["n"])
        )

    @property
    def size(self) -> int:
        """The number of terms."""
        return len(self.terms)

    def count_vector(self, text: Column | str = "text") -> Column:
        """Return a ``vector`` column with the count of each term in ``text``."""
        tokens = self.tokenizer(F.col(text) if isinstance(text, str) else text)
        return count_terms(tokens, self.terms).alias("vector")

    def table(self, spark: SparkSession, **term_values: np.ndarray) -> DataFrame:
        """Return the vocabulary as a ``(term, term_index, *term_values)`` DataFrame."""
        columns = {
            "term": self.terms,
            "term_index": np.arange(self.size, dtype=np.int32),
        }
        return spark.createDataFrame(pa.table(columns | term_values))

    def describe(self, entries: DataFrame, **term_values: np.ndarray) -> DataFrame:
        """Join ``term`` and the ``term_values`` columns to ``entries`` on ``term_index``."""
        lookup = self.table(entries.sparkSession, **term_values)
        with_terms = broadcast_or_salted_join(entries, lookup, "term_index", self.size)
        return with_terms.select(*entries.columns, "term", *term_values)


def frequent_words(
    docs: DataFrame, min_support: float = 0.001, *, text: str = "text"
) -> DataFrame:
    """Return ``(term, n_estimate, total)`` for the heavy hitters, without shuffling by word.

    Every word with a relative frequency of at least ``min_support`` is returned, and none below
    half of that. Each task builds a fixed-size frequent-items sketch, whose count error is less
    than ``min_support * total / 4``. ``total`` is exact.
    """
    max_items_tracked = math.ceil(12 / min_support)
    k = math.ceil(2 / min_support)
    sketches = (
        docs.select(F.explode(letter_tokens(F.col(text))).alias("term"))
        .groupBy(F.spark_partition_id() % SKETCH_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input returns no rows instead of failing.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {k})"))
    words = merged.select(estimates.alias("term", "n_estimate"), "total")
    return words.filter(F.col("n_estimate") >= 0.75 * min_support * F.col("total"))
