"""Document-term matrices: one sparse ``vector`` per document, bounded by the vocabulary size."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.vectors import (
    array_sum,
    collect_vector,
    normalize,
    apply_weights,
    explode_vector,
)
from tallyforge.operators.ranking import group_sizes
from tallyforge.operators.skew import salted_lookup_join
from tallyforge.operators.vocabulary import Vocabulary
from tallyforge.runtime import fits_broadcast, materialize

SEARCH_VOCABULARY_SIZE = 20_000


def pool(lines: DataFrame, key: str) -> DataFrame:
    """Sum the count vectors of materialized ``(key, vector)`` rows by key.

    Only vectors with duplicate keys are exploded and materialized again. They are aggregated by
    key and term index, so a hot key is distributed over as many tasks as it has terms.
    """
    duplicate_keys = materialize(group_sizes(lines, key).filter(F.col("n") > 1))
    n_duplicate_keys = duplicate_keys.count()
    if n_duplicate_keys == 0:
        return lines
    if fits_broadcast(lines.sparkSession, n_duplicate_keys):
        flagged = lines.withColumn("count", F.lit(1)).join(
            F.broadcast(duplicate_keys), key, "left"
        )
    else:
        # Identical rows get the same salt, so deduplicate them first and keep their count.
        deduplicated = materialize(lines.groupBy(key, "vector").count())
        flagged = materialize(
            salted_lookup_join(deduplicated, duplicate_keys, key, "left")
        )
    summed = (
        flagged.filter(F.col("n").isNotNull())
        .select(key, "count", explode_vector(F.col("vector")))
        .groupBy(key, "term_index")
        .agg(F.sum(F.col("value") * F.col("count")).alias("value"))
        .groupBy(key)
        .agg(collect_vector())
    )
    return (
        flagged.filter(F.col("n").isNull())
        .select(key, "vector")
        .unionByName(materialize(summed))
    )


def term_frequencies(counts: DataFrame) -> DataFrame:
    """Explode ``vector`` into rows of ``term_index`` and ``tf``, the relative term frequency."""
    other_cols = counts.drop("vector").columns
    with_total = counts.withColumn("total", array_sum(F.col("vector.values")))
    entries = with_total.select(*other_cols, "total", explode_vector(F.col("vector")))
    return entries.select(
        *other_cols, "term_index", (F.col("value") / F.col("total")).alias("tf")
    )


def document_frequencies(counts: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Count the vectors that contain each of the ``vocabulary_size`` term indices."""
    term_indices = counts.select(F.explode("vector.indices").alias("term_index"))
    doc_counts = group_sizes(term_indices, "term_index").toArrow()
    frequencies = np.zeros(vocabulary_size, dtype=np.int64)
    frequencies[np.asarray(doc_counts["term_index"])] = doc_counts["n"]
    return frequencies


@dataclass(frozen=True)
class TfIdfIndex:
    """Term counts per ``doc_id`` and document frequencies, built from ``n_rows`` rows of text."""

    counts: DataFrame
    vocabulary: Vocabulary
    n_rows: int
    df: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, vocabulary_size: int = SEARCH_VOCABULARY_SIZE
    ) -> "TfIdfIndex":
        """Index ``(doc_id, text)`` rows, merging rows with the same id into one document."""
        vocabulary = Vocabulary.fit(docs, vocabulary_size)
        lines = materialize(docs.select("doc_id", vocabulary.count_vector()))
        counts = pool(lines, "doc_id")
        return cls(
            counts,
            vocabulary,
            lines.count(),
            document_frequencies(counts, vocabulary.size),
        )

    @property
    def idf(self) -> np.ndarray:
        """The unsmoothed inverse document frequency of each term, ``ln(N / df)``."""
        return np.log(self.n_rows / self.df)

    def terms(self) -> DataFrame:
        """Return ``(term, term_index, df, idf)`` for each vocabulary term."""
        return self.vocabulary.table(self.counts.sparkSession, df=self.df, idf=self.idf)

    def weights(self, counts: DataFrame | None = None) -> DataFrame:
        """Return ``term_index``, ``term``, ``tf`` and ``weight`` for each document-term pair.

        The weight is ``tf * idf``. Pass ``counts`` to filter the documents or add extra columns.
        """
        entries = term_frequencies(self.counts if counts is None else counts)
        with_terms = self.vocabulary.describe(entries, idf=self.idf)
        return with_terms.withColumn("weight", F.col("tf") * F.col("idf")).drop("idf")

    def document_vectors(self) -> DataFrame:
        """Return L2-normalized ``(doc_id, vector)`` rows. Vectors with no weight are empty."""
        return self.counts.select("doc_id", self._unit_vector(F.col("vector")))

    def query_vectors(self, queries: DataFrame) -> DataFrame:
        """Convert ``(query_id, text)`` rows to L2-normalized vectors using the corpus IDF."""
        return queries.select(
            "query_id", self._unit_vector(self.vocabulary.count_vector())
        )

    def _unit_vector(self, counts: Column) -> Column:
        return normalize(apply_weights(counts, self.idf), order=2).alias("vector")
