"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its shuffled documents, repeated for every allowed epoch. A document's
virtual finish time is the cumulative size of its queue up to and including it, divided by the
source's target. Sorting all queues by that time interleaves them, so that every segment of the
stream has the target proportions, and the stream is truncated at the budget. Everything is a
Spark expression, and no task holds an entire source.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.frames import (
    prepare_join_lookup,
    null_safe_join,
    deduplicate_by_key,
)
from tallyforge.operators.ordering import with_row_index, with_exclusive_prefix_sum
from tallyforge.runtime import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class DataMixture:
    """One candidate row per document and epoch, flagged ``served`` if selected within budget."""

    turns: DataFrame

    def stream(self) -> DataFrame:
        """Return selected ``(key, source, size, epoch, offset)`` rows, to read in offset order."""
        return self.turns.filter("served").select(
            "key", "source", "size", "epoch", "offset"
        )

    def documents(self) -> DataFrame:
        """Return ``(key, source, size, source_size, target, copies)`` for every input row."""
        group_cols = ["row_id", "key", "source", "size", "source_size", "target"]
        return (
            self.turns.groupBy(*group_cols)
            .agg(F.count_if("served").alias("copies"))
            .drop("row_id")
        )


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Return ``(source, weight)`` rows, assigning the weights in ``cycle`` round-robin.

    Sources are ordered by code point, with null last.
    """
    order = [F.col("source").asc_nulls_last()]
    sources = with_row_index(docs.select("source").distinct(), order, "place")
    weight = F.lit(list(cycle))[(F.col("place") % len(cycle)).cast("int")]
    return sources.select("source", weight.alias("weight"))


def build_weighted_mixture(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget_share: float,
    max_epochs: int = 1,
    key: Column | None = None,
    seed: int = 0,
) -> DataMixture:
    """Sample ``docs`` by source weight, up to a budget of ``budget_share`` times total ``size``.

    ``weights`` has one ``(source, weight)`` row per source. No document is selected more than
    ``max_epochs`` times; a source's shortfall is redistributed among the others by weight.
    Documents are never split, so the last one starts within the budget but may overrun it.

    ``key`` identifies a document and seeds its queue position. It defaults to ``doc_id`` and may
    be null or duplicated, as every row is queued. A null source is treated like any other.
    Documents of size 0 or null, and sources without a positive weight, are never selected. Ties
    in finish time are broken by the seeded hash order. Other columns are ignored, and empty
    input gives an empty mixture.
    """
    key = F.col("doc_id") if key is None else key
    doc_sizes = docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        key.alias("key"),
        "source",
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(key, F.lit(seed)).alias("draw"),
    )
    hash_order = ["draw", "key", "size"]
    queues = materialize(
        with_exclusive_prefix_sum(doc_sizes, ["source", *hash_order], "size", "before")
    )

    totals = queues.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("before").alias("queue_start")
    )
    weighted = null_safe_join(
        totals, weights.select("source", "weight"), ["source"], "left"
    )
    sources = prepare_join_lookup(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    capacity = F.col("source_size") * max_epochs
    target = F.least(
        capacity, F.col("weight") * _solve_allocation_rate(sources, capacity, budget)
    )

    epochs = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch")
    candidates = null_safe_join(queues, sources, ["source"]).select(
        "*", target.alias("target"), epochs
    )
    cumulative_size = F.expr("epoch * source_size + before - queue_start + size")
    candidates = candidates.withColumn(
        "finish", F.try_divide(cumulative_size, "target")
    )
    candidates = candidates.drop("before", "queue_start", "weight")
    order = [F.col("finish").asc_nulls_last(), *hash_order, "source"]
    is_selected = (
        (F.col("offset") < budget) & (F.col("size") > 0) & (F.col("target") > 0)
    )
    return DataMixture(
        with_exclusive_prefix_sum(candidates, order, "size", "offset").withColumn(
            "served", is_selected
        )
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int = 1
) -> DataFrame:
    """Return each full row of ``docs`` as many times as :func:`build_weighted_mixture` selects it.

    Size is measured in words. Rows are deduplicated by id and text, and the text column is kept
    out of the sorts.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    key = F.struct(docs.doc_id, F.xxhash64(docs.text).alias("text_hash"))
    mixture = build_weighted_mixture(
        docs, weights, word_count("text"), budget_share, max_epochs, key
    )
    selected_keys = prepare_join_lookup(mixture.stream().select("key"))
    return docs.join(selected_keys, key == selected_keys.key).drop(selected_keys.key)


def _solve_allocation_rate(
    sources: DataFrame, capacity: Column, budget: float
) -> float:
    """Find the size per unit weight at which targets, capped at ``capacity``, fill the budget."""
    rate = 0.0
    while True:
        exhausted = capacity <= F.col("weight") * rate
        exhausted_size, active_weight = sources.agg(
            F.sum(F.when(exhausted, capacity)),
            F.sum(F.when(~exhausted, F.col("weight"))),
        ).first()
        next_rate = (
            (budget - (exhausted_size or 0)) / active_weight if active_weight else rate
        )
        if next_rate < rate or math.isclose(next_rate, rate, rel_tol=1e-12):
            return rate
        rate = next_rate
