"""Cluster groups of candidate sets by exact Jaccard similarity.

Candidate pairs are never materialized as rows. Sets are shuffled into cells of bounded size, each
of which compares all its pairs with a matrix product and emits only a spanning forest. There are
two passes. The first assigns each set to one of its groups, which links most true duplicates in
linear time. The second handles groups that still span several clusters: members outside the
largest cluster are compared with all members, block by block. Large groups are first pruned of
members with too many unique elements to match any other, such as forms filled in differently.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.components import connected_components
from tallyforge.llm.tasks import map_groups, map_rows
from tallyforge.llm.words import run_starts
from tallyforge.runtime import materialize

# Target elements per block. A fixed overhead per set also bounds the number of sets in a block.
BLOCK_ELEMENTS = 400_000
SET_OVERHEAD = 400
# The first pass replicates one in this many memberships ("guest" rows) to link blocks and groups.
GUEST_RATE = 16
MATRIX_COLUMNS = 2048


def find_shared_buckets(bucketed: DataFrame) -> DataFrame:
    """Return the ``(bucket, item, ...)`` rows that share a bucket, adding ``crowd`` and ``group``.

    ``crowd`` is the bucket's row count. ``group`` is its minimum item, so that the many buckets
    in which the same few items collide collapse into one group.
    """
    aggregations = [F.count("*").alias("crowd"), F.min("item").alias("group")]
    buckets = materialize(
        bucketed.groupBy("bucket").agg(*aggregations).filter("crowd > 1")
    )
    return materialize(bucketed.join(buckets, "bucket"))


@dataclass(frozen=True)
class JaccardLinker:
    """Links sets with a Jaccard index of at least ``threshold``. ``to_set`` decodes a payload."""

    to_set: Callable[[bytes], np.ndarray]
    threshold: float
    block_elements: int = BLOCK_ELEMENTS

    def classes(
        self, items: DataFrame, members: DataFrame, payloads: DataFrame
    ) -> DataFrame:
        """Add ``component_id``, the cluster's minimum ``doc_id``, to each ``(item, doc_id, ...)``.

        ``members`` holds distinct ``(group, item, size)`` rows and ``payloads`` the matching
        ``(item, payload)`` rows. Any two similar members of a group end up in the same cluster.
        """
        members = members.withColumn("weight", F.col("size") + SET_OVERHEAD)
        first_pass = connected_components(
            self._links(self._home_cells(members), payloads)
        )
        labelled = materialize(
            _relabel_with_components(
                members.withColumn("label", F.col("item")), first_pass
            )
        )
        second_pass = connected_components(
            self._links(self._open_cells(labelled, payloads), payloads)
        )

        merged = _relabel_with_components(
            first_pass.toDF("item", "label"), second_pass
        ).union(second_pass.toDF("item", "label"))
        linked = merged.union(merged.select("label", "label").distinct())
        linked = materialize(linked.join(items.select("item", "doc_id"), "item"))
        component_ids = materialize(
            linked.groupBy("label").agg(F.min("doc_id").alias("component_id"))
        )
        item_components = linked.join(component_ids, "label").select(
            "item", "component_id"
        )
        clustered = items.join(item_components, "item", "left")
        return clustered.withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )

    def _home_cells(self, members: DataFrame) -> DataFrame:
        """Assign each item to one block of its minimum group, and replicate a sample to others."""
        primaries = members.groupBy("item", "weight").agg(F.min("group").alias("group"))
        replicas = members.filter(F.pmod(F.xxhash64("group", "item"), GUEST_RATE) == 0)
        assignments = primaries.withColumn("guest", F.lit(False)).unionByName(
            replicas.select(*primaries.columns, F.lit(True).alias("guest"))
        )
        group_sizes = assignments.groupBy("group").agg(
            self._blocks(F.sum("weight")).alias("blocks"), F.count("*").alias("n")
        )
        block = F.pmod(F.xxhash64("guest", "item"), "blocks")
        assignments = assignments.join(
            materialize(group_sizes.filter("n > 1")), "group"
        )
        return assignments.select(
            "group",
            block.alias("low"),
            block.alias("high"),
            "item",
            F.col("item").alias("label"),
        )

    def _open_cells(self, labelled: DataFrame, payloads: DataFrame) -> DataFrame:
        """Build each group's block pairs with at least one block outside its largest cluster."""
        groups = _find_unresolved_groups(labelled)
        minor_blocks = self._blocks(F.col("total") - F.col("main.share"))
        if groups.filter(minor_blocks > 1).count():
            labelled = self._without_loners(
                labelled, groups.filter(minor_blocks > 1), payloads
            )
            groups = _find_unresolved_groups(labelled)
        rows = labelled.join(groups, "group")
        main_blocks = self._blocks(F.col("main.share"))
        in_main = F.col("label") == F.col("main.label")
        item_hash = F.xxhash64("item")
        own_block = F.when(
            in_main, minor_blocks + F.pmod(item_hash, main_blocks)
        ).otherwise(F.pmod(item_hash, minor_blocks))
        other_blocks = F.sequence(
            F.lit(0),
            F.when(in_main, minor_blocks).otherwise(minor_blocks + main_blocks) - 1,
        )
        rows = rows.select(
            "*", own_block.alias("own"), F.explode(other_blocks).alias("other")
        )
        low = F.least("own", "other").alias("low")
        high = F.greatest("own", "other").alias("high")
        return rows.filter("own != other").select("group", low, high, "item", "label")

    def _without_loners(
        self, members: DataFrame, large_groups: DataFrame, payloads: DataFrame
    ) -> DataFrame:
        """Prune members of ``large_groups`` that cannot match even their group's smallest set.

        Elements unique to one member of these groups cannot count towards any intersection.
        """
        members = members.join(
            large_groups.select("group", "smallest"), "group", "left"
        )
        items = members.filter("smallest IS NOT NULL").select("item").distinct()

        def decode_payload(item: int, payload: bytes) -> Iterator[tuple]:
            yield item, self.to_set(payload).view(np.int64)

        sets = map_rows(
            payloads.join(items, "item"),
            decode_payload,
            "item long, elements array<long>",
        )
        by_element = sets.select(
            "item", F.explode("elements").alias("element")
        ).groupBy("element")
        unique_elements = by_element.agg(
            F.min("item").alias("item"), F.count("*").alias("n")
        ).filter("n = 1")
        with_counts = members.join(
            unique_elements.groupBy("item").count(), "item", "left"
        )
        size, ratio = F.col("size"), self._ratio()
        max_overlap = size - F.zeroifnull("count")
        min_union = size + F.greatest(F.col("smallest") - max_overlap, F.lit(0))
        can_match = max_overlap * ratio.denominator >= min_union * ratio.numerator
        return materialize(
            with_counts.filter(F.isnull("smallest") | can_match).drop(
                "smallest", "count"
            )
        )

    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def _blocks(self, weight: Column) -> Column:
        return F.ceil(weight / self.block_elements)

    def _links(self, cells: DataFrame, payloads: DataFrame) -> DataFrame:
        cell_rows = cells.join(payloads, "item").select(
            "group", "low", "high", "label", "payload"
        )
        return map_groups(
            cell_rows, ["group", "low", "high"], self._forest, "a long, b long"
        )

    def _forest(self, cell: list[tuple[int, bytes]]) -> Iterator[tuple[int, int]]:
        """Yield an edge from each label to the minimum label reachable within the cell."""
        labels = np.array([label for label, _ in cell])
        sets = [self.to_set(payload) for _, payload in cell]
        sizes = np.array([len(elements) for elements in sets])
        overlaps = intersection_sizes(sets)
        ratio = self._ratio()
        adjacency = (
            overlaps * ratio.denominator
            >= (sizes[:, None] + sizes - overlaps) * ratio.numerator
        )
        unvisited = np.ones(len(cell), bool)
        for root in np.argsort(labels):
            frontier = np.array([root] if unvisited[root] else [], int)
            while len(frontier):
                unvisited[frontier] = False
                for label in set(labels[frontier].tolist()) - {labels[root]}:
                    yield label, int(labels[root])
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[order]
    starts = run_starts(elements[order])
    repeated = ~(starts & np.append(starts[1:], True))
    set_ids = set_ids[repeated]
    columns = np.cumsum(starts[repeated]) - 1

    counts = np.zeros((len(sets), len(sets)), np.int64)
    for offset in range(0, columns.max(initial=-1) + 1, MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [offset, offset + MATRIX_COLUMNS]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - offset + 1), np.float32)
        incidence[set_ids[chunk], columns[chunk] - offset] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def _find_unresolved_groups(labelled: DataFrame) -> DataFrame:
    """Return multi-cluster groups with ``total`` weight, ``main`` cluster and ``smallest`` size."""
    clusters = labelled.groupBy("group", "label").agg(
        F.sum("weight").alias("share"), F.min("size").alias("size")
    )
    groups = clusters.groupBy("group").agg(
        F.sum("share").alias("total"),
        F.max(F.struct("share", "label")).alias("main"),
        F.min("size").alias("smallest"),
    )
    return materialize(groups.filter("main.share < total"))


def _relabel_with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``label`` with its component, if it has one."""
    joined = rows.join(components.toDF("label", "component"), "label", "left")
    return joined.withColumn("label", F.coalesce("component", "label")).select(
        *rows.columns
    )
