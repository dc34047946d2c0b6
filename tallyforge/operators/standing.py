"""PageRank and local clustering coefficients for the people in a directed social graph."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.graph import ENDS, EdgeColumns, distinct_edges
from tallyforge.operators.ranking import group_sizes
from tallyforge.operators.skew import (
    fan_out_join,
    find_hot_keys,
    salted_lookup_join,
    repeated_lookup,
)
from tallyforge.runtime import materialize

STEPS_PER_CHECKPOINT = 6


def influence(
    raw_edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    *,
    ends: EdgeColumns = ENDS
) -> DataFrame:
    """Compute PageRank as ``(person_id, n_known_by, influence)``, to a relative ``tolerance``.

    The scores solve ``score = 1 + damping * (sum of incoming contributions)`` and are normalized
    to sum to one at the end, which also redistributes the rank of dangling vertices.
    Once no score changes by more than e in an iteration, each has a relative error of at most e.
    Edges are not reshuffled: an iteration shuffles only the scores and partial sums per vertex.
    """
    edges = distinct_edges(raw_edges, ends)
    endpoints = F.stack(F.lit(2), "person_id", F.lit(False), "friend_id", F.lit(True))
    vertices = edges.select(endpoints.alias("person_id", "known")).groupBy("person_id")
    vertices = materialize(
        vertices.agg(
            F.count_if("known").alias("n_known_by"),
            F.expr("count_if(NOT known) AS out"),
        )
    )
    with repeated_lookup(edges, "person_id") as join_edges:
        ranks = _iterate_pagerank(vertices, join_edges, damping, tolerance)
    return vertices.drop("out").join(ranks, "person_id")


def _iterate_pagerank(
    vertices: DataFrame,
    join_edges: Callable[[DataFrame], DataFrame],
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Propagate scores along the edges until convergence and return ``(person_id, influence)``."""
    base_scores = vertices.select("person_id", "out", F.lit(1.0).alias("score"))

    def propagate(scores: DataFrame) -> DataFrame:
        contrib = F.try_divide(damping * F.col("score"), "out").alias("gift")
        contribs = join_edges(scores.select("person_id", contrib))
        grouped = base_scores.union(
            contribs.select("friend_id", F.lit(0), "gift")
        ).groupBy("person_id")
        return grouped.agg(F.sum("out").alias("out"), F.sum("score").alias("score"))

    scores = base_scores
    while True:
        for _ in range(STEPS_PER_CHECKPOINT - 1):
            scores = propagate(scores)
        prev_scores = materialize(scores)
        scores = materialize(propagate(prev_scores))
        joined = scores.join(
            prev_scores.select("person_id", F.col("score").alias("old")), "person_id"
        )
        retained_mass = F.col("score") * F.when(
            F.col("out") > 0, 1 - damping
        ).otherwise(1)
        max_delta, total, mean_retained_mass = joined.agg(
            F.max(F.abs(F.col("score") - F.col("old"))),
            F.sum("score"),
            F.avg(retained_mass),
        ).first()
        if max_delta is None or max_delta <= tolerance / 3:
            return scores.select(
                "person_id", (F.col("score") / (total or 1)).alias("influence")
            )
        # The mean retained mass is 1 at the fixed point. Rescaling to match speeds up convergence.
        scores = scores.withColumn("score", F.col("score") / mean_retained_mass)


def clustering(raw_edges: DataFrame, *, ends: EdgeColumns = ENDS) -> DataFrame:
    """Return ``(person_id, n_friends, n_links, clustering)`` for each vertex with outgoing edges.

    ``n_links`` counts the edges between a vertex's out-neighbours, and ``clustering`` divides it
    by the number of possible edges. Self-loops are ignored. Each triangle is enumerated once, from
    its lowest-degree vertex, which avoids generating all neighbour pairs of a high-degree vertex.
    """
    edges = distinct_edges(raw_edges, ends).filter(
        F.col("person_id") != F.col("friend_id")
    )
    oriented_edges = _orient_edges_by_degree(edges)
    to_middle = oriented_edges.toDF(
        "low", "middle", "middle_degree", "low_middle", "middle_low"
    )
    to_high = oriented_edges.toDF("low", "high", "high_degree", "low_high", "high_low")
    closing_edges = oriented_edges.drop("degree").toDF(
        "middle", "high", "middle_high", "high_middle"
    )
    wedges = fan_out_join(to_middle, to_high, "low")
    wedges = wedges.filter(
        F.struct("middle_degree", "middle") < F.struct("high_degree", "high")
    )
    triangle_links = wedges.join(closing_edges, ["middle", "high"]).selectExpr(
        """stack(3, low, 0, low_middle * low_high * (middle_high + high_middle),
            middle, 0, middle_low * middle_high * (low_high + high_low),
            high, 0, high_low * high_middle * (low_middle + middle_low))"""
    )
    friends = edges.select(
        "person_id", F.lit(1).alias("friend"), F.lit(0).alias("links")
    )
    counts = friends.union(triangle_links).groupBy("person_id")
    counts = counts.agg(
        F.sum("friend").alias("n_friends"), F.sum("links").alias("n_links")
    )
    max_links = F.col("n_friends") * (F.col("n_friends") - 1.0)
    return counts.filter("n_friends > 0").withColumn(
        "clustering", F.try_divide("n_links", max_links)
    )


def _orient_edges_by_degree(edges: DataFrame) -> DataFrame:
    """Return ``(low, high, degree, up, down)`` per adjacent pair, oriented by degree and then id.

    ``degree`` is the degree of ``high``. ``up`` flags a low-to-high edge and ``down`` the reverse.
    """
    endpoints = edges.select(F.explode(F.array(*ENDS)).alias("person_id"))
    degrees = materialize(group_sizes(endpoints, "person_id"))
    hot_keys = find_hot_keys("person_id", endpoints)
    with_degrees = salted_lookup_join(
        edges, degrees.toDF("person_id", "own"), "person_id", hot=hot_keys
    )
    with_degrees = salted_lookup_join(
        with_degrees, degrees.toDF("friend_id", "other"), "friend_id", hot=hot_keys
    )
    src_is_low = F.struct("own", "person_id") < F.struct("other", "friend_id")
    low = (
        F.when(src_is_low, F.col("person_id"))
        .otherwise(F.col("friend_id"))
        .alias("low")
    )
    high = (
        F.when(src_is_low, F.col("friend_id"))
        .otherwise(F.col("person_id"))
        .alias("high")
    )
    pairs = with_degrees.groupBy(low, high, F.greatest("own", "other").alias("degree"))
    return materialize(
        pairs.agg(
            F.count_if(src_is_low).alias("up"), F.count_if(~src_is_low).alias("down")
        )
    )
