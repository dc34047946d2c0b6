"""Two-hop reach, friend suggestions and hop distances in a directed graph.

Each function takes an edge list whose source and destination columns are named by ``ends``.
Duplicate edges are ignored. Paths through hubs are counted without being enumerated; see
:mod:`tallyforge.operators.hubs`.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.activity import collect_member_lists
from tallyforge.operators.hubs import Hubs, mark_hubs, hot_friend_keys
from tallyforge.operators.ordering import with_group_row_index
from tallyforge.operators.ranking import (
    group_sizes,
    most_frequent,
    top_k,
    top_k_per_group,
)
from tallyforge.operators.skew import (
    HotKey,
    fan_out_join,
    find_hot_keys,
    salted_lookup_join,
    selective_join,
    broadcast_or_salted_join,
)
from tallyforge.runtime import materialize

EdgeColumns = tuple[str, str]
ENDS = ("person_id", "friend_id")
HUB_SETS = ["follows", "known_by"]

# Seed candidates per requested rank whose exact reach is computed to set the pruning threshold.
SEEDS_PER_RANK = 20

# Breadth-first search prunes edges into visited nodes each time it completes this many levels.
LEVELS_PER_PRUNING = 8


@dataclass(frozen=True)
class _Graph:
    """Deduplicated edges annotated by :func:`mark_hubs`."""

    edges: DataFrame
    hubs: Hubs | None
    crossings: list[HotKey]

    @property
    def second_steps(self) -> DataFrame:
        """All edges as ``(via, friend_id, known_by)``."""
        return self.edges.select(
            F.col("person_id").alias("via"), "friend_id", "known_by"
        )

    def first_steps(self, edges: DataFrame) -> DataFrame:
        """Return ``(person_id, follows, via)`` for the ``edges`` that do not point to a hub."""
        non_hub_edges = edges.filter("NOT to_hub")
        return non_hub_edges.select(
            "person_id", "follows", F.col("friend_id").alias("via")
        )

    def within_two_steps(self, edges: DataFrame) -> DataFrame:
        """Return the distinct endpoint pairs of ``edges`` and their two-hop paths via non-hubs."""
        paths = selective_join(self.second_steps, self.first_steps(edges), "via")
        return edges.drop("to_hub").unionByName(paths.drop("via")).distinct()


def distinct_edges(raw_edges: DataFrame, ends: EdgeColumns = ENDS) -> DataFrame:
    """Materialize the ``(person_id, friend_id)`` edges with nulls and duplicates removed."""
    return materialize(raw_edges.select(*ends).toDF(*ENDS).dropna().distinct())


def top_two_hop_reach(
    raw_edges: DataFrame,
    k: int = 10,
    *,
    include_self: bool = True,
    ends: EdgeColumns = ENDS,
) -> DataFrame:
    """``(rank, person_id, n_reach)`` for those with most distinct people one or two edges away.

    A person counts themself if a path leads back, unless ``include_self`` is off.
    """
    return _rank_by_reach(_build_graph(raw_edges, ends), k, include_self)


def list_top_two_hop_reach(
    raw_edges: DataFrame, k: int = 10, *, ends: EdgeColumns = ENDS
) -> DataFrame:
    """Return :func:`top_two_hop_reach` with a sorted ``members`` list of the people reached."""
    graph = _build_graph(raw_edges, ends)
    top_people = materialize(_rank_by_reach(graph, k, include_self=True))
    out_edges = broadcast_or_salted_join(
        graph.edges, top_people.select("person_id"), "person_id", k
    )
    reached = graph.within_two_steps(out_edges.withColumn("to_hub", F.lit(False)))
    member_lists = collect_member_lists(reached.select(*ENDS), *ENDS)
    return broadcast_or_salted_join(member_lists, top_people, "person_id", k).select(
        *top_people.columns, "members"
    )


def estimate_two_hop_reach(
    raw_edges: DataFrame, precision_bits: int = 11, *, ends: EdgeColumns = ENDS
) -> DataFrame:
    """Return ``(person_id, n_friends, reach_estimate)`` for each person with an outgoing edge.

    Each edge is joined to one HyperLogLog sketch of the friend's friends, so the cost is linear in
    the number of edges. The standard error is ``1.04 / sqrt(2 ** precision_bits)``.
    """
    edges = distinct_edges(raw_edges, ends)
    sketches = edges.groupBy("person_id").agg(
        F.count("*").alias("n_friends"),
        F.hll_sketch_agg("friend_id", precision_bits).alias("sketch"),
    )
    sketch_lookup = sketches.select(F.col("person_id").alias("friend_id"), "sketch")
    friend_sketches = salted_lookup_join(edges, sketch_lookup, "friend_id").drop(
        "friend_id"
    )
    merged = (
        sketches.unionByName(friend_sketches, allowMissingColumns=True)
        .groupBy("person_id")
        .agg(
            F.max("n_friends").alias("n_friends"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )
    # A self-union makes the estimate independent of insertion order, so reruns are deterministic.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return merged.select("person_id", "n_friends", estimate.alias("reach_estimate"))


def friend_suggestions(
    raw_edges: DataFrame, k: int = 10, *, ends: EdgeColumns = ENDS
) -> DataFrame:
    """Suggest up to ``k`` new friends per person, ranked by the number of two-hop paths to them.

    Returns ``(person_id, rank, candidate_id, n_via)``.
    """
    graph = _build_graph(raw_edges, ends)
    paths = fan_out_join(
        graph.first_steps(graph.edges), graph.second_steps, "via", graph.crossings
    )
    connections = paths.unionByName(graph.edges, allowMissingColumns=True)
    if graph.hubs:
        hub_paths = graph.hubs.paths(graph.edges)
        hub_candidates = _hub_candidates(graph, hub_paths, k)
        connections = connections.unionByName(hub_candidates, allowMissingColumns=True)
    non_friends = (
        connections.filter(F.col("friend_id") != F.col("person_id"))
        .groupBy("person_id", F.col("friend_id").alias("candidate_id"), *HUB_SETS)
        .agg(F.count("via").alias("n_via"), F.count("to_hub").alias("n_direct"))
        .filter(F.col("n_direct") == 0)
    )
    if graph.hubs:
        non_friends = non_friends.join(hub_paths, HUB_SETS, "left")
        non_friends = non_friends.withColumn(
            "n_via", F.col("n_via") + F.zeroifnull("n_hubs")
        )
    candidates = non_friends.select("person_id", "candidate_id", "n_via")
    return top_k_per_group(candidates, "person_id", k, F.desc("n_via"), "candidate_id")


def hop_distances(
    raw_edges: DataFrame, source: int | None = None, *, ends: EdgeColumns = ENDS
) -> DataFrame:
    """Return ``(source_id, person_id, hops)`` for each person reachable from ``source``.

    The source defaults to the person with the highest out-degree. Each job materializes one level
    of a breadth-first search, broadcasting the previous frontier when it is small enough to avoid
    shuffling the edges. Only recent levels are checked for visited nodes, because edges into older
    levels have been pruned.
    """
    edges = distinct_edges(raw_edges, ends)
    if source is None:
        start = most_frequent(edges, "person_id", 1)
    else:
        start = raw_edges.sparkSession.range(1).select(
            F.lit(source).cast("long").alias("person_id")
        )
    frontier = materialize(
        start.select(
            "person_id", F.col("person_id").alias("source_id"), F.lit(0).alias("hops")
        )
    )
    depth = 0
    recent_levels = frontier
    older_levels = []
    while frontier_size := frontier.count():
        depth += 1
        neighbours = broadcast_or_salted_join(
            edges, frontier, "person_id", frontier_size
        ).select(
            F.col("friend_id").alias("person_id"),
            "source_id",
            (F.col("hops") + 1).alias("hops"),
        )
        frontier = materialize(
            neighbours.distinct().join(recent_levels, "person_id", "left_anti")
        )
        if depth % LEVELS_PER_PRUNING:
            recent_levels = recent_levels.union(frontier)
            continue
        older_levels.append(materialize(recent_levels.hint("rebalance")))
        visited = older_levels[-1].select(F.col("person_id").alias("friend_id"))
        edges = materialize(
            broadcast_or_salted_join(
                edges, visited, "friend_id", visited.count(), "left_anti"
            )
        )
        recent_levels = frontier
    return reduce(DataFrame.union, older_levels, recent_levels).select(
        "source_id", "person_id", "hops"
    )


def _build_graph(raw_edges: DataFrame, ends: EdgeColumns) -> _Graph:
    edges = distinct_edges(raw_edges, ends)
    hot_keys = find_hot_keys(
        "via", edges.toDF("person_id", "via"), edges.toDF("via", "friend_id")
    )
    return _Graph(*mark_hubs(edges, hot_keys), hot_keys)


def _rank_by_reach(graph: _Graph, k: int, include_self: bool) -> DataFrame:
    """Return the top ``k`` people by exact reach, using upper-bound pruning.

    Out-degrees give an upper bound on each person's reach. The exact reach of a few seed candidates
    sets a threshold, and only people whose bound meets it are evaluated exactly.
    """
    degrees = group_sizes(graph.second_steps, "via", "n")
    first_hops = graph.first_steps(graph.edges).drop("follows")
    friend_degrees = salted_lookup_join(
        first_hops, degrees, "via", hot=hot_friend_keys(graph.crossings)
    )
    partial_counts = graph.edges.select("person_id", F.lit(1).alias("n")).union(
        friend_degrees.drop("via")
    )
    hub_paths = graph.hubs and graph.hubs.paths(graph.edges)
    if graph.hubs:
        partial_counts = partial_counts.union(
            _reach_through_hubs(graph, hub_paths, graph.edges)
        )
    bounds = materialize(
        partial_counts.groupBy("person_id").agg(F.sum("n").alias("bound"))
    )

    def rank_candidates(edges: DataFrame) -> DataFrame:
        reach = _exact_reach(graph, hub_paths, materialize(edges), include_self)
        return top_k(reach, k, F.desc("n_reach"), "person_id")

    n_seeds = SEEDS_PER_RANK * k
    seeds = (
        bounds.orderBy(F.desc("bound"), "person_id").limit(n_seeds).select("person_id")
    )
    top_seeds = rank_candidates(
        broadcast_or_salted_join(graph.edges, seeds, "person_id", n_seeds)
    ).collect()
    threshold = min((row.n_reach for row in top_seeds), default=0)
    candidates = bounds.filter(F.col("bound") >= threshold).select("person_id")
    return rank_candidates(
        broadcast_or_salted_join(
            graph.edges, candidates, "person_id", candidates.count()
        )
    )


def _reach_through_hubs(
    graph: _Graph, hub_paths: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return ``(person_id, n)``, counting the people each source in ``edges`` reaches via hubs."""
    group_counts = hub_paths.join(
        group_sizes(graph.hubs.audience, "known_by"), "known_by"
    )
    totals = group_counts.groupBy("follows").agg(F.sum("n").alias("n"))
    followers = edges.filter("to_hub").select("person_id", "follows").distinct()
    return salted_lookup_join(followers, totals, "follows").select("person_id", "n")


def _exact_reach(
    graph: _Graph, hub_paths: DataFrame | None, edges: DataFrame, include_self: bool
) -> DataFrame:
    """``(person_id, n_reach)`` for the people whose outgoing ``edges`` are given."""
    reached = graph.within_two_steps(edges)
    if graph.hubs:
        reached = reached.join(hub_paths, HUB_SETS, "left_anti")
    partial_counts = reached.select("person_id", F.lit(1).alias("n"))
    if graph.hubs:
        partial_counts = partial_counts.union(
            _reach_through_hubs(graph, hub_paths, edges)
        )
    if not include_self:
        reversed_edges = graph.edges.select("friend_id", "person_id").toDF(*ENDS)
        mutual_edges = edges.join(reversed_edges, list(ENDS), "left_semi")
        partial_counts = partial_counts.union(
            mutual_edges.select("person_id", F.lit(-1)).distinct()
        )
    return partial_counts.groupBy("person_id").agg(F.sum("n").alias("n_reach"))


def _hub_candidates(graph: _Graph, hub_paths: DataFrame, k: int) -> DataFrame:
    """Return each hub follower's candidates that could make the top ``k`` on hub paths alone.

    People who follow the same hubs share one candidate ranking. Each needs only its first ``k``
    entries, plus one per existing friend and one for themselves, as those may be filtered out.
    """
    followers = graph.edges.filter("follows IS NOT NULL").groupBy(
        "person_id", "follows"
    )
    followers = materialize(followers.agg((F.count("*") + k + 1).alias("needed")))
    limits = followers.groupBy("follows").agg(F.max("needed").alias("needed"))
    hub_neighbours = with_group_row_index(
        graph.hubs.audience, "known_by", ["friend_id"], "seat"
    )
    group_pairs = hub_paths.join(limits, "follows")
    group_pairs = group_pairs.join(
        group_sizes(graph.hubs.audience, "known_by"), "known_by"
    )
    row_index = F.explode(F.sequence(F.lit(0), F.least("needed", "n") - 1))
    candidates = group_pairs.withColumn("seat", row_index).join(
        hub_neighbours, ["known_by", "seat"]
    )
    candidates = candidates.select(*HUB_SETS, "n_hubs", "friend_id")
    rankings = with_group_row_index(
        candidates, "follows", [F.desc("n_hubs"), "friend_id"], "place"
    )
    needed_ranks = followers.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("needed") - 1))
    )
    return needed_ranks.join(rankings, ["follows", "place"]).select(*ENDS, *HUB_SETS)
