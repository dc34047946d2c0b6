"""Test graph operators against unpruned SQL on graphs whose hubs trigger skew handling."""

import random
import re

import numpy as np
import pytest

from tallyforge.operators import graph, standing
from tallyforge.plans import social, social_sql
from tallyforge.runtime import BROADCAST_ROWS_SETTING, ROWS_PER_KEY_SETTING
from tallyforge.sources.local import create_local_df
from tallyforge.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    physical_plan,
    read_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(params=[1, 3, 11], ids=lambda n_hubs: f"{n_hubs} hubs")
def hub_dir(request, tmp_path, configure):
    """Write a random 120-person graph with a few hubs linked to and from about half the nodes."""
    configure(ROWS_PER_KEY_SETTING, 400)
    rng = random.Random(request.param)
    people = rng.sample(range(-500, 500), 120)
    edges = [(rng.choice(people), rng.choice(people)) for _ in range(250)]
    for hub in people[: request.param]:
        edges += [(hub, friend) for friend in rng.sample(people, 55)]
        edges += [(follower, hub) for follower in rng.sample(people, 50)]
    return write_tables(tmp_path, person_knows=edges)


def test_two_hop_reach_is_exact_on_skewed_graph(spark, hub_dir, monkeypatch):
    monkeypatch.setattr(graph, "SEEDS_PER_RANK", 1)
    reach = social.top_two_hop_reach(spark, hub_dir)
    assert_matches_sql(reach, social_sql.TOP_TWO_HOP_REACH, hub_dir)


def test_two_hop_reach_can_exclude_self(spark, hub_dir):
    edges_df = read_table(spark, hub_dir, "person_knows")
    reach = graph.top_two_hop_reach(edges_df, 120, include_self=False).drop("rank")
    exact = run_sql(social_sql.EXACT_TWO_HOP_REACH, hub_dir).fetchall()
    assert collect_sorted_rows(reach) == sorted(
        (person, len({*reachable} - {person})) for person, _, reachable in exact
    )


def test_friend_suggestions_are_exact_on_skewed_graph(spark, hub_dir):
    suggestions = social.friend_suggestions(spark, hub_dir)
    assert_matches_sql(suggestions, social_sql.FRIEND_SUGGESTIONS, hub_dir)


def test_clustering_is_exact_on_skewed_graph(spark, hub_dir):
    clustering = social.friend_clustering(spark, hub_dir)
    assert_matches_sql(clustering, social_sql.FRIEND_CLUSTERING, hub_dir)


def test_large_star_graphs_avoid_two_hop_join_explosion(spark):
    n_stars = 32
    n_leaves = 10_000
    edge_cols = ("src", "dst")
    spokes = spark.range(n_stars * (n_leaves + 1)).selectExpr(
        f"id - id % {n_leaves + 1} AS src", "id AS dst"
    )
    edges = spokes.union(spokes.select("dst", "src")).filter("src != dst")
    reach = graph.top_two_hop_reach(edges, 2, ends=edge_cols)
    assert collect_sorted_rows(reach) == [(1, 0, n_leaves + 1), (2, 1, n_leaves + 1)]
    suggestions = graph.friend_suggestions(edges, 2, ends=edge_cols)
    counts_by_offset = suggestions.groupBy(
        suggestions.candidate_id % (n_leaves + 1)
    ).count()
    assert collect_sorted_rows(counts_by_offset) == [
        (1, n_stars * (n_leaves - 1)),
        (2, n_stars * (n_leaves - 1)),
        (3, n_stars * 2),
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_influence_matches_exact_pagerank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges = np.array(
        [*{tuple(row.values()) for row in read_rows(data_dir, "person_knows")}]
    )
    people, node_indices = np.unique(edges, return_inverse=True)
    adjacency = np.zeros((len(people), len(people)))
    adjacency[node_indices[:, 1], node_indices[:, 0]] = 1
    transition_weights = np.where(adjacency.any(axis=0), adjacency, 1)
    system = np.eye(len(people)) - 0.85 * transition_weights / transition_weights.sum(
        axis=0
    )
    exact = np.linalg.solve(system, np.full(len(people), 0.15 / len(people)))
    ids, in_degrees, influence = zip(
        *collect_sorted_rows(social.person_influence(spark, data_dir))
    )
    assert (ids, in_degrees) == (tuple(people), tuple(adjacency.sum(axis=1)))
    np.testing.assert_allclose(influence, exact, rtol=1e-4)


@pytest.mark.parametrize("rows_per_key", [10, 10**6], ids=["salted", "plain"])
def test_influence_iterations_do_not_shuffle_edges(
    spark, configure, monkeypatch, rows_per_key
):
    configure(ROWS_PER_KEY_SETTING, rows_per_key)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    original_materialize = standing.materialize
    plans = []

    def record_plan_and_materialize(df):
        plans.append(physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(standing, "materialize", record_plan_and_materialize)
    spokes = spark.range(1, 31).selectExpr("0L AS person_id", "id AS friend_id")
    star_edges = spokes.union(spokes.select("friend_id", "person_id"))
    _, _, influence = zip(
        *collect_sorted_rows(standing.influence(star_edges, damping=0.05))
    )
    hub_score = (1 + 0.05 * 30) / (31 * 1.05)
    np.testing.assert_allclose(
        influence, [hub_score, *[(1 - hub_score) / 30] * 30], rtol=1e-4
    )
    join_shuffle_pattern = (
        r"Exchange\nInput.*person_id.*friend_id.*\n.*ENSURE_REQUIREMENTS"
    )
    assert len(plans) >= 3 and not re.search(join_shuffle_pattern, "".join(plans))


def test_reach_estimates_are_accurate_and_ignore_duplicates_and_partitioning(
    spark, medium_dir
):
    edges_df = read_table(spark, medium_dir, "person_knows")
    estimates = collect_sorted_rows(graph.estimate_two_hop_reach(edges_df))
    exact = run_sql(social_sql.EXACT_TWO_HOP_REACH, medium_dir).project(
        "person_id, n_reach"
    )
    reach = dict(exact.fetchall())
    errors = [
        (abs(estimate - reach[person]), reach[person])
        for person, _, estimate in estimates
    ]
    assert all(error <= max(5, 0.5 * expected) for error, expected in errors)
    assert sum(
        error <= max(2, 0.1 * expected) for error, expected in errors
    ) >= 0.99 * len(reach)
    friend_counts = collect_sorted_rows(
        edges_df.distinct().groupBy("person_id").count()
    )
    assert [row[:2] for row in estimates] == friend_counts
    assert (
        collect_sorted_rows(
            graph.estimate_two_hop_reach(edges_df.union(edges_df).repartition(5))
        )
        == estimates
    )


def test_hop_distances_follow_directed_edges_from_source(spark, configure):
    configure(BROADCAST_ROWS_SETTING, 1)
    edges = [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (5, 1), (5, 6), (0, 1), (6, 6)]
    edges_df = create_local_df(spark, edges, "person_id long, friend_id long")
    distances = graph.hop_distances(edges_df, source=1).drop("source_id")
    assert collect_sorted_rows(distances) == [
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 3),
        (6, 4),
    ]
