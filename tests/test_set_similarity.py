"""Tests comparing the filtered set similarity search with a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from tallyforge.operators import set_similarity
from tallyforge.operators.set_similarity import find_similar_pairs, top_jaccard_pairs
from tallyforge.plans import social, social_sql
from tallyforge.runtime import ROWS_PER_KEY_SETTING
from tallyforge.sources.local import create_local_df
from tests.support import collect_sorted_rows, run_sql, write_tables


def random_sets(seed, sizes=(1, 3, 8, 20, 400), variants=9):
    """Generate clusters of near-duplicate sets that share a few high-frequency members."""
    rng, sets = random.Random(seed), []
    for size in sizes * 2:
        base_members = rng.sample(range(3 * size + 30), size)
        for _ in range(variants):
            keep_probability = rng.uniform(0.45, 1.05)
            members = {
                member for member in base_members if rng.random() < keep_probability
            }
            sets.append(members | {-rng.randint(1, 3), rng.randrange(60)})
    rng.shuffle(sets)
    return dict(enumerate(sets))


def make_memberships_df(spark, sets):
    rows = [(key, member) for key, members in sets.items() for member in members]
    return create_local_df(spark, rows, "post long, person long")


def brute_force_pairs(sets, min_size=1):
    keys = sorted(key for key in sets if len(sets[key]) >= min_size)
    pairs = combinations(keys, 2)
    sizes = ((a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in pairs)
    scored = [
        (a, b, overlap, union, overlap / union)
        for a, b, overlap, union in sizes
        if overlap
    ]
    return sorted(scored, key=lambda pair: (-pair[4], pair))


@pytest.mark.parametrize(
    ("seed", "min_size", "k"), [(1, 1, 10), (2, 13, 3), (3, 5, 400)]
)
def test_top_pairs_are_exact(spark, configure, seed, min_size, k):
    configure(ROWS_PER_KEY_SETTING, 200)
    sets = random_sets(seed)
    expected = [
        (rank, *pair)
        for rank, pair in enumerate(brute_force_pairs(sets, min_size)[:k], start=1)
    ]
    assert (
        collect_sorted_rows(
            top_jaccard_pairs(make_memberships_df(spark, sets), min_size, k)
        )
        == expected
    )


def test_pairs_can_be_ranked_in_both_directions(spark):
    sets = {1: range(1, 14), 2: range(2, 15), 3: range(1, 13)}
    pairs = top_jaccard_pairs(
        make_memberships_df(spark, sets), 13, both_directions=True
    )
    assert collect_sorted_rows(pairs) == [
        (1, 1, 2, 12, 14, 12 / 14),
        (2, 2, 1, 12, 14, 12 / 14),
    ]


@pytest.mark.parametrize("threshold", [0.1, 0.4, 2 / 3, 1.0])
def test_threshold_search_is_exact(spark, threshold):
    sets = random_sets(4)
    sets[1000] = sets[0]
    expected = sorted(pair for pair in brute_force_pairs(sets) if pair[4] >= threshold)
    assert (
        collect_sorted_rows(
            find_similar_pairs(make_memberships_df(spark, sets), threshold)
        )
        == expected
    )


@pytest.mark.parametrize("threshold", [0.15, 0.4, 0.7])
def test_join_on_hot_member_pairs_is_exact(spark, configure, threshold):
    configure(ROWS_PER_KEY_SETTING, 3000)
    rng = random.Random(5)
    sets = {
        n: {int(60 * rng.random() ** 3) for _ in range(1 + n % 70)} for n in range(280)
    }
    expected = sorted(pair for pair in brute_force_pairs(sets) if pair[4] >= threshold)
    assert (
        collect_sorted_rows(
            find_similar_pairs(make_memberships_df(spark, sets), threshold)
        )
        == expected
    )


def test_similar_posts_includes_large_sets_at_exact_threshold(spark, tmp_path):
    likers_by_post = [
        [*range(400), *range(1000 + 300 * post, 1300 + 300 * post)] for post in range(5)
    ]
    likes = [
        (2_000_000 + person, post)
        for post in range(5)
        for person in likers_by_post[post]
    ]
    empty_tables = [
        "post_creators",
        "comment_creators",
        "comment_replies",
        "person_knows",
    ]
    folder = write_tables(
        tmp_path, person_likes=likes, **dict.fromkeys(empty_tables, ())
    )
    actual = collect_sorted_rows(social.approx_similar_posts(spark, folder))
    assert actual == [(*pair, 0.4) for pair in combinations(range(5), 2)]


def test_similar_posts_match_reference_sql(spark, small_dir):
    expected = sorted(run_sql(social_sql.ALL_SIMILAR_POSTS, small_dir).fetchall())
    assert (
        collect_sorted_rows(social.approx_similar_posts(spark, small_dir))
        == expected
        != []
    )


def test_candidate_pairs_are_pruned_with_low_cardinality_members(spark, monkeypatch):
    join_counts = []
    original_join = set_similarity.fan_out_join

    def join_spy(*args):
        join_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(set_similarity, "fan_out_join", join_spy)
    rng = random.Random(6)
    sets = {post: set(rng.sample(range(200), 13)) for post in range(8000)}
    result = top_jaccard_pairs(make_memberships_df(spark, sets), 13).select(
        "rank", "set_a", "set_b"
    )
    incidence = np.array(
        [[person in sets[post] for person in range(200)] for post in sets], "f4"
    )
    overlaps = np.triu(incidence @ incidence.T, 1)
    top_pairs = sorted(
        np.argwhere(overlaps >= 7).tolist(), key=lambda pair: -overlaps[*pair]
    )[:10]
    assert collect_sorted_rows(result) == [
        (rank, *pair) for rank, pair in enumerate(top_pairs, start=1)
    ]
    assert sum(join_counts) < 10_000_000


def test_member_shared_by_all_sets_does_not_cause_cross_join(spark):
    memberships = spark.range(60_000).selectExpr(
        "id", "explode(array(-1, 2 * id, 2 * id + 1))"
    )
    expected = [(rank, 0, rank, 1, 5, 0.2) for rank in (1, 2, 3)]
    assert collect_sorted_rows(top_jaccard_pairs(memberships, k=3)) == expected


def test_threshold_must_be_positive(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_pairs(make_memberships_df(spark, {}), 0.0)
