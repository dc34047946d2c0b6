"""Jaccard set similarity self-join over ``(set, member)`` rows, without comparing all pairs.

Candidates come from prefix filtering (Bayardo et al., 2007). With members ordered by ascending
frequency, sufficiently similar sets must have overlapping prefixes. Frequent members are therefore
rarely used as join keys, and small sets with only frequent members are joined on member pairs.
Candidates must also pass a size filter and a bitmap filter (Sandes et al., 2020) before their
overlap is counted exactly. Large sets are never collected into arrays.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.ranking import group_sizes, top_k, top_k_per_group
from tallyforge.operators.skew import (
    HotKey,
    fan_out_join,
    find_hot_keys,
    salted_lookup_join,
    selective_join,
)
from tallyforge.runtime import materialize, rows_per_key, run_concurrently

BITMAP_WORDS = 4
MIN_HASHES = 12

# LSH bands used to find seed pairs, as (start, length) slices of the MinHash signature.
SEED_BANDS = ((1, 1), (2, 1), (3, 2), (5, 2), (7, 2), (9, 4))
SEEDS_PER_RANK = 30

# Members are ordered by ``grade``: a logarithmic frequency bucket, subdivided by hash.
CLASSES_PER_DOUBLING = 8
GRADES_PER_CLASS = 64

# Sets of up to this size may be joined on pairs of members.
MAX_PAIRED_SIZE = 32

# Initial threshold of the top-k search, and the factor by which it decays per iteration.
FIRST_THRESHOLD, THRESHOLD_STEP = 0.5, 0.7

# Filters relax the threshold by this margin, so that rounding errors cannot drop a valid pair.
FLOAT_MARGIN = 1e-9


@dataclass(frozen=True)
class _Sets:
    """``(set_id, member, size, uses, grade)`` rows for sets with at least ``min_size`` members."""

    rows: DataFrame
    hot_sets: list[HotKey]
    min_size: int


def top_jaccard_pairs(
    memberships: DataFrame,
    min_size: int = 1,
    k: int = 10,
    *,
    both_directions: bool = False,
) -> DataFrame:
    """Return the exact top ``k`` pairs as ``(rank, set_a, set_b, n_shared, n_union, jaccard)``.

    ``memberships`` must hold distinct, non-null rows of two columns: set and member. Each pair
    appears once, with ``set_a < set_b``, unless ``both_directions`` also ranks the reversed pair.
    Ties go to the lowest ids. MinHash LSH generates seed pairs, whose k-th best score is a lower
    bound. Exact searches lower their threshold towards it until the top k pairs are confirmed.
    """
    sets = _prepare_sets(memberships, min_size)
    # Sets sharing a fingerprint score equally against any other, so only the lowest ids can rank.
    profiles = materialize(
        top_k_per_group(_build_profiles(sets), "fingerprint", k + 1, "set_id")
    )
    seeds = _verify_candidates(sets, _seed_pairs(profiles, SEEDS_PER_RANK * k))
    pairs = _top_k_candidate_pairs(sets, profiles, _kth_highest_jaccard(seeds, k), k)
    if both_directions:
        directions = F.stack(F.lit(2), "set_a", "set_b", "set_b", "set_a")
        pairs = pairs.select(directions.alias("set_a", "set_b"), *pairs.columns[2:])
    return top_k(pairs, k, F.desc("jaccard"), "set_a", "set_b")


def find_similar_pairs(
    memberships: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return ``(set_a, set_b, n_shared, n_union, jaccard)`` for pairs at or above ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must lie in (0, 1], not at {threshold}")
    sets = _prepare_sets(memberships, min_size)
    pairs = _verify_candidates(
        sets, _generate_candidate_pairs(sets, _build_profiles(sets), threshold)
    )
    return pairs.filter(F.col("jaccard") >= threshold)


def _top_k_candidate_pairs(
    sets: _Sets, profiles: DataFrame, floor: float | None, k: int
) -> DataFrame:
    """Return scored pairs that include the top ``k``, given an optional lower bound ``floor``."""
    threshold = FIRST_THRESHOLD
    if floor is None or floor < threshold:
        max_size, total_overlap = sets.rows.agg(
            F.max("size"), F.sum(F.col("uses") - 1.0)
        ).first()
        # Any two overlapping sets have a Jaccard index above this fallback bound.
        floor = floor or 1 / (2 * (max_size or 1))
        if (total_overlap or 0) <= rows_per_key(profiles.sparkSession):
            threshold = floor
    while threshold * math.sqrt(THRESHOLD_STEP) > floor:
        pairs = materialize(
            _verify_candidates(
                sets, _generate_candidate_pairs(sets, profiles, threshold)
            )
        )
        floor = max(floor, _kth_highest_jaccard(pairs, k) or 0)
        if floor >= threshold:
            return pairs
        threshold *= THRESHOLD_STEP
    return _verify_candidates(sets, _generate_candidate_pairs(sets, profiles, floor))


def _kth_highest_jaccard(pairs: DataFrame, k: int) -> float | None:
    top_pairs = pairs.orderBy(F.desc("jaccard")).take(k)
    return top_pairs[-1].jaccard if len(top_pairs) == k else None


def _prepare_sets(memberships: DataFrame, min_size: int) -> _Sets:
    rows = materialize(memberships.toDF("set_id", "member"))
    hot_sets, hot_members = run_concurrently(
        rows.sparkSession,
        lambda: find_hot_keys("set_id", rows),
        lambda: find_hot_keys("member", rows),
    )
    set_sizes = group_sizes(rows, "set_id", "size").filter(F.col("size") >= min_size)
    eligible = salted_lookup_join(rows, set_sizes, "set_id", hot=hot_sets)
    member_counts = group_sizes(eligible, "member", "uses")
    frequency_bucket = F.floor(F.log2("uses") * CLASSES_PER_DOUBLING)
    grade = frequency_bucket * GRADES_PER_CLASS + F.pmod(
        _salted_member_hash("grade"), F.lit(GRADES_PER_CLASS)
    )
    graded = salted_lookup_join(
        eligible, member_counts, "member", hot=hot_members
    ).withColumn("grade", grade)
    return _Sets(materialize(graded), hot_sets, min_size)


def _salted_member_hash(salt: str) -> Column:
    return F.xxhash64(F.lit(salt), "member")


def _build_profiles(sets: _Sets) -> DataFrame:
    """Build a fixed-size summary of each set: ``profile``, ``min_hashes`` and ``fingerprint``.

    The fingerprint covers the set's size and the members that also occur in another set.
    """
    bit_index = F.pmod(_salted_member_hash("bitmap"), F.lit(64 * BITMAP_WORDS)).cast(
        "int"
    )
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    word_conditions = [F.floor(bit_index / 64) == word for word in range(BITMAP_WORDS)]
    bitmap = F.array(
        *(
            F.bit_xor(F.when(in_word, bit_mask).otherwise(0))
            for in_word in word_conditions
        )
    )
    digests = [
        F.bit_xor(F.when(F.col("uses") > 1, _salted_member_hash(salt)))
        for salt in ("high", "low")
    ]
    return sets.rows.groupBy("set_id", "size").agg(
        F.struct("size", "set_id", bitmap.alias("bitmap")).alias("profile"),
        F.array(
            *(F.min(_salted_member_hash(f"min {i}")) for i in range(MIN_HASHES))
        ).alias("min_hashes"),
        F.array("size", *digests).alias("fingerprint"),
    )


def _jaccard_upper_bound(a: Column, b: Column) -> Column:
    """Return an upper bound on the Jaccard index of two sets, given their profiles.

    Each bit in which the bitmaps differ implies at least one member in the symmetric difference.
    """
    xor_words = (a["bitmap"][i].bitwiseXOR(b["bitmap"][i]) for i in range(BITMAP_WORDS))
    min_difference = F.greatest(
        sum(F.bit_count(word) for word in xor_words), F.abs(a["size"] - b["size"])
    )
    total_size = a["size"] + b["size"]
    return (total_size - min_difference) / (total_size + min_difference)


def _pair_columns(small: Column, large: Column) -> list[Column]:
    return [
        small["set_id"].alias("small_id"),
        small["size"].alias("small_size"),
        large["set_id"].alias("large_id"),
        large["size"].alias("large_size"),
    ]


def _seed_pairs(profiles: DataFrame, n_pairs: int) -> DataFrame:
    """Return the top ``n_pairs`` by estimated similarity, taking one pair per MinHash bucket."""
    bands = F.array(*(F.xxhash64(F.slice("min_hashes", *band)) for band in SEED_BANDS))
    entry = F.struct("profile", "min_hashes")
    candidates = (
        profiles.select(F.explode(bands).alias("bucket"), entry.alias("entry"))
        .groupBy("bucket")
        .agg(F.min("entry").alias("small"), F.max("entry").alias("large"))
        .filter(F.col("small.profile.set_id") != F.col("large.profile.set_id"))
    )
    small = F.col("small.profile")
    large = F.col("large.profile")
    minhash_similarity = (
        F.size(F.array_intersect("small.min_hashes", "large.min_hashes")) / MIN_HASHES
    )
    estimated_jaccard = F.least(
        minhash_similarity, _jaccard_upper_bound(small, large)
    ).alias("promise")
    pairs = candidates.select(
        *_pair_columns(small, large), estimated_jaccard
    ).distinct()
    return (
        pairs.orderBy(F.desc("promise"), "small_id", "large_id")
        .limit(n_pairs)
        .drop("promise")
    )


def _prefix_extension_ratio(threshold: float) -> float:
    """Return the fraction of a set added to its minimum prefix length, at most about 5%.

    Large sets must then share many prefix members rather than one, which prunes chance matches.
    The fraction shrinks at high thresholds, where prefixes are short.
    """
    return threshold * (1.01 - threshold) / 5


def _generate_candidate_pairs(
    sets: _Sets, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs of sets in ``profiles`` whose Jaccard index may reach ``threshold``.

    At Jaccard index t, the overlap covers at least t of the larger set and 2t/(1+t) of the smaller,
    so each prefix can omit that fraction of its most frequent members. Prefixes extended by a
    fraction s overlap by at least s times the size of the larger set. Prefixes extended by one
    member both contain the first two shared members, and if the first is hot, so is the second.
    """
    t = max(threshold - FLOAT_MARGIN, 0.0)
    extension_ratio = _prefix_extension_ratio(threshold)
    size = F.col("size")
    grade = F.col("grade")
    hot_frequency = math.sqrt(rows_per_key(profiles.sparkSession))
    is_hot = (
        grade
        >= math.floor(math.log2(hot_frequency) * CLASSES_PER_DOUBLING)
        * GRADES_PER_CLASS
    )

    def grade_percentile(fraction: float) -> Column:
        return F.expr(
            f"percentile_disc({min(fraction, 1.0)}D) WITHIN GROUP (ORDER BY grade)"
        )

    hot_members = F.when(
        is_hot & (size <= MAX_PAIRED_SIZE), F.struct("grade", "member")
    )
    prefix_cutoffs = sets.rows.groupBy("set_id").agg(
        grade_percentile(1 - t + extension_ratio).alias("cut_as_large"),
        grade_percentile((1 - t) / (1 + t) + extension_ratio).alias("cut_as_small"),
        F.sort_array(F.collect_list(hot_members), asc=False)["member"].alias("hottest"),
    )
    summaries = materialize(
        profiles.select("set_id", "profile").join(prefix_cutoffs, "set_id")
    )
    shared_members = sets.rows.filter(F.col("uses") > 1)
    member_keys = salted_lookup_join(
        shared_members, summaries.drop("hottest"), "set_id", hot=sets.hot_sets
    ).select(
        F.xxhash64("member").alias("key"),
        "profile",
        (grade <= F.col("cut_as_small")).alias("as_small"),
        (
            (grade <= F.col("cut_as_large")) & ~(is_hot & _requires_pair_keys(size, t))
        ).alias("as_large"),
    )

    pair_keys = _build_pair_keys(summaries, t, sets.min_size)
    join_keys = materialize(member_keys.union(pair_keys).filter("as_small OR as_large"))
    small_set_keys = join_keys.filter("as_small").select(
        "key", F.col("profile").alias("small")
    )
    large_set_keys = join_keys.filter("as_large").select(
        "key", F.col("profile").alias("large")
    )
    small = F.col("small")
    large = F.col("large")
    large_size = F.col("large_size")
    return (
        fan_out_join(large_set_keys, small_set_keys, "key")
        .filter((small < large) & (_jaccard_upper_bound(small, large) >= t))
        .groupBy(*_pair_columns(small, large))
        .count()
        .filter(
            (F.col("count") >= extension_ratio * large_size)
            | _requires_pair_keys(large_size, t)
        )
        .drop("count")
    )


def _requires_pair_keys(size: Column, threshold: float) -> Column:
    """Check whether a set is small enough for pair keys and needs two shared members to match."""
    return (size <= MAX_PAIRED_SIZE) & (size * threshold > 1)


def _build_pair_keys(
    summaries: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return ``(key, profile, as_small, as_large)`` for hot member pairs that may start an overlap."""
    size = F.col("profile.size")
    position = F.col("place")
    second_members = summaries.select(
        "*", F.posexplode("hottest").alias("place", "second")
    )
    first_members = F.explode(F.slice("hottest", position + 2, MAX_PAIRED_SIZE))
    # Besides these two, only members after the second in frequency order can be shared.
    max_overlap = position + 2
    member_pairs = second_members.filter(max_overlap >= threshold * size).withColumn(
        "first", first_members
    )
    return member_pairs.select(
        F.xxhash64("first", "second"),
        "profile",
        max_overlap >= threshold / (1 + threshold) * (size + size),
        (max_overlap >= threshold / (1 + threshold) * (size + min_size))
        & _requires_pair_keys(size, threshold),
    )


def _verify_candidates(sets: _Sets, pairs: DataFrame) -> DataFrame:
    """Compute each pair's exact Jaccard index by counting the members that occur in both sets."""
    exploded_pairs = pairs.withColumn(
        "set_id", F.explode(F.array("small_id", "large_id"))
    )
    overlaps = (
        selective_join(sets.rows.select("set_id", "member"), exploded_pairs, "set_id")
        .groupBy(*pairs.columns, "member")
        .count()
        .filter(F.col("count") == 2)
        .groupBy(*pairs.columns)
        .agg(F.count("*").alias("n_shared"))
    )
    n_union = F.col("small_size") + F.col("large_size") - F.col("n_shared")
    return overlaps.select(
        F.least("small_id", "large_id").alias("set_a"),
        F.greatest("small_id", "large_id").alias("set_b"),
        "n_shared",
        n_union.alias("n_union"),
        (F.col("n_shared") / n_union).alias("jaccard"),
    )
