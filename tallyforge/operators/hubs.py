"""Two-hop paths through hubs, counted per pair of groups instead of per pair of people.

A hub has high in-degree and out-degree, so enumerating its paths is quadratic. However, the paths
from p to x through hubs depend only on which hubs p points to (``follows``) and which hubs point
to x (``known_by``). Each set is identified by a hash fingerprint, and paths are counted once for
each pair of sets that occurs. There is no limit on the number of hubs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.skew import (
    HotKey,
    fan_out_join,
    count_rows_per_key,
    salted_lookup_join,
    broadcast_or_salted_join,
)
from tallyforge.runtime import materialize, rows_per_key


@dataclass(frozen=True)
class Hubs:
    """Lookup tables for the out-neighbours of hubs.

    ``audience`` maps each neighbour to its hub set as ``(friend_id, known_by)``, and ``known``
    lists the hubs in each set as ``(known_by, hub)``.
    """

    audience: DataFrame
    known: DataFrame

    def paths(self, edges: DataFrame) -> DataFrame:
        """Return ``(follows, known_by, n_hubs)`` path counts for the annotated ``edges``."""
        followed_hubs = edges.filter("to_hub").select(
            "follows", F.col("friend_id").alias("hub")
        )
        hub_paths = fan_out_join(
            materialize(followed_hubs.distinct()), self.known, "hub"
        )
        return materialize(
            hub_paths.groupBy("follows", "known_by").agg(F.count("*").alias("n_hubs"))
        )


def mark_hubs(
    edges: DataFrame, hot_keys: list[HotKey]
) -> tuple[DataFrame, Hubs | None]:
    """Annotate deduplicated edges with ``to_hub``, ``follows`` and ``known_by``.

    ``follows`` is the person's hub set and ``known_by`` is the friend's; empty sets are null.
    ``hot_keys`` are the most skewed intermediate nodes of two-hop paths.
    """
    default_edges = edges.selectExpr(
        "*", "false AS to_hub", "NULL AS follows", "NULL AS known_by"
    )
    if not hot_keys:
        return default_edges, None
    degrees = count_rows_per_key(
        "hub", edges.toDF("person_id", "hub"), edges.toDF("hub", "friend_id")
    )
    is_hub = (F.col("output") > rows_per_key(edges.sparkSession)) & (
        F.least("left_rows", "right_rows") > 1
    )
    hubs = materialize(
        degrees.filter(is_hub).select("hub", F.lit(True).alias("to_hub"))
    )
    n_hubs = hubs.count()
    if n_hubs == 0:
        return default_edges, None

    annotated = broadcast_or_salted_join(
        edges, hubs.toDF("friend_id", "to_hub"), "friend_id", n_hubs, "left"
    )
    hub_out_edges = broadcast_or_salted_join(
        edges, hubs.select("hub").toDF("person_id"), "person_id", n_hubs
    )
    follows = _hub_fingerprints(
        annotated.filter("to_hub"), "person_id", "friend_id", "follows"
    )
    known_by = _hub_fingerprints(hub_out_edges, "friend_id", "person_id", "known_by")
    hub_set_members = (
        hub_out_edges.toDF("hub", "friend_id")
        .join(known_by, "friend_id")
        .drop("friend_id")
    )
    annotated = salted_lookup_join(
        annotated, follows, "person_id", "left", hot_person_keys(hot_keys)
    )
    annotated = salted_lookup_join(
        annotated, known_by, "friend_id", "left", hot_friend_keys(hot_keys)
    )
    annotated = annotated.fillna(False, "to_hub").select(*default_edges.columns)
    return materialize(annotated), Hubs(
        known_by, materialize(hub_set_members.distinct())
    )


def hot_friend_keys(hot_keys: list[HotKey]) -> list[HotKey]:
    """Return the hot keys for joins on ``friend_id``."""
    return [HotKey(key.value, key.left_rows) for key in hot_keys]


def hot_person_keys(hot_keys: list[HotKey]) -> list[HotKey]:
    """Return the hot keys for joins on ``person_id``."""
    return [HotKey(key.value, key.right_rows) for key in hot_keys]


def _hub_fingerprints(
    edges: DataFrame, person_col: str, hub_col: str, output_col: str
) -> DataFrame:
    """Compute a 128-bit fingerprint of each person's hub set."""
    hashes = (F.bit_xor(F.xxhash64(F.lit(salt), hub_col)) for salt in ("high", "low"))
    return materialize(
        edges.groupBy(person_col).agg(F.array(*hashes).alias(output_col))
    )
