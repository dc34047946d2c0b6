"""Near-duplicate detection by chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Identical shingle sets are deduplicated first. The remaining sets are partitioned by several
independent random trees: each node selects ``1 / threshold`` MinHash functions on average and,
for each function, routes its sets to the child keyed by their MinHash value. The collision
probability of two sets at each step equals their Jaccard similarity. A node becomes a leaf once
it is small, or so dense that splitting no longer shrinks it. Its sets are then compared exactly.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyforge.llm.frames import (
    prepare_join_lookup,
    null_safe_join,
    utf8,
    deduplicate_by_key,
)
from tallyforge.llm.linking import BLOCK_ELEMENTS, JaccardLinker, find_shared_buckets
from tallyforge.llm.tasks import map_rows
from tallyforge.llm.words import distinct, hash_ngrams, hash_text_words
from tallyforge.runtime import materialize

NUM_MINHASHES = 128
PERMUTATIONS = (
    np.random.default_rng(0).integers(1 << 32, size=(NUM_MINHASHES, 1), dtype=np.uint32)
    | 1
)
SHINGLE_BATCH_SIZE = 2048

# Computing node sizes requires a shuffle, so it is done only once per this many levels.
LEVELS_PER_PASS = 4
MAX_DEPTH = 12

SKETCH_SCHEMA = (
    "doc_id long, text_hash long, size long, digest binary, tokens array<short>"
)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    leaf_size: int = 256,
    block_elements: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept, text_hash)`` for every row of ``docs``.

    Texts are linked if the Jaccard similarity of their :func:`shingle_set` is at least
    ``threshold``. ``component_id`` is the minimum ID in the connected component, and that
    document is kept. Every link is verified on the full sets. ``recall`` is the probability of
    finding a worst-case pair: one exactly at the threshold that descends to the maximum depth.

    A null text, or one without words, has no shingles and is never linked. Rows are distinguished
    by their text, so IDs need not be unique; duplicate rows get the same result. A null ID labels
    a component only if it contains no other ID. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    to_shingles = partial(shingle_set, shingle_words=shingle_words)
    key_cols = [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]
    texts = docs.select(*key_cols, utf8("text").alias("payload"))

    def compute_sketch(
        doc_id: int | None, text_hash: int, text: bytes
    ) -> Iterator[tuple]:
        shingles = to_shingles(text)
        digest = xxh3_128_digest(shingles.tobytes())
        yield doc_id, text_hash, len(shingles), digest, _minhash_signature(shingles)

    sketches = materialize(map_rows(texts, compute_sketch, SKETCH_SCHEMA))
    identical_sets = sketches.filter("size > 0").groupBy("digest", "size", "tokens")
    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash"))
    items = identical_sets.agg(representative.alias("least"))
    item_id = F.monotonically_increasing_id().alias("item")
    items = materialize(
        items.select(item_id, "*", "least.doc_id", "least.text_hash").drop("least")
    )

    members = _build_leaf_groups(
        items, threshold, required_tree_count(threshold, recall), leaf_size
    )
    candidates = items.join(members.select("item").distinct(), "item")
    candidates = prepare_join_lookup(candidates.select("item", "doc_id", "text_hash"))
    payloads = null_safe_join(texts, candidates, ["doc_id", "text_hash"]).select(
        "item", "payload"
    )
    linker = JaccardLinker(to_shingles, threshold, block_elements)
    clusters = linker.classes(items, members, materialize(payloads.distinct()))

    clustered_docs = sketches.join(
        clusters.select("digest", "component_id"), "digest", "left"
    )
    component_id = F.coalesce("component_id", "doc_id")
    return clustered_docs.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, deduplicated and with all columns."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    duplicates = find_near_duplicates(docs, **options).filter("NOT kept")
    duplicates = prepare_join_lookup(duplicates.select("doc_id", "text_hash"))
    join_conditions = [
        docs.doc_id.eqNullSafe(duplicates.doc_id),
        F.xxhash64(docs.text) == duplicates.text_hash,
    ]
    return docs.join(duplicates, join_conditions, "left_anti")


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return distinct word n-gram hashes. Fewer than ``shingle_words`` words form one shingle."""
    words = hash_text_words(text)
    return distinct(hash_ngrams(words, min(shingle_words, max(len(words), 1))))


def required_tree_count(threshold: float, recall: float) -> int:
    """Return the number of trees that achieves ``recall`` at full depth for a threshold pair."""
    min_children, extra_child_prob = divmod(1 / threshold, 1)
    collision_prob = 1.0
    for _ in range(MAX_DEPTH):
        miss_prob = 1 - threshold * collision_prob
        collision_prob = 1 - miss_prob**min_children * (
            1 - extra_child_prob + extra_child_prob * miss_prob
        )
    return (
        1
        if collision_prob >= recall
        else math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
    )


def _minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature, keeping 16 bits of the minimum under each permutation."""
    values = (shingles >> 32).astype(np.uint32) | 1
    minima = np.full(NUM_MINHASHES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), SHINGLE_BATCH_SIZE):
        permuted = PERMUTATIONS * values[start : start + SHINGLE_BATCH_SIZE]
        np.minimum(minima, permuted.min(axis=1), out=minima)
    return (minima >> 1).astype(np.int16)


def _build_leaf_groups(
    items: DataFrame, threshold: float, trees: int, leaf_size: int
) -> DataFrame:
    """Return distinct ``(group, item, size)`` rows for all leaves that contain multiple sets."""
    roots = F.explode(F.sequence(F.lit(1), F.lit(trees))).alias("bucket")
    nodes = items.select(
        "item", "size", "tokens", roots, F.lit(math.inf).alias("crowd_above")
    )
    is_dense = F.col("crowd") >= F.col("crowd_above") * threshold**LEVELS_PER_PASS
    is_leaf = (F.col("crowd") <= leaf_size) | is_dense
    leaves = []
    for depth in range(LEVELS_PER_PASS, MAX_DEPTH + 1, LEVELS_PER_PASS):
        for _ in range(LEVELS_PER_PASS):
            nodes = _split_nodes(nodes, threshold)
        nodes = find_shared_buckets(nodes.drop("tokens"))
        if depth == MAX_DEPTH or not nodes.filter(~is_leaf).count():
            leaves.append(nodes)
            break
        leaves.append(nodes.filter(is_leaf))
        oversized = nodes.filter(~is_leaf).select(
            "item", "bucket", F.col("crowd").alias("crowd_above")
        )
        nodes = oversized.join(items.select("item", "size", "tokens"), "item")
    all_leaves = reduce(lambda left, right: left.unionByName(right), leaves)
    return materialize(all_leaves.select("group", "item", "size").distinct())


def _split_nodes(nodes: DataFrame, threshold: float) -> DataFrame:
    """Route each set to its child nodes. A node's hash functions depend only on its path."""
    uniform = F.pmod(F.xxhash64("bucket"), 1 << 20) / (1 << 20)
    choices = F.sequence(F.lit(1), F.floor(uniform + 1 / threshold).cast("int"))
    minhash = F.col("tokens")[F.pmod(F.hash("bucket", "choice"), NUM_MINHASHES)]
    exploded = nodes.withColumn("choice", F.explode(choices))
    return exploded.withColumn("bucket", F.xxhash64("bucket", "choice", minhash)).drop(
        "choice"
    )
