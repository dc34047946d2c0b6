"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, 2008).

A signature is a stop word (the anchor) plus the chain of content words that follows it. Stop words
are frequent in prose but rare in menus and banners, so the signature set represents a document's
main content. The Jaccard similarity of two sets is bounded by their size ratio, so sets are
partitioned by size and compared only within the same or adjacent partitions.
"""

import base64
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.llm.frames import utf8
from tallyforge.llm.linking import JaccardLinker, find_shared_buckets
from tallyforge.llm.tasks import annotate, map_rows
from tallyforge.llm.words import HASH_MULTIPLIER, distinct, hash_words
from tallyforge.runtime import materialize

# Articles, auxiliaries, conjunctions and prepositions of English, German, French and Spanish.
COMMON_WORDS = frozenset("""
    a an and are as at be by for from in is it of on or that the this to was with
    auf das dem den der die ein eine für im ist mit nicht sich und von zu
    dans de des du en est et la le les par pas pour que qui un une
    al con del el es las los no para por se su una y
    """.split())
PUNCTUATION_TO_SPACES = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)
# Widen the partitions slightly so that rounding errors never separate a matching pair.
EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSignatures:
    """Build signatures of ``chain_length`` content words, ``spot_distance`` apart, per anchor.

    Words are lowercased and ASCII punctuation is ignored. The start of a text is also an anchor.
    If a whole text or a run of ``long_run`` words has no stop word, each of its words is an anchor.
    A text with no words is hashed as a single signature, and null is treated as empty text, so
    signature sets are never empty and identical texts always have identical fingerprints.
    """

    anchors: frozenset[str] = COMMON_WORDS
    chain_length: int = 3
    spot_distance: int = 1
    long_run: int = 16

    def fingerprint(
        self,
        docs: DataFrame,
        text_col: str = "text",
        against: Sequence[str] = (),
        floor: float = 0.05,
    ) -> DataFrame:
        """Add ``fingerprint`` (the Base64-encoded sorted signatures) and ``n_signatures``.

        For each text column ``x`` in ``against``, such as an earlier version, also add
        ``x_fingerprint`` and ``near_x``, its :func:`pruned_jaccard` similarity to ``text_col``.
        All rows and other columns are preserved; columns with the output names are overwritten.
        """
        anchors = {word.encode() for word in self.anchors}

        def compute_fingerprints(rows: Iterator[tuple]) -> Iterator[tuple]:
            for texts in rows:
                signatures, *other_sets = (
                    self._signatures(data, anchors) for data in texts
                )
                similarities = (
                    pruned_jaccard(signatures, other, floor) for other in other_sets
                )
                yield _encode_signatures(signatures), len(signatures), *map(
                    _encode_signatures, other_sets
                ), *similarities

        fields = ["fingerprint string", "n_signatures long"]
        fields += [f"{name}_fingerprint string" for name in against]
        fields += [f"near_{name} double" for name in against]
        return annotate(
            docs,
            [*map(utf8, [text_col, *against])],
            compute_fingerprints,
            ", ".join(fields),
        )

    def match(self, docs: DataFrame, threshold: float = 0.8) -> DataFrame:
        """Return ``(doc_id, n_signatures, component_id)`` for every row, regardless of its ID.

        Documents match if the Jaccard similarity of their signatures is at least ``threshold``;
        ``component_id`` is the minimum ID in the connected component. There are no false negatives:
        matching sets are at most one size partition apart and share one of their rarest signatures,
        so a per-partition inverted index of only those (prefix filtering) finds every pair.
        """
        fingerprints = materialize(
            self.fingerprint(docs.select("doc_id", "text")).drop("text")
        )
        by_fingerprint = fingerprints.groupBy(
            "fingerprint", F.col("n_signatures").alias("size")
        )
        items = by_fingerprint.agg(F.min("doc_id").alias("doc_id"))
        items = materialize(items.withColumn("item", F.monotonically_increasing_id()))

        def decode_item(item_id: int, fingerprint: str) -> Iterator[tuple]:
            signatures = decode(fingerprint).view(np.int64)
            yield item_id, len(signatures), size_partition(
                len(signatures), threshold
            ), signatures

        schema = "item long, size long, part long, signatures array<long>"
        entries = map_rows(items.select("item", "fingerprint"), decode_item, schema)
        entries = entries.select(
            "item", "size", "part", F.explode("signatures").alias("signature")
        )
        shared_signatures = materialize(
            entries.groupBy("signature").count().filter("count > 1")
        )
        frequency_window = Window.partitionBy("item").orderBy(
            F.desc("count"), "signature"
        )
        ranked = entries.join(shared_signatures, "signature").withColumn(
            "n", F.rank().over(frequency_window)
        )
        prefix_entries = ranked.filter(
            F.col("n") >= F.col("size") * (threshold - EPSILON)
        )
        prefix_entries = prefix_entries.withColumn(
            "part", F.explode(F.array("part", F.col("part") + 1))
        )
        bucketed = prefix_entries.select(
            "item", "size", F.xxhash64("signature", "part").alias("bucket")
        )
        candidates = (
            find_shared_buckets(materialize(bucketed))
            .select("group", "item", "size")
            .distinct()
        )

        payloads = items.select("item", F.col("fingerprint").alias("payload"))
        components = JaccardLinker(decode, threshold).classes(
            items, materialize(candidates), payloads
        )
        labelled = fingerprints.join(
            components.select("fingerprint", "component_id"), "fingerprint"
        )
        return labelled.select("doc_id", "n_signatures", "component_id")

    def _signatures(self, text: bytes, anchors: set[bytes]) -> np.ndarray:
        words = (
            text.decode(errors="replace")
            .lower()
            .encode()
            .translate(PUNCTUATION_TO_SPACES)
            .split()
        )
        if not words:
            return hash_words([text])
        hashes = hash_words(words)
        is_stop_word = np.fromiter(map(anchors.__contains__, words), bool, len(words))
        run_ids = np.cumsum(is_stop_word)
        run_lengths = np.bincount(run_ids[~is_stop_word], minlength=run_ids[-1] + 1)
        is_anchor = (
            is_stop_word | (run_lengths >= min(self.long_run, len(words)))[run_ids]
        )
        # Append a zero sentinel for chains that extend past the last content word.
        content_hashes = np.append(hashes[~is_stop_word], np.uint64(0))
        base_indices = np.append(np.cumsum(~is_stop_word)[is_anchor], 0) - 1
        signatures = np.append(hashes[is_anchor], np.uint64(1))
        for step in range(1, self.chain_length + 1):
            next_hashes = content_hashes.take(
                base_indices + step * self.spot_distance, mode="clip"
            )
            signatures = signatures * HASH_MULTIPLIER + next_hashes
        return distinct(signatures)


def size_partition(size: int, threshold: float) -> int:
    """Return the partition index for a set of the given size.

    Sets two or more partitions apart cannot reach a Jaccard similarity of ``threshold``.
    """
    return int(math.log(size) / (EPSILON - math.log(threshold))) if threshold else 0


def pruned_jaccard(left: np.ndarray, right: np.ndarray, floor: float) -> float:
    """Return the Jaccard similarity, or 0 if the size partitions show it is below ``floor``."""
    if abs(size_partition(len(left), floor) - size_partition(len(right), floor)) > 1:
        return 0.0
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return intersection_size / (len(left) + len(right) - intersection_size)


def decode(fingerprint: str) -> np.ndarray:
    """Decode a Base64 fingerprint into an array of signatures."""
    return np.frombuffer(base64.b64decode(fingerprint), "<u8")


def _encode_signatures(signatures: np.ndarray) -> str:
    return base64.b64encode(signatures.astype("<u8", copy=False).tobytes()).decode()
