"""Seeding, chaining and alignment of hashed word sequences, one document at a time."""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from tallyforge.llm.words import hash_ngrams, run_starts

POSITION_MASK = np.uint64((1 << 32) - 1)
# X-drop threshold: stop extending once the score trails the best by the cost of this many edits.
DROP_EDITS = 6

Anchor = tuple[int, int]


class Alignment(NamedTuple):
    """A word span ``[start, end)`` and the matching span in the source."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class PrefixMaxTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int, floor: tuple) -> None:
        self._nodes = [floor] * (size + 1)

    def enter(self, index: int, value: tuple) -> None:
        """Update the maximum at ``index`` with ``value``."""
        node = index + 1
        while node < len(self._nodes) and self._nodes[node] < value:
            self._nodes[node] = value
            node += node & -node

    def before(self, index: int) -> tuple:
        """Return the maximum value strictly before ``index``, or ``floor`` if there is none."""
        best = self._nodes[0]
        while index:
            best = max(best, self._nodes[index])
            index &= index - 1
        return best


def minimizers(
    words: np.ndarray, seed_words: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of the minimum k-mer in each sliding ``window`` of k-mers.

    Texts that share ``seed_words + window - 1`` consecutive words therefore share a seed. In a
    run of identical k-mers, two are kept per window.
    """
    kmers = hash_ngrams(words, seed_words)
    minima = (kmers & ~POSITION_MASK) | np.arange(len(kmers), dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    positions = (minima[run_starts(minima)] & POSITION_MASK).astype(np.int32)
    positions = positions[
        run_starts(kmers[positions]) | run_starts(2 * positions // window)
    ]
    return positions, kmers[positions].view(np.int64)


def collinear_chains(anchors: Sequence[Anchor], max_gap: int) -> Iterator[list[Anchor]]:
    """Split ``(position, source position)`` anchors, sorted by position, into top-scoring chains.

    Positions in a chain increase in both texts. A chain scores 1 per anchor, minus a linear gap
    penalty scaled so that a gap of ``max_gap`` words in both texts costs exactly 1. The penalty
    is a difference of per-anchor terms, so the best predecessor is a prefix maximum over source
    positions, and chaining n anchors takes O(n log n) time.
    """
    source_ranks = {
        source: i for i, source in enumerate(sorted({source for _, source in anchors}))
    }
    tree = PrefixMaxTree(len(source_ranks), (0.0, -1))
    scores, predecessors = [], []
    for i, (position, source) in enumerate(anchors):
        position_cost = (position + source) / (2 * max_gap)
        prefix_max, predecessor = tree.before(source_ranks[source])
        scores.append(1 + max(prefix_max - position_cost, 0))
        predecessors.append(predecessor if prefix_max > position_cost else -1)
        tree.enter(source_ranks[source], (scores[i] + position_cost, i))

    unassigned = set(range(len(anchors)))
    for i in sorted(unassigned, key=scores.__getitem__, reverse=True):
        chain = []
        while i in unassigned and (
            not chain or _anchor_distance(anchors[i], chain[-1]) <= max_gap
        ):
            unassigned.remove(i)
            chain.append(anchors[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]


def align_chain(
    words: list[int],
    source: list[int],
    chain: Sequence[Anchor],
    min_words: int,
    min_identity: float,
    stops: set[Anchor] | None = None,
) -> list[Alignment]:
    """Return a chain's aligned segments that belong to a passage of at least ``min_words``.

    Each anchor not yet covered is extended in both directions. Adjacent segments are merged into
    one passage as long as it meets ``min_identity``, counting the words between them as edits.
    Positions where an extension runs out of words in either text are added to ``stops``.
    """
    edit_cost = 1 / (1 - min_identity)
    passages = []
    covered_end = 0
    extend = partial(
        _extend_alignment, words, source, edit_cost, set() if stops is None else stops
    )
    for position, origin in chain:
        if position < covered_end:
            continue
        left = extend(position - 1, origin - 1, -1, position - covered_end)
        right = extend(position, origin, 1, len(words) - position)
        covered_end = position + right[0]
        segment = Alignment(
            position - left[0],
            covered_end,
            origin - left[1],
            origin + right[1],
            left[2] + right[2],
        )
        merged = _merge_alignments(passages[-1][0], segment) if passages else None
        if merged and merged.edits * edit_cost <= merged.end - merged.start:
            passages[-1][0] = merged
            passages[-1][1].append(segment)
        else:
            passages.append([segment, [segment]])
    long_passages = (
        segments
        for _, segments in passages
        if sum(s.end - s.start for s in segments) >= min_words
    )
    return [segment for segments in long_passages for segment in segments]


def _anchor_distance(earlier: Anchor, later: Anchor) -> int:
    return max(later[0] - earlier[0], later[1] - earlier[1])


def _merge_alignments(first: Alignment, second: Alignment) -> Alignment:
    gap = max(second.start - first.end, abs(second.source_start - first.source_end))
    edits = first.edits + gap + second.edits
    return first._replace(end=second.end, source_end=second.source_end, edits=edits)


def _extend_alignment(
    words: list[int],
    source: list[int],
    edit_cost: float,
    stops: set[Anchor],
    at: int,
    origin: int,
    way: int,
    room: int,
) -> tuple[int, int, int]:
    """Return the ``(words, source words, edits)`` counts of the best-scoring extension.

    The extension starts at ``words[at]`` and ``source[origin]``, and covers at most ``room``
    words in direction ``way`` (1 or -1). Each wavefront holds the furthest offset reached on
    every diagonal with one more edit (Ukkonen, 1985). Diagonals that fall too far below the best
    score are pruned.
    """
    source_remaining = len(source) - origin if way > 0 else origin + 1
    best_score = 0.0
    best = (0, 0, 0)
    wavefront = {0: 0}
    edits = 0
    while wavefront:
        next_wavefront = {}
        for diagonal, offset in wavefront.items():
            limit = min(room, source_remaining - diagonal)
            if offset > limit:
                continue
            source_pos = origin + way * diagonal
            while (
                offset < limit
                and words[at + way * offset] == source[source_pos + way * offset]
            ):
                offset += 1
            if offset == limit:
                stops.add((at + way * offset, source_pos + way * offset))
            score = offset + min(diagonal, 0) - edit_cost * edits
            if score > best_score:
                best_score = score
                best = (offset, offset + diagonal, edits)
            if not edits:
                lookahead_args = (
                    at + way * offset,
                    origin + way * offset,
                    way,
                    limit - offset,
                )
                if _should_prune_extension(words, source, edit_cost, *lookahead_args):
                    return best
            if score > best_score - DROP_EDITS * edit_cost:
                for shift, step in ((0, 1), (-1, 1), (1, 0)):
                    if next_wavefront.get(diagonal + shift, -1) < offset + step:
                        next_wavefront[diagonal + shift] = offset + step
        wavefront, edits = next_wavefront, edits + 1
    return best


def _should_prune_extension(
    words: list[int],
    source: list[int],
    edit_cost: float,
    at: int,
    origin: int,
    way: int,
    room: int,
) -> bool:
    """Return whether every diagonal after a mismatch is certain to be pruned without a better score.

    An edit lowers the score by at least ``edit_cost - 1``. If the lookahead windows share no more
    words than that, no path recovers even one edit, and all are pruned within ``lookahead`` words.
    """
    min_penalty = edit_cost - 1
    lookahead = int(DROP_EDITS * edit_cost / min_penalty + min_penalty) + 3
    if room <= lookahead:
        return False
    source_words = set(source[origin : origin + way * lookahead : way])
    return (
        sum(map(source_words.__contains__, words[at : at + way * lookahead : way]))
        <= min_penalty
    )
