"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Seed: join each sampled k-mer only to its first occurrence in the corpus, so a passage in
   n documents yields O(n) matches rather than O(n^2).
2. Chain: group each document's matches into collinear chains, per source document.
3. Align: fetch only the excerpts around a chain from both texts and align them word by word.
4. Composite passages: a passage made up of previously seen phrases has no unique seed, but its
   combination of seeds is distinctive. In unaligned regions, join pairs and sequences of nearby
   seeds to their first occurrence, then chain and align them. Exact word n-grams are also joined.

No group is larger than one document. Seeds and excerpts that are hot keys are pre-aggregated on
one side of their join and split by the skew join on the other.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.llm.chaining import align_chain, collinear_chains, minimizers
from tallyforge.llm.frames import prepare_join_lookup, utf8, deduplicate_by_key
from tallyforge.llm.tasks import annotate, map_rows
from tallyforge.llm.words import (
    HASH_MULTIPLIER,
    hash_ngrams,
    hash_words,
    hash_text_words,
)
from tallyforge.runtime import materialize, get_parallelism

WORD = re.compile(rb"\S+")
# Round excerpt bounds to multiples of this so that similar requests for a source deduplicate.
EXCERPT_GRID = 16
EXCERPT_GROWTH = 32

CHAIN_SCHEMA = """doc_id long, low int, high int, source_id long, source_low int, source_high int,
    positions array<int>, origins array<int>, dense_low int, dense_high int"""
COMBINATION_SCHEMA = (
    "doc_id long, combination array<long>, head array<int>, tail array<int>"
)
EXCERPT_SCHEMA = "doc_id long, low int, high int, text_hash long, words binary"
RUN_SCHEMA = "doc_id long, text_hash long, start int, run long"
PASSAGE_SCHEMA = """doc_id long, text_hash long, start int, end int, source_id long,
    source_start int, source_end int, edits int"""
# Null ``edits`` marks a chain truncated at an excerpt boundary; the row holds the excerpt bounds.
TRACE_SCHEMA = (
    f"{PASSAGE_SCHEMA}, positions array<int>, origins array<int>, stops array<int>"
)


@dataclass(frozen=True)
class PassageFinder:
    """Find passages of at least ``min_words`` words that match an earlier document.

    ``identity`` is the minimum alignment identity. Text is split on ASCII whitespace with A-Z
    lowercased, and "earlier" means a smaller ``doc_id``. No sequence of ``min_words`` words remains
    intact in two documents. A near duplicate is aligned with the first document containing each
    unedited seed, and with the first containing each pair or sequence of nearby seeds. Seed
    matches alone are never reported.
    """

    min_words: int = 50
    identity: float = 0.8
    seed_words: int = 6
    window: int = 12
    max_gap: int = 48

    def __post_init__(self) -> None:
        if (
            not 0 < self.identity < 1
            or self.min_words < self.seed_words + 3.5 * self.window
        ):
            raise ValueError(
                "the identity must lie in (0, 1), and a passage must span 3.5 windows"
            )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate passages from ``text`` and add ``passages`` and ``removed_words``.

        All rows are returned, and the first occurrence of each passage is kept. Null, empty and
        short texts are unchanged, as are rows with a null ID. If an ID has several distinct texts,
        only the minimum is processed; duplicate rows get the same result. Other columns pass
        through, and existing columns with the output names are overwritten.
        """
        matches = self.find(docs)
        passage = F.struct(*matches.drop("doc_id", "text_hash").columns)
        sorted_passages = F.sort_array(F.collect_list(passage)).alias("passages")
        removals = prepare_join_lookup(
            matches.groupBy("doc_id", "text_hash").agg(sorted_passages),
            F.size("passages"),
        )
        docs = docs.drop("passages")
        join_condition = [
            docs.doc_id == removals.doc_id,
            F.xxhash64(docs.text) == removals.text_hash,
        ]
        passages = F.coalesce(removals.passages, F.array()).alias("passages")
        joined = docs.join(removals, join_condition, "left").select(docs["*"], passages)
        input_cols = [
            F.col("text").cast("binary"),
            F.col("passages.start"),
            F.col("passages.end"),
        ]
        deduplicated = annotate(
            joined, input_cols, _remove_word_ranges, "text binary, removed_words long"
        )
        return deduplicated.withColumn("text", F.col("text").cast("string"))

    def find(self, docs: DataFrame) -> DataFrame:
        """Return a ``PASSAGE_SCHEMA`` row for each aligned span not contained in another.

        Positions are zero-based word offsets, and end positions are exclusive.
        """
        texts = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), "text"
        ).dropna()
        texts = deduplicate_by_key(texts, "doc_id")
        anchors = materialize(self._anchors(texts))
        chains = materialize(map_rows(anchors, self._chains, CHAIN_SCHEMA))
        excerpts, alignments = self._trace(texts, chains)
        exact_matches = self._patchworks(
            chains, excerpts, _collect_removal_ranges(alignments)
        )

        anchors = self._combined_anchors(anchors, _collect_removal_ranges(alignments))
        _, composite_alignments = self._trace(
            texts, materialize(map_rows(anchors, self._chains, CHAIN_SCHEMA))
        )
        matches = self._finish(
            texts, alignments.union(composite_alignments)
        ).unionByName(exact_matches)

        sort_cols = [
            "start",
            F.desc("end"),
            "edits",
            "source_id",
            "source_start",
            "source_end",
        ]
        doc_window = Window.partitionBy("doc_id").orderBy(*sort_cols)
        max_prior_end = F.max("end").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            matches.withColumn("covered", max_prior_end)
            .filter("end > nvl(covered, 0)")
            .drop("covered")
        )

    def _trace(
        self, texts: DataFrame, chains: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the excerpts around the chains and their alignments (``TRACE_SCHEMA``)."""
        doc_keys = ["doc_id", "low", "high"]
        source_keys = ["source_id", "source_low", "source_high"]
        requests = (
            chains.select(*doc_keys).union(chains.select(*source_keys)).distinct()
        )
        ranges = F.collect_list(F.struct("low", "high")).alias("at")
        requests = requests.groupBy("doc_id").agg(ranges)
        requested_texts = texts.join(
            prepare_join_lookup(requests, F.size("at")), "doc_id"
        )
        requested_texts = requested_texts.select(
            "doc_id", F.xxhash64("text"), utf8("text"), "at.low", "at.high"
        )
        excerpts = materialize(
            map_rows(requested_texts, _extract_excerpts, EXCERPT_SCHEMA)
        )

        sources = excerpts.drop("text_hash").toDF(*source_keys, "source_words")
        pairs = (
            chains.filter("source_id < doc_id")
            .join(sources, source_keys)
            .join(excerpts, doc_keys)
        )
        input_cols = [
            *doc_keys,
            *source_keys,
            "text_hash",
            "words",
            "source_words",
            "positions",
            "origins",
        ]
        return excerpts, materialize(
            map_rows(pairs.select(*input_cols), self._align, TRACE_SCHEMA)
        )

    def _finish(self, texts: DataFrame, alignments: DataFrame) -> DataFrame:
        """Realign truncated chains with progressively wider excerpts and return all aligned spans.

        A chain is not retried if removal ranges already cover all its anchors and stop positions.
        """
        latest, margin = alignments, EXCERPT_GRID
        while True:
            margin *= EXCERPT_GROWTH
            truncated = latest.filter("edits IS NULL")
            expanded = _filter_uncovered_rows(
                truncated,
                _collect_removal_ranges(alignments),
                "concat(stops, positions)",
            ).selectExpr(
                *("doc_id", "source_id", "positions", "origins"),
                *(
                    f"greatest({prefix}start - {margin}, 0) AS {prefix}low"
                    for prefix in ("", "source_")
                ),
                *(
                    f"{prefix}end + {margin} AS {prefix}high"
                    for prefix in ("", "source_")
                ),
            )
            expanded = materialize(expanded)
            if expanded.isEmpty():
                return alignments.filter("edits IS NOT NULL").drop(
                    "positions", "origins", "stops"
                )
            _, latest = self._trace(texts, expanded)
            alignments = alignments.union(latest)

    def _anchors(self, texts: DataFrame) -> DataFrame:
        """Return each document's repeated seed positions with their source IDs and positions."""
        seeds = map_rows(
            texts.select("doc_id", utf8("text")),
            self._seeds,
            "doc_id long, seed array<long>, position array<int>, is_first array<boolean>",
        ).select("doc_id", F.inline(F.arrays_zip("seed", "position", "is_first")))
        first_occurrences = seeds.filter("is_first").groupBy("seed")
        first_occurrences = first_occurrences.agg(
            F.min("doc_id").alias("source_id"),
            F.min_by("position", "doc_id").alias("origin"),
            F.count("*").alias("n"),
        )
        shared_seeds = materialize(first_occurrences.filter("n > 1").drop("n"))
        matches = seeds.join(shared_seeds, "seed").filter(
            "source_id < doc_id OR origin < position"
        )
        return _group_anchors_by_document(matches)

    def _combined_anchors(
        self, anchors: DataFrame, removal_ranges: DataFrame
    ) -> DataFrame:
        """Return anchors to the first document that combines the same seeds across sources."""
        joined = anchors.join(removal_ranges, "doc_id", "left")
        joined = joined.withColumn("cuts", F.coalesce("cuts", F.array()))
        joined = joined.select(*anchors.columns, "cuts.start", "cuts.end")
        combinations = materialize(
            map_rows(joined, self._combinations, COMBINATION_SCHEMA)
        )
        exploded = combinations.select(
            "doc_id", F.inline(F.arrays_zip("combination", "head", "tail"))
        )
        first_occurrences = exploded.groupBy("combination").agg(
            F.min(F.struct("doc_id", "head", "tail")).alias("first"),
            F.max("doc_id").alias("last_id"),
        )
        shared = materialize(
            first_occurrences.filter("first.doc_id < last_id").drop("last_id")
        )
        matches = exploded.join(shared, "combination").filter("first.doc_id < doc_id")
        endpoints = F.expr(
            "stack(2, head, first.head, tail, first.tail) AS (position, origin)"
        )
        return _group_anchors_by_document(
            matches.select("doc_id", F.expr("first.doc_id AS source_id"), endpoints)
        )

    def _combinations(
        self,
        doc_id: int,
        positions: np.ndarray,
        source_ids: np.ndarray,
        source_positions: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Iterator[tuple]:
        """Hash each pair of seeds within ``max_gap`` words, and the seed sequence it spans.

        The pair hash tolerates edits between the seeds; the sequence hash is more selective. Both
        are skipped if one alignment covers the two seeds, or if they are also within ``max_gap``
        in a common source, which is then already the first occurrence.
        """
        covered_until = np.zeros_like(positions)
        for end, start in sorted(zip(ends.tolist(), starts.tolist())):
            covered_until[slice(*positions.searchsorted([start, end]))] = end
        seeds = hash_words(
            [*map(bytes, np.column_stack([source_ids, source_positions]))]
        )
        sequence_hashes, combinations = seeds, []
        for step in range(1, len(positions)):
            heads, tails = positions[:-step], positions[step:]
            within_gap = tails - heads <= self.max_gap
            if not within_gap.any():
                break
            source_gaps = source_positions[step:] - source_positions[:-step]
            near_in_source = (
                (source_ids[step:] == source_ids[:-step])
                & (source_gaps > 0)
                & (source_gaps <= self.max_gap)
            )
            idx = np.flatnonzero(
                within_gap & ~near_in_source & (tails >= covered_until[:-step])
            )
            sequence_hashes = sequence_hashes[:-1] * HASH_MULTIPLIER + seeds[step:]
            if len(idx):
                combinations.append(
                    (
                        seeds[idx] * HASH_MULTIPLIER + seeds[idx + step],
                        heads[idx],
                        tails[idx],
                    )
                )
                if step > 1:
                    combinations.append((sequence_hashes[idx], heads[idx], tails[idx]))
        if combinations:
            hashes, heads, tails = map(np.concatenate, zip(*combinations))
            yield doc_id, hashes.view(np.int64), heads, tails

    def _patchworks(
        self, chains: DataFrame, excerpts: DataFrame, removal_ranges: DataFrame
    ) -> DataFrame:
        """Find exact duplicates in densely anchored spans that the alignments do not cover."""
        dense_chains = chains.filter(
            F.col("dense_high") - F.col("dense_low") >= self.min_words
        )
        uncovered = _filter_uncovered_rows(dense_chains, removal_ranges, "positions")
        span_lookup = prepare_join_lookup(
            uncovered.select("doc_id", "low", "high", "dense_low", "dense_high")
        )
        spans = excerpts.join(span_lookup, ["doc_id", "low", "high"]).drop("high")
        ngrams = materialize(map_rows(spans, self._runs, RUN_SCHEMA))

        first_occurrences = ngrams.groupBy("run").agg(
            F.min(F.struct("doc_id", "start")).alias("first")
        )
        duplicates = ngrams.join(materialize(first_occurrences), "run").filter(
            "first.doc_id < doc_id"
        )
        group_cols = ["doc_id", "text_hash", F.col("first.doc_id").alias("source_id")]
        island_id = F.col("start") - F.dense_rank().over(
            Window.partitionBy("doc_id").orderBy("start")
        )
        islands = duplicates.withColumn("streak", island_id).groupBy(
            *group_cols, "streak"
        )
        return islands.agg(
            F.min("start").alias("start"),
            (F.max("start") + self.min_words).alias("end"),
            F.min("first.start").alias("source_start"),
            (F.max("first.start") + self.min_words).alias("source_end"),
            F.lit(0).alias("edits"),
        ).drop("streak")

    def _runs(
        self,
        doc_id: int,
        low: int,
        text_hash: int,
        words: bytes,
        dense_low: int,
        dense_high: int,
    ) -> Iterator[tuple]:
        start = max(low, dense_low)
        word_hashes = np.frombuffer(words, np.uint32)[start - low : dense_high - low]
        ngrams = hash_ngrams(word_hashes.astype(np.uint64), self.min_words).view(
            np.int64
        )
        return (
            (doc_id, text_hash, *entry) for entry in enumerate(ngrams.tolist(), start)
        )

    def _seeds(self, doc_id: int, text: bytes) -> Iterator[tuple]:
        word_hashes = hash_text_words(text)
        if len(word_hashes) >= self.min_words * self.identity:
            positions, seeds = minimizers(word_hashes, self.seed_words, self.window)
            is_first = np.zeros(len(seeds), bool)
            is_first[np.unique(seeds, return_index=True)[1]] = True
            yield doc_id, seeds, positions, is_first

    def _chains(
        self,
        doc_id: int,
        positions: np.ndarray,
        source_ids: np.ndarray,
        source_positions: np.ndarray,
    ) -> Iterator[tuple]:
        """Chain all anchors, including isolated ones, since edits may leave only one per passage."""
        split_indices = np.flatnonzero(np.diff(positions) > self.max_gap) + 1
        # Adjacent seeds are at most this far apart, so a larger gap implies an unmatched seed.
        max_step = 3 * self.window // 2
        dense_starts = positions[
            np.diff(positions, prepend=-max_step - 1) > max_step
        ].tolist()
        dense_ends = positions[
            np.diff(positions, append=positions[-1] + max_step + 1) > max_step
        ].tolist()
        for segment in np.split(
            np.column_stack([positions, source_ids, source_positions]), split_indices
        ):
            anchors_by_source = {}
            for position, source_id, source_position in segment.tolist():
                anchors_by_source.setdefault(source_id, []).append(
                    (position, source_position)
                )
            for source_id, anchors in anchors_by_source.items():
                for chain in collinear_chains(anchors, self.max_gap):
                    doc_offsets, source_offsets = map(list, zip(*chain))
                    low = (
                        dense_starts[bisect_right(dense_starts, doc_offsets[0]) - 1]
                        - self.window
                    )
                    high = (
                        dense_ends[bisect_left(dense_ends, doc_offsets[-1])]
                        + self.seed_words
                        + max_step
                    )
                    excerpt_keys = (
                        doc_id,
                        *self._around(doc_offsets),
                        source_id,
                        *self._around(source_offsets),
                    )
                    yield *excerpt_keys, doc_offsets, source_offsets, low, high

    def _around(self, positions: list[int]) -> tuple[int, int]:
        low = max(positions[0] - self.min_words, 0)
        high = positions[-1] + self.seed_words + self.min_words
        return low - low % EXCERPT_GRID, high + -high % EXCERPT_GRID

    def _align(
        self,
        doc_id: int,
        low: int,
        high: int,
        source_id: int,
        source_low: int,
        source_high: int,
        text_hash: int,
        words: bytes,
        source_words: bytes,
        positions: np.ndarray,
        source_positions: np.ndarray,
    ) -> Iterator[tuple]:
        excerpts = (
            np.frombuffer(data, np.uint32).tolist() for data in (words, source_words)
        )
        chain = list(
            zip((positions - low).tolist(), (source_positions - source_low).tolist())
        )
        stop_offsets = set()
        for alignment in align_chain(
            *excerpts, chain, self.min_words, self.identity, stop_offsets
        ):
            doc_span = alignment.start + low, alignment.end + low
            source_span = (
                alignment.source_start + source_low,
                alignment.source_end + source_low,
            )
            yield doc_id, text_hash, *doc_span, source_id, *source_span, alignment.edits, None, None, None
        truncated_positions = {
            offset + low
            for offset, source_offset in stop_offsets
            if _is_cropped(offset + low, low, high)
            or _is_cropped(source_offset + source_low, source_low, source_high)
        }
        if truncated_positions:
            bounds = low, high, source_id, source_low, source_high
            yield doc_id, text_hash, *bounds, None, positions, source_positions, sorted(
                truncated_positions
            )


def _group_anchors_by_document(matches: DataFrame) -> DataFrame:
    """Collect the distinct anchors of each document, sorted by position."""
    # Sort source positions descending so that no chain uses two anchors at the same position.
    anchor = F.struct("position", "source_id", (-F.col("origin")).alias("back"))
    repartitioned = matches.repartition(get_parallelism(matches.sparkSession), "doc_id")
    grouped = repartitioned.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(anchor)).alias("anchors")
    )
    source_positions = F.transform("anchors.back", lambda x: -x).alias("origin")
    return grouped.select(
        "doc_id", "anchors.position", "anchors.source_id", source_positions
    )


def _collect_removal_ranges(alignments: DataFrame) -> DataFrame:
    removal_ranges = F.collect_set(F.struct("start", "end")).alias("cuts")
    return alignments.filter("edits IS NOT NULL").groupBy("doc_id").agg(removal_ranges)


def _filter_uncovered_rows(
    df: DataFrame, removal_ranges: DataFrame, positions_expr: str
) -> DataFrame:
    """Return rows with at least one position outside their document's removal ranges."""
    covered_expr = f"forall({positions_expr}, at -> exists(cuts, cut -> at >= cut.start AND at < cut.end))"
    return df.join(removal_ranges, "doc_id", "left").filter(
        f"cuts IS NULL OR NOT {covered_expr}"
    )


def _is_cropped(position: int, low: int, high: int) -> bool:
    """Return whether ``position`` is outside the excerpt but may be within the full text."""
    return 0 <= position < low or position >= high


def _extract_excerpts(
    doc_id: int, text_hash: int, text: bytes, lows: np.ndarray, highs: np.ndarray
) -> Iterator[tuple]:
    word_hashes = hash_text_words(text).astype(np.uint32)
    for low, high in zip(lows.tolist(), highs.tolist()):
        yield doc_id, low, high, text_hash, word_hashes[low:high].tobytes()


def _remove_word_ranges(rows: Iterator[tuple]) -> Iterator[tuple[bytes | None, int]]:
    """Yield each text with its word ranges removed, and the number of words removed.

    A range in the middle of the text is replaced by a newline.
    """
    for text, starts, ends in rows:
        if not len(starts):
            yield text, 0
            continue
        offsets = [word.start() for word in WORD.finditer(text)] + [len(text)]
        offsets[0] = 0
        parts, cursor, removed_words = [], 0, 0
        for start, end in zip(starts.tolist(), ends.tolist()):
            parts.append(text[offsets[cursor] : offsets[start]].rstrip())
            removed_words += max(end - max(start, cursor), 0)
            cursor = max(cursor, end)
        yield b"\n".join(filter(None, [*parts, text[offsets[cursor] :]])), removed_words
