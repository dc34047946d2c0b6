"""Gap-weighted subsequence kernel on words (Lodhi et al., 2002) and sentence tokenization."""

from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyforge.llm.words import HASH_MULTIPLIER, distinct, concat_ranges, run_starts

# Words are compared by their four-character subsequences, including start and end markers. A
# subsequence may skip up to three characters, and its weight decays with each skip.
SUBSEQUENCE_LETTERS = 4
MAX_SKIPPED = 3
DECAY = 0.7
SUBSEQUENCE_OFFSETS = [
    (0, *offsets)
    for offsets in combinations(
        range(1, SUBSEQUENCE_LETTERS + MAX_SKIPPED), SUBSEQUENCE_LETTERS - 1
    )
]
# Exponent on the cosine similarity, so that many weak matches do not add up to a strong one.
DEGREE = 3
FEATURE_BITS, SKIP_BITS, FILTER_BITS = 44, 2, 20
WORD_BATCH_SIZE = 512

# Words and sentences that exceed these limits are split.
MAX_WORD_CHARS, MAX_SENTENCE_WORDS = 40, 24
# Minimum number of consecutive single letters to treat as a spelled-out word.
SPELLED_OUT_LETTERS = 3
FIXED_POINT_SCALE = 2**32


class Sentences(NamedTuple):
    """Sparse sentence-word matrix over the vocabulary ``words``. Entries are sorted by sentence."""

    words: list[str]
    entry_sentence: np.ndarray
    entry_word: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Self:
        """Split texts into sentences at line breaks and terminal punctuation.

        Words are lowercased and stripped of non-letters. Every text has at least one sentence,
        which may be empty.
        """
        lines = pc.replace_substring(pa.array(texts, pa.large_string()), "\n", ". ")
        lines = pc.replace_substring_regex(lines, rf"(\S{{{MAX_WORD_CHARS}}})", r"\1 ")
        token_lists = pc.ascii_split_whitespace(lines)
        text_offsets = token_lists.offsets.to_numpy()
        tokens = token_lists.values.dictionary_encode()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(tokens.dictionary), r"\PL+", ""
        )
        encoded = normalized.dictionary_encode()
        token_codes = tokens.indices.to_numpy()
        words = encoded.dictionary.to_pylist()
        codes = encoded.indices.to_numpy()[token_codes]
        _join_spelled_out(words, codes, text_offsets[:-1])

        is_terminal = pc.match_substring_regex(tokens.dictionary, r"[.!?]$")
        is_start = np.append(
            True, is_terminal.to_numpy(zero_copy_only=False)[token_codes]
        )
        is_start[text_offsets] = True
        starts = np.flatnonzero(is_start)
        for i in np.flatnonzero(np.diff(starts) > MAX_SENTENCE_WORDS):
            is_start[starts[i] : starts[i + 1] : MAX_SENTENCE_WORDS] = True
        sentence_ids = np.cumsum(is_start) - 1
        entries = np.divmod(
            distinct(sentence_ids[:-1] * len(words) + codes), len(words)
        )
        return cls(words, *entries, sentence_ids[text_offsets])

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the word values in each sentence.

        Values are rounded to fixed point first, so the result is independent of summation order.
        """
        fixed_point_values = np.rint(word_values * FIXED_POINT_SCALE)[self.entry_word]
        return np.bincount(self.entry_sentence, fixed_point_values) / FIXED_POINT_SCALE

    def words_of(self, sentence_id: int) -> list[str]:
        """Return the words of a sentence in alphabetical order."""
        entries = slice(
            *np.searchsorted(self.entry_sentence, [sentence_id, sentence_id + 1])
        )
        return sorted(
            filter(None, (self.words[code] for code in self.entry_word[entries]))
        )


class LandmarkKernel:
    """Kernel between arbitrary words and fixed landmarks, using an inverted subsequence index."""

    def __init__(self, landmarks: Sequence[str]) -> None:
        self.landmarks = list(landmarks)
        word_ids, features, weights = _subsequence_vectors(self.landmarks)
        order = np.argsort(features, kind="stable")
        self._owners = word_ids[order]
        self._features = features[order]
        self._weights = weights[order]

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        return np.concatenate([np.empty((0, len(self.landmarks))), *self._slabs(words)])

    def combine(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Multiply :meth:`matrix` by ``coefficients`` without materializing the full matrix."""
        sums = (
            np.einsum("wl,l->w", block, coefficients) for block in self._slabs(words)
        )
        return np.concatenate([np.empty(0), *sums])

    def _slabs(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        n_cols = len(self.landmarks)
        prefix_filter = np.zeros(1 << FILTER_BITS, bool)
        prefix_filter[self._features >> (FEATURE_BITS - FILTER_BITS)] = True
        for start in range(0, len(words), WORD_BATCH_SIZE):
            batch = words[start : start + WORD_BATCH_SIZE]
            rows, features, weights = _subsequence_vectors(batch)
            hits = np.flatnonzero(
                prefix_filter[features >> (FEATURE_BITS - FILTER_BITS)]
            )
            posting_starts = np.searchsorted(self._features, features[hits])
            counts = (
                np.searchsorted(self._features, features[hits], side="right")
                - posting_starts
            )
            hits = np.repeat(hits, counts)
            postings = concat_ranges(posting_starts, counts)
            cells = rows[hits] * n_cols + self._owners[postings]
            cosines = np.bincount(
                cells, weights[hits] * self._weights[postings], len(batch) * n_cols
            )
            cosines[cells] **= DEGREE
            yield cosines.reshape(len(batch), n_cols)


def _subsequence_vectors(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized word vectors in COO format: ``(word, subsequence hash, weight)``."""
    delimited = "".join(f"^{word}$" for word in words)
    code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    word_ids = np.repeat(
        np.arange(len(words)), np.fromiter(map(len, words), int, len(words)) + 2
    )
    keys = []
    for pattern in SUBSEQUENCE_OFFSETS:
        starts = np.flatnonzero(word_ids[: -pattern[-1]] == word_ids[pattern[-1] :])
        hashes = np.zeros(len(starts), np.uint64)
        for offset in pattern:
            hashes = (hashes + code_points[offset:][starts]) * HASH_MULTIPLIER
        entry = word_ids[starts] << FEATURE_BITS | (hashes >> (64 - FEATURE_BITS)).view(
            np.int64
        )
        keys.append(entry << SKIP_BITS | (pattern[-1] + 1 - SUBSEQUENCE_LETTERS))
    keys = np.sort(np.concatenate(keys))
    entries = keys >> SKIP_BITS
    skipped = keys & ((1 << SKIP_BITS) - 1)
    is_start = run_starts(entries)
    weights = np.bincount(
        np.cumsum(is_start) - 1, (DECAY ** np.arange(MAX_SKIPPED + 1))[skipped]
    )
    entries = entries[is_start]
    rows = entries >> FEATURE_BITS
    norms = np.sqrt(np.bincount(rows, weights * weights))
    return rows, entries & ((1 << FEATURE_BITS) - 1), weights / norms[rows]


def _join_spelled_out(
    words: list[str], codes: np.ndarray, text_starts: np.ndarray
) -> None:
    """Remap runs like "f o o l" to the joined word in place, adding it to ``words`` if new."""
    is_single_letter = (np.fromiter(map(len, words), int, len(words)) == 1)[codes]
    continues_run = is_single_letter & np.roll(is_single_letter, 1)
    continues_run[text_starts] = False
    runs = np.flatnonzero(np.diff(continues_run, append=False)).reshape(-1, 2) + (0, 1)
    runs = runs[runs[:, 1] - runs[:, 0] >= SPELLED_OUT_LETTERS]
    word_to_code = {word: code for code, word in enumerate(words)} if len(runs) else {}
    for start, end in runs:
        joined = "".join(words[code] for code in codes[start:end])
        for offset in range(0, len(joined), MAX_WORD_CHARS):
            word = joined[offset : offset + MAX_WORD_CHARS]
            if word_to_code.setdefault(word, len(words)) == len(words):
                words.append(word)
            codes[start + offset : start + offset + len(word)] = word_to_code[word]
