"""Tokenize documents and split the token ids into pieces that fit the training context window."""

import os
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tallyforge.llm.frames import utf8
from tallyforge.llm.tasks import batch_by_weight, map_partitions, release_memory

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

# Each distinct word is tokenized once per chunk of this size.
CHUNK_BYTES = 16 << 20
ROW_OVERHEAD_BYTES = 100
SCAN_BYTES = 1 << 16
WORDS_PER_CALL = 256
# After a letter, these marks start a new word, so that "end." reuses the encoding of "end".
PUNCTUATION_MARKS = ".,"


def tokenize_into_pieces(
    docs: DataFrame, window_size: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into full windows plus any remainder.

    Returns ``(doc_id, start, length, doc_tokens, ids)`` with the ids as little-endian 32-bit
    integers. ``tokenizer_path`` is a ``tokenizers`` file and defaults to the byte-level tokenizer
    in ``TOKENIZER_DIR``. A null or empty text produces only ``end_id``. Every row is tokenized,
    even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer_json = Tokenizer.from_file(path).to_str()

    def tokenize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = None
        for chunk in batch_by_weight(
            rows, lambda row: len(row[1]) + ROW_OVERHEAD_BYTES, CHUNK_BYTES
        ):
            encoder = encoder or Encoder(tokenizer_json)
            doc_ids, texts = zip(*chunk)
            for doc_id, text_ids in zip(doc_ids, encoder.encode(texts)):
                ids = np.append(text_ids, end_id).astype(ID_TYPE)
                for start in range(0, len(ids), window_size):
                    piece = ids[start : start + window_size]
                    yield doc_id, start, len(piece), len(ids), piece.tobytes()

    texts = docs.select(F.col("doc_id").cast("long"), utf8(F.make_valid_utf8("text")))
    return map_partitions(texts, tokenize_partition, PIECE_SCHEMA)


class Encoder:
    """Tokenizer wrapper that deduplicates words before encoding when this cannot change the ids."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = self._byte_lengths() if self._splits_after_words() else None

    def encode(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield the token ids of each UTF-8 text."""
        if self._token_bytes is None:
            yield from (self._ids([text.decode()]) for text in texts)
            return
        words, text_offsets = _split_into_words(texts)
        words = words.dictionary_encode()
        release_memory()
        codes = words.indices
        ids = self._word_ids(words.dictionary)
        for start, end in pairwise(text_offsets.tolist()):
            yield ids.take(codes[start:end]).values.to_numpy()

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the list of token ids for each word.

        The tokenizer has per-segment overhead, so adjacent ``words`` are merged into one segment
        wherever it would split them anyway.
        """
        _, offsets, data = words.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(words) + 1)
        needs_split = ~_safe_split_mask(np.frombuffer(data, np.uint8, bounds[-1]))[
            bounds
        ]
        needs_split[::WORDS_PER_CALL] = True
        segments = _slice_strings(data, bounds[needs_split])
        batch_ranges = pairwise(
            [*(np.cumsum(needs_split)[:-1:WORDS_PER_CALL] - 1), len(segments)]
        )
        encoded = (
            self._ids(segments[start:end].to_pylist()) for start, end in batch_ranges
        )
        ids = np.concatenate([np.empty(0, ID_TYPE), *encoded])
        id_bounds = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), bounds, side="right"
        )
        return pa.ListArray.from_arrays(id_bounds, ids)

    def _ids(self, segments: list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _splits_after_words(self) -> bool:
        """Return whether tokens cover the text byte for byte and never cross a word boundary."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                self._tokenizer.token_to_id(byte) is not None
                for byte in pre_tokenizer.alphabet()
            )
            and not any(
                t.lstrip or t.rstrip or t.content.split() != [t.content] for t in added
            )
            and not any(mark in t.content for t in added for mark in PUNCTUATION_MARKS)
        )

    def _byte_lengths(self) -> np.ndarray:
        vocab = ((i, token) for token, i in self._tokenizer.get_vocab(False).items())
        added = self._tokenizer.get_added_tokens_decoder()
        tokens = dict(
            chain(vocab, ((i, token.content.encode()) for i, token in added.items()))
        )
        return np.array(
            [len(tokens.get(i, "")) for i in range(max(tokens) + 1)], np.int32
        )


def _split_into_words(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading whitespace, and each text's offset into the words."""
    joined = pa.py_buffer(b"".join(texts))
    text_starts = np.cumsum([0, *map(len, texts)])
    split_mask = _safe_split_mask(np.frombuffer(joined, np.uint8))
    split_mask[text_starts] = True
    starts = np.flatnonzero(split_mask)
    return _slice_strings(joined, starts), np.searchsorted(starts, text_starts)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in UTF-8 ``data`` where a byte-level tokenizer always splits.

    It splits before ``PUNCTUATION_MARKS`` that follow an ASCII letter, and before whitespace that
    follows a known non-whitespace character: printable ASCII, or U+00C0 to U+07FF.
    """
    split_mask = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data), SCAN_BYTES):
        block = data[start : start + SCAN_BYTES + 2]
        lead = block[:-2]
        prev = block[1:-1]
        current = block[2:]
        non_space = (prev > 0x20) & (prev < 0x7F) | (lead >= 0xC3) & (lead <= 0xDF)
        is_letter = (prev | 0x20 >= ord("a")) & (prev | 0x20 <= ord("z"))
        splits = non_space & _character_mask(
            current, " \n"
        ) | is_letter & _character_mask(current, PUNCTUATION_MARKS)
        split_mask[start + 2 : start + 2 + len(splits)] = splits
    return split_mask


def _character_mask(data: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce([data == ord(character) for character in characters])


def _slice_strings(data: pa.Buffer, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the strings between consecutive ``bounds``."""
    buffers = [None, pa.py_buffer(bounds), data]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers)
