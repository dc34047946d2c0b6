"""Language identification by compression.

Each language has a Zstandard raw-content dictionary of its most frequent words. A text is assigned
the language whose dictionary compresses it best, and is rejected if the runner-up is too close.
Fitting reads a bounded sample. Classification is a single pass over full texts, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.frames import sample_texts, utf8
from tallyforge.llm.tasks import annotate, map_rows
from tallyforge.operators.ranking import most_frequent, top_k_per_group

PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
NON_LETTERS_TO_SPACES = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)

COMPRESSION_LEVEL = 6
# Longer words are split into dictionary entries of at most this many bytes.
ENTRY_BYTES = 32
# Compress in chunks, otherwise a long text would soon act as its own dictionary.
CHUNK_BYTES = 4096
# Without this padding, a very short text is stored uncompressed and all languages tie.
COMPRESSIBLE_TAIL = bytes(48)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language compression dictionaries, ordered from most to least common language."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        lang: str = "lang",
        sample_size: int = 1000,
        dictionary_words: int = 12_000,
        max_languages: int = 256,
    ) -> Self:
        """Fit on at most ``sample_size`` full texts for each of the most common languages.

        Rows with a null text or language are ignored, and duplicate texts count once.
        """
        labelled = docs.select(
            F.col(lang).cast("string").alias("label"), F.col(text).alias("text")
        )
        top_languages = sorted(
            most_frequent(labelled.dropna(), "label", max_languages).collect()
        )
        labels = [row.label for row in top_languages]
        sample = sample_texts(labelled.dropna(), labels, sample_size).select(
            "label", utf8("text")
        )
        words = map_rows(
            sample, _dictionary_entries, "label string, words array<binary>"
        )
        by_word = words.select("label", F.explode("words").alias("word")).groupBy(
            "label", "word"
        )
        top_words = top_k_per_group(
            by_word.count(), "label", dictionary_words, F.desc("count"), "word"
        )
        # Put the most frequent words last, where back-references to them are shortest.
        entries = F.sort_array(F.collect_list(F.struct("rank", "word")), asc=False)[
            "word"
        ]
        vocabs = dict(top_words.groupBy("label").agg(entries).collect())
        return cls(
            {
                label: _join_with_spaces(vocabs[label])
                for label in labels
                if label in vocabs
            }
        )

    def classify(
        self, docs: DataFrame, text: str = "text", min_margin: float = 0.02
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``rejected``, replacing columns of those names.

        The score is the fraction of bytes that the best dictionary saves over the second best, or
        1 if there is only one. Texts scoring below ``min_margin`` are rejected. Ties go to the
        more common language. If the text is null or has no letters, or the model is empty, the
        row is labelled ``und`` with a score of 0 and is rejected. No rows are dropped.
        """

        def predict_rows(
            rows: Iterator[tuple[bytes]],
        ) -> Iterator[tuple[str, float, bool]]:
            compressors = {
                name: _build_compressor(words)
                for name, words in self.dictionaries.items()
            }
            for (data,) in rows:
                decoded = data.decode(errors="replace")
                if not compressors or not LETTER.search(decoded):
                    yield UNDETERMINED, 0.0, True
                    continue
                language, margin = _predict_language(
                    _join_with_spaces(_tokenize(decoded)), compressors
                )
                yield language, margin, margin < min_margin

        return annotate(docs, [utf8(text)], predict_rows, PREDICTION_SCHEMA)


def _tokenize(text: str) -> list[bytes]:
    """Split into lowercase words, dropping ASCII digits and punctuation as language-neutral."""
    return text.lower().encode().translate(NON_LETTERS_TO_SPACES).split()


def _join_with_spaces(words: list[bytes]) -> bytes:
    return b" ".join([b"", *words, b""])


def _dictionary_entries(label: str, data: bytes) -> Iterator[tuple[str, list[bytes]]]:
    words = set(_tokenize(data.decode(errors="replace")))
    yield label, [part for word in words for part in _split_bytes(word, ENTRY_BYTES)]


def _split_bytes(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def _build_compressor(words: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that uses ``words`` as its dictionary and omits optional header fields."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=CHUNK_BYTES,
        dict_size=len(words),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        words, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _predict_language(
    text: bytes, compressors: dict[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    chunks = [chunk + COMPRESSIBLE_TAIL for chunk in _split_bytes(text, CHUNK_BYTES)]
    sizes = {
        language: sum(len(compressor.compress(chunk)) for chunk in chunks)
        for language, compressor in compressors.items()
    }
    best, *others = sorted(sizes, key=sizes.get)
    return best, 1 - sizes[best] / sizes[others[0]] if others else 1.0
