"""Tokenizers and labels for documents."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"

# The only two non-ASCII characters whose lowercase form contains an ASCII letter.
NON_ASCII_WITH_ASCII_LOWERCASE = (
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"
)

# Court ruling ids contain this marker; encyclopedia page ids do not.
RULING_MARKER = "AU"


def letter_tokens(text: Column) -> Column:
    """Tokenize ``text`` into lowercased runs of consecutive ASCII letters."""
    for character in NON_ASCII_WITH_ASCII_LOWERCASE:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), 0)


def whitespace_tokens(text: Column) -> Column:
    """Lowercase ``text`` and split it on each whitespace character.

    Like MLlib's ``Tokenizer``, this keeps leading and interior empty tokens and drops trailing
    ones, but the result does not depend on the executor locale.
    """
    trimmed = F.rtrim(F.lower(text), F.lit(WHITE_SPACE))
    only_whitespace = (text != "") & (F.ltrim(text, F.lit(WHITE_SPACE)) == "")
    empty_array = F.array().cast("array<string>")
    return F.when(only_whitespace, empty_array).otherwise(
        F.split(trimmed, f"[{WHITE_SPACE}]")
    )


def remove_stop_words(tokens: Column, language: str = "english") -> Column:
    """Remove Spark's stop words for ``language``, preserving token order and duplicates."""
    stop_words = StopWordsRemover.loadDefaultStopWords(language)
    return F.filter(tokens, lambda token: ~token.isin(stop_words))


def content_tokens(text: Column) -> Column:
    """Tokenize ``text`` on whitespace and remove English stop words."""
    return remove_stop_words(whitespace_tokens(text))


def label_from_id(
    doc_id: Column, *, anywhere: bool = False, marker: str = RULING_MARKER
) -> Column:
    """Return 1 if the id starts with ``marker`` (or contains it, if ``anywhere``), else 0.

    The match is case-sensitive.
    """
    return (doc_id.contains(marker) if anywhere else doc_id.startswith(marker)).cast(
        "int"
    )
