"""Small test corpora. All text is synthetic."""

import random
from string import ascii_lowercase

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyforge.sources.local import create_local_df
from tallyforge.sources.tables import table_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ALPHABETS = {"one": "aeklmn", "two": "ourstz", "three": "абвгде"}

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    """annotation axis_0 bucket count curve_index evidence fingerprint group item kept
    key label lang_pred length matched_doc_id n offset passages payload position predicted
    range_id range_start rank rejected removed_words row run score sequence_id shard size slot
    start text_hash weight""".split()
)


def words(seed, count, alphabet=ascii_lowercase):
    """Generate random words. In practice, different seeds share no word sequences."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(seed, count):
    return " ".join(words(seed, count))


def random_language_text(language, seed, count):
    """Generate text by sampling from the fixed vocabulary of a synthetic language."""
    return " ".join(
        random.Random(seed).choices(words(language, 500, ALPHABETS[language]), k=count)
    )


def mutate_text(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    tokens, rng = text.split(), random.Random(seed)
    for index, word in zip(
        rng.sample(range(len(tokens)), n_edits), words(f"new {seed}", n_edits)
    ):
        tokens[index] = word
    return " ".join(tokens)


LONG_TEXT = random_language_text("one", "long", 60_000)
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    (3, " \t\r\n", "en", None, 4),
    (4, "12 + 34 = 46", None, "web", 12),
    (5, random_text("twice", 80), "en", "web", None),
    (5, random_text("twice", 80), "en", "web", None),
    (6, random_text("twice", 80), "en", "books", 1),
    (7, random_text("one id", 70), "en", "web", 1),
    (7, random_text("two texts", 70), "en", "web", 1),
    (None, random_text("no id", 60), "en", "books", 1),
    (-8, LONG_TEXT, "en", "books", len(LONG_TEXT)),
    (2**62, "Größe \U0001f642 漢字 <|endoftext|> \0 ﬁn", "de", "", 1),
]


def documents(spark, texts):
    """Create a DataFrame of ``texts`` with sequential document IDs starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def table(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def brute_force_clusters(sets, threshold_pct):
    """Label each set with the smallest index in its connected component at a Jaccard threshold."""
    labels = list(range(len(sets)))
    for j, right in enumerate(sets):
        for i, left in enumerate(sets[:j]):
            is_similar = left and 100 * len(left & right) >= threshold_pct * len(
                left | right
            )
            if is_similar and labels[i] != labels[j]:
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels
