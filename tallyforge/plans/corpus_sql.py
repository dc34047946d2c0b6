"""DuckDB SQL equivalents of the corpus queries."""

import zipfile
from pathlib import Path

from pyspark.find_spark_home import _find_spark_home

from tallyforge.plans.sql_parts import WORDS, parse_documents_sql, vocabulary


def _load_stop_words_sql() -> str:
    """Load Spark's English stop words as a SQL list, using its JAR to avoid starting a session."""
    jar_path = next(Path(_find_spark_home(), "jars").glob("spark-mllib_*.jar"))
    with zipfile.ZipFile(jar_path) as archive:
        words = (
            archive.read("org/apache/spark/ml/feature/stopwords/english.txt")
            .decode()
            .split()
        )
    return "(" + ", ".join(f"$${word}$$" for word in words) + ")"


_DOCUMENTS = parse_documents_sql("corpus_lines")

LABELLED_CORPUS_INGEST = f"""
SELECT *, starts_with(doc_id, 'AU')::INT AS label, contains(doc_id, 'AU')::INT AS label_anywhere
FROM ({_DOCUMENTS})
"""

_WORD_COUNTS = f"""
SELECT *, count(*) AS n
FROM (SELECT split_name, doc_id, unnest({WORDS}) AS term FROM ({_DOCUMENTS})) GROUP BY ALL
"""

_DICTIONARY = vocabulary(f"FROM ({_WORD_COUNTS}) WHERE split_name = 'train'", 10000)

CORPUS_DICTIONARY_JOB = f"""
SELECT term, term_index
FROM (SELECT unnest(['applicant', 'and', 'attack', 'protein', 'car', 'in']) AS term)
LEFT JOIN ({_DICTIONARY}) USING (term)
"""

TERM_FREQUENCIES = f"""
SELECT split_name, doc_id, term_index,
       counts.n / sum(counts.n) OVER (PARTITION BY split_name, doc_id) AS tf
FROM ({_WORD_COUNTS}) counts JOIN ({_DICTIONARY}) USING (term)
"""

BALANCED_CLASS_WEIGHTS = f"""
SELECT *, count(*) OVER () / (2 * count(*) OVER (PARTITION BY label)) AS weight
FROM (SELECT DISTINCT doc_id, contains(doc_id, 'AU')::INT AS label
      FROM ({_DOCUMENTS}) WHERE split_name = 'train')
"""

# DuckDB lowercases each character independently. Full Unicode case mapping differs for the
# dotted capital I and for word-final sigma.
_LOWER_TEXT = r"""
lower(regexp_replace(replace(text, chr(304), 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))
"""

TOKENIZE_WHITESPACE = rf"""
SELECT line_no, doc_id,
       if(text <> '' AND trimmed = '', [], regexp_split_to_array(trimmed, '[[:space:]]')) AS tokens
FROM (SELECT *, regexp_replace({_LOWER_TEXT}, '[[:space:]]+$', '') AS trimmed FROM ({_DOCUMENTS}))
"""

REMOVE_STOP_WORDS = f"""
SELECT line_no, doc_id, list_filter(tokens, lambda token: token NOT IN {_load_stop_words_sql()}) AS tokens
FROM ({TOKENIZE_WHITESPACE})
"""

_TOKEN_COUNTS = f"""
SELECT line_no, split_name, term, count(*) AS n
FROM (SELECT line_no, unnest(tokens) AS term FROM ({REMOVE_STOP_WORDS}))
JOIN corpus_lines USING (line_no) GROUP BY ALL
"""

_TERM_MATRIX_ENTRIES = f"""
WITH counts AS ({_TOKEN_COUNTS})
SELECT counts.*, term_index, df
FROM counts JOIN ({vocabulary("FROM counts WHERE split_name = 'train'", 5000)}) USING (term)
"""

COUNT_VECTORIZE = f"SELECT * EXCLUDE (df) FROM ({_TERM_MATRIX_ENTRIES})"

TFIDF_FIT_APPLY = f"""
SELECT line_no, split_name, term_index,
       n * ln((SELECT count(*) + 1 FROM ({_DOCUMENTS}) WHERE split_name = 'train') / (df + 1))
           AS weight
FROM ({_TERM_MATRIX_ENTRIES})
"""
