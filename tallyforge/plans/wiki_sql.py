"""DuckDB SQL equivalents of the wiki queries, without their pruning optimisations."""

from tallyforge.plans.sql_parts import WORDS, top_k_sql, parse_documents_sql, vocabulary

WIKI_PAGES_INGEST = parse_documents_sql("wiki_lines")

_LINK = """'^(?:"((?:[^"]|"")+)"|([^,"]+)),(?:"((?:[^"]|"")+)"|([^,"]+))(?:,|$)'"""

CATEGORY_LINKS_INGEST = f"""
SELECT line_no, replace(fields.quoted_id, '""', '"') || fields.bare_id AS doc_id,
       replace(fields.quoted_name, '""', '"') || fields.bare_name AS category
FROM (
    SELECT line_no,
           regexp_extract(raw_line, {_LINK}, ['quoted_id', 'bare_id', 'quoted_name', 'bare_name'])
               AS fields
    FROM category_lines WHERE regexp_matches(raw_line, {_LINK}))
"""

TOP_CATEGORIES = top_k_sql(
    f"SELECT category, count(*) AS n_links FROM ({CATEGORY_LINKS_INGEST}) GROUP BY category",
    "n_links DESC, category",
    10,
)

GROUP_SIZE_STATS = f"""
SELECT count(*) AS n_pages, max(n) AS max_per_page, avg(n) AS mean_per_page,
       stddev_pop(n) AS stddev_per_page, quantile_disc(n, 0.5) AS median_per_page
FROM (SELECT count(*) AS n FROM ({CATEGORY_LINKS_INGEST}) GROUP BY doc_id)
"""

GROUP_SIZE_MEDIAN = f"SELECT n_pages, median_per_page FROM ({GROUP_SIZE_STATS})"

TOKENIZE_LETTERS = (
    f"SELECT line_no, doc_id, {WORDS} AS tokens FROM ({WIKI_PAGES_INGEST})"
)


def _term_counts_sql(docs_sql: str, key: str = "doc_id") -> str:
    tokens_sql = f"SELECT {key}, unnest({WORDS}) AS term FROM ({docs_sql})"
    return f"SELECT *, count(*) AS n FROM ({tokens_sql}) GROUP BY ALL"


def _idf_sql(docs_sql: str) -> str:
    vocab_sql = vocabulary(_term_counts_sql(docs_sql), 20000)
    doc_count_sql = f"SELECT count(*) FROM ({docs_sql})"
    return f"SELECT term, term_index, df, ln(({doc_count_sql}) / df) AS idf FROM ({vocab_sql})"


WORD_COUNTS = f"SELECT term, sum(n)::BIGINT AS n FROM ({_term_counts_sql(WIKI_PAGES_INGEST)}) GROUP BY term"

BUILD_VOCABULARY = f"SELECT * EXCLUDE (df) FROM ({vocabulary(_term_counts_sql(WIKI_PAGES_INGEST), 20000)})"

DOCUMENT_FREQUENCIES = _idf_sql(WIKI_PAGES_INGEST)

_WEIGHTS = f"""
SELECT doc_id, term, term_index, n / sum(n) OVER (PARTITION BY doc_id) AS tf, tf * idf AS weight
FROM ({_term_counts_sql(WIKI_PAGES_INGEST)}) JOIN ({DOCUMENT_FREQUENCIES}) USING (term)
"""

TFIDF = f"SELECT * EXCLUDE (term) FROM ({_WEIGHTS})"


def _nearest_neighbours_sql(
    docs_sql: str, queries_sql: str, condition: str = "true"
) -> str:
    def unit_vectors_sql(source_sql: str, key: str) -> str:
        return f"""
        SELECT {key}, term, n * idf / sqrt(sum((n * idf) ^ 2) OVER (PARTITION BY {key})) AS value
        FROM ({_term_counts_sql(source_sql, key)}) JOIN idf USING (term) WHERE idf > 0"""

    similarity_sql = f"""
    WITH idf AS ({_idf_sql(docs_sql)})
    SELECT query_id, doc_id, sum(q.value * d.value) AS cosine
    FROM ({unit_vectors_sql(queries_sql, "query_id")}) q JOIN ({unit_vectors_sql(docs_sql, "doc_id")}) d
    USING (term) WHERE {condition} GROUP BY ALL"""
    return top_k_sql(
        similarity_sql, "round(cosine, 9) DESC, doc_id", 10, within="query_id"
    )


def _category_votes_sql(neighbours_sql: str) -> str:
    votes_sql = f"""
    SELECT query_id, category, count(*) AS votes
    FROM ({neighbours_sql}) JOIN ({CATEGORY_LINKS_INGEST}) USING (doc_id) GROUP BY ALL"""
    return top_k_sql(votes_sql, "votes DESC, category", 10, within="query_id")


_SEARCH_TEXTS = """
FROM (VALUES (1, 'Sport Basketball Volleyball Soccer'),
             (2, 'What is the capital city of Australia?'),
             (3, 'How many goals Vancouver score last year?')) AS texts (query_id, text)
"""

COSINE_KNN = _nearest_neighbours_sql(WIKI_PAGES_INGEST, _SEARCH_TEXTS)

WIKI_CATEGORY_PREDICTION_JOB = _category_votes_sql(COSINE_KNN)

_PAGES_AS_QUERIES = f"SELECT doc_id AS query_id, text FROM ({WIKI_PAGES_INGEST})"
_UNLINKED = f"{_PAGES_AS_QUERIES} ANTI JOIN ({CATEGORY_LINKS_INGEST}) USING (doc_id)"

TAG_UNCATEGORISED_PAGES = f"""
SELECT * RENAME (query_id AS doc_id)
FROM ({_category_votes_sql(_nearest_neighbours_sql(WIKI_PAGES_INGEST, _UNLINKED, "query_id <> doc_id"))})
"""

EXACT_RELATED_PAGES = _nearest_neighbours_sql(
    WIKI_PAGES_INGEST, _PAGES_AS_QUERIES, "query_id <> doc_id"
)

CATEGORY_TOP_TERMS = top_k_sql(
    f"""SELECT category, term, sum(weight) AS score
    FROM (SELECT DISTINCT doc_id, category FROM ({CATEGORY_LINKS_INGEST}))
    SEMI JOIN ({TOP_CATEGORIES}) USING (category) JOIN ({_WEIGHTS}) USING (doc_id)
    GROUP BY ALL HAVING score > 0""",
    "round(score, 9) DESC, term",
    10,
    within="category",
)

COSINE_KNN_BATCH = f"""
SELECT * RENAME (query_id AS item_id)
FROM ({_nearest_neighbours_sql("FROM documents", "SELECT item_id AS query_id, text FROM benchmark")})
"""

VOCABULARY_LOOKUP = f"""
SELECT term, sum(n)::BIGINT AS n, term_index FROM ({_term_counts_sql("FROM benchmark", "item_id")})
LEFT JOIN ({_idf_sql("FROM documents")}) USING (term) GROUP BY ALL
"""
