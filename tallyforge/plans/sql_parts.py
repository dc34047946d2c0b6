"""DuckDB SQL fragments shared across queries."""

WORDS = "list_transform(regexp_extract_all(text, '[a-zA-Z]+'), lambda run: lower(run))"


def number(column: str) -> str:
    """Build SQL that casts a string column to DOUBLE, or null if it is not a finite decimal."""
    return rf"""CASE
        WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         AND isfinite(try_cast({column} AS DOUBLE)) THEN try_cast({column} AS DOUBLE) END"""


def parse_documents_sql(table: str) -> str:
    """Build SQL that parses ``raw_line`` into ``doc_id`` and ``text``, dropping malformed rows."""
    pattern = """'(?s)^.*?id="(.*?)" url=.*?">(.*).{6}$'"""
    return f"""
    SELECT * EXCLUDE (raw_line), regexp_extract(raw_line, {pattern}, 1) AS doc_id,
           regexp_extract(raw_line, {pattern}, 2) AS text
    FROM {table} WHERE regexp_matches(raw_line, {pattern})"""


def top_k_sql(query: str, order_by: str, k: int, within: str = "") -> str:
    """Build SQL for the top ``k`` rows and their ``rank``, optionally partitioned by ``within``."""
    partition_clause = f"PARTITION BY {within}" if within else ""
    return f"""
    SELECT (row_number() OVER ({partition_clause} ORDER BY {order_by}))::INT AS rank, *
    FROM ({query}) QUALIFY rank <= {k}"""


def vocabulary(counts_sql: str, vocab_size: int) -> str:
    """Build SQL that returns ``(term, term_index, n, df)`` for the most frequent terms.

    ``counts_sql`` must return one row per document and term.
    """
    totals_sql = f"SELECT term, sum(n)::BIGINT AS n, count(*) AS df FROM ({counts_sql}) GROUP BY term"
    ranked_sql = top_k_sql(totals_sql, "n DESC, term", vocab_size)
    return f"SELECT term, rank - 1 AS term_index, n, df FROM ({ranked_sql})"
