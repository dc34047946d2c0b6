"""Extract the main text of web pages by removing boilerplate repeated across a host's pages.

Each block subtree is hashed twice. The text hash detects menus, notices and footers that repeat
verbatim. The layout hash detects template slots outside the article whose text varies between
pages, such as ads. Spark counts both per host, and a second pass over the pages removes the
frequent subtrees. The counts shuffle only hashes, after partial aggregation, so they tolerate
arbitrary skew across hosts.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.frames import utf8
from tallyforge.llm.page_blocks import Evidence, extract_page_text, subtree_votes
from tallyforge.llm.tasks import map_rows
from tallyforge.operators.skew import broadcast_or_salted_join
from tallyforge.runtime import materialize

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
VOTE_SCHEMA = (
    "host string, subtree array<long>, evidence array<byte>, leads array<boolean>"
)
# Text inside an article counts as template only if it appears on nearly every page of the host.
ARTICLE_SHARE = 0.9
# Treat a layout as content if it is the largest sibling on more than this fraction of its pages.
CONTENT_LEAD_THRESHOLD = 0.25


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 5,
    min_fraction: float = 0.5,
    trust_markup: bool = True,
) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for each ``(page_id, url, html)`` row.

    A subtree is removed if it appears on at least ``min_pages`` pages and ``min_fraction`` of its
    host's pages. With ``trust_markup``, content marked up as outside the article is also removed;
    this is the only signal for hosts with too few pages. Character references are decoded,
    whitespace within a block is collapsed, and blocks are joined with newlines.

    Null or empty HTML produces empty text. No template is applied if the URL is null or has no
    host. Duplicate rows are each counted and returned; an article that repeats in full is treated
    as a duplicate and preserved. Other columns are ignored, and empty input returns no rows.
    """
    templates = materialize(detect_host_templates(pages, min_pages, min_fraction))
    entry_count = templates.agg(F.sum(F.size("template"))).first()[0] or 0
    df = pages.select(
        "page_id", "url", extract_host("url").alias("host"), utf8("html").alias("html")
    )
    df = broadcast_or_salted_join(df, templates, "host", entry_count, "left")

    def extract_text(page_id, url, html, subtrees, evidence) -> Iterator[tuple]:
        template = (
            () if subtrees is None else set(zip(subtrees.tolist(), evidence.tolist()))
        )
        text = extract_page_text(
            html.decode("utf-8-sig", errors="replace"), template, trust_markup
        )
        yield page_id, url, text, len(text)

    inputs = df.select(
        "page_id", "url", "html", "template.subtree", "template.evidence"
    )
    return map_rows(
        inputs, extract_text, "page_id long, url string, text string, n_chars long"
    )


def detect_host_templates(
    pages: DataFrame, min_pages: int, min_fraction: float
) -> DataFrame:
    """Return each ``host`` with its ``template``, an array of ``(subtree, evidence)`` structs.

    Each entry appears on at least ``min_fraction`` of the host's pages, so the array size is
    bounded by the average number of hashes per page divided by ``min_fraction``.
    """

    def emit_votes(host: str, html: bytes) -> Iterator[tuple]:
        if votes := subtree_votes(html.decode("utf-8-sig", errors="replace")):
            subtrees, evidence = zip(*votes)
            yield host, subtrees, [*map(int, evidence)], [*votes.values()]

    valid_pages = pages.filter(F.col("html") != "").select(
        extract_host("url").alias("host"), utf8("html")
    )
    valid_pages = valid_pages.filter(F.col("host") != "")
    votes = map_rows(valid_pages, emit_votes, VOTE_SCHEMA)
    votes = votes.select("host", F.inline(F.arrays_zip("subtree", "evidence", "leads")))
    subtree_counts = votes.groupBy("host", "subtree", "evidence").agg(
        F.count("*").alias("n"), F.count_if("leads").alias("n_leading")
    )
    page_counts = materialize(
        valid_pages.groupBy("host").agg(F.count("*").alias("n_pages"))
    )
    in_article = F.col("evidence") == int(Evidence.TEXT_IN_ARTICLE)
    required_fraction = F.when(in_article, max(ARTICLE_SHARE, min_fraction)).otherwise(
        min_fraction
    )
    is_layout = F.col("evidence") == int(Evidence.LAYOUT)
    is_content = is_layout & (F.col("n_leading") > CONTENT_LEAD_THRESHOLD * F.col("n"))
    frequent_subtrees = materialize(
        subtree_counts.filter((F.col("n") >= min_pages) & ~is_content)
    )
    frequent_subtrees = broadcast_or_salted_join(
        frequent_subtrees, page_counts, "host", page_counts.count()
    )
    frequent_subtrees = frequent_subtrees.filter(
        F.col("n") >= required_fraction * F.col("n_pages")
    )
    template = F.collect_list(F.struct("subtree", "evidence")).alias("template")
    return frequent_subtrees.groupBy("host").agg(template)


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without user info or port, or an empty string if absent."""
    return F.coalesce(F.regexp_extract(F.lower(url), HOST_PATTERN, 1), F.lit(""))
