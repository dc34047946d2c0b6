"""Tests for site template (boilerplate) removal on synthetic and sample pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyforge.llm.page_blocks import extract_page_text
from tallyforge.llm.queries import page_texts
from tallyforge.llm.site_templates import extract_main_text
from tallyforge.llm.tables import read_columns
from tallyforge.runtime import BROADCAST_ROWS_SETTING, ROWS_PER_KEY_SETTING
from tallyforge.sources.local import create_local_df
from tests.llm.corpora import LONG_TEXT, random_text, table, with_clashing_columns
from tests.support import collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def make_unmarked_page(page_id):
    """Build an HTML page with no semantic markup identifying the article."""
    quote = "<p>A saying that some articles quote.</p>" * (page_id % 3 == 0)
    return f"""<div class="w"><div class="t">Home | News | About</div>
        <div class="x{page_id}"><span>{random_text(f"offer {page_id}", 6)}</span></div>
        <div class="c"><h2>Title {page_id}</h2><p>{random_text(page_id, 40)}</p>{quote}
            <div>Tell your friends</div></div>
        <div class="f">All rights reserved. {random_text("terms", 15)}</div></div>"""


def extract_sample_articles(data_dir):
    """Yield expected rows for the sample pages, using a regex since each has an <article> tag."""
    for page in table(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]+>", article)
        )
        text = "\n".join(filter(None, blocks))
        yield page["page_id"], page["url"], text, len(text)


@pytest.mark.parametrize("broadcast_rows", [0, 1000], ids=["salted", "broadcast"])
def test_boilerplate_removal_is_scoped_to_host(spark, configure, broadcast_rows):
    configure(BROADCAST_ROWS_SETTING, broadcast_rows)
    configure(ROWS_PER_KEY_SETTING, 4)
    pages = [
        (n, f"HTTPS://user@Big.example:80/{n}", make_unmarked_page(n))
        for n in range(12)
    ]
    pages.append((12, "https://small.example/", make_unmarked_page(12)))
    texts = [
        row[2]
        for row in collect_sorted_rows(
            extract_main_text(create_local_df(spark, pages, PAGE_SCHEMA))
        )
    ]
    quote = "\nA saying that some articles quote."
    assert texts[:12] == [
        f"Title {n}\n{random_text(n, 40)}" + quote * (n % 3 == 0) for n in range(12)
    ]
    assert (
        texts[12].startswith("Home | News | About") and "Tell your friends" in texts[12]
    )


def test_extracts_articles_from_sample_pages(spark, small_dir):
    assert collect_sorted_rows(page_texts(spark, small_dir)) == sorted(
        extract_sample_articles(small_dir)
    )


def test_extracts_articles_without_markup_hints_given_enough_pages_per_host(
    spark, medium_dir
):
    pages_df = read_columns(spark, medium_dir, "pages", "page_id", "url", "html")
    actual = collect_sorted_rows(extract_main_text(pages_df, trust_markup=False))
    assert actual == sorted(extract_sample_articles(medium_dir))


def test_handles_edge_case_pages_and_empty_input(spark):
    article_page = (4, "http://a.example/", "<article><p>Same story</p></article>")
    unmarked_page = (5, "http://b.example/", "<p>Same page</p>")
    long_page = (3, "no host", f"<p>{LONG_TEXT}")
    pages = [
        (1, None, None),
        (2, "http://a.example/", ""),
        long_page,
        (None, None, "x"),
    ]
    pages_df = with_clashing_columns(
        create_local_df(spark, pages + [article_page, unmarked_page] * 6, PAGE_SCHEMA)
    )
    assert collect_sorted_rows(
        extract_main_text(pages_df).select("page_id", "text")
    ) == [
        *[(1, ""), (2, ""), (3, LONG_TEXT)],
        *[(4, "Same story")] * 6,
        *[(5, "Same page")] * 6,
        (None, "x"),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp; b&nbsp;&#x41;\n <b>c</b>d<p>1 < 2<br>next",
            "a & b A cd\n1 < 2\nnext",
        ),
        (
            '<title>t</title><script>"</p><p>no"</script><!-- <p>no --><a title="a>b">yes',
            "yes",
        ),
        (
            "<ul><li>one<li>two<ul><li>inner</ul></ul><table><td>x<td>y",
            "one\ntwo\ninner\nx\ny",
        ),
        (
            '<p hidden>no<p style="display: none">no<p>yes<button>no</button></i></div>',
            "yes",
        ),
        (
            """<header><h1>Site</h1></header><div id=cookie-bar>Accept</div>
            <main><article><header><h1>Title</h1></header><p>A story of some length.</p>
            <form>Sign up</form><section class="comments"><article>First!</article></section>
            </article><aside>More</aside></main><footer>Legal</footer>""",
            "Title\nA story of some length.",
        ),
        (
            "<form><div><a href=/>Home</a></div><h1>Title</h1><p>Text</p></form>",
            "Title\nText",
        ),
        ("<div><b>" * 5000 + "deep", "deep"),
    ],
    ids=[
        "references",
        "unseen",
        "lists",
        "hidden",
        "furniture",
        "wrapping form",
        "deep",
    ],
)
def test_extracts_page_text_without_template(page, text):
    assert extract_page_text(page, (), trust_markup=True) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/=\"' &x\n", "p", "div", "script", "!--", "</", "article"])
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    text = extract_page_text("".join(fragments), (), trust_markup=True)
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())
