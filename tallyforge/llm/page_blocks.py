"""Parse an HTML page into a tree of hashed blocks for template detection and text extraction."""

import re
from collections.abc import Container, Iterator
from enum import IntEnum

from xxhash import xxh3_64_intdigest

from tallyforge.llm.markup import BLOCK_TAGS, Element, parse

NAME_PART = re.compile(r"[a-z]+")

# Tags, ARIA roles and class name tokens that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related share sidebar social
    sponsor sponsored subscribe""".split()
)
HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
CONTAINER_TAGS = BOILERPLATE_TAGS | {"center", "div", "section", "table", "td", "tr"}
# These naturally repeat across articles, e.g. an "Ingredients" heading or a "Yes" table cell.
ARTICLE_PART_TAGS = HEADING_TAGS | {
    "caption",
    "dd",
    "dt",
    "li",
    "tbody",
    "td",
    "th",
    "thead",
    "tr",
}
MENU_LINK_DENSITY = 0.7


class Evidence(IntEnum):
    """Type of subtree hash: text outside an article, text inside an article, or layout only."""

    TEXT = 0
    TEXT_IN_ARTICLE = 1
    LAYOUT = 2


class Block:
    """A block-level element. ``parts`` holds its text lines and non-empty child blocks."""

    def __init__(self, element: Element, in_link: bool = False) -> None:
        attributes = element.attributes
        attribute_text = " ".join(
            attributes.get(key, "") for key in ("class", "id", "role")
        )
        names = NAME_PART.findall(attribute_text)
        self.tag = element.tag
        self.parts = []
        self.link_chars = 0
        self._end_line(self._gather(element, [], in_link))
        self.blocks = [part for part in self.parts if isinstance(part, Block)]

        is_main = self.tag == "main" or attributes.get("role") == "main"
        is_body = attributes.get("itemprop") == "articlebody"
        self.is_article = is_main or is_body or self.tag == "article"
        self.is_furniture = (
            self.tag in BOILERPLATE_TAGS or not BOILERPLATE_NAMES.isdisjoint(names)
        )
        self.has_article = self.is_article or any(
            block.has_article for block in self.blocks
        )
        self.has_title = (
            is_main or self.tag == "h1" or any(b.has_title for b in self.blocks)
        )
        self.chars = sum(
            len(part) if isinstance(part, str) else part.chars for part in self.parts
        )

        label = f"<{self.tag} {names}>"
        content = (
            part if isinstance(part, str) else f"<{part.text_hash}>"
            for part in self.parts
        )
        self.text_hash = _hash(label + "\n".join(content))
        self.layout_hash = _hash(
            f"{sorted({block.layout_hash for block in self.blocks})}{label}"
        )

    def holds_prose(self) -> bool:
        """Return whether this block is an article, or has prose children and no nested article."""
        return self.is_article or (
            not self.has_article
            and any(block.tag in PROSE_TAGS for block in self.blocks)
        )

    def lines(self) -> Iterator[str]:
        """Yield the text lines of this subtree in document order."""
        for part in self.parts:
            yield from [part] if isinstance(part, str) else part.lines()

    def keep(self, blocks: list["Block"]) -> None:
        """Retain only the given child blocks and update the character count."""
        self.blocks, retained = blocks, set(blocks)
        self.parts = [
            part for part in self.parts if isinstance(part, str) or part in retained
        ]
        self.chars = sum(
            len(part) if isinstance(part, str) else part.chars for part in self.parts
        )

    def _gather(self, element: Element, line: list[str], in_link: bool) -> list[str]:
        for child in element.children:
            if isinstance(child, str):
                line.append(child)
                self.link_chars += len(child.strip()) if in_link else 0
            elif child.is_hidden():
                continue
            elif child.tag not in BLOCK_TAGS:
                self._gather(child, line, in_link or "href" in child.attributes)
            else:
                self._end_line(line)
                if child.children and (block := Block(child, in_link)).chars:
                    self.parts.append(block)
                    self.link_chars += block.link_chars
        return line

    def _end_line(self, line: list[str]) -> None:
        if text := " ".join("".join(line).split()):
            self.parts.append(text)
        line.clear()


def subtree_votes(html: str) -> dict[tuple[int, int], bool]:
    """Map the ``(hash, evidence)`` keys of the page's subtrees to a flag.

    For layout keys, the flag is whether such a block has the most non-link text among its siblings.
    """
    page = Block(parse(html))
    votes = {(page.text_hash, Evidence.TEXT): True} if page.chars else {}

    def visit(parent: Block, in_article: bool) -> None:
        largest_block = max(
            parent.blocks, key=lambda b: b.chars - b.link_chars, default=None
        )
        for block in parent.blocks:
            votes[_text_key(block, in_article)] = False
            if block.tag in CONTAINER_TAGS and not in_article:
                layout_key = (block.layout_hash, Evidence.LAYOUT)
                votes[layout_key] = votes.get(layout_key) or block is largest_block
            visit(block, in_article or block.holds_prose())

    visit(page, False)
    return votes


def extract_page_text(
    html: str, template: Container[tuple[int, int]], trust_markup: bool
) -> str:
    """Return the page text without the subtrees in ``template``.

    If ``trust_markup`` is set, also remove boilerplate identified by the page's markup.
    """
    page = Block(parse(html))
    _remove_template(page, template, False, _text_key(page, False) in template)
    if not trust_markup:
        return "\n".join(page.lines())
    _remove_boilerplate(page, page.chars, False)
    articles = list(_find_articles(page))
    if (
        len(articles) != 1
        and 2 * sum(article.chars for article in articles) < page.chars
    ):
        articles = [page]
    return "\n".join(line for article in articles for line in article.lines())


def _remove_template(
    parent: Block, template: Container, in_article: bool, is_duplicate: bool
) -> None:
    """Remove blocks whose text or layout matches the site template, in place.

    A page or article that repeats in full is a duplicate, so its text is not treated as template.
    """
    retained = []
    for block in parent.blocks:
        is_repeated = _text_key(block, in_article) in template
        if (
            is_duplicate
            or not is_repeated
            or (block.has_article and not block.is_furniture)
        ):
            _remove_template(
                block,
                template,
                in_article or block.holds_prose(),
                is_duplicate or is_repeated,
            )
            retained.append(block)
    parent.keep([block for block in retained if block.chars])

    def is_template_slot(block: Block) -> bool:
        is_content = in_article or block.has_article or block.has_title
        return not is_content and (block.layout_hash, Evidence.LAYOUT) in template

    if (
        sum(block.chars for block in parent.blocks if is_template_slot(block))
        < parent.chars
    ):
        parent.keep([block for block in parent.blocks if not is_template_slot(block)])


def _remove_boilerplate(parent: Block, page_chars: int, in_article: bool) -> None:
    """Remove link-dense menus and blocks marked as boilerplate, in place.

    A marked block is exempt if it contains the title and is either inside an article or holds
    most of the page's text.
    """
    retained = []
    for block in parent.blocks:
        is_content = (
            (in_article and block.tag != "div") or block.has_article or block.has_title
        )
        is_menu = not is_content and block.link_chars > MENU_LINK_DENSITY * block.chars
        is_exempt = block.has_title and (in_article or 2 * block.chars > page_chars)
        if not is_menu and (is_exempt or not block.is_furniture):
            _remove_boilerplate(block, page_chars, in_article or block.holds_prose())
            retained.append(block)
    parent.keep([block for block in retained if block.chars])


def _find_articles(parent: Block) -> Iterator[Block]:
    for block in parent.blocks:
        yield from [block] if block.is_article else _find_articles(block)


def _text_key(block: Block, in_article: bool) -> tuple[int, int]:
    return block.text_hash, Evidence.TEXT_IN_ARTICLE if in_article else Evidence.TEXT


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode(errors="replace")) >> 1
