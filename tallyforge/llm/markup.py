"""A lenient HTML parser that keeps only content that can render as text."""

import re
from html import unescape

TOKEN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^<>]*/>)
        .*?(?:</(?P=raw)\s*>|\Z)
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | [!?/][^>]*>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Standard HTML element names, grouped by how they affect text flow.
BLOCK_TAGS = frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre search section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
IMPLICIT_TAGS = frozenset(["html", "head", "body"])
# Open elements that each start tag implicitly closes. Block tags also close an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# As in browsers, elements nested deeper than this limit become siblings.
MAX_DEPTH = 128


class Element:
    """An HTML element with lowercased attributes. Children are elements or decoded text."""

    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: dict[str, str]) -> None:
        self.tag = tag
        self.attributes = attributes
        self.children = []

    def is_hidden(self) -> bool:
        """Return whether the element is hidden or its content does not render as text."""
        return (
            self.tag in NON_TEXT_TAGS
            or "hidden" in self.attributes
            or (
                "style" in self.attributes
                and bool(HIDING_STYLE.search(self.attributes["style"]))
            )
        )


def parse(html: str) -> Element:
    """Parse a page into its body element, tolerating missing, unmatched or misnested end tags."""
    stack, pos = [Element("body", {})], 0
    for token in TOKEN.finditer(html):
        if token.start() > pos:
            stack[-1].children.append(unescape(html[pos : token.start()]))
        pos = token.end()
        _, closing_slash, tag, raw_attrs = token.groups()
        if tag is None or (tag := tag.lower()) in IMPLICIT_TAGS:
            continue
        if closing_slash:
            _close_element(stack, tag)
        else:
            _open_element(stack, tag, raw_attrs)
    stack[-1].children.append(unescape(html[pos:]))
    return stack[0]


def _open_element(stack: list[Element], tag: str, raw_attrs: str) -> None:
    if tag in BLOCK_TAGS and tag != "br":
        tags_to_close = IMPLIED_END_TAGS.get(tag, {"p"})
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags_to_close:
                del stack[depth:]
            elif stack[depth].tag in BLOCK_TAGS or stack[depth].tag in NON_TEXT_TAGS:
                break
    del stack[MAX_DEPTH:]
    attr_pairs = ATTRIBUTE.findall(raw_attrs.lower()) if raw_attrs else ()
    element = Element(tag, {name: value.strip("\"'") for name, value in attr_pairs})
    stack[-1].children.append(element)
    if (
        tag not in VOID_TAGS
        and raw_attrs != "/"
        and not raw_attrs.endswith((" /", '"/', "'/"))
    ):
        stack.append(element)


def _close_element(stack: list[Element], tag: str) -> None:
    """Close the innermost open element with this tag. An inline end tag never closes a block."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag:
            del stack[depth:]
            return
        if (
            stack[depth].tag in BLOCK_TAGS
            and tag not in BLOCK_TAGS
            and tag not in NON_TEXT_TAGS
        ):
            return
