"""A lenient HTML parser that builds a tree of block elements and their text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1[^>]*+>|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Tags, ARIA roles and class/id keywords that identify boilerplate.
_BOILERPLATE_TAGS = {"nav", "menu", "header", "footer", "aside", "form", "dialog"}
_BOILERPLATE_ROLES = {
    *("navigation", "menu", "menubar", "banner", "contentinfo", "complementary"),
    *("search", "form", "dialog", "alert", "alertdialog"),
}
_BOILERPLATE_KEYWORDS = {
    *(
        "ad",
        "ads",
        "advert",
        "adverts",
        "advertisement",
        "sponsor",
        "sponsored",
        "promo",
    ),
    *("nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination"),
    *("header", "masthead", "footer", "sidebar", "related", "share", "social"),
    *(
        "banner",
        "notice",
        "cookie",
        "cookies",
        "consent",
        "popup",
        "newsletter",
        "subscribe",
    ),
    *("comment", "comments", "replies"),
}
_CONTROL_TAGS = {"button", "select", "svg", "canvas", "audio", "video", "object"}
_BLOCK_TAGS = {
    *HEADING_TAGS,
    *_BOILERPLATE_TAGS,
    *(
        "main",
        "article",
        "section",
        "div",
        "center",
        "p",
        "pre",
        "blockquote",
        "address",
    ),
    *("ul", "ol", "li", "dl", "dt", "dd", "figure", "figcaption", "details", "summary"),
    *("table", "caption", "tr", "td", "th", "fieldset", "legend"),
}
# Open elements that each start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"tr", "td", "th"},
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["p", *HEADING_TAGS], HEADING_TAGS),
}
# Deeper elements are flattened into their parent to bound recursion depth during traversal.
_MAX_DEPTH = 48


class Block(NamedTuple):
    """A text segment between block boundaries, numbered in document order."""

    number: int
    text: str
    link_chars: int


@dataclass(slots=True)
class Element:
    """A block element with its direct text and child block elements."""

    tag: str
    names: tuple[str, ...] = ()
    is_furniture: bool = False
    blocks: list[Block] = field(default_factory=list)
    children: list["Element"] = field(default_factory=list)
    chars: int = 0
    has_headline: bool = False
    unfinished: list[str] = field(default_factory=list)
    unfinished_link_chars: int = 0


def parse_page(html: str) -> Element:
    """Parse a page into a tree of its visible text, excluding elements marked as boilerplate.

    Character references are decoded, and whitespace (including ``<br>``) within a block is
    collapsed to a single space.
    """
    builder = _TreeBuilder()
    parts = _MARKUP_PATTERN.split(html)
    builder.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    root = builder.finish()
    _remove_boilerplate(root, root.chars)
    return root


def _remove_boilerplate(element: Element, page_chars: int) -> None:
    element.children = [
        child
        for child in element.children
        if not child.is_furniture or _contains_main_content(child, page_chars)
    ]
    for child in element.children:
        _remove_boilerplate(child, page_chars)


def _contains_main_content(element: Element, page_chars: int) -> bool:
    """Return whether an element flagged as boilerplate contains the main content.

    False positives occur when a form or a class such as "with-sidebar" wraps the whole page, or
    when one of an article's many tag classes matches a boilerplate keyword.
    """
    is_page_header = element.tag == "header" or element.names[-1:] in (
        ("header",),
        ("masthead",),
    )
    has_most_text = 2 * element.chars > page_chars and not is_page_header
    return element.has_headline and (
        has_most_text or element.tag in ("article", "main")
    )


class _TreeBuilder:
    def __init__(self):
        self._open = [Element("page")]
        self._open_tags = Counter()
        self._in_link = False
        self._block_count = 0

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        element.unfinished.append(text := unescape(text))
        if self._in_link:
            element.unfinished_link_chars += len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while self._open[-1].tag == "p" or self._open[-1].tag in tags_to_close:
                self._close()
            self._end_block()
            self._push(Element(tag, *self._describe(tag, attributes)))
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in _CONTROL_TAGS and not attributes.endswith("/"):
            self._push(Element(tag, is_furniture=True))

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            while self._close().tag != tag:
                continue
        elif tag == "p":
            self._end_block()

    def finish(self) -> Element:
        while len(self._open) > 1:
            self._close()
        self._end_block()
        return self._open[0]

    def _describe(self, tag: str, attributes: str) -> tuple[tuple[str, ...], bool]:
        """Return the tokens of an element's first class or id, and whether it is boilerplate."""
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
        tokens = [
            tuple(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", name)))
            for name in names
        ]
        markers = {tag} & _BOILERPLATE_TAGS | _BOILERPLATE_KEYWORDS.intersection(
            sum(tokens, ())
        )
        if self._open_tags["article"] or self._open_tags["main"]:
            markers.discard("header")
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        is_boilerplate = (
            bool(markers) or is_hidden or attrs.get("role") in _BOILERPLATE_ROLES
        )
        return tokens[0] if tokens else (), is_boilerplate

    def _push(self, element: Element) -> None:
        element.has_headline = element.tag in ("h1", "main")
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _close(self) -> Element:
        self._end_block()
        element, parent = self._open.pop(), self._open[-1]
        self._open_tags[element.tag] -= 1
        self._in_link = False
        parent.chars += element.chars
        parent.has_headline |= element.has_headline
        if element.chars and len(self._open) <= _MAX_DEPTH:
            parent.children.append(element)
        elif not element.is_furniture:
            parent.blocks += element.blocks
        return element

    def _end_block(self) -> None:
        element = self._open[-1]
        if not element.unfinished:
            return
        if text := " ".join("".join(element.unfinished).split()):
            link_chars = min(element.unfinished_link_chars, len(text))
            element.blocks.append(Block(self._block_count, text, link_chars))
            element.chars += len(text)
            self._block_count += 1
        element.unfinished, element.unfinished_link_chars = [], 0
