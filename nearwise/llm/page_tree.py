"""Parse HTML into a tree of block elements, each holding its direct text content."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Tag names by their role in HTML.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS.union(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption address summary".split()
)
BOILERPLATE_TAGS = frozenset("nav aside footer header menu dialog".split())
_LAYOUT_TAGS = frozenset(
    "div section article main form fieldset details center hgroup table tr td th".split()
)
_BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | _LAYOUT_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TAGS = "script style title textarea noscript iframe template".split()
_CONTROL_TAGS = frozenset("button select label svg canvas object audio video".split())
_OUTER_TAGS = frozenset("html head body".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICIT_END_TAGS |= {"tr": {"tr", "td", "th"}} | dict.fromkeys(
    HEADINGS | {"p"}, HEADINGS
)

# Keywords in class names, ids and roles that indicate boilerplate rather than main content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disqus footer gdpr masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo related replies reply respond share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_RAW_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTES = re.compile("class|id|role|style|hidden", re.IGNORECASE)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_STATE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LONG_NUMBER = re.compile(r"(?<![a-zA-Z0-9])\d+\b|\d{3,}\b")
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,};?")

# Deeper elements are flattened into siblings, which preserves their text and bounds recursion.
_MAX_TREE_DEPTH = 100


class Block(NamedTuple):
    """A run of text between block boundaries. ``place`` is its position in document order."""

    place: int
    text: str
    link_chars: int


@dataclass(eq=False)
class Element:
    """A block element. ``label`` is its tag, class and id; ``is_frame`` flags boilerplate markup such as menus."""

    tag: str
    label: str
    is_frame: bool = False
    children: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Element:
    """Parse a page into a tree, tolerating missing end tags. Skip text in scripts, controls and hidden elements."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position, (closing, tag, attributes) = markup.end(), markup.groups()
        if not tag or (tag := tag.lower()) in _OUTER_TAGS:
            continue
        if closing:
            builder.close(tag)
        elif tag in _RAW_ENDS:
            position = _RAW_ENDS[tag].search(html, position).end()
        else:
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.open_elements[0]


class _TreeBuilder:
    def __init__(self) -> None:
        self.open_elements = [Element("body", "body")]
        self.parts: list[str] = []
        self.blocks = self.link_chars = 0
        self.in_link = False
        # Stack of inline elements whose text is ignored, outermost first, and the depth at which they opened.
        self.muted: list[str] = []
        self.muted_at = 0

    def add_text(self, text: str) -> None:
        if not self.muted:
            self.parts.append(
                unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text
            )
            self.link_chars += self.in_link * len(self.parts[-1].strip())

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.open_elements[-1].blocks.append(
                    Block(self.blocks, text, min(self.link_chars, len(text)))
                )
            self.parts, self.link_chars, self.blocks = [], 0, self.blocks + 1

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._open_block(tag, *_parse_attributes(attributes))
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag not in _VOID_TAGS and not attributes.endswith((" /", '"/', "'/")):
            self.in_link |= tag == "a" and "href" in attributes.lower()
            if self.muted:
                self.muted += [tag] * (tag == self.muted[0])
            elif tag in _CONTROL_TAGS or any(_parse_attributes(attributes)[1:]):
                self.muted, self.muted_at = [tag], len(self.open_elements)

    def close(self, tag: str) -> None:
        self.in_link &= tag != "a"
        if self.muted[-1:] == [tag]:
            self.muted.pop()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            for level in range(len(self.open_elements) - 1, 0, -1):
                if self.open_elements[level].tag == tag:
                    self._close_from(level)
                    break

    def _close_from(self, level: int) -> None:
        del self.open_elements[level:]
        self.in_link = False
        if level < self.muted_at:
            self.muted = []

    def _open_block(
        self, tag: str, names: str, is_boilerplate: bool, is_hidden: bool
    ) -> None:
        self.end_block()
        stack = self.open_elements
        while (
            stack[-1].tag == "p"
            or stack[-1].tag in _IMPLICIT_END_TAGS.get(tag, ())
            or len(stack) > _MAX_TREE_DEPTH
        ):
            self._close_from(len(stack) - 1)
        element = Element(
            tag,
            f"{tag} {names}",
            is_boilerplate or tag in BOILERPLATE_TAGS or tag == "form",
        )
        if not is_hidden:
            stack[-1].children.append(element)
        stack.append(element)


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return the class, id and role names without serial numbers, plus the boilerplate and hidden flags."""
    if not _RELEVANT_ATTRIBUTES.search(attributes):
        return "", False, False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = _STATE_CLASS.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    is_boilerplate = not _BOILERPLATE_WORDS.isdisjoint(
        word.lower() for word in _NAME_WORD.findall(names)
    )
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _INVISIBLE.search(values.get("style", ""))
    )
    return (
        " ".join(_LONG_NUMBER.sub("", names).split()),
        is_boilerplate,
        bool(is_hidden),
    )
