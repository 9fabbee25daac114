"""Parse a web page into a sequence of leaf blocks: the runs of text between block-level tags."""

import re
from collections import defaultdict
from functools import reduce
from html import unescape
from operator import or_
from typing import NamedTuple, Self

BLOCK_TAGS = (
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul"
).split()

# Maps each page section role to its semantic tag and the keywords that suggest it in class names,
# ids and ARIA roles. All roles except "content" are boilerplate.
ROLES = {
    "content": (
        "article",
        "article articlebody content entry main post prose story text",
    ),
    "menu": (
        "nav",
        "breadcrumb breadcrumbs crumbs menu nav navbar navigation pagination tags",
    ),
    "header": ("header", "banner branding header logo masthead topbar"),
    "footer": ("footer", "colophon contentinfo copyright foot footer imprint legal"),
    "sidebar": (
        "aside",
        "aside complementary popular rail related side sidebar teaser widget",
    ),
    "notice": (
        "dialog",
        "alert consent cookie cookies disclaimer gdpr modal notice popup",
    ),
    "advert": (None, "ad ads adsbygoogle advert advertisement promo sponsor sponsored"),
    "form": ("form", "login newsletter search signup subscribe"),
    "share": (None, "share sharing social"),
    "comments": (
        None,
        "comment comments discussion disqus replies reply respond responses",
    ),
}

_ROLE_BIT = {role: 1 << i for i, role in enumerate(ROLES)}
_TAG_BIT = {tag: 1 << len(ROLES) + i for i, tag in enumerate(BLOCK_TAGS)}
_ROLE_OF_TAG = {tag: _ROLE_BIT[role] for role, (tag, _) in ROLES.items()} | {"main": 1}
_ROLE_OF_WORD = {
    word: _ROLE_BIT[role] for role in ROLES for word in ROLES[role][1].split()
}
NUM_FLAGS = len(ROLES) + len(BLOCK_TAGS)
BOILERPLATE_MASK = sum(_ROLE_BIT.values()) - _ROLE_BIT["content"]
HEADER_MASK = _ROLE_BIT["header"]

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noembed noframes noscript object select svg template video".split()
)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Open elements that each start tag implicitly closes. Every block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(_HEADINGS, _HEADINGS)
_ROLE_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")

# Unterminated markup extends to the end of the page, as in a browser, so nothing is rescanned.
_MARKUP = re.compile(
    r"""<(?: (?P<slash>/?) (?P<tag>[A-Za-z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | =\s*+"[^"]*+"? | =\s*+'[^']*+'? | = )*+) >?
           | !(?=--) .*? (?:--!?>|\Z)
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*|'[^']*|\S*))?["']?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"(?i)</{tag}[\s/>]")
    for tag in ("script", "style", "textarea", "title")
}
# Python raises on parsing integers with thousands of digits, which are invalid code points anyway.
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{100,};?")


class Element:
    """A block-level element spanning the page's blocks from ``first`` to ``stop`` (exclusive).

    ``marks`` is a bit mask of its tag and roles, and ``path`` also includes its ancestors' bits.
    ``furniture`` is the nearest ancestor-or-self with a boilerplate role. ``style`` is its tag
    concatenated with its class names, treated as an opaque string.
    """

    __slots__ = (
        "tag",
        "style",
        "parent",
        "depth",
        "marks",
        "path",
        "furniture",
        "first",
        "stop",
    )

    def __init__(
        self, tag: str, style: str, marks: int, parent: Self | None, first: int
    ) -> None:
        self.tag = tag
        self.style = style
        self.marks = marks
        self.first = first
        self.stop = first
        self.parent = parent or self
        self.depth = parent.depth + 1 if parent else 0
        self.path = marks | (parent.path if parent else 0)
        self.furniture = (
            self if marks & BOILERPLATE_MASK else parent and parent.furniture
        )


class Block(NamedTuple):
    """A leaf block; ``shared_depth`` is the depth of its common ancestor with the previous block."""

    text: str
    element: Element
    link_share: float
    shared_depth: int


class _OpenTag(NamedTuple):
    """An open block or inline tag, and the parser state inside it."""

    tag: str
    element: Element
    linked: bool
    silent: bool


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {name.lower(): value for name, value in _ATTRIBUTE.findall(raw_attributes)}


def _role_bits(attributes: dict[str, str]) -> int:
    role_hints = " ".join(attributes.get(name, "") for name in _ROLE_ATTRIBUTES)
    return reduce(
        or_,
        (_ROLE_OF_WORD.get(w.lower(), 0) for w in _NAME_WORD.findall(role_hints)),
        0,
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )


class _BlockParser:
    """Tracks open elements as a browser would, tolerating missing or unmatched end tags."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [_OpenTag("", Element("", "", 0, None, 0), False, False)]
        self._places: dict[str, list[int]] = defaultdict(list, {"": [0]})
        self._parts: list[str] = []
        self._linked = self._shared_depth = 0

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element = self._open[-1].element
            link_density = min(self._linked / len(text), 1.0)
            self.blocks.append(Block(text, element, link_density, self._shared_depth))
            self._shared_depth = element.depth
        self._parts, self._linked = [], 0

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            closed = self._open.pop()
            self._places[closed.tag].pop()
            if closed.tag == closed.element.tag:
                closed.element.stop = len(self.blocks)
                self._shared_depth = min(self._shared_depth, closed.element.depth - 1)

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr":
                self._end_block()
            elif tag == "br":
                self.add_text(" ")
            return
        is_block = tag in _TAG_BIT
        if is_block:
            if not self._open[-1].silent:
                self._end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                current_tag := self._open[-1].element.tag
            ) == "p" or current_tag in tags_to_close:
                self.end_tag(current_tag)
        elif tag == "a":
            self.end_tag("a")
        _, element, in_link, skip_text = self._open[-1]
        if is_block:
            # Classes on <body> describe the whole layout, not a section of the page.
            attribute_roles = (
                _role_bits(attributes) if attributes and tag != "body" else 0
            )
            flags = _TAG_BIT[tag] | _ROLE_OF_TAG.get(tag, 0) | attribute_roles
            style = tag + attributes.get("class", "")
            element = Element(tag, style, flags, element, len(self.blocks))
        in_link = in_link or (tag == "a" and "href" in attributes)
        skip_text = skip_text or tag in _IGNORED_TAGS or _is_hidden(attributes)
        self._places[tag].append(len(self._open))
        self._open.append(_OpenTag(tag, element, in_link, skip_text))

    def end_tag(self, tag: str) -> None:
        if tag in _HEADINGS and self._open[-1].element.tag in _HEADINGS:
            tag = self._open[-1].element.tag
        if tag == "body" or not self._places.get(tag):
            return
        stack_index = self._places[tag][-1]
        if tag in _TAG_BIT and not self._open[stack_index].silent:
            self._end_block()
        if (
            tag in _TAG_BIT
            or tag in _IGNORED_TAGS
            or self._open[stack_index].element is self._open[-1].element
        ):
            self._close_from(stack_index)

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].silent:
            text = unescape(
                _OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", raw_text)
            )
            self._parts.append(text)
            self._linked += len(text.strip()) if self._open[-1].linked else 0

    def close(self) -> None:
        self._end_block()
        self._close_from(0)


def read_blocks(html: str) -> list[Block]:
    """Parse a page's visible blocks, decoding character references and collapsing whitespace."""
    parser, pos = _BlockParser(), 0
    while markup := _MARKUP.search(html, pos):
        parser.add_text(html[pos : markup.start()])
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        attributes = markup["attributes"]
        if markup["slash"]:
            parser.end_tag(tag)
        elif tag and (attributes == "/" or attributes.endswith((" /", '"/', "'/"))):
            parser.start_tag(tag, {})
            parser.end_tag(tag)
        elif tag in _RAW_TEXT_END:
            end_match = _RAW_TEXT_END[tag].search(html, pos)
            pos = end_match.start() if end_match else len(html)
        elif tag:
            parser.start_tag(tag, _parse_attributes(attributes))
    parser.add_text(html[pos:])
    parser.close()
    return parser.blocks
