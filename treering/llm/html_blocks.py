"""Parse a web page into text blocks, each with the hash of its enclosing element subtree.

Parsing is as lenient as a browser's: end tags may be missing or unmatched, and a page may be truncated anywhere.
It runs in time linear in the page length, with no limit on nesting depth.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import batched

from xxhash import xxh3_64_hexdigest

# A block's zone: inside the marked-up article, outside it, or on a page with no article markup.
ARTICLE, AROUND, UNMARKED = range(3)

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not markup, followed by elements whose content is not prose.
RAW_TEXT_TAGS = "script style title textarea noscript noembed noframes iframe".split()
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes. Every block tag also closes an open paragraph.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}}
# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu nav navbar navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)
# A class or id with one of these words is ignored: it describes the page or its topic ("has-sidebar", "tag-cookies").
MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | ({"|".join(RAW_TEXT_TAGS)})(?=[\s/>]) (?:[^>]*/>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
            | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
            | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects very long integer strings, so truncate them. Eight digits already exceed the Unicode range.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """A block-level element. Its ``digest`` covers its tag, its text and its children's digests, in order."""

    tag: str
    cue: str | None
    parent: Element | None
    parts: list[str] = field(default_factory=list)
    digest: str = ""
    chars: int = 0
    has_title: bool = False
    # The innermost enclosing "article" or "main" section, and whether the element is part of boilerplate.
    section: str | None = None
    furniture: bool = False


@dataclass(slots=True)
class TextBlock:
    """A run of text, its innermost enclosing element, and whether it is mostly link text."""

    text: str
    element: Element
    linked: bool
    zone: int = UNMARKED
    # Whether the markup alone identifies the block as boilerplate.
    furniture: bool = False


@lru_cache(maxsize=4096)
def _classify_tag(tag: str, attributes: str) -> str | None:
    """Classify a start tag as "unread" (ignored), "main", "furniture" (boilerplate), "header", "article" or None."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    words_per_name = [
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} for name in names
    ]
    words = set().union(*filter(MODIFIER_KEYWORDS.isdisjoint, words_per_name))
    if tag in ("html", "body"):
        return None
    if (
        tag in IGNORED_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        return "unread"
    if "main" in (tag, role):
        return "main"
    if (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or words & BOILERPLATE_KEYWORDS
    ):
        return "furniture"
    if tag == "header" or "header" in words:
        return "header"
    return "article" if "article" in (tag, role) else None


class _BlockParser:
    """HTML parser that tracks the stack of open elements and buffers text until the current block ends."""

    def __init__(self) -> None:
        self.elements = [Element("html", None, None)]
        self.blocks: list[TextBlock] = []
        self._current = self.elements[0]
        self._stack: list[tuple[str, bool]] = []
        self._open: Counter[str] = Counter()
        self._unread = self._link_chars = 0
        self._pieces: list[str] = []

    def read(self, html: str) -> None:
        for text, _, tag, attributes in batched(
            [
                *_MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}")),
                None,
                None,
                None,
            ],
            4,
        ):
            if text and not self._unread:
                self._pieces.append(
                    unescape(
                        _NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text)
                        if "&#" in text
                        else text
                    )
                )
                if self._open.get("a"):
                    self._link_chars += len(text.strip())
            if tag and tag[0] == "/":
                self._end(tag[1:].lower())
            elif tag:
                self._start(tag.lower(), attributes)
        while self._stack:
            self._pop()
        self._leave_element()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while (
                self._current.tag == "p"
                or self._current.tag in IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._end(self._current.tag)
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
        if tag in VOID_TAGS or (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return
        role = _classify_tag(tag, attributes)
        self._stack.append((tag, role == "unread"))
        self._open[tag] += 1
        self._unread += role == "unread"
        if tag in BLOCK_TAGS:
            self._current = Element(
                tag, role, self._current, has_title=tag == "h1" or role == "main"
            )
            self.elements.append(self._current)

    def _end(self, tag: str) -> None:
        if self._open.get(tag):
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _pop(self) -> str:
        tag, is_ignored = self._stack.pop()
        self._open[tag] -= 1
        self._unread -= is_ignored
        if tag in BLOCK_TAGS:
            self._leave_element()
        return tag

    def _leave_element(self) -> None:
        self._end_block()
        element = self._current
        element.digest = xxh3_64_hexdigest(
            "\n".join([element.tag, *element.parts]).encode()
        )
        if parent := element.parent:
            parent.parts.append(f"\t{element.digest}")
            parent.chars += element.chars
            parent.has_title |= element.has_title
            self._current = parent

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    TextBlock(text, self._current, 3 * self._link_chars > 2 * len(text))
                )
                self._current.parts.append(text)
                self._current.chars += len(text)
            self._pieces, self._link_chars = [], 0


def parse_blocks(html: str) -> list[TextBlock]:
    """Return a page's text blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.read(html)
    _propagate_roles(parser.elements)
    sections = {
        block.element.section for block in parser.blocks if not block.element.furniture
    }
    content_section = next(
        (section for section in ("article", "main") if section in sections), None
    )
    for block in parser.blocks:
        element = block.element
        if content_section:
            is_title = element.tag == "h1" and element.section is not None
            block.zone = (
                ARTICLE if element.section == content_section or is_title else AROUND
            )
        is_menu = not content_section and block.linked and element.tag != "h1"
        block.furniture = element.furniture or block.zone == AROUND or is_menu
    return parser.blocks


def _propagate_roles(elements: list[Element]) -> None:
    """Propagate roles to descendants. An article's header is kept for its title; nested articles count as comments."""
    root, *descendants = elements
    for element in descendants:
        parent, role = element.parent, element.cue
        is_comment = role == "article" == parent.section
        is_marked_boilerplate = (
            role == "furniture"
            or is_comment
            or (role == "header" and parent.section is None)
        )
        # A form or layout element containing the title and nearly all the text is a page wrapper, not boilerplate.
        is_wrapper = (
            element.has_title and role != "header" and element.chars > 0.8 * root.chars
        )
        element.furniture = parent.furniture or (
            is_marked_boilerplate and not is_wrapper
        )
        element.section = (
            role
            if role in ("article", "main") and parent.section != "article"
            else parent.section
        )
