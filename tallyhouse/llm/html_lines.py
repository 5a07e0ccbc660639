"""Extract lines of visible text from HTML using the standard library parser."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags grouped by how they affect text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main nav section".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    HEADINGS,
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup legend".split(),
    "li menu ol p pre summary table tbody td tfoot th thead tr ul".split(),
)
_BREAK_TAGS = frozenset("br hr".split())
_VOID_TAGS = _BREAK_TAGS.union(
    "area base col embed img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas iframe noscript script select style svg template textarea title
    video""".split()
)
_ENDED_BY_SIBLING = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}

# Common boilerplate markers: tags, ARIA roles, and class or id names.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright disqus foot footer gdpr login masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply respond share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
# Class names that describe an element's state or subject, as in has-sidebar or category-social.
_QUALIFIERS = frozenset("category has no tag with without".split())
_ARTICLE_NAMES = frozenset("article content entry post story".split())

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits, which are not valid code points anyway.
_HUGE_REFERENCE = re.compile(r"&#[0-9]{500,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block element spanning the lines from ``first`` to ``end`` (exclusive).

    ``box`` is the nearest enclosing container, and ``landmark`` is the nearest enclosing article
    or main element. Either may be the element itself. ``is_furniture`` flags boilerplate.
    """

    tag: str
    classes: str = ""
    parent: "Element | None" = None
    box: "Element | None" = None
    landmark: "Element | None" = None
    is_furniture: bool = False
    first: int = 0
    end: int = 0

    @property
    def kind(self) -> tuple:
        """Grouping key shared by siblings with the same tag and classes."""
        return self.parent, self.tag, self.classes


@dataclass(frozen=True, slots=True)
class Line:
    """The text between two block boundaries, with the tag count since the previous line.

    ``closing_link`` is the trailing anchor text if the line ends with a link.
    """

    text: str
    tags: int
    link_chars: int
    closing_link: str
    block: Element


@dataclass
class Page:
    """A parsed page's text lines and block elements, in document order."""

    lines: list[Line] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML leniently, closing open elements with their parent and ignoring stray end tags."""
    parser = _LineParser()
    parser.feed(_HUGE_REFERENCE.sub("�", html))
    parser.close()
    return parser.page


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._block = Element("body")
        self._block.box = self._block
        self.page = Page(elements=[self._block])
        self._open: list[tuple[str, bool, bool]] = []
        self._open_counts = Counter()
        self._unread = 0
        self._pieces: list[str] = []
        self._tags = self._link_chars = 0
        self._closing_link = ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        while is_block and tag in _ENDED_BY_SIBLING.get(self._block.tag, ()):
            if any(self._open_counts[name] for name in _SKIPPED_TAGS if self._unread):
                break
            self._close(self._block.tag)
        if (is_block or tag in _BREAK_TAGS) and not self._unread:
            self._end_line()
        self._tags += 1
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        is_skipped = tag in _SKIPPED_TAGS or (bool(attrs) and _is_hidden(attributes))
        self._open.append((tag, is_block, is_skipped))
        self._open_counts[tag] += 1
        self._unread += is_skipped
        if is_block:
            self._enter(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self._open_counts[tag]:
            self._tags += 1
            self._close(tag)
        elif tag in ("p", "br") and not self._unread:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._pieces.append(data)
            if not data.isspace():
                self._closing_link = (
                    " ".join(data.split()) if self._open_counts["a"] else ""
                )
                self._link_chars += len(self._closing_link)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._close(self._open[-1][0])
        self._end_line()
        self._block.end = len(self.page.lines)

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._block
        role = attributes.get("role", "").lower()
        semantic_tag = (
            role if tag in _CONTAINER_TAGS and role in ("article", "main") else tag
        )
        element = Element(
            semantic_tag,
            attributes.get("class", ""),
            parent,
            first=len(self.page.lines),
        )
        element.box = element if tag in _CONTAINER_TAGS else parent.box
        element.landmark = (
            element if semantic_tag in ("article", "main") else parent.landmark
        )
        element.is_furniture = role in _BOILERPLATE_ROLES or _is_boilerplate(
            element, attributes
        )
        self.page.elements.append(element)
        self._block = element

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, is_block, is_skipped = self._open.pop()
            self._open_counts[closed_tag] -= 1
            if is_block:
                if not self._unread:
                    self._end_line()
                self._block.end = len(self.page.lines)
                self._block = self._block.parent
            self._unread -= is_skipped

    def _end_line(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            line = Line(
                text, self._tags, self._link_chars, self._closing_link, self._block
            )
            self.page.lines.append(line)
            self._tags = 0
        self._pieces, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _is_boilerplate(element: Element, attributes: dict[str, str]) -> bool:
    """Detect boilerplate by tag, class or id. Keep article headers, which contain the title."""
    if element.tag in _BOILERPLATE_TAGS or (
        element.tag == "header" and not element.landmark
    ):
        return True
    names = element.classes.split()
    if element.tag not in HEADINGS and "id" in attributes:
        names.append(attributes["id"])
    for name in names:
        parts = {part.lower() for part in _NAME_PARTS.findall(name)}
        is_page_header = (
            "header" in parts and not element.landmark and not parts & _ARTICLE_NAMES
        )
        if (is_page_header or parts & _BOILERPLATE_NAMES) and not parts & _QUALIFIERS:
            return True
    return False
