"""Parse HTML into lines of text, each annotated with its tag count and enclosing element."""

import re
from dataclasses import dataclass
from html.parser import HTMLParser


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by their role in text extraction.
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
INVISIBLE_TAGS = _name_set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video"""
)
TEXT_TAGS = _name_set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th"
)
GROUPING_TAGS = _name_set("dl figure hgroup ol table tbody tfoot thead tr ul")
BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav")
CONTAINER_TAGS = BOILERPLATE_TAGS | _name_set(
    "address article body center details div fieldset html main section td"
)
BLOCK_TAGS = TEXT_TAGS | GROUPING_TAGS | CONTAINER_TAGS | _name_set("hr summary")

# For elements with optional end tags, maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "li": _name_set("li"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}

# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = _name_set(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer discussion disqus foot footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget"""
)

# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Numeric character references that could exceed Python's digit limit for int conversion.
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{600,};?")
_MARKUP = re.compile("<[a-zA-Z/!?]")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the lines from ``first_line`` to ``end_line`` (exclusive)."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    first_line: int = 0
    end_line: int = 0
    n_chars: int = 0
    block: "Element | None" = None
    """The nearest enclosing block, which may be the element itself."""
    container: "Element | None" = None
    """The nearest container of paragraphs, lists and tables, which may be the element itself."""
    article: "Element | None" = None
    """The nearest enclosing element marked as an article, which may be the element itself."""
    is_unseen: bool = False
    is_link: bool = False
    is_furniture: bool = False
    has_headline: bool = False
    has_main: bool = False

    @property
    def n_lines(self) -> int:
        """The number of lines in the element."""
        return self.end_line - self.first_line

    @property
    def is_named(self) -> bool:
        """Whether the element has a CSS class or is a ``section``, unlike a plain ``div``."""
        return bool(self.classes) or self.tag == "section"

    def holds(self, line_index: int) -> bool:
        """Return whether the element contains the line at this index."""
        return self.first_line <= line_index < self.end_line

    def is_twin_of(self, other: "Element") -> bool:
        """Return whether both have the same parent, tag and classes, as in a split article."""
        return (self.parent, self.tag, self.classes) == (
            other.parent,
            other.tag,
            other.classes,
        )


@dataclass
class Line:
    """The text between two block boundaries."""

    text: str
    n_tags: int
    link_chars: int
    block: Element
    container: Element
    """The nearest container that also contains other lines."""
    wrapper: Element | None = None
    """The outermost container with only this line, such as a div used as a paragraph."""
    is_headline: bool = False

    @property
    def is_furniture(self) -> bool:
        """Whether the line is marked as boilerplate, such as a menu, notice, advert or comment."""
        return self.block.is_furniture

    @property
    def series(self) -> tuple:
        """The grouping key for related paragraphs: container, plus wrapper tag and classes."""
        return self.container, self.wrapper and (self.wrapper.tag, self.wrapper.classes)

    @property
    def is_running_text(self) -> bool:
        """Whether the line is a paragraph, heading, item or cell rather than bare container text."""
        return self.block.tag in TEXT_TAGS

    @property
    def is_links(self) -> bool:
        """Whether this is a non-headline line with high link density, such as a menu entry."""
        return self.link_chars > 0.8 * len(self.text) and not self.is_headline

    @property
    def prose_chars(self) -> int:
        """The number of non-link characters, or zero for boilerplate and link-heavy lines."""
        return (
            0
            if self.is_furniture or self.is_links
            else max(len(self.text) - self.link_chars, 0)
        )


def parse_lines(html: str) -> list[Line]:
    """Return the visible lines of a page in document order."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html))
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("html")
        root.block = root.container = root
        self.lines: list[Line] = []
        self._open = [root]
        self._n_open: dict[str, int] = {}
        self._blocks: list[Element] = []
        self._parts: list[str] = []
        self._n_tags = self._link_chars = 0
        self._after_break = False
        self._title = ""

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS or tag == "br" and self._after_break:
            self._end_line()
        if tag in BLOCK_TAGS:
            while (
                open_block := self._open[-1].block.tag
            ) == "p" or open_block in IMPLIED_END_TAGS.get(tag, ()):
                self._close_through(open_block)
        self._n_tags += 1
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag not in VOID_TAGS:
            self._push(tag, dict(attrs))

    def handle_endtag(self, tag):
        if self._n_open.get(tag):
            self._n_tags += 1
            # A misnested inline end tag must not close blocks opened inside that element.
            if (
                tag in BLOCK_TAGS
                or tag in INVISIBLE_TAGS
                or tag == "a"
                or self._open[-1].tag not in BLOCK_TAGS
            ):
                self._close_through(tag)

    def handle_data(self, data):
        element = self._open[-1]
        if element.tag == "title" and not self._title:
            self._title = " ".join(data.split())
        elif not element.is_unseen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if element.is_link:
                self._link_chars += len(" ".join(data.split())) + 1

    def parse_marked_section(self, i, report=1):
        # The base class raises on "<![" plus an unknown keyword; browsers parse it as a comment.
        return self.parse_bogus_comment(i, report)

    def close(self):
        # Drop an unterminated tag or comment as browsers do; the base class takes quadratic time.
        if not _MARKUP.match(self.rawdata):
            super().close()
        self._end_line()
        while len(self._open) > 1:
            self._close_through(self._open[-1].tag)
        root = self._open[0]
        root.end_line = len(self.lines)
        for block in self._blocks:
            # Ignore boilerplate tags and keywords on a block that wraps the main content.
            has_most_text = 2 * block.n_chars > root.n_chars
            wraps_content = block.has_main or block.has_headline and has_most_text
            parent_block = block.parent.block
            block.is_furniture = (
                parent_block.is_furniture or block.is_furniture and not wraps_content
            )
        for line in self.lines:
            while line.container.parent and line.container.n_lines == 1:
                line.wrapper, line.container = (
                    line.container,
                    line.container.parent.container,
                )
        if headlines := [line for line in self.lines if self._headline_rank(line)]:
            max(headlines, key=self._headline_rank).is_headline = True

    def _headline_rank(self, line: Line) -> float:
        """Score a headline candidate; headings that match more of the page title score higher."""
        if line.is_furniture or line.block.tag not in ("h1", "h2", "h3"):
            return 0
        is_h1 = line.block.tag == "h1"
        title_overlap = (
            len(line.text) / len(self._title) if line.text in self._title else 0
        )
        return is_h1 / 10 + title_overlap if is_h1 or title_overlap > 0.3 else 0

    def _push(self, tag: str, attrs: dict[str, str | None]) -> None:
        parent = self._open[-1]
        element = Element(tag, parent, attrs.get("class") or "", len(self.lines))
        is_article = tag == "article" or attrs.get("itemprop") == "articleBody"
        element.article = element if is_article else parent.article
        element.block = element if tag in BLOCK_TAGS else parent.block
        element.container = element if tag in CONTAINER_TAGS else parent.container
        element.is_link = parent.is_link or tag == "a" and "href" in attrs
        element.is_furniture = _is_boilerplate(tag, attrs, parent.article is not None)
        element.is_unseen = (
            parent.is_unseen or tag in INVISIBLE_TAGS or _is_hidden(attrs)
        )
        element.has_headline = tag == "h1"
        element.has_main = tag == "main" or attrs.get("role") == "main"
        if tag in BLOCK_TAGS:
            self._blocks.append(element)
        elif element.is_furniture and parent.block.tag not in TEXT_TAGS:
            element.is_unseen = True
        self._open.append(element)
        self._n_open[tag] = self._n_open.get(tag, 0) + 1

    def _close_through(self, tag: str) -> None:
        while True:
            element = self._open[-1]
            if element.block is element:
                self._end_line()
            self._open.pop()
            self._n_open[element.tag] -= 1
            element.end_line = len(self.lines)
            element.parent.n_chars += element.n_chars
            element.parent.has_headline |= element.has_headline
            element.parent.has_main |= element.has_main
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            block = self._open[-1].block
            block.n_chars += len(text)
            self.lines.append(
                Line(text, self._n_tags, self._link_chars, block, block.container)
            )
            self._n_tags = 0
        self._parts, self._link_chars, self._after_break = [], 0, False


def _is_boilerplate(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    markers = {tag} & BOILERPLATE_TAGS
    if attrs and tag not in ("html", "body"):
        attr_text = " ".join(attrs.get(key) or "" for key in ("class", "id", "role"))
        tokens = _NAME_PART.findall(_DESCRIPTIVE_CLASS.sub("", attr_text))
        markers |= BOILERPLATE_KEYWORDS.intersection(map(str.lower, tokens))
    # A header inside an article contains the headline, so it does not count as boilerplate.
    return bool(markers - {"header"} if in_article else markers)


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    return (
        "hidden" in attrs
        or "style" in attrs
        and bool(_HIDDEN_STYLE.search(attrs["style"] or ""))
    )
