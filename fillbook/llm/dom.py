"""Parse possibly malformed HTML into a tree of block elements and their text."""

import re
from html import unescape
from typing import NamedTuple

# HTML tags grouped by how the parser handles them. All other tags are inline and only contribute their text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav section td".split()
)
_SKIPPED_TAGS = "audio button canvas iframe noscript object script select style svg template textarea title video".split()
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Maps a start tag to (open tags that it implicitly closes, scope tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Words in a class, id or role that indicate boilerplate such as menus, notices, adverts and comments.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe
    toolbar widget""".split()
)

# Limit the nesting depth, as browsers do. Deeper elements still end blocks, and their text is kept.
_MAX_DEPTH = 100

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Treat non-ASCII characters as part of a word, otherwise "navío" would match "nav".
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9\x80-\U0010FFFF]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate to eight digits, which already exceeds the Unicode range. Python refuses to parse thousands of digits.
_NUMERIC_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_CLOSING_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in _SKIPPED_TAGS
}


class Element:
    """A block element. Its ``label`` is its tag and first class, with digits removed from the class.

    ``furniture`` flags definite boilerplate, based on the tag or on being hidden. ``suspect`` flags likely
    boilerplate (a form, or a matching class, id or role) that might instead wrap the whole page.
    """

    __slots__ = ("tag", "label", "parent", "children", "furniture", "suspect")

    def __init__(self, tag: str, attributes: str = "", parent: "Element | None" = None):
        self.tag = tag
        self.label = tag
        self.parent = parent
        self.children: list[Element] = []
        self.furniture = tag in _BOILERPLATE_TAGS
        self.suspect = tag == "form"
        if tag == "header":
            self.furniture = all(
                ancestor.tag != "article" for ancestor in self.lineage()
            )
        if attributes:
            first_class, is_hidden, has_boilerplate_name = _parse_attributes(
                tag, attributes
            )
            self.label = f"{tag}.{first_class}" if first_class else tag
            self.furniture |= is_hidden
            self.suspect |= has_boilerplate_name and tag not in HEADING_TAGS

    def lineage(self) -> list["Element"]:
        """Return the path from the root to this element, inclusive."""
        return [*self.parent.lineage(), self] if self.parent else [self]


class Block(NamedTuple):
    """Whitespace-normalized text between two block boundaries, with its count of non-link characters."""

    element: Element
    text: str
    unlinked: int


class Page:
    """A parsed page, with its ``elements`` (root first) and text ``blocks`` in document order."""

    def __init__(self, html: str):
        self.elements = [Element("body")]
        self.blocks: list[Block] = []
        self._open = self.elements[:]
        self._texts: list[str] = []
        self._linked, self._in_link = 0, False
        self._read(html)

    def _read(self, html: str) -> None:
        pos, unclosed_tags = 0, set()
        while match := _MARKUP_PATTERN.search(html, pos):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            pos = match.end()
            closing, tag, attributes = match.groups("")
            tag = tag.lower()
            if tag in _BLOCK_TAGS:
                self._end_block()
                if closing:
                    self._close({tag})
                else:
                    self._start(tag, attributes)
            elif tag == "a":
                self._in_link = not closing and "href" in attributes.lower()
            elif tag == "br":
                self._texts.append(" ")
            elif tag == "hr":
                self._end_block()
            elif (
                tag in _CLOSING_TAG_PATTERNS
                and not closing
                and not attributes.endswith("/")
                and tag not in unclosed_tags
            ):
                if closing_match := _CLOSING_TAG_PATTERNS[tag].search(html, pos):
                    pos = closing_match.end()
                elif tag in ("script", "style"):
                    pos = len(html)
                else:
                    unclosed_tags.add(tag)
        self._add_text(html[pos:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        self._texts.append(
            unescape(
                _NUMERIC_REFERENCE_PATTERN.sub(r"&#\1", text) if "&#" in text else text
            )
        )
        if self._in_link:
            self._linked += len(self._texts[-1].strip())

    def _end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            self.blocks.append(
                Block(self._open[-1], text, max(len(text) - self._linked, 0))
            )
        self._texts, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if self._open[-1].tag == "p" or (
            self._open[-1].tag in HEADING_TAGS and tag in PROSE_TAGS
        ):
            self._open.pop()
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if len(self._open) < _MAX_DEPTH:
            element = Element(tag, attributes, self._open[-1])
            self._open[-1].children.append(element)
            self.elements.append(element)
            self._open.append(element)

    def _close(self, tags: set[str], scope_tags: set[str] | tuple = ()) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                del self._open[depth:]
                return
            if self._open[depth].tag in scope_tags:
                return


def _parse_attributes(tag: str, raw_attributes: str) -> tuple[str, bool, bool]:
    """Return an element's first class or id without digits, whether it is hidden, and whether it has a boilerplate name."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    names = f"{attributes.get('class', '')} {attributes.get('id', '')} {attributes.get('role', '')}"
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    has_boilerplate_name = any(
        word.lower() in _BOILERPLATE_WORDS for word in _NAME_WORD_PATTERN.findall(names)
    )
    # Ignore heading ids: they are anchors generated from the text and would give every section a distinct layout.
    label_names = attributes.get("class", "") if tag in HEADING_TAGS else names
    return (
        re.sub(r"\d+", "", "".join(label_names.split()[:1]))[:40],
        is_hidden,
        has_boilerplate_name,
    )
