"""Parse HTML into a tree of block elements and text blocks, stripping inline tags and repairing malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block tags start a new text block, void tags have no content, and the content of ignored tags is skipped.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements with optional end tags: start tag -> (tags it implicitly closes, ancestor tags that limit the scope).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block element. `names` holds its id, class and role."""

    tag: str
    names: str = ""
    parent: "Element | None" = field(default=None, repr=False)


@dataclass
class TextBlock:
    """Text directly inside an element. `linked` is the number of its characters that are link text."""

    element: Element
    text: str
    linked: int


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the block elements in pre-order (root first) and the text blocks in document order."""
    builder = _TreeBuilder()
    # HTMLParser rejects unknown marked sections (browsers treat them as comments) and overlong numeric references.
    builder.feed(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", html.replace("<![", "<!-[")))
    # Drop an unterminated tag or comment at the end of the page; close() would emit it as text.
    if not _MARKUP_PATTERN.match(builder.rawdata):
        builder.close()
    builder.end_block()
    return builder.elements, builder.blocks


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements, self.blocks = [Element("body")], []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._parts = []
        self._link_parts = []
        self._in_link = False
        self._unseen_tag = None
        self._unseen_open = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen_tag:
            self._unseen_open[tag] += 1
            return
        values = {name: value or "" for name, value in attrs}
        hidden = "hidden" in values or _HIDDEN_STYLE_PATTERN.search(
            values.get("style", "")
        )
        if tag in ("br", "hr"):
            self.end_block()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            self._close_implied(tag)
            names = " ".join(
                [
                    "hidden" if hidden else "",
                    *(values.get(name, "") for name in ("id", "class", "role")),
                ]
            )
            self.elements.append(Element(tag, names.strip(), self._open[-1]))
            self._open.append(self.elements[-1])
            self._open_tags[tag] += 1
        elif tag in _IGNORED_TAGS or (
            hidden and tag not in _VOID_TAGS | {"html", "body"}
        ):
            self._unseen_tag, self._unseen_open = tag, Counter([tag])
        elif tag == "a":
            self._in_link = "href" in values and len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tag and self._unseen_open[tag]:
            self._unseen_open[tag] -= 1
            self._unseen_tag = (
                self._unseen_tag if self._unseen_open[self._unseen_tag] else None
            )
        elif self._open_tags[tag]:
            self._unseen_tag = None
            self._close(tag)
        elif tag == "p" and not self._unseen_tag:
            self.end_block()
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._unseen_tag:
            self._parts.append(data)
            if self._in_link:
                self._link_parts.append(data)

    def end_block(self) -> None:
        """Flush any text buffered since the last block boundary into a new text block."""
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                TextBlock(
                    self._open[-1],
                    text,
                    len(" ".join("".join(self._link_parts).split())),
                )
            )
        self._parts, self._link_parts = [], []

    def _close(self, tag: str) -> None:
        self.end_block()
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
        # An unclosed link ends with the block it was opened in.
        if self._in_link > len(self._open):
            self._in_link = False

    def _close_implied(self, tag: str) -> None:
        if self._open[-1].tag == "p" or (
            self._open[-1].tag in HEADING_TAGS and tag != "div"
        ):
            self._close(self._open[-1].tag)
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_tags[name] for name in tags_to_close):
            nearest = next(
                element.tag
                for element in reversed(self._open)
                if element.tag in tags_to_close | scope_tags
            )
            if nearest in tags_to_close:
                self._close(nearest)
