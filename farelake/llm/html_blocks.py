"""Parse a web page into a flat list of visible text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# A block's page region, inferred from the surrounding markup. FURNITURE means boilerplate.
FURNITURE, UNMARKED, ARTICLE = -1, 0, 1

# HTML tags grouped by their role in the text flow.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd mark nobr q
    s samp small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | {
    "blockquote",
    "dd",
    "dl",
    "dt",
    "li",
    "ol",
    "p",
    "pre",
    "ul",
}
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li p td th tr".split())

# Tags, and keywords in `class`, `id` and `role`, that sites commonly use to mark page regions.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs byline comment
    comments complementary consent contentinfo cookie cookies copyright dialog discussion foot
    footer header legal login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply search share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Modifier classes like `has-sidebar` and `tag-social` do not identify the element's own role.
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:has|no|with|tag|category|\w+-with|\w+-has)[-_]\S*"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# The parser raises on character references with thousands of digits. Truncating to eight is safe
# because eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MARKUP_START = re.compile("<[A-Za-z/!?]")
# Must exceed 0.5 so that an article with two equal sections scores higher than either section.
_PARENT_SCORE_WEIGHT = 0.6


class Block(NamedTuple):
    """A run of text between two block-level tags.

    `in_body` is true if the block is inside the element that contains most of the page's prose.
    """

    text: str
    words: int
    link_density: float
    heading_level: int
    region: int
    in_body: bool


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, decoding character references and collapsing whitespace."""
    parser = _PageParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.blocks()


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: _Element | None = None
    region: int = UNMARKED
    unseen: bool = False
    holder: _Element | None = None
    in_body: bool = False


class _PageParser(HTMLParser):
    """Collects text blocks and their enclosing elements, repairing unclosed tags as it parses."""

    def __init__(self):
        super().__init__()
        root = _Element("")
        root.holder = root
        self._elements = [root]
        self._open = [root]
        self._open_tags = Counter()
        self._texts: list[tuple[str, float, _Element]] = []
        self._parts: list[str] = []
        self._linked_chars, self._after_break = 0, False

    def blocks(self) -> list[Block]:
        """Return the blocks parsed so far."""
        self._inherit_regions()
        self._mark_body()
        return [
            Block(
                text,
                text.count(" ") + 1,
                link_density,
                _level(element),
                _resolve_region(element),
                element.in_body,
            )
            for text, link_density, element in self._texts
        ]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._after_break:
            self._parts.append(" ")
            self._after_break = True
            return
        if (
            tag not in _INLINE_TAGS
            and tag not in _IGNORED_TAGS
            and not self._open[-1].unseen
        ):
            self._end_block()
        if tag in _VOID_TAGS:
            return
        container_tag = self._open[-1].holder.tag
        if tag == "a" or tag == container_tag and tag in _IMPLICITLY_CLOSED_TAGS:
            self.handle_endtag(tag)
        elif (
            container_tag == "p"
            and tag not in _INLINE_TAGS
            and tag not in _IGNORED_TAGS
        ):
            self.handle_endtag(container_tag)
        self._open_element(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            self._handle_stray_endtag(tag)
            return
        while True:
            element = self._open[-1]
            if element.holder is element and not element.unseen:
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._open_tags["a"]:
                self._linked_chars += sum(map(len, data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class raises an error for most of these."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Remaining input is either text or a truncated tag or comment. Only flush it if it is text.
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        self._end_block()

    def _handle_stray_endtag(self, tag: str) -> None:
        """Treat `</br>` as a line break and a lone `</p>` as an empty paragraph, as browsers do."""
        if tag == "br":
            self.handle_starttag(tag, [])
        elif tag == "p" and not self._open[-1].unseen:
            self._end_block()

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        hidden = (
            parent.unseen
            or tag in _IGNORED_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        element = _Element(tag, parent, _classify_region(tag, attributes), hidden)
        element.holder = parent.holder if tag in _INLINE_TAGS else element
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            link_density = self._linked_chars / sum(map(len, words))
            self._texts.append((" ".join(words), link_density, self._open[-1].holder))
        self._parts, self._linked_chars, self._after_break = [], 0, False

    def _inherit_regions(self) -> None:
        """Propagate regions to descendants, treating everything inside boilerplate as boilerplate.

        Wrappers of the main content are not boilerplate, even if they are forms. A wrapper is an
        element that contains `main`, or both an `h1` and most of the page's text.
        """
        char_counts = Counter()
        h1_ancestors = set()
        main_ancestors = set()
        for text, _, element in self._texts:
            char_counts[element] += len(text)
        half_total = char_counts.total() / 2
        for element in reversed(self._elements[1:]):
            char_counts[element.parent] += char_counts[element]
            if element.tag == "h1" or element in h1_ancestors:
                h1_ancestors.add(element.parent)
            if contains_main := element.tag == "main" or element in main_ancestors:
                main_ancestors.add(element.parent)
            if (
                contains_main
                or element in h1_ancestors
                and char_counts[element] > half_total
                and element.tag != "header"
            ):
                element.region = max(element.region, UNMARKED)
        for element in self._elements[1:]:
            if element.parent.region == FURNITURE or element.region == UNMARKED:
                element.region = element.parent.region

    def _mark_body(self) -> None:
        """Set `in_body` on the highest-scoring multi-block element and its descendants.

        Words outside links count fully toward their paragraph's container, and with decaying weight
        toward its ancestors. An `h1` child doubles an element's score.
        """
        scores = Counter()
        n_blocks = Counter()
        h1_parents = set()
        for text, link_density, element in self._texts:
            if element.region != FURNITURE:
                scores[element] += (text.count(" ") + 1) * (1 - link_density)
                n_blocks[element] += 1
            if element.tag == "h1":
                h1_parents.add(element.parent)
        for element in reversed(self._elements[1:]):
            n_blocks[element.parent] += n_blocks[element]
            if element.tag in _PROSE_TAGS or element.tag in _INLINE_TAGS:
                scores[element.parent] += scores.pop(element, 0)
            else:
                scores[element.parent] += scores[element] * _PARENT_SCORE_WEIGHT

        def score_candidate(element: _Element) -> float:
            return (
                scores[element]
                * (n_blocks[element] > 1)
                * (1 + (element in h1_parents))
            )

        max(self._elements, key=score_candidate).in_body = True
        for element in self._elements[1:]:
            element.in_body = element.in_body or element.parent.in_body


def _classify_region(tag: str, attributes: dict[str, str]) -> int:
    if tag in _BOILERPLATE_TAGS:
        return FURNITURE
    if tag in _INLINE_TAGS or tag in ("html", "body"):
        return UNMARKED
    attribute_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    )
    words = {
        word.lower()
        for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", attribute_text))
    }
    if words & _BOILERPLATE_WORDS:
        return FURNITURE
    return ARTICLE if tag in _ARTICLE_WORDS or words & _ARTICLE_WORDS else UNMARKED


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_attribute = (
        "hidden" in attributes or attributes.get("aria-hidden") == "true"
    )
    return has_hidden_attribute or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _level(element: _Element) -> int:
    return int(element.tag[1]) if element.tag in _HEADING_TAGS else 0


def _resolve_region(element: _Element) -> int:
    """Return the element's region, treating an `h1` in an article's header as article content."""
    header = element.parent
    if element.tag == "h1" and header.parent and header.parent.region == ARTICLE:
        return ARTICLE
    return element.region
