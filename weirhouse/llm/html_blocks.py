"""Parse HTML into blocks of visible text, each annotated with its role in the page based on the enclosing markup."""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

# Block zones: marked as boilerplate (FURNITURE), unmarked, inside the main element, or inside an article.
FURNITURE, PLAIN, MAIN, ARTICLE = range(4)

# HTML elements grouped by how they are rendered.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
# Elements with optional end tags, mapped to the start tags that close them. Any block element closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})
# Common elements whose content is ordinary markup. Without attributes, only the tag name needs parsing.
_ORDINARY = _BLOCK_TAGS | frozenset("a b br code em i span strong".split())
_BARE_TAG = re.compile(r"</?([a-z0-9]+)>")

# Tags, ARIA roles and class or id keywords that commonly indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Classes such as "has-sidebar" or "tag-social" describe the element's context or topic, not the element itself.
_DESCRIPTIVE = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")


class Block(NamedTuple):
    """Whitespace-normalised text with its enclosing tag, its zone and whether it is mostly link text."""

    text: str
    tag: str
    zone: int
    is_links: bool


class _Element(NamedTuple):
    """An open element and the state its children inherit.

    ``heading_zone`` is tracked separately so that headings in an article's header are not treated as boilerplate.
    """

    tag: str
    block_tag: str = "body"
    zone: int = PLAIN
    heading_zone: int = PLAIN
    is_visible: bool = True
    is_link: bool = False


class _Hints(NamedTuple):
    """The attribute values used to classify an element. ``names`` holds its classes and id."""

    names: str = ""
    role: str | None = None
    is_hidden: bool = False
    has_href: bool = False

    @classmethod
    def of(cls, attributes: dict[str, str | None]) -> _Hints:
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        is_hidden = "hidden" in attributes or "display:none" in (
            attributes.get("style") or ""
        ).replace(" ", "")
        return cls(names, attributes.get("role"), is_hidden, "href" in attributes)


_NO_HINTS = _Hints()


def parse_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded. Accepts any string."""
    parser = _BlockParser()
    # Treat marked sections as comments, as browsers do, because HTMLParser rejects unknown ones.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("")]
        self._open_counts = defaultdict(int)
        self._pieces: list[str] = []
        self._characters_by_zone = defaultdict(int)
        self._linked_characters = 0

    def parse_starttag(self, i: int) -> int:
        if (match := _BARE_TAG.match(self.rawdata, i)) and match[1] in _ORDINARY:
            self.handle_starttag(match[1], [])
            return match.end()
        return super().parse_starttag(i)

    def parse_endtag(self, i: int) -> int:
        if (match := _BARE_TAG.match(self.rawdata, i)) and match[1] in _ORDINARY:
            self.handle_endtag(match[1])
            return match.end()
        return super().parse_endtag(i)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line and column tracking, since this parser never reports positions."""
        return j

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ())
                and self._open[-1].is_visible
            ):
                self.handle_endtag(self._open[-1].block_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._open.append(
                _create_element(
                    tag, _Hints.of(dict(attrs)) if attrs else _NO_HINTS, self._open[-1]
                )
            )
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        # An unmatched inline end tag must not close its enclosing block or anything outside it.
        can_close_blocks = tag in _BLOCK_TAGS or tag in _INVISIBLE_TAGS
        while self._open_counts[tag] and (
            can_close_blocks or self._open[-1].tag not in _BLOCK_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_visible:
            self._pieces.append(data)
            char_count = len(data.strip())
            self._characters_by_zone[element.zone] += char_count
            self._linked_characters += element.is_link * char_count

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            zone = max(self._characters_by_zone, key=self._characters_by_zone.get)
            is_mostly_links = 2 * self._linked_characters > sum(
                self._characters_by_zone.values()
            )
            self.blocks.append(
                Block(text, self._open[-1].block_tag, zone, is_mostly_links)
            )
        self._pieces, self._characters_by_zone, self._linked_characters = (
            [],
            defaultdict(int),
            0,
        )


@functools.lru_cache(maxsize=1024)
def _create_element(tag: str, hints: _Hints, parent: _Element) -> _Element:
    """Create the element for a start tag. Cached because pages repeat the same few kinds of element."""
    names = _DESCRIPTIVE.sub("", hints.names.lower())
    role = hints.role
    markers = (
        set()
        if tag in ("html", "body", "main")
        else _BOILERPLATE_WORDS.intersection(re.findall("[a-z]+", names))
    )
    markers |= (_BOILERPLATE_TAGS & {tag}) | (_BOILERPLATE_ROLES & {role})

    zone = parent.heading_zone if tag in _HEADING_TAGS else parent.zone
    heading_zone = parent.heading_zone
    if markers == {"header"} and (parent.zone >= MAIN or tag in _HEADING_TAGS):
        zone = zone if tag in _HEADING_TAGS else FURNITURE
    elif markers:
        zone = heading_zone = FURNITURE
    elif tag == "main" or role == "main":
        zone = heading_zone = max(zone, MAIN)
    elif zone != FURNITURE and (tag == "article" or role == "article"):
        zone = heading_zone = ARTICLE

    is_visible = (
        parent.is_visible and tag not in _INVISIBLE_TAGS and not hints.is_hidden
    )
    is_link = parent.is_link or (tag == "a" and hints.has_href)
    return _Element(
        tag,
        tag if tag in _BLOCK_TAGS else parent.block_tag,
        zone,
        heading_zone,
        is_visible,
        is_link,
    )
