"""Tokenise an HTML page into words and block-level tags.

Each token is assigned a zone based on the page's markup. Zones catch boilerplate that repeat
detection misses: rotating adverts, user comments, and anything on a single-page host.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

MARKUP, FURNITURE, UNMARKED, ARTICLE = range(4)

# Provisional zones, resolved to one of the above once the whole page is parsed.
_MAIN, _HEADLINE, _FORM = 4, 5, 6

_MAX_LINK_SHARE = 2 / 3

# Inline tags do not break a line of text; void tags have no end tag.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Tags, and words in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template"
    " video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs"
    " comment comments complementary consent contentinfo cookie cookies copyright dialog footer"
    " gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup"
    " promo related replies reply share sharing sidebar sidenav signup social sponsor sponsored"
    " submenu subnav subscribe toolbar topbar topnav widget".split()
)
_PAGE_TAGS = frozenset(["html", "body"])
# A class such as "has-sidebar" describes the layout, not the element.
_LAYOUT_WORDS = frozenset(["category", "has", "no", "tag", "with", "without"])
_IMPLICITLY_CLOSED_TAGS = frozenset(["dd", "dt", "li", "option", "td", "th", "tr"])

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+ )*+) (?:>|\Z)
           | [!?][^>]*+ (?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class _Element:
    tag: str
    zone: int


@dataclass
class _TokenStream:
    """Collects a page's tokens. Text is buffered in ``pieces`` until its block ends."""

    tokens: list[str] = field(default_factory=list)
    zones: bytearray = field(default_factory=bytearray)
    open: list[_Element] = field(default_factory=lambda: [_Element("", UNMARKED)])
    n_open: Counter = field(default_factory=Counter)
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0

    def text(self, fragment: str) -> None:
        fragment = html.unescape(fragment)
        self.pieces.append(fragment)
        if self.n_open["a"]:
            self.link_chars += sum(map(len, fragment.split()))

    def end_block(self) -> None:
        if not self.pieces:
            return
        zone = self.open[-1].zone
        words = "".join(self.pieces).split()
        if self.n_open["h1"]:
            zone = _HEADLINE if zone == _MAIN else zone
        elif zone != ARTICLE and self.link_chars > _MAX_LINK_SHARE * sum(
            map(len, words)
        ):
            zone = FURNITURE
        self.tokens += words
        self.zones += bytes([zone]) * len(words)
        self.pieces, self.link_chars = [], 0

    def start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag not in _INLINE_TAGS:
            self._bound(f"<{tag}>")
            if tag != "br" and self.n_open["p"]:
                self._close("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self.open[-1].tag == tag:
                self._close(tag)
        if tag in _VOID_TAGS or (tag == "svg" and raw_attributes.endswith("/")):
            return
        zone = _classify_zone(tag, raw_attributes, self.open[-1].zone)
        if zone != self.open[-1].zone:
            self.end_block()
        self.open.append(_Element(tag, zone))
        self.n_open[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self._bound(f"</{tag}>")
        if self.n_open[tag]:
            self._close(tag)

    def _bound(self, token: str) -> None:
        self.end_block()
        self.tokens.append(token)
        self.zones.append(MARKUP)

    def _close(self, tag: str) -> None:
        """Close the innermost ``tag`` element and any unclosed elements inside it."""
        while True:
            if self.open[-1].zone != self.open[-2].zone:
                self.end_block()
            closed_tag = self.open.pop().tag
            self.n_open[closed_tag] -= 1
            if closed_tag == tag:
                return


def _classify_zone(tag: str, raw_attributes: str, parent_zone: int) -> int:
    if tag == "main":
        return _MAIN
    if parent_zone == FURNITURE:
        return FURNITURE
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    boilerplate_markers = {tag} & _BOILERPLATE_TAGS
    if attributes and tag not in _PAGE_TAGS:
        for name in " ".join(
            attributes.get(key, "") for key in ("class", "id", "role")
        ).split():
            words = {word.lower() for word in _NAME_WORD.findall(name)}
            boilerplate_markers |= (
                set() if words & _LAYOUT_WORDS else words & _BOILERPLATE_WORDS
            )
        if "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", ""):
            return FURNITURE
    # Some frameworks wrap the whole page, including the article, in a single form.
    if boilerplate_markers == {"form"} and parent_zone != ARTICLE:
        return _FORM
    # A header inside an article contains the headline, so it is not boilerplate.
    if boilerplate_markers - ({"header"} if parent_zone == ARTICLE else set()):
        return FURNITURE
    if (
        "article" in (tag, attributes.get("role"))
        or attributes.get("itemprop") == "articleBody"
    ):
        return ARTICLE
    return _MAIN if attributes.get("role") == "main" else parent_zone


def _narrow_to_main_content(zones: bytes) -> bytes:
    """Restrict the content zones to the marked article, falling back to the main element."""
    if ARTICLE in zones:
        resolved_zones = [FURNITURE, FURNITURE, ARTICLE]
    else:
        resolved_zones = [FURNITURE if _MAIN in zones else UNMARKED, UNMARKED, UNMARKED]
    provisional_zones = bytes([UNMARKED, _MAIN, _HEADLINE, _FORM])
    return zones.translate(
        bytes.maketrans(provisional_zones, bytes([*resolved_zones, FURNITURE]))
    )


def tokenise(page: str) -> tuple[str, bytes]:
    """Return a page's space-separated tokens and their zones.

    Character references are decoded. Comments, scripts, styles and the title are skipped.
    Unbalanced tags are handled as browsers handle them. Outside an article, a block with high link
    density is classified as boilerplate (``FURNITURE``). If the page marks an article, everything
    outside it is also boilerplate.
    """
    stream, position = _TokenStream(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            stream.text(page[position : match.start()])
        position = match.end()
        _, closing_slash, tag, raw_attributes = match.groups()
        if closing_slash:
            stream.end_tag(tag.lower())
        elif tag:
            stream.start_tag(tag.lower(), raw_attributes)
    stream.text(page[position:])
    stream.end_block()
    return " ".join(stream.tokens), _narrow_to_main_content(bytes(stream.zones))
