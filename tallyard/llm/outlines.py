"""Parse an HTML page into block elements and text blocks, each identified by its role in the page layout."""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from tallyard.functions.html import decode_text, read_markup, split_markup

# Elements that do not break a block of text.
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr script style button select svg""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold body text, as opposed to layout containers.
TEXT_TAGS = HEADING_TAGS | frozenset(
    "p ul ol li dl dt dd blockquote pre figure address".split()
)
# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    """title nav menu aside header footer form dialog button select textarea noscript template iframe
    svg""".split()
)
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer
    contentinfo sidebar complementary widget related recommended share sharing social ad ads advert adverts
    advertisement advertising sponsor sponsored promo cookie cookies consent notice newsletter subscribe
    popup modal dialog comment comments replies""".split()
)
# Generic suffixes skipped when classifying a name: `share-button` is boilerplate, but `share-price` is not.
GENERIC_UI_WORDS = frozenset(
    "bar box btn button buttons count icon icons item label link links slot text unit".split()
)
# Each start tag implicitly closes the innermost open element if it has one of the listed tags.
_IMPLICIT_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLICIT_END_TAGS["tr"] = ("td", "th", "tr")
_IGNORED_TAGS = frozenset(("html", "head", "body"))
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as `has-sidebar` or `tag-social` describe an element without identifying its type.
_MODIFIER_CLASS_RE = re.compile(
    r"(?<!\S)(?:(?:category|tag|topic)|(?:[a-z]+[-_]+)?(?:has|with|without|no))[-_A-Z]\S*"
)
_HIDDEN_RE = re.compile(
    r"hidden=|aria-hidden=true|style=.*(?:display|visibility)\s*:\s*(?:none|hidden)"
)


def hash_token(text: str, parent_role: int) -> int:
    """Return a 63-bit hash of a tag or text, seeded with the role of its enclosing element."""
    return xxh3_64_intdigest(text, parent_role) >> 1


@dataclass(eq=False)
class Element:
    """A block element.

    `role` is a hash of its full DOM path and is stable across pages with the same layout.
    `furniture` holds its boilerplate markers.
    """

    tag: str = ""
    role: int = 0
    parent: "Element | None" = None
    furniture: frozenset[str] = frozenset()
    n_unnamed: int = 0


class Block(NamedTuple):
    element: Element
    text: str
    link_chars: int


@dataclass
class Outline:
    """A page's elements (root first) and text blocks, both in document order."""

    elements: list[Element] = field(default_factory=lambda: [Element()])
    blocks: list[Block] = field(default_factory=list)


def _read_tag(markup: str) -> tuple[str | None, str | None, str, frozenset[str]]:
    """Parse markup into its start tag, end tag, element name (without digits) and boilerplate markers."""
    start, attributes, end, _ = read_markup(markup)
    values = dict(pair.split("=", 1) for pair in reversed(attributes))
    values["class"] = _MODIFIER_CLASS_RE.sub("", values.get("class", ""))
    # Ignore heading ids, which are slugs of the heading text, e.g. `related-work`.
    if start in HEADING_TAGS:
        values.pop("id", None)
    names = [
        " ".join(_NAME_WORD_RE.findall(values.get(key, ""))).lower()
        for key in ("class", "id", "role")
    ]
    markers = BOILERPLATE_WORDS.intersection(" ".join(names).split())
    if markers and start in INLINE_TAGS:
        markers &= _extract_name_keywords(
            " ".join(values.get(key, "") for key in ("class", "id", "role"))
        )
    markers |= BOILERPLATE_TAGS & {start}
    if any(map(_HIDDEN_RE.match, attributes)):
        markers |= {"hidden"}
    return start, end, names[0] or names[1], markers


def _extract_name_keywords(names: str) -> set[str]:
    """Return the last non-generic word of each name. Only these keywords can mark inline text as boilerplate."""
    word_lists = (
        [word.lower() for word in _NAME_WORD_RE.findall(name)] for name in names.split()
    )
    return {
        next((word for word in reversed(words) if word not in GENERIC_UI_WORDS), "")
        for words in word_lists
    }


class OutlineReader:
    """Parses pages sequentially, reusing an LRU cache of parsed tags across pages."""

    def __init__(self):
        self._read_tag = lru_cache(4096)(_read_tag)

    def read(self, html: str) -> Outline:
        """Parse `html` into an outline, skipping scripts, styles, comments and unmatched end tags."""
        self._outline, self._texts, self._link_chars = Outline(), [], 0
        self._open, self._n_open = self._outline.elements[:], {}
        tokens = split_markup(html)
        in_link = False
        skip_stack = []
        for text, markup in zip(tokens[::2], [*tokens[1::2], ""]):
            if text and not skip_stack:
                self._texts.append(decode_text(text))
                self._link_chars += len(self._texts[-1].strip()) * in_link
            start, end, name, markers = self._read_tag(markup)
            tag = start or end
            if tag in INLINE_TAGS:
                if tag == "a":
                    in_link = not end and "href" in markup.lower()
                # Inside <pre>, a class such as `comment` is syntax highlighting, not boilerplate.
                if markers and self._n_open.get("pre"):
                    markers -= BOILERPLATE_WORDS
                if not end and (markers or skip_stack[-1:] == [tag]):
                    skip_stack.append(tag)
                elif not start and skip_stack[-1:] == [tag]:
                    skip_stack.pop()
            elif (
                tag
                and tag not in _IGNORED_TAGS
                and not (skip_stack and self._stays_muted(skip_stack[0], start, end))
            ):
                self._end_block()
                if start and not end:
                    self._start(tag, name, markers)
                elif not start and self._n_open.get(tag):
                    self._close(tag)
                    in_link = False
                skip_stack.clear()
        self._end_block()
        return self._outline

    def _stays_muted(self, inline_tag: str, start: str | None, end: str | None) -> bool:
        """Return whether a block tag is part of inline boilerplate. An enclosing element's end tag never is."""
        return start == end or (
            inline_tag in BOILERPLATE_TAGS and not self._n_open.get(end)
        )

    def _start(self, tag: str, name: str, markers: frozenset[str]) -> None:
        while (
            innermost_tag := self._open[-1].tag
        ) == "p" or innermost_tag in _IMPLICIT_END_TAGS.get(tag, ()):
            self._close(innermost_tag)
        parent = self._open[-1]
        # Unnamed containers can only be distinguished by their position among siblings.
        if not name and tag in ("div", "td"):
            parent.n_unnamed += 1
            name = str(parent.n_unnamed)
        self._open.append(
            Element(tag, hash_token(f"<{tag} {name}", parent.role), parent, markers)
        )
        self._outline.elements.append(self._open[-1])
        self._n_open[tag] = self._n_open.get(tag, 0) + 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self._outline.blocks.append(
                    Block(self._open[-1], text, min(self._link_chars, len(text)))
                )
            self._texts, self._link_chars = [], 0
