"""A lenient HTML parser that produces a tree of block elements and a list of text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Tag categories: text elements, container elements, and elements whose content is not page text.
_TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre tr caption figcaption summary address legend".split()
)
_GROUP_TAGS = frozenset(
    """article aside blockquote center details dialog div dl fieldset figure footer form header hgroup main menu nav ol
    section table tbody td tfoot th thead ul""".split()
)
_RAW_TAGS = "script style title textarea noscript iframe noframes".split()
_SKIPPED_TAGS = frozenset(
    "template svg canvas object audio video select button".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr html head body".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}

# Boilerplate is detected by tag, by ARIA role, or by a keyword in the class or id.
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog form header".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alert menu".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    masthead menu nav navbar navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe""".split()
)
# Names such as "has-sidebar" or "tag-cookies" are modifiers and do not mark the element itself as boilerplate.
_MODIFIER_WORDS = frozenset("has with without no tag category".split())

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (/?)([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE = re.compile(
    r"(?:class|id|role|itemprop|style)\s*=|hidden", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_RAW_END = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*+)?(?:>|\Z)|\Z", re.IGNORECASE)
    for tag in _RAW_TAGS
}
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,}+;?")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

PLAIN = "plain"
ARTICLE = "article"
FURNITURE = "furniture"


@dataclass(eq=False)
class Element:
    """A block element. ``node`` is a hash of its DOM path, shared by matching elements on other pages of the site."""

    tag: str
    name: str
    role: str
    node: int
    parent: Element | None
    children: list[Element] = field(default_factory=list)
    labels_seen: dict[str, int] = field(default_factory=dict)

    @property
    def holds_text(self) -> bool:
        return self.tag in _TEXT_TAGS

    def lineage(self) -> list[Element]:
        """Return this element and its ancestors, up to the root."""
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path

    def add(self, tag: str, name: str, role: str) -> Element:
        """Append and return a child. Text elements are hashed by label; containers also by their sibling order."""
        label = f"{tag} {name}"
        if tag not in _TEXT_TAGS:
            self.labels_seen[label] = self.labels_seen.get(label, 0) + 1
            label = f"{label} {self.labels_seen[label]}"
        self.children.append(
            Element(
                tag, name, role, xxh3_64_intdigest(label.encode(), self.node) >> 1, self
            )
        )
        return self.children[-1]


@dataclass
class Block:
    """Unescaped, whitespace-normalized text between two block boundaries. ``link_share`` is its link density."""

    element: Element
    text: str
    link_share: float


def _parse_name_and_role(tag: str, raw_attributes: str) -> tuple[str, str]:
    """Return an element's name (its class and id with digits removed) and the role inferred from its markup."""
    matches = (
        _ATTRIBUTE.findall(raw_attributes)
        if raw_attributes and _RELEVANT_ATTRIBUTE.search(raw_attributes)
        else ()
    )
    tag_role = (
        FURNITURE
        if tag in _BOILERPLATE_TAGS
        else ARTICLE if tag in ("article", "main") else PLAIN
    )
    if not matches:
        return "", tag_role
    attributes = {key.lower(): "".join(value) for key, *value in matches}
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    names = [[word.lower() for word in _NAME_WORD.findall(name)] for name in names]
    name = " ".join(sorted(map("-".join, names)))

    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    has_keyword = any(
        _BOILERPLATE_WORDS.intersection(words) and _MODIFIER_WORDS.isdisjoint(words)
        for words in names
    )
    if (
        is_hidden
        or attributes.get("role") in _BOILERPLATE_ROLES
        or (has_keyword and tag not in _HEADINGS)
    ):
        return name, FURNITURE
    if (
        attributes.get("role") in ("main", "article")
        or attributes.get("itemprop") == "articleBody"
    ):
        return name, ARTICLE
    return name, tag_role


class Page:
    """A parsed page, with ``elements`` listed parents first and ``blocks`` in document order. Accepts any input.

    Inline markup is stripped and line breaks become whitespace. Parsing takes linear time and has no nesting limit.
    """

    def __init__(self, html: str, site_hash: int = 0):
        self.elements = [Element("html", "", PLAIN, site_hash & (1 << 63) - 1, None)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False
        # The inline tag whose text is being skipped, its nesting depth, and its enclosing block element.
        self._silent_tag = None
        self._silent_depth = 0
        self._silent_in = None

        pos = 0
        while markup := _MARKUP.search(html, pos):
            if markup.start() > pos:
                self._text(html[pos : markup.start()])
            pos = markup.end()
            closing, tag, attributes = markup.groups()
            if tag and (tag := tag.lower()) not in _VOID_TAGS:
                if closing:
                    self._end(tag)
                elif tag in _RAW_END:
                    pos = _RAW_END[tag].search(html, pos).end()
                else:
                    self._start(tag, attributes)
        self._text(html[pos:])
        self._end_block()

    def _text(self, source: str) -> None:
        if not self._silent_tag:
            self._pieces.append(
                unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", source))
                if "&" in source
                else source
            )
            self._link_chars += self._in_link and len(self._pieces[-1])

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _TEXT_TAGS or tag in _GROUP_TAGS:
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
            name, role = _parse_name_and_role(
                "div" if tag == "header" and self._open["article"] else tag, attributes
            )
            self._current = self._current.add(tag, name, role)
            self.elements.append(self._current)
            self._open[tag] += 1
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()
        elif self._silent_tag:
            self._silent_depth += tag == self._silent_tag
        elif tag in _SKIPPED_TAGS or (
            not self._open["pre"]
            and _parse_name_and_role(tag, attributes)[1] == FURNITURE
        ):
            if not attributes.endswith("/"):
                self._silent_tag, self._silent_depth, self._silent_in = (
                    tag,
                    1,
                    self._current,
                )
        elif tag == "a":
            self._in_link = True

    def _end(self, tag: str) -> None:
        if tag in _TEXT_TAGS or tag in _GROUP_TAGS:
            self._end_block()
            target_depth = self._open[tag] - 1
            while self._open[tag] > max(target_depth, 0):
                self._close()
        elif tag == self._silent_tag:
            self._silent_depth -= 1
            self._silent_tag = tag if self._silent_depth else None
        elif tag == "a":
            self._in_link = False

    def _close(self) -> None:
        if self._current is self._silent_in:
            self._silent_tag = None
        self._in_link = False
        self._open[self._current.tag] -= 1
        self._current = self._current.parent

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._current, text, min(self._link_chars / len(text), 1))
                )
            self._pieces, self._link_chars = [], 0
