"""Parse HTML into a simplified DOM of layout elements and their text, for style tree comparison.

Inline elements and plain prose elements, such as a ``<p>`` without a class, are merged into their parent.
Node ids hash the path from the root, so the same position has the same id across a site's pages.
Like a browser, the parser tolerates malformed input: it closes unclosed elements and ignores unmatched end tags.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Captures a tag's closing slash, name and attributes, except for comments, declarations and non-content elements.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|noframes|iframe) (?:\s[^>]*+)? (?<!/)> .*? (?:</\1[^>]*+>?|\Z)
        | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?
        | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")

# HTML tag categories: void, inline and prose.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt figure figcaption caption thead tbody tfoot".split()
)
_ARTICLE_PROSE_TAGS = _PROSE_TAGS | frozenset(
    "ul ol dl table tr td th section header hgroup".split()
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "option": {"option"}}

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav object select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" describe an element's state or metadata, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|is|no|with|without|tag|category)[-_]|[-_](?:open|closed|enabled)$"
)


@dataclass(slots=True, eq=False)
class Node:
    """A layout element in a page.

    Attributes:
        label: The element's tag, id and classes.
        style: The ordered labels of its child elements, representing its presentation.
        texts: Its own text runs as ``(text, is_link)`` pairs, representing its content.
        is_aside: Whether the markup identifies it as boilerplate, such as a menu or comment section.
        is_article: Whether the markup identifies it as the article container. ``in_article`` also covers descendants.
    """

    id: int
    parent: Node | None
    tag: str = ""
    label: str = ""
    is_aside: bool = False
    is_article: bool = False
    in_article: bool = False
    has_title: bool = False
    style: list[str] = field(default_factory=list)
    texts: list[tuple[str, bool]] = field(default_factory=list)


class _Element(NamedTuple):
    label: str
    is_aside: bool
    is_article: bool


class Page:
    """A parsed HTML page.

    ``nodes`` lists parents before children. ``runs`` holds all text in document order; whitespace runs have no node.
    """

    def __init__(self, html: str, site: str):
        self.nodes = [Node(stable_hash(site), None)]
        self.runs: list[tuple[Node | None, str]] = []
        self._open = [("", self.nodes[0])]
        self._n_open = Counter()
        self._n_siblings = Counter()
        self._in_link = False
        parts = iter(_MARKUP_PATTERN.split(html))
        self._add_text(next(parts))
        for _, closing_slash, tag, attributes, text in zip(*[parts] * 5, strict=True):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)

    def text_of(self, selected_nodes: set[Node]) -> str:
        """Return the nodes' text in document order, collapsing whitespace and block boundaries to single spaces."""
        return " ".join(
            "".join(
                text
                for node, text in self.runs
                if node is None or node in selected_nodes
            ).split()
        )

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text))
        node = self._open[-1][1] if (stripped_text := text.strip()) else None
        self.runs.append((node, text))
        if node:
            node.texts.append((stripped_text, self._in_link))

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
            return
        if tag not in _INLINE_TAGS:
            self.runs.append((None, " "))
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        while tag not in _INLINE_TAGS and (
            self._open[-1][0] == "p"
            or self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close()
        element = _parse_element(tag, attributes)
        node = self._open[-1][1]
        if tag in _INLINE_TAGS and not element.is_aside:
            # Track this element only so that its end tag doesn't close an open boilerplate element with the same tag.
            if not self._n_open[tag]:
                return
        else:
            node.style.append(element.label)
            if element.is_aside or element.label not in (
                _ARTICLE_PROSE_TAGS if node.in_article else _PROSE_TAGS
            ):
                node = self._child(node, tag, element)
            node.has_title |= tag == "h1"
        self._open.append((tag, node))
        self._n_open[tag] += 1

    def _child(self, parent: Node, tag: str, element: _Element) -> Node:
        self._n_siblings[parent.id, element.label] += 1
        node_id = stable_hash(
            f"{parent.id}/{element.label}/{self._n_siblings[parent.id, element.label]}"
        )
        is_page_header = not parent.in_article and not {
            "header",
            "site-header",
        }.isdisjoint(element.label.split())
        is_aside = element.is_aside or is_page_header
        in_article = parent.in_article or element.is_article
        self.nodes.append(
            Node(
                node_id,
                parent,
                tag,
                element.label,
                is_aside,
                element.is_article,
                in_article,
            )
        )
        return self.nodes[-1]

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag not in _INLINE_TAGS:
            self.runs.append((None, " "))
        if self._n_open[tag]:
            while self._close() != tag:
                pass

    def _close(self) -> str:
        tag, node = self._open.pop()
        self._n_open[tag] -= 1
        self._in_link &= node is self._open[-1][1]
        return tag


def stable_hash(text: str) -> int:
    """Return a signed 64-bit hash that is deterministic across processes."""
    return xxh64_intdigest(text.encode()) - 2**63


@lru_cache(maxsize=4096)
def _parse_element(tag: str, attributes: str) -> _Element:
    """Label and classify an element. Digits are stripped from ids and classes, as they are specific to a page."""
    attrs = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = re.sub(
        r"\d+", "", f"{attrs.get('id', '')} {attrs.get('class', '')}"
    ).split()
    words = {
        word
        for name in names
        if not _MODIFIER_CLASS_PATTERN.search(name)
        for word in re.split(r"[^a-z]+", name)
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_aside = (
        tag in _BOILERPLATE_TAGS
        or attrs.get("role") in _BOILERPLATE_ROLES
        or not words.isdisjoint(_BOILERPLATE_KEYWORDS)
    )
    is_article = (
        tag in ("article", "main")
        or attrs.get("role") == "main"
        or attrs.get("itemprop") == "articlebody"
    )
    return _Element(" ".join([tag, *sorted(names)]), is_aside or is_hidden, is_article)
