"""Lenient HTML parser that builds a standard ``ElementTree``.

Pages can be truncated, have unmatched end tags, or contain markup inside comments and scripts, so
XML parsers reject them. ``html.parser`` handles them but is five times slower than one regex split.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from html import unescape
from xml.etree.ElementTree import Element, TreeBuilder

# HTML elements that never have an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
COMMENT = "#comment"

# Unterminated tokens consume the rest of the page, so no input makes the pattern backtrack.
_MARKUP = re.compile(
    r"""(<(?:
        /[a-zA-Z][^>]*+>?
      | [sS](?i:cript(?=[\s/>]).*?(?:</script\s*>|\Z)|tyle(?=[\s/>]).*?(?:</style\s*>|\Z))
      | [a-zA-Z][^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?[^>=]*+)*+>?
      | !--.*?(?:-->|\Z)
      | [!?][^>]*+>?
    ))""",
    re.DOTALL | re.VERBOSE,
)
_TAG_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
# Python's int() rejects thousands of digits. Eight digits already exceed the maximum code point.
_OVERLONG_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_START, _END, _LEAF = range(3)


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_ENTITY.sub(r"&#\1", text))


class _TagCache(dict):
    """Bounded cache mapping a markup token to its kind, tag name and attributes."""

    def __missing__(self, token: str) -> tuple[int, str, dict]:
        name_match = _TAG_NAME.match(token)
        if name_match is None or not token.endswith(">"):
            tag = _LEAF, COMMENT, {}
        elif name_match[1]:
            tag = _END, name_match[2].lower(), {}
        elif name_match[2].lower() in ("script", "style"):
            tag = _LEAF, name_match[2].lower(), {"class": []}
        else:
            name = name_match[2].lower()
            matches = _ATTRIBUTE.findall(token, name_match.end())
            attributes = {
                key.lower(): _decode_entities("".join(value)) for key, *value in matches
            }
            attributes["class"] = attributes.get("class", "").split()
            self_closing = token.endswith("/>") and not (
                matches and matches[-1][3].endswith("/")
            )
            tag = (
                _LEAF if self_closing or name in VOID_TAGS else _START,
                name,
                attributes,
            )
        if len(self) >= 4096:
            self.clear()
        if len(token) <= 256:
            self[token] = tag
        return tag


_TAG_CACHE = _TagCache()


def parse(html: str) -> Element:
    """Parse HTML into an element tree, storing each ``class`` attribute as a list of names.

    An end tag closes the nearest open element with the same name, and is ignored if there is none.
    Comments, scripts and styles become empty elements. The root's ``unfinished`` attribute lists
    the elements left unclosed at the end of the input.
    """
    builder = TreeBuilder()
    start = builder.start
    end = builder.end
    data = builder.data
    open_tags = []
    open_counts = defaultdict(int)
    unclosed = []
    start("#page", {"unfinished": unclosed})
    tokens = _MARKUP.split(html)
    for (kind, name, attributes), tail in zip(
        map(_TAG_CACHE.__getitem__, tokens[1::2]), tokens[2::2]
    ):
        if kind == _START:
            start(name, attributes)
            open_tags.append(name)
            open_counts[name] += 1
        elif kind == _LEAF:
            start(name, attributes)
            end(name)
        elif open_counts[name]:
            closed_tag = None
            while closed_tag != name:
                closed_tag = open_tags.pop()
                open_counts[closed_tag] -= 1
                end(closed_tag)
        if tail:
            data(_decode_entities(tail) if "&" in tail else tail)
    unclosed.extend(map(end, reversed(open_tags)))
    return end("#page")


def find_all(scope: Element, tag: str, css_class: str | None = None) -> list[Element]:
    """Return descendants of ``scope`` matching a tag (``*`` for any) and class, in document order."""
    elements = scope.iter(tag)
    if tag in (scope.tag, "*"):
        next(elements)
    if css_class is None:
        return list(elements)
    return [element for element in elements if css_class in element.get("class", ())]


def find(
    scope: Element | None, tag: str, css_class: str | None = None
) -> Element | None:
    """Return the first :func:`find_all` match, or None if there is no scope or no match."""
    for element in () if scope is None else scope.iter(tag):
        if (
            css_class is None or css_class in element.get("class", ())
        ) and element is not scope:
            return element
    return None


def find_all_in_scopes(
    scopes: Sequence[Element], tag: str, css_class: str | None = None
) -> list[Element]:
    """Apply :func:`find_all` to each scope, deduplicating matches from nested scopes."""
    if len(scopes) == 1:
        return find_all(scopes[0], tag, css_class)
    return list(
        {
            element: None
            for scope in scopes
            for element in find_all(scope, tag, css_class)
        }
    )


def body_rows(scope: Element) -> list[Element]:
    """Return the table rows in every ``tbody`` under ``scope``."""
    return find_all_in_scopes(find_all(scope, "tbody"), "tr")


def next_siblings(scope: Element) -> dict[Element, Element]:
    """Map each descendant of ``scope`` to its next sibling element, skipping comments."""
    siblings: dict[Element, Element] = {}
    for parent in filter(len, scope.iter()):
        previous = parent[0]
        for child in parent[1:]:
            if child.tag != COMMENT:
                siblings[previous] = child
                previous = child
    return siblings


def text(element: Element | None) -> str | None:
    """Return an element's text content, preserving whitespace."""
    return None if element is None else "".join(element.itertext())


def joined_text(element: Element | None) -> str | None:
    """Strip and concatenate an element's text nodes, e.g. ``32 <b>GB</b>`` becomes ``32GB``."""
    return None if element is None else "".join(map(str.strip, element.itertext()))


def leading_text(element: Element) -> str:
    """Return the text before an element's first non-comment child."""
    result = element.text or ""
    for child in element:
        if child.tag != COMMENT:
            break
        result += child.tail or ""
    return result
