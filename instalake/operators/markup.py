"""HTML element lookup, the only part of page extraction that cannot be expressed with built-in Spark functions.

Shop pages are not well-formed. An end tag closes the nearest open element with the same name and all elements
opened after it. Unmatched end tags are ignored, and unclosed elements extend to the end of the page. The contents
of comments, scripts and styles are skipped.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# HTML void elements, which have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_INSIDE_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style)(?=[\s/>]){_INSIDE_TAG}(?<!/)>.*?(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*+)({_INSIDE_TAG})>
      | [!?/a-z]{_INSIDE_TAG}>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_UNQUOTED_LAST_VALUE = re.compile(r"""=\s*[^\s"']+\Z""")


class Selector(NamedTuple):
    """Selects elements by tag and, optionally, an exact attribute value. For `class`, any one token may match."""

    tag: str
    attribute: str | None = None
    value: str | None = None


class Page:
    """An HTML page parsed into a flat list of tags. Elements are identified by the index of their start tag."""

    def __init__(self, html: str):
        tokens = _MARKUP.split(html)
        self._text_after = tokens[4::4]
        self._tags = [tag and tag.lower() for tag in tokens[2::4]]
        self._attributes = tokens[3::4]
        self._ends = self._match_end_tags()

    def find_all(self, selector: Selector, inside: int | None = None) -> Iterator[int]:
        """Iterate over matching elements in document order, optionally limited to the descendants of `inside`."""
        indices = (
            range(len(self._tags))
            if inside is None
            else range(inside + 1, self._end(inside))
        )
        return (
            index
            for index in indices
            if self._tags[index] == selector.tag and self._matches(index, selector)
        )

    def find(self, *path: Selector, inside: int | None = None) -> int | None:
        """Find an element by descending into the first match of each selector, without backtracking."""
        for selector in path:
            inside = next(self.find_all(selector, inside), None)
            if inside is None:
                break
        return inside

    def text(self, element: int | None) -> str | None:
        """Return the text of the element and its descendants, with HTML entities decoded."""
        return (
            None
            if element is None
            else "".join(map(unescape, self._text_after[element : self._end(element)]))
        )

    def attribute(self, element: int | None, name: str) -> str | None:
        """Return the attribute value with HTML entities decoded, using the last occurrence if it is duplicated."""
        if element is None:
            return None
        attrs = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(self._attributes[element])
        }
        return unescape(attrs[name]) if name in attrs else None

    def _matches(self, element: int, selector: Selector) -> bool:
        if selector.attribute is None:
            return True
        raw_attrs = self._attributes[element]
        if selector.value not in raw_attrs and "&" not in raw_attrs:
            return False
        value = self.attribute(element, selector.attribute) or ""
        return (
            selector.value in value.split()
            if selector.attribute == "class"
            else selector.value == value
        )

    def _end(self, element: int) -> int:
        return self._ends.get(element, len(self._tags))

    def _match_end_tags(self) -> dict[int, int]:
        end_indices = {}
        open_elements = []
        open_counts = {}
        for index, (tag, raw_attrs) in enumerate(zip(self._tags, self._attributes)):
            if tag is None:
                continue
            if tag[0] == "/":
                name, closed_tag = tag[1:], None
                while closed_tag != name and open_counts.get(name):
                    element = open_elements.pop()
                    closed_tag, end_indices[element] = self._tags[element], index
                    open_counts[closed_tag] -= 1
            elif tag in _VOID_TAGS or (
                raw_attrs.endswith("/") and not _UNQUOTED_LAST_VALUE.search(raw_attrs)
            ):
                end_indices[index] = index
            else:
                open_elements.append(index)
                open_counts[tag] = open_counts.get(tag, 0) + 1
        return end_indices
