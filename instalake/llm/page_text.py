"""Extract visible text and metadata from an HTML page."""

import re
from html import unescape
from typing import NamedTuple

# Elements that start a new line.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr li main nav ol option p pre section summary table td th title tr ul""".split()
)
# Elements that link to other resources, mapped to the attribute that holds the URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
}

_INSIDE_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|template)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*+)({_INSIDE_TAG})>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


class PageContent(NamedTuple):
    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_page(html: str) -> PageContent:
    """Extract a page's text, title, meta tags and links, tolerating malformed markup.

    The text has one line per block, with entities decoded and whitespace collapsed. Comments, scripts and styles are
    excluded. Link URLs are not resolved or normalised.
    """
    segments = _MARKUP.split(html)
    lines = [[segments[0]]]
    title = None
    metas = []
    links = []
    for tag, raw_attrs, following_text in zip(
        segments[2::4], segments[3::4], segments[4::4]
    ):
        tag = (tag or "").lower()
        if tag.removeprefix("/") in _BLOCK_TAGS:
            lines.append([])
            if tag == "title" and title is None:
                title = _normalise_text(following_text)
        elif tag == "meta":
            metas.append(_attributes(raw_attrs))
        elif tag in _LINK_ATTRIBUTES and (
            url := _attributes(raw_attrs).get(_LINK_ATTRIBUTES[tag])
        ):
            links.append(
                {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
            )
        if following_text:
            lines[-1].append(following_text)
    text = "\n".join(
        filter(None, (_normalise_text("".join(line)) for line in lines if line))
    )
    return PageContent(text, title, metas, links)


def _normalise_text(text: str) -> str:
    return " ".join(unescape(text).split())


def _attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }
