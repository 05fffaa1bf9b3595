"""Simple brute-force reference implementations of the library's distributed operations."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

from tests.support import records


def build_adjacency(edges) -> dict:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    return neighbours


def find_connected_components(edges) -> list[set]:
    unvisited, components = build_adjacency(edges), []
    while unvisited:
        component, stack = set(), [next(iter(unvisited))]
        while stack:
            node = stack.pop()
            component.add(node)
            stack.extend(unvisited.pop(node, ()))
        components.append(component)
    return components


@dataclass
class Element:
    tag: str | None = None
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def find_all(
        self, tag: str, css_class: str | None = None, **attributes: str
    ) -> Iterator["Element"]:
        for child in self.children:
            if isinstance(child, Element):
                classes = [None, *(child.attributes.get("class") or "").split()]
                if (
                    child.tag == tag
                    and css_class in classes
                    and attributes.items() <= child.attributes.items()
                ):
                    yield child
                yield from child.find_all(tag, css_class, **attributes)

    def find(
        self, tag: str, css_class: str | None = None, **attributes: str
    ) -> "Element":
        """Return the first matching descendant, or an empty element if there is none."""
        return next(self.find_all(tag, css_class, **attributes), Element())

    @property
    def text(self) -> str | None:
        return self.tag and "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("document")]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(attrs))
        self.path[-1].children.append(element)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        del self.path[max(depths, default=len(self.path)) :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def parse_html(html: str | None) -> Element:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def extract_page_fields(html: str | None) -> tuple:
    page = parse_html(html)
    seller = page.find("div", "card-body").find("a").text
    price = page.find("meta", itemprop="price").attributes.get("content")
    return (
        page.find("h1", itemprop="name").text,
        seller and seller.strip(),
        price,
        page.find("div", "excerpt").text,
    )


def extract_typed_fields(html: str | None) -> tuple:
    """Parse the title, price, seller, RAM and storage from a product page."""
    title, seller, price_text, excerpt = extract_page_fields(html)
    price_match = re.fullmatch(
        r" *(-?[0-9]{1,18}) *", (price_text or "").partition(".")[0]
    )
    ram = re.search(r", Оперативная память: (\d+ \D+),", excerpt or "")
    storage = re.search(r", Встроенная память: (\d+)(\D+),", excerpt or "")
    return (
        title,
        price_match and int(price_match[1]),
        seller,
        ram and ram[1],
        storage and f"{storage[1]} {storage[2]}",
    )


def read_latest_pages(data_dir: str) -> dict[str, dict]:
    fetches = sorted(
        records(data_dir, "shop_pages"),
        key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]),
    )
    return {fetch["url"]: fetch for fetch in fetches}


def crawl(data_dir: str) -> list[tuple]:
    """Return each product card's page number, position, link, `extract_typed_fields` values and rejection reason."""
    pages, rows = read_latest_pages(data_dir), []
    for url, listing in pages.items():
        page_match = re.fullmatch(
            r"https://shop\.example/phones/page([1-9][0-9]*)#products", url
        )
        if page_match and listing["status"] == 200:
            cards = parse_html(listing["html"]).find_all(
                "div", itemtype="http://schema.example/Product"
            )
            for position, card in enumerate(cards, 1):
                link = card.find("div", "title").find("a").attributes.get("href")
                rows.append(
                    (
                        int(page_match[1]),
                        position,
                        link,
                        *_parse_product(link, pages.get(link)),
                    )
                )
    return rows


def _parse_product(link: str | None, page: dict | None) -> tuple:
    status_ok = True if page and page["status"] == 200 else None
    html = status_ok and page["html"]
    title, price, seller, ram, memory = extract_typed_fields(html)
    required_values = {
        "no_link": link,
        "not_stored": page,
        "bad_status": status_ok,
        "no_title": title,
        "no_seller": seller,
        "bad_price": price,
        "no_excerpt": extract_page_fields(html)[3],
        "no_ram": ram,
        "no_memory": memory,
    }
    return (
        title,
        price,
        seller,
        ram,
        memory,
        next(
            (reason for reason, value in required_values.items() if value is None), None
        ),
    )
