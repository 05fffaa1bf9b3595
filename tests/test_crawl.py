"""Test page extraction against a reference tree built with Python's standard HTML parser."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from instalake.operators.markup import Page, Selector
from instalake.plans.crawl import coverage, fields
from instalake.plans.flows import dry_run
from instalake.plans.flows.sql import REJECTS_BY_STAGE
from instalake.sources.datasets import read_table
from tests.brute_force import (
    crawl,
    read_latest_pages,
    extract_page_fields,
    extract_typed_fields,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    connect_duckdb,
    records,
    table,
)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<DIV CLASS='a  x'>one<br>two</Div>three", "onetwo"),
        ('<div title="a>b" class=x>&lt;&#1103;&nbsp;&amp;amp;</div>', "<я &amp;"),
        (
            '<div class="x-y">no</div><div class="X">no</div><div class="&#120;">yes</div>',
            "yes",
        ),
        ('<div class="x">a<div>b</div>c<p>d<p>e</div>f', "abcde"),
        ('<main><div class="x">a</span>b</main>c', "ab"),
        ('<div class="x">1 < 2 <3 &am<b>p;', "1 < 2 <3 &amp;"),
        ('<div class="x">a<!-- </div> -->b<script>"</div>"</script>c</div>', "abc"),
        ('<a title="<!--"><div class="x">a</div>-->', "a"),
        ('<div class="x"/>a', ""),
        ('<div class="x" data-url=/a/>a</div>', "a"),
        ('<div class="x">a<a href="cut', "a"),
        ('<!-- <div class="x">a</div>', None),
        ("", None),
    ],
)
def test_element_text_in_malformed_html(html, text):
    page = Page(html)
    assert page.text(page.find(Selector("div", "class", "x"))) == text


def test_deeply_nested_unbalanced_html_parses_in_linear_time():
    page = Page("<div>" * 50_000 + "</b>" * 50_000 + '<a b="' * 50_000)
    assert page.text(page.find(Selector("div"))) == ""


def test_links(spark, any_dir):
    links = [card[:3] for card in crawl(any_dir)]
    pages = read_latest_pages(any_dir)
    fetch_counts = Counter(fetch["url"] for fetch in records(any_dir, "shop_pages"))
    assert_same_rows(
        coverage.listing_links(spark, any_dir),
        [(*card, card[2] in pages) for card in links],
    )
    followed_links = [
        (
            *card,
            card[2] in pages,
            pages.get(card[2], {}).get("status"),
            fetch_counts[card[2]],
        )
        for card in links
    ]
    assert_same_rows(coverage.follow_links(spark, any_dir), followed_links)
    pending_links = Counter(
        link
        for *_, link in links
        if link is not None and pages.get(link, {}).get("status") != 200
    )
    queue = [
        (link, "failed" if link in pages else "missing", card_count, fetch_counts[link])
        for link, card_count in pending_links.items()
    ]
    assert_same_rows(coverage.recrawl_queue(spark, any_dir), queue)


def test_extracts_fields_from_every_product_fetch(spark, any_dir):
    fetches = [
        row
        for row in records(any_dir, "shop_pages")
        if row["status"] == 200 and "/p/" in row["url"]
    ]
    assert_same_rows(
        fields.product_fields(spark, any_dir),
        [(row["fetch_id"], *extract_page_fields(row["html"])) for row in fetches],
    )
    prices = [
        (
            row["fetch_id"],
            extract_page_fields(row["html"])[2],
            extract_typed_fields(row["html"])[1],
        )
        for row in fetches
    ]
    assert_same_rows(fields.parse_price(spark, any_dir), prices)
    for query, field_index in [(fields.extract_ram, 3), (fields.extract_storage, 4)]:
        assert_same_rows(
            query(spark, any_dir),
            [
                (row["fetch_id"], extract_typed_fields(row["html"])[field_index])
                for row in fetches
            ],
        )


def test_excerpt_attributes(spark, any_dir):
    expected = [
        (url, position, *attribute.split(": ", 1))
        for url, page in read_latest_pages(any_dir).items()
        if page["status"] == 200 and "/p/" in url
        for position, attribute in enumerate(
            (extract_page_fields(page["html"])[3] or "").split(", "), 1
        )
        if ": " in attribute
    ]
    assert_same_rows(fields.excerpt_attributes(spark, any_dir), expected)


def page_prices(data_dir):
    prices = defaultdict(list)
    for *_, title, price, _, _, _, reason in crawl(data_dir):
        if reason is None:
            prices[title.partition(" ")[::2] if title else (None, None)].append(price)
    means = {
        model: (sum(amounts) // len(amounts), len(amounts))
        for model, amounts in prices.items()
    }
    return [
        (*model, mean if mean < 2**31 else None, count)
        for model, (mean, count) in means.items()
    ]


def test_reject_summary(spark, any_dir):
    connection = connect_duckdb(any_dir)
    connection.register(
        "cards",
        make_arrow_table("reason string", [card[-1:] for card in crawl(any_dir)]),
    )
    assert_same_rows(
        dry_run.reject_summary(spark, any_dir),
        connection.sql(REJECTS_BY_STAGE).fetchall(),
    )
