"""Extract products from stored HTTP responses.

A listing page contains cards, each linking to a product page. The latest fetch of a URL is used as its page. HTML
is parsed once, at the scan, so that only the extracted fields need to be shuffled.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    struct,
    when,
)

from instalake.functions.prices import page_price
from instalake.functions.specs import (
    RAM_PATTERN,
    STORAGE_PATTERN,
    ram_text,
    storage_text,
)
from instalake.functions.text import strip_white_space
from instalake.operators.joins import lookup_join
from instalake.operators.markup import Page, Selector
from instalake.operators.screening import first_matching_condition
from instalake.operators.skew import repartition_if_small

HTTP_OK = 200
PRODUCT_FIELDS = ("title", "seller", "price_text", "excerpt")


@dataclass(frozen=True)
class Shop:
    """A shop's URL patterns and HTML selectors. Selector tuples are paths that take the first match at each step."""

    listing_prefix: str = "https://shop.example/phones/page"
    listing_suffix: str = "#products"
    product_prefix: str = "https://shop.example/p/"
    card: Selector = Selector("div", "itemtype", "http://schema.example/Product")
    link: tuple[Selector, ...] = (Selector("div", "class", "title"), Selector("a"))
    title: tuple[Selector, ...] = (Selector("h1", "itemprop", "name"),)
    seller: tuple[Selector, ...] = (
        Selector("div", "class", "card-body"),
        Selector("a"),
    )
    price: tuple[Selector, ...] = (Selector("meta", "itemprop", "price"),)
    excerpt: tuple[Selector, ...] = (Selector("div", "class", "excerpt"),)
    ram_pattern: str = RAM_PATTERN
    storage_pattern: str = STORAGE_PATTERN


DEFAULT_SHOP = Shop()


def listing_url(page_no: Column, shop: Shop = DEFAULT_SHOP) -> Column:
    """Build the listing URL for a page number."""
    return concat(
        lit(shop.listing_prefix), page_no.cast("string"), lit(shop.listing_suffix)
    )


def listing_number(url: Column, shop: Shop = DEFAULT_SHOP) -> Column:
    """Extract the one-based page number from a listing URL, or return null for any other URL."""
    pattern = rf"\A{re.escape(shop.listing_prefix)}([1-9][0-9]*){re.escape(shop.listing_suffix)}\z"
    return regexp_extract(url, pattern, 1).try_cast("bigint")


def is_listing(shop: Shop = DEFAULT_SHOP, page_count: int | None = None) -> Column:
    """Check whether `url` is a listing URL, limited to the first `page_count` pages if specified."""
    page_no = listing_number(col("url"), shop)
    is_in_range = page_no.isNotNull() if page_count is None else page_no <= page_count
    return col("url").startswith(shop.listing_prefix) & is_in_range


def is_successful_fetch() -> Column:
    """Check whether a fetch returned HTTP 200. A null status evaluates to false."""
    return col("status").eqNullSafe(HTTP_OK)


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch per URL, by `fetched_at` and then `fetch_id`, with the fetch count in `fetches`."""
    payload = struct(
        *(
            name
            for name in fetches.columns
            if name not in ("url", "fetched_at", "fetch_id")
        )
    )
    latest = max_by(payload, struct("fetched_at", "fetch_id")).alias("latest")
    return (
        fetches.groupBy("url")
        .agg(latest, count("*").alias("fetches"))
        .select("url", "fetches", "latest.*")
    )


def parse_html(
    fetches: DataFrame, shop: Shop = DEFAULT_SHOP, has_cards: Column | bool = False
) -> DataFrame:
    """Replace `html` with the extracted `PRODUCT_FIELDS` and a `links` array with one entry per card.

    Cards are extracted only where `has_cards` is true. Missing fields and links are null. Failed fetches are parsed
    as empty pages, so all their product fields are null.
    """
    extracted_schema = pa.schema(
        [
            ("links", pa.list_(pa.string())),
            *((name, pa.string()) for name in PRODUCT_FIELDS),
        ]
    )

    def extract_fields(html: pa.Scalar, include_cards: bool | None) -> dict:
        page = Page(html.as_py() or "")
        card_elements = page.find_all(shop.card) if include_cards else []
        return {
            "links": [
                page.attribute(page.find(*shop.link, inside=card), "href")
                for card in card_elements
            ],
            "title": page.text(page.find(*shop.title)),
            "seller": page.text(page.find(*shop.seller)),
            "price_text": page.attribute(page.find(*shop.price), "content"),
            "excerpt": page.text(page.find(*shop.excerpt)),
        }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = list(
                map(extract_fields, batch["html"], batch["_has_cards"].to_pylist())
            )
            extracted = pa.RecordBatch.from_pylist(pages, extracted_schema)
            retained = batch.drop_columns(["html", "_has_cards"])
            yield pa.RecordBatch.from_arrays(
                retained.columns + extracted.columns,
                retained.schema.names + extracted.schema.names,
            )

    html = when(is_successful_fetch(), col("html"))
    input_df = repartition_if_small(
        fetches.withColumns({"html": html, "_has_cards": lit(has_cards)})
    )
    retained_ddl = fetches.drop("html").schema.toNullable().toDDL()
    extracted_ddl = ", ".join(
        ["links array<string>", *(f"{name} string" for name in PRODUCT_FIELDS)]
    )
    parsed_df = input_df.mapInArrow(parse_batches, f"{retained_ddl}, {extracted_ddl}")
    return parsed_df.withColumn("seller", strip_white_space(col("seller")))


def listings(
    pages: DataFrame, shop: Shop = DEFAULT_SHOP, page_count: int | None = None
) -> DataFrame:
    """Return the listing pages with their `page_no`, limited to the first `page_count` pages if specified."""
    return pages.where(is_listing(shop, page_count)).withColumn(
        "page_no", listing_number(col("url"), shop)
    )


def get_listing_statuses(
    pages: DataFrame, shop: Shop = DEFAULT_SHOP, page_count: int | None = None
) -> DataFrame:
    """Classify listing pages 1 to `page_count` as 'ok', 'failed' or 'missing'.

    `pages` is the output of `latest_fetches`. `page_count` defaults to the highest stored page number.
    """
    stored_listings = listings(pages, shop, page_count)
    if page_count is None:
        page_count = stored_listings.agg(F.max("page_no")).first()[0] or 0
    expected_listings = pages.sparkSession.range(1, page_count + 1).toDF("page_no")
    return expected_listings.join(stored_listings, "page_no", "left").select(
        "page_no",
        listing_url(col("page_no"), shop).alias("url"),
        coalesce("fetches", lit(0)).alias("fetches"),
        when(col("fetches").isNull(), "missing")
        .when(is_successful_fetch(), "ok")
        .otherwise("failed")
        .alias("state"),
    )


def cards(parsed_listings: DataFrame) -> DataFrame:
    """Explode listings into one row per card: `page_no`, one-based `card_no` in document order, and the raw `link`."""
    exploded_df = parsed_listings.select(
        "page_no", posexplode("links").alias("place", "link")
    )
    return exploded_df.select("page_no", (col("place") + 1).alias("card_no"), "link")


def join_product_pages(listing_cards: DataFrame, pages: DataFrame) -> DataFrame:
    """Left join cards to pages on `link` = `url`, flagging matches in `stored`.

    Links are not resolved or deduplicated, so a promoted product appears once per card.
    """
    page_lookup = pages.withColumnRenamed("url", "link").withColumn("stored", lit(True))
    return lookup_join(listing_cards, page_lookup, ["link"]).fillna({"stored": False})


def validate_cards(
    parsed_pages: DataFrame, shop: Shop = DEFAULT_SHOP, page_count: int | None = None
) -> DataFrame:
    """Return one row per card with its product fields and the first failed check, if any, in `reason`.

    `parsed_pages` holds the latest fetches after `parse_html`. It is scanned twice, for listings and for products.
    """
    excerpt = col("excerpt")
    products = parsed_pages.select(
        "url",
        "status",
        "title",
        page_price(col("price_text")).alias("price"),
        "seller",
        ram_text(excerpt, shop.ram_pattern).alias("ram"),
        storage_text(excerpt, shop.storage_pattern).alias("memory"),
        excerpt.isNull().alias("lacks_excerpt"),
    )
    reason = first_matching_condition(
        no_link=isnull("link"),
        not_stored=~col("stored"),
        bad_status=~is_successful_fetch(),
        no_title=isnull("title"),
        no_seller=isnull("seller"),
        bad_price=isnull("price"),
        no_excerpt=col("lacks_excerpt"),
        no_ram=isnull("ram"),
        no_memory=isnull("memory"),
    )
    joined_df = join_product_pages(
        cards(listings(parsed_pages, shop, page_count)), products
    )
    return joined_df.select(
        "page_no",
        "card_no",
        "link",
        "title",
        "price",
        "seller",
        "ram",
        "memory",
        reason.alias("reason"),
    )
