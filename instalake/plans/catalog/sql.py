"""Reference implementations of the catalog queries in DuckDB SQL."""

MODEL_COLUMNS = "smartphone_brand, smartphone_model"
MODEL_ORDER = "smartphone_brand NULLS FIRST, smartphone_model NULLS FIRST"

# Offers with their brand, model and price. Prices are scaled to integer billionths so that means are exact.
MODEL_OFFERS = r"""model_offers AS (
    SELECT *,
           CASE WHEN title <> '' THEN split_part(title, ' ', 1) END AS smartphone_brand,
           CASE WHEN title <> '' THEN regexp_replace(title, '^[^ ]* ?', '') END AS smartphone_model,
           CASE WHEN regexp_full_match(trim(price, ' '), '-?[0-9]+(\.[0-9]+)?')
                THEN (trim(price, ' ')::DECIMAL(28, 9) * 1000000000)::HUGEINT END AS billionths
    FROM offers
)"""
MEAN_PRICE = (
    "try_cast(sum(billionths) // (count(billionths)::HUGEINT * 1000000000) AS INTEGER)"
)

LAST_CRAWL_PRICES = f"""last_prices AS (
    SELECT {MODEL_COLUMNS}, {MEAN_PRICE} AS new_price
    FROM model_offers WHERE crawled_at = (SELECT max(crawled_at) FROM offers) GROUP BY ALL
)"""
CRAWL_PRICES = f"""crawl_prices AS (
    SELECT {MODEL_COLUMNS}, crawled_at, {MEAN_PRICE} AS crawl_price
    FROM model_offers GROUP BY ALL HAVING crawl_price IS NOT NULL
)"""


def same_model(left: str, right: str) -> str:
    """Return a null-safe join condition on brand and model for two table aliases."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in MODEL_COLUMNS.split(", ")
    )


def normalize_title(title: str) -> str:
    """Return a SQL expression that lowercases `title`, collapses and trims whitespace, and yields null if empty."""
    return rf"nullif(trim(regexp_replace(lower({title}), '[\t-\r\x{{85}}\p{{Z}}]+', ' ', 'g'), ' '), '')"


BRANDS_AND_MODELS = (
    f"WITH {MODEL_OFFERS} SELECT title, {MODEL_COLUMNS} FROM model_offers"
)

AVERAGE_PRICES = f"""
WITH {MODEL_OFFERS} SELECT {MODEL_COLUMNS}, {MEAN_PRICE} AS smartphone_price, count(*) AS offers FROM model_offers GROUP BY ALL
"""

NUMBERED_CATALOG = f"""
SELECT row_number() OVER (ORDER BY {MODEL_ORDER}) - 1 AS smartphone_id, {MODEL_COLUMNS}, smartphone_price
FROM ({AVERAGE_PRICES})
"""

NEW_AND_PREVIOUS_IDS = f"""
SELECT rebuilt.smartphone_brand, rebuilt.smartphone_model, rebuilt.smartphone_id,
       min(smartphones.smartphone_id) AS previous_id
FROM ({NUMBERED_CATALOG}) rebuilt LEFT JOIN smartphones ON {same_model("rebuilt", "smartphones")} GROUP BY ALL
"""

MERGED_CATALOG = f"""
WITH {MODEL_OFFERS}, {LAST_CRAWL_PRICES}
SELECT s.smartphone_id, s.smartphone_brand, s.smartphone_model,
       coalesce(new_price, s.smartphone_price) AS smartphone_price,
       CASE WHEN new_price IS NOT NULL AND new_price IS DISTINCT FROM s.smartphone_price THEN 'updated'
            ELSE 'kept' END AS action
FROM smartphones s LEFT JOIN last_prices p ON {same_model("s", "p")}
UNION ALL
SELECT (SELECT coalesce(max(smartphone_id), -1) FROM smartphones) + row_number() OVER (ORDER BY {MODEL_ORDER}),
       {MODEL_COLUMNS}, new_price, 'inserted'
FROM last_prices p WHERE NOT EXISTS (SELECT 1 FROM smartphones s WHERE {same_model("s", "p")})
"""

PRICE_VERSIONS = f"""
WITH {MODEL_OFFERS}, {CRAWL_PRICES}, changes AS (
    SELECT * FROM crawl_prices
    QUALIFY crawl_price IS DISTINCT FROM lag(crawl_price) OVER (PARTITION BY {MODEL_COLUMNS} ORDER BY crawled_at)
)
SELECT {MODEL_COLUMNS}, crawled_at AS valid_from, lead(crawled_at) OVER (PARTITION BY {MODEL_COLUMNS} ORDER BY crawled_at) AS valid_to,
       crawl_price AS smartphone_price
FROM changes
"""

NORMALIZED_CATALOG = f"""
WITH {MODEL_OFFERS}, forms AS (
    SELECT *, {normalize_title("title")} AS form, count(*) OVER (PARTITION BY title) AS uses FROM model_offers
)
SELECT split_part(form, ' ', 1) AS brand, regexp_replace(form, '^[^ ]* ?', '') AS model,
       first(title ORDER BY uses DESC, title) AS display_title, count(DISTINCT title) AS spellings,
       count(*) AS offers, {MEAN_PRICE} AS price
FROM forms WHERE form IS NOT NULL GROUP BY form
"""
