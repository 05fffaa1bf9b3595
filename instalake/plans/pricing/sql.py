"""DuckDB SQL implementations of the price reports."""

_PRICED = r"""amounts AS (
    SELECT * EXCLUDE (price), CASE WHEN title <> '' THEN split_part(title, ' ', 1) END AS brand,
           CASE WHEN regexp_full_match(trim(price, ' '), '[0-9]+(\.[0-9]+)?') THEN nullif(price::DOUBLE, 0) END AS price
    FROM offers
), priced AS (
    SELECT * FROM amounts WHERE price IS NOT NULL
), quotes AS (
    SELECT title, crawled_at, seller, min(price) AS price FROM priced GROUP BY ALL
)"""
_PRICE_RANGE = (
    "min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price"
)


def _megabytes(size: str) -> str:
    pattern = "'^([0-9]{1,9}) *(мб|mb|гб|gb|тб|tb)'"
    unit = f"regexp_extract(lower({size}), {pattern}, 2)"
    factor = f"CASE WHEN {unit} IN ('мб', 'mb') THEN 1 WHEN {unit} IN ('гб', 'gb') THEN 1024 ELSE 1048576 END"
    return f"try_cast(regexp_extract(lower({size}), {pattern}, 1) AS BIGINT) * {factor}"


PRICES_BY_CONFIGURATION = f"""
WITH {_PRICED}
SELECT brand, {_megabytes("ram")} AS ram_mb, {_megabytes("memory")} AS storage_mb, count(*) AS offers, {_PRICE_RANGE}
FROM priced GROUP BY ALL
"""

MARKET_MEDIANS = f"""
WITH {_PRICED}
SELECT * FROM (
    SELECT title, crawled_at, count(*) AS sellers, median(price) AS median_price
    FROM quotes WHERE title <> '' GROUP BY ALL
) JOIN (SELECT title, crawled_at, avg(price) AS mean_price FROM priced GROUP BY ALL) USING (title, crawled_at)
"""

CHEAPEST_SELLERS = f"""
WITH {_PRICED}, newest AS (
    SELECT * FROM quotes WHERE title <> '' AND seller IS NOT NULL
    QUALIFY crawled_at = max(crawled_at) OVER (PARTITION BY title)
)
SELECT title, (row_number() OVER (PARTITION BY title ORDER BY price, seller))::INTEGER AS place, seller, price,
       crawled_at
FROM newest QUALIFY place <= 3
"""

PRICE_OUTLIERS = f"""
WITH {_PRICED}, compared AS (
    SELECT crawled_at, title, seller, price, median(price) OVER (PARTITION BY title) AS median_price
    FROM priced WHERE title <> ''
)
SELECT *, CASE WHEN price > median_price THEN 'high' ELSE 'low' END AS side
FROM compared WHERE price > 3 * median_price OR 3 * price < median_price
"""

CHANGES_BETWEEN_CRAWLS = f"""
WITH {_PRICED}, steps AS (
    SELECT crawled_at AS earlier, lead(crawled_at) OVER (ORDER BY crawled_at) AS later
    FROM (SELECT DISTINCT crawled_at FROM offers) QUALIFY later IS NOT NULL
), was AS (
    SELECT later, title, seller, price FROM quotes JOIN steps ON crawled_at = earlier
), now AS (
    SELECT later, title, seller, price FROM quotes JOIN steps ON crawled_at = later
)
SELECT coalesce(now.later, was.later) AS crawled_at, coalesce(now.title, was.title) AS title,
       coalesce(now.seller, was.seller) AS seller,
       CASE WHEN was.price IS NULL THEN 'added' WHEN now.price IS NULL THEN 'removed'
            ELSE 'repriced' END AS change_kind,
       was.price AS old_price, now.price AS new_price
FROM was FULL JOIN now
    ON was.later = now.later AND was.title IS NOT DISTINCT FROM now.title AND was.seller IS NOT DISTINCT FROM now.seller
WHERE was.price IS DISTINCT FROM now.price
"""

SELLER_INDEXES = f"""
WITH {_PRICED}, rivalries AS (
    SELECT own.seller, own.price <= min(rival.price) AS is_cheapest, own.price / exp(avg(ln(rival.price))) AS ratio
    FROM quotes own JOIN quotes rival USING (title, crawled_at)
    WHERE title <> '' AND own.seller <> rival.seller
    GROUP BY title, crawled_at, own.seller, own.price
)
SELECT seller, count(*) AS markets, count(*) FILTER (is_cheapest) AS cheapest, exp(avg(ln(ratio))) AS price_index
FROM rivalries GROUP BY seller
"""

BRAND_ROLLUP = f"""
WITH {_PRICED}
SELECT CASE grouping(crawled_at, brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'crawl' ELSE 'all' END AS grain, crawled_at,
       brand,
       count(*) AS offers, count(DISTINCT title) AS titles, count(DISTINCT seller) AS sellers,
       count(*) - count(price) AS unpriced, {_PRICE_RANGE}
FROM amounts GROUP BY ROLLUP (crawled_at, brand)
"""

PRICE_LEVELS = f"""
WITH {_PRICED}, crawls AS (
    SELECT crawled_at, lag(crawled_at) OVER (ORDER BY crawled_at) AS previous FROM offers GROUP BY crawled_at
), items AS (
    SELECT now.crawled_at, split_part(now.title, ' ', 1) AS brand,
           CASE WHEN now.price <= 3 * old.price AND old.price <= 3 * now.price
                THEN ln(now.price / old.price) END AS step
    FROM quotes now JOIN crawls USING (crawled_at)
    LEFT JOIN quotes old ON old.crawled_at = previous AND old.title = now.title AND old.seller = now.seller
    WHERE now.title <> '' AND now.seller IS NOT NULL
), ratios AS (
    SELECT CASE WHEN grouping(brand) = 1 THEN 'crawl' ELSE 'brand' END AS grain, brand, crawled_at,
           count(step) AS matched, exp(coalesce(avg(step), 0)) AS price_ratio
    FROM items GROUP BY GROUPING SETS ((crawled_at, brand), (crawled_at))
)
SELECT *, 100 * product(price_ratio) OVER (PARTITION BY grain, brand ORDER BY crawled_at) AS price_level FROM ratios
"""
