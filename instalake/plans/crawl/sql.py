"""DuckDB SQL for the crawl queries that do not require HTML parsing."""

SUCCESSFUL_FETCHES = "SELECT * FROM shop_pages WHERE status = 200"

LISTING_STATES = r"""
WITH stored AS (
    SELECT try_cast(regexp_extract(url, '^https://shop\.example/phones/page([1-9][0-9]*)#products$', 1) AS BIGINT)
               AS page_no,
           status, count(*) OVER (PARTITION BY url) AS fetches
    FROM shop_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
), wanted AS (
    SELECT unnest(generate_series(1, max(page_no))) AS page_no FROM stored
)
SELECT page_no, 'https://shop.example/phones/page' || page_no || '#products' AS url, coalesce(fetches, 0) AS fetches,
       CASE WHEN stored.fetches IS NULL THEN 'missing' WHEN status = 200 THEN 'ok' ELSE 'failed' END AS state
FROM wanted LEFT JOIN stored USING (page_no)
"""
