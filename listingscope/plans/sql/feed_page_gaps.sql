WITH latest AS (
    SELECT * FROM feed_pages
    QUALIFY row_number() OVER (PARTITION BY market, crawl_id, page ORDER BY fetched_at DESC) = 1
), expected AS (
    SELECT market, crawl_id, CAST(unnest(range(1, total_pages + 1)) AS INTEGER) AS missing_page
    FROM latest WHERE page = 1 AND total_pages >= 1
)
SELECT e.market, e.crawl_id, e.missing_page
FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.market = e.market AND l.crawl_id = e.crawl_id
                  AND l.page = e.missing_page)
