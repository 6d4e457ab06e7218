WITH crawl AS (
    SELECT * FROM car_sightings WHERE crawl_id = (SELECT max(crawl_id) FROM car_sightings)
), latest AS (
    SELECT id, title, price_amount,
           CASE WHEN regexp_matches(publishedDate, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
                THEN try_cast(publishedDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS published_at,
           page, position
    FROM crawl
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY published_at DESC NULLS LAST, page DESC, position DESC) = 1
)
SELECT CAST(rank AS INTEGER) AS rank, id, published_at, title, price_amount FROM (
    SELECT row_number() OVER (ORDER BY published_at DESC NULLS LAST, id ASC) AS rank, *
    FROM latest
) WHERE rank <= 100
