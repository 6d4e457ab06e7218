WITH checked AS (
    SELECT crawl_id, id, page, position,
           [CASE WHEN creationDate IS NULL
                   OR NOT regexp_matches(creationDate, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
                   OR try_cast(creationDate AS TIMESTAMPTZ) IS NULL THEN 'creation_date' END,
            CASE WHEN publishedDate IS NULL
                   OR NOT regexp_matches(publishedDate, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
                   OR try_cast(publishedDate AS TIMESTAMPTZ) IS NULL THEN 'published_date' END,
            CASE WHEN price_amount IS NULL OR isnan(price_amount) OR price_amount < 0 THEN 'price' END,
            CASE WHEN url IS NULL THEN 'url' END] AS reasons
    FROM car_sightings
)
SELECT crawl_id, id, page, position, reason
FROM (SELECT crawl_id, id, page, position, unnest(reasons) AS reason FROM checked)
WHERE reason IS NOT NULL
