SELECT 'cars' AS market, crawl_id, max(crawl_ts) AS crawl_ts, count(*) AS rows, count(DISTINCT id) AS listings,
       count(DISTINCT page) AS pages, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM car_sightings GROUP BY crawl_id
UNION ALL
SELECT 'motorcycles', crawl_id, max(crawl_ts), count(*), count(DISTINCT id), count(DISTINCT page),
       min(fetched_at), max(fetched_at)
FROM moto_sightings GROUP BY crawl_id
