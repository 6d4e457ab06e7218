WITH m AS (
    SELECT DISTINCT crawl_id, market, crawl_ts, finished_at FROM crawl_manifests
), seen AS (
    SELECT 'cars' AS market, crawl_id, max(crawl_ts) AS log_ts, count(*) AS rows FROM car_sightings GROUP BY crawl_id
    UNION ALL
    SELECT 'motorcycles', crawl_id, max(crawl_ts), count(*) FROM moto_sightings GROUP BY crawl_id
), flagged AS (
    SELECT m.*, EXISTS (SELECT 1 FROM m AS o WHERE o.market = m.market AND o.crawl_ts > m.crawl_ts
                        AND o.finished_at < m.finished_at) AS late
    FROM m
)
SELECT coalesce(f.market, s.market) AS market, coalesce(f.crawl_id, s.crawl_id) AS crawl_id,
       coalesce(f.crawl_ts, s.log_ts) AS crawl_ts, f.finished_at IS NOT NULL AS complete, f.finished_at,
       coalesce(s.rows, 0) AS rows, coalesce(f.late, false) AS late
FROM flagged f FULL OUTER JOIN seen s ON f.market = s.market AND f.crawl_id = s.crawl_id
