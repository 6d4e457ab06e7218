SELECT crawl_id, id, count(*) AS n
FROM car_sightings
GROUP BY crawl_id, id
HAVING count(*) > 1
