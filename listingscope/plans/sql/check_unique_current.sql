SELECT 'car_history' AS relation, id, count(*) AS n FROM car_snapshot WHERE valid_to IS NULL
GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'motorcycle_history', id, count(*) FROM moto_snapshot WHERE valid_to IS NULL
GROUP BY id HAVING count(*) > 1
