WITH v AS (
    SELECT DISTINCT ON (scd_id) id, scd_id, valid_from,
           coalesce(valid_to, TIMESTAMP '2040-01-01 00:00:00') AS valid_end
    FROM car_snapshot
)
SELECT a.id, a.scd_id AS scd_id_a, b.scd_id AS scd_id_b
FROM v a JOIN v b ON a.id = b.id AND a.scd_id < b.scd_id
WHERE a.valid_from < b.valid_end AND b.valid_from < a.valid_end
