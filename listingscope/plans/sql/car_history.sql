SELECT scd_id, id,
       CASE WHEN regexp_matches(creationDate, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
            THEN try_cast(creationDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS creation_date,
       title, 'www.cars.example' || url AS url, CAST(coalesce(km, 0) AS INTEGER) AS km,
       CAST(year AS INTEGER) AS year, CAST(cubicCapacity AS INTEGER) AS cubic_capacity,
       location_mainProvince AS main_province, fuelType AS fuel_type, isFinanced AS is_financed,
       isCertified AS is_certified, isProfessional AS is_professional,
       CASE WHEN regexp_matches(publishedDate, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
            THEN try_cast(publishedDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS published_date,
       price_amount AS price, price_financedAmount AS financed_price, price_hasTaxes AS price_has_taxes,
       CAST(warranty_months AS INTEGER) AS warranty_months, offerType_literal AS offer_type, hasStock AS has_stock,
       updated_at, valid_to IS NULL AS is_current_version,
       CAST(row_number() OVER (PARTITION BY id ORDER BY valid_from) AS INTEGER) AS version,
       valid_from, coalesce(valid_to, TIMESTAMP '2040-01-01 00:00:00') AS valid_to
FROM car_snapshot
