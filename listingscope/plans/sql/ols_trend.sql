WITH current AS (
WITH crawl AS (
    SELECT * FROM car_sightings WHERE crawl_id = (SELECT max(crawl_id) FROM car_sightings)
), ranked AS (
    SELECT *,
           CASE WHEN regexp_matches(publishedDate, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
                THEN try_cast(publishedDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS pub_utc,
           CASE WHEN regexp_matches(creationDate, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
                THEN try_cast(creationDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS created_utc
    FROM crawl
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY pub_utc DESC NULLS LAST, page DESC, position DESC) = 1
)
SELECT id,
       created_utc AS creation_date,
       title,
       'www.cars.example' || url AS url,
       CAST(coalesce(km, 0) AS INTEGER) AS km,
       CAST(year AS INTEGER) AS year,
       CAST(cubicCapacity AS INTEGER) AS cubic_capacity,
       location_mainProvince AS main_province,
       fuelType AS fuel_type,
       isFinanced AS is_financed,
       isCertified AS is_certified,
       isProfessional AS is_professional,
       pub_utc AS published_date,
       price_amount AS price,
       price_financedAmount AS financed_price,
       price_hasTaxes AS price_has_taxes,
       CAST(warranty_months AS INTEGER) AS warranty_months,
       offerType_literal AS offer_type,
       hasStock AS has_stock,
       environmentalLabel AS environmental_label,
       resources
FROM ranked
)
SELECT CAST(NULL AS VARCHAR) AS grp, regr_count(km, price) AS n,
       CASE WHEN regr_count(km, price) >= 2 THEN regr_slope(km, price) END AS slope,
       CASE WHEN regr_count(km, price) >= 2 AND regr_slope(km, price) IS NOT NULL THEN regr_intercept(km, price) END AS intercept,
       CASE WHEN regr_count(km, price) >= 2 AND regr_slope(km, price) IS NOT NULL THEN regr_r2(km, price) END AS r2
FROM current
