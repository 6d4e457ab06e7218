WITH crawl AS (
    SELECT * FROM car_sightings WHERE crawl_id = (SELECT max(crawl_id) FROM car_sightings)
)
SELECT id, creationDate, title, url, km, year, cubicCapacity, mainProvince, fuelType, isFinanced,
       isCertified, isProfessional, publishedDate, hasUrge, environmentalLabel, price_amount,
       price_financedAmount, price_taxTypeId, price_hasTaxes, location_mainProvince, warranty_id,
       warranty_months, offerType_literal, hasStock
FROM crawl
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY CASE WHEN regexp_matches(publishedDate, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
                  THEN try_cast(publishedDate AS TIMESTAMPTZ) END DESC NULLS LAST,
             page DESC, position DESC) = 1
