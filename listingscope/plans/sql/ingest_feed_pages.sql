WITH latest AS (
    SELECT * FROM feed_pages
    QUALIFY row_number() OVER (PARTITION BY market, crawl_id, page ORDER BY fetched_at DESC) = 1
), items AS (
    SELECT market, crawl_id, crawl_ts, page, fetched_at, CAST(pos - 1 AS INTEGER) AS position, items[pos] AS it
    FROM latest, LATERAL (SELECT unnest(range(1, len(items) + 1)) AS pos)
)
SELECT market, crawl_id, crawl_ts, page, position, fetched_at,
       it.id AS id, it.creationDate AS creationDate, it.title AS title, it.url AS url, it.km AS km,
       it.year AS year, it.cubicCapacity AS cubicCapacity, it.provinceIds AS provinceIds,
       it.mainProvince AS mainProvince, it.resources AS resources, it.fuelTypeId AS fuelTypeId,
       it.fuelType AS fuelType, it.bodyTypeId AS bodyTypeId, it.isFinanced AS isFinanced,
       it.isCertified AS isCertified, it.isProfessional AS isProfessional, it.publishedDate AS publishedDate,
       it.hasUrge AS hasUrge, it.phone AS phone, it.environmentalLabel AS environmentalLabel,
       it.drivenWheelsId AS drivenWheelsId, it.price.amount AS price_amount,
       it.price.financedAmount AS price_financedAmount, it.price.taxTypeId AS price_taxTypeId,
       it.price.hasTaxes AS price_hasTaxes, it.location.provinceIds AS location_provinceIds,
       it.location.mainProvince AS location_mainProvince, it.location.mainProvinceId AS location_mainProvinceId,
       it.warranty.id AS warranty_id, it.warranty.months AS warranty_months, it.offerType.id AS offerType_id,
       it.offerType.literal AS offerType_literal, it.hasStock AS hasStock, it.warranty.literal AS warranty_literal
FROM items
