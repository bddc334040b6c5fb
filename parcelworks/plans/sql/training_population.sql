-- Sold residential properties the price model learns from (current records).
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, trim(parcel_number) AS property_id,
           row_number() OVER (PARTITION BY trim(parcel_number)
                              ORDER BY landed_at DESC, TRY_CAST(trim(objectid) AS BIGINT) DESC NULLS LAST, objectid DESC) AS rn
    FROM property_records WHERE trim(parcel_number) <> '') WHERE rn = 1)
SELECT property_id, CASE WHEN regexp_matches(trim(sale_price), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(sale_price) AS DOUBLE) END AS sale_price, CASE WHEN regexp_matches(trim(total_livable_area), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(total_livable_area) AS DOUBLE) END AS total_livable_area, sale_date, category_code, zip_code
FROM cur
WHERE CASE WHEN regexp_matches(trim(sale_price), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(sale_price) AS DOUBLE) END > 5000 AND CASE WHEN regexp_matches(trim(sale_price), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(sale_price) AS DOUBLE) END < 2000000 AND CASE WHEN regexp_matches(trim(total_livable_area), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(total_livable_area) AS DOUBLE) END > 100
  AND substr(sale_date, 1, 4) >= '2010' AND category_code IN ('1', '2', '3')
