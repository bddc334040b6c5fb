-- Ten detail fields of each looked-up parcel's current record.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, trim(parcel_number) AS property_id,
           row_number() OVER (PARTITION BY trim(parcel_number)
                              ORDER BY landed_at DESC, TRY_CAST(trim(objectid) AS BIGINT) DESC NULLS LAST, objectid DESC) AS rn
    FROM property_records WHERE trim(parcel_number) <> '') WHERE rn = 1),
keys AS (SELECT DISTINCT CASE WHEN regexp_matches(trim(parcel_number), '^[0-9]{1,8}$') THEN lpad(trim(parcel_number), 9, '0')
                              ELSE trim(parcel_number) END AS parcel_number
         FROM lookup_requests WHERE trim(parcel_number) <> '')
SELECT k.parcel_number, COALESCE(location, '') AS location, COALESCE(zip_code, '') AS zip_code,
       COALESCE(owner_1, '') AS owner_1, COALESCE(owner_2, '') AS owner_2,
       COALESCE(building_code_description, '') AS building_code_description,
       TRY_CAST(regexp_extract(trim(market_value), '^-?[0-9]+', 0) AS BIGINT) AS market_value,
       TRY_CAST(regexp_extract(trim(sale_price), '^-?[0-9]+', 0) AS BIGINT) AS sale_price,
       CASE WHEN trim(sale_date) <> '' THEN sale_date END AS sale_date,
       CASE WHEN trim(year_built) <> '' THEN year_built END AS year_built
FROM keys k JOIN cur c ON c.property_id = k.parcel_number
