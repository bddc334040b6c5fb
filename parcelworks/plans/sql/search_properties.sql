-- Reviewer search: 'nd st' in the address, value 100,000 to 500,000, first 100 by parcel.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, trim(parcel_number) AS property_id,
           row_number() OVER (PARTITION BY trim(parcel_number)
                              ORDER BY landed_at DESC, TRY_CAST(trim(objectid) AS BIGINT) DESC NULLS LAST, objectid DESC) AS rn
    FROM property_records WHERE trim(parcel_number) <> '') WHERE rn = 1),
v AS (SELECT property_id AS parcel_number, location, zip_code,
             TRY_CAST(regexp_extract(trim(market_value), '^-?[0-9]+', 0) AS BIGINT) AS market_value FROM cur)
SELECT * FROM v
WHERE contains(lower(COALESCE(location, '')), 'nd st') AND market_value >= 100000 AND market_value <= 500000
ORDER BY parcel_number LIMIT 100
