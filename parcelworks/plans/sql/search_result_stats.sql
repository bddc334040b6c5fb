-- Count and rounded mean integer value per trimmed ZIP; a value without digits counts as 0.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, trim(parcel_number) AS property_id,
           row_number() OVER (PARTITION BY trim(parcel_number)
                              ORDER BY landed_at DESC, TRY_CAST(trim(objectid) AS BIGINT) DESC NULLS LAST, objectid DESC) AS rn
    FROM property_records WHERE trim(parcel_number) <> '') WHERE rn = 1)
SELECT trim(zip_code) AS zip_code, count(*) AS properties,
       CAST(floor(avg(COALESCE(TRY_CAST(regexp_extract(trim(market_value), '^-?[0-9]+', 0) AS BIGINT), 0)) + 0.5) AS BIGINT) AS avg_market_value
FROM cur GROUP BY 1
