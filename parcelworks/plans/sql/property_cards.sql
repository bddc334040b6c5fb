-- Report-ready rows: grouped money text, title-cased address, short building type.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, trim(parcel_number) AS property_id,
           row_number() OVER (PARTITION BY trim(parcel_number)
                              ORDER BY landed_at DESC, TRY_CAST(trim(objectid) AS BIGINT) DESC NULLS LAST, objectid DESC) AS rn
    FROM property_records WHERE trim(parcel_number) <> '') WHERE rn = 1),
c AS (SELECT property_id, location, lower(location) AS lo,
             TRY_CAST(regexp_extract(trim(market_value), '^-?[0-9]+', 0) AS BIGINT) AS n,
             trim(regexp_extract(COALESCE(building_code_description, ''), '^[^(/]*', 0)) AS bt
      FROM cur)
SELECT property_id AS parcel_number,
       CASE WHEN n IS NULL THEN '—' WHEN n < 0 THEN '-$' || format('{:,}', -n) ELSE '$' || format('{:,}', n) END AS market_value_text,
       array_to_string(list_transform(generate_series(1, length(lo)), lambda i:
         CASE WHEN regexp_matches(substr(lo, i, 1), '^[a-z0-9_]$')
                   AND (i = 1 OR NOT regexp_matches(substr(lo, i - 1, 1), '^[A-Za-z0-9_]$'))
              THEN upper(substr(lo, i, 1)) ELSE substr(lo, i, 1) END), '') AS address,
       CASE WHEN bt = '' THEN 'Unknown' ELSE bt END AS building_type
FROM c
