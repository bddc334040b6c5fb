-- The five highest-valued other properties in each looked-up parcel's ZIP.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, trim(parcel_number) AS property_id,
           row_number() OVER (PARTITION BY trim(parcel_number)
                              ORDER BY landed_at DESC, TRY_CAST(trim(objectid) AS BIGINT) DESC NULLS LAST, objectid DESC) AS rn
    FROM property_records WHERE trim(parcel_number) <> '') WHERE rn = 1),
subjects AS (SELECT DISTINCT trim(zip_code) AS zip_code,
                    COALESCE(CASE WHEN trim(parcel_number) = '' THEN NULL
                                  WHEN regexp_matches(trim(parcel_number), '^[0-9]{1,8}$') THEN lpad(trim(parcel_number), 9, '0')
                                  ELSE trim(parcel_number) END, '') AS parcel_number
             FROM lookup_requests WHERE trim(zip_code) <> ''),
cands AS (SELECT trim(zip_code) AS zip_code, property_id AS peer_parcel_number, location AS peer_location,
                 TRY_CAST(regexp_extract(trim(market_value), '^-?[0-9]+', 0) AS BIGINT) AS peer_market_value FROM cur),
ranked AS (
  SELECT s.zip_code, s.parcel_number, c.peer_parcel_number, c.peer_location, c.peer_market_value,
         row_number() OVER (PARTITION BY s.zip_code, s.parcel_number ORDER BY c.peer_market_value DESC, c.peer_parcel_number) AS peer_rank
  FROM subjects s JOIN cands c ON c.zip_code = s.zip_code AND c.peer_market_value > 0 AND c.peer_parcel_number <> s.parcel_number)
SELECT zip_code, parcel_number, CAST(peer_rank AS INTEGER) AS peer_rank, peer_parcel_number, peer_location, peer_market_value
FROM ranked WHERE peer_rank <= 5
