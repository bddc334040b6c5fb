-- Lookups whose property was shown with another assessed value than its record has now.
WITH versions AS (
  SELECT trim(parcel_number) AS property_id, landed_at, objectid, TRY_CAST(trim(objectid) AS BIGINT) AS oid,
         TRY_CAST(regexp_extract(trim(market_value), '^-?[0-9]+') AS BIGINT) AS value
  FROM property_records),
cur AS (
  SELECT property_id, value FROM (
    SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY landed_at DESC, oid DESC NULLS LAST, objectid DESC) AS rn FROM versions)
  WHERE rn = 1),
asked AS (
  SELECT DISTINCT request_id, surface, requested_at,
         CASE WHEN regexp_matches(trim(parcel_number), '^[0-9]{1,8}$') THEN lpad(trim(parcel_number), 9, '0') ELSE trim(parcel_number) END AS parcel_number
  FROM lookup_requests),
shown AS (
  SELECT a.*, v.value, row_number() OVER (PARTITION BY a.request_id ORDER BY v.landed_at DESC, v.oid DESC NULLS LAST, v.objectid DESC) AS rn
  FROM asked a JOIN versions v ON v.property_id = a.parcel_number AND v.landed_at <= a.requested_at
  WHERE a.parcel_number <> '')
SELECT s.request_id, s.parcel_number, s.surface, s.requested_at, s.value AS shown_value, c.value AS current_value
FROM shown s JOIN cur c ON c.property_id = s.parcel_number
WHERE s.rn = 1 AND s.value IS DISTINCT FROM c.value
