-- Current record, first landing and version count per property over all landed rows.
WITH rows AS (SELECT *, trim(parcel_number) AS property_id FROM property_records WHERE trim(parcel_number) <> ''),
ranked AS (SELECT *, row_number() OVER (PARTITION BY property_id
                     ORDER BY landed_at DESC, TRY_CAST(trim(objectid) AS BIGINT) DESC NULLS LAST, objectid DESC) AS rn FROM rows),
agg AS (SELECT property_id, min(landed_at) AS first_landed_at, count(DISTINCT objectid) AS versions FROM rows GROUP BY 1)
SELECT r.property_id, r.objectid, r.landed_at, r.market_value, a.first_landed_at, a.versions
FROM ranked r JOIN agg a USING (property_id) WHERE r.rn = 1
