-- Every field that changed between successive versions of a property's record.
WITH versions AS (
    SELECT DISTINCT trim(parcel_number) AS property_id, objectid AS version_id, landed_at AS version_at, * EXCLUDE (objectid, landed_at)
    FROM property_records
    WHERE trim(parcel_number) <> ''
),
fields AS (
    SELECT property_id, version_id, version_at, column_name, coalesce(found, '') AS new_value
    FROM versions UNPIVOT INCLUDE NULLS (found FOR column_name IN (COLUMNS(* EXCLUDE (property_id, version_id, version_at))))
),
compared AS (
    SELECT *, lag(new_value) OVER (PARTITION BY property_id, column_name ORDER BY version_at, CAST(trim(version_id) AS BIGINT)) AS old_value
    FROM fields
)
SELECT property_id, version_id AS objectid, version_at AS landed_at, lower(column_name) AS column_name, old_value, new_value
FROM compared
WHERE old_value <> new_value
