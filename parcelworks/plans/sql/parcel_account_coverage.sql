-- How parcel accounts and property ids line up.
WITH g AS (
  SELECT feature_id, properties, geometry, json_extract_string(geometry, '$.type') AS gtype, json_extract(geometry, '$.coordinates') AS c
  FROM parcel_features),
p AS (
  SELECT *, CASE gtype
      WHEN 'Polygon' THEN [try(json_transform(c, '[[["DOUBLE"]]]'))]
      WHEN 'MultiPolygon' THEN try(json_transform(c, '[[[["DOUBLE"]]]]'))
      WHEN 'Point' THEN [[[try(json_transform(c, '["DOUBLE"]'))]]] END AS parts
  FROM g),
v AS (
  SELECT *, COALESCE(gtype IN ('Point', 'Polygon', 'MultiPolygon') AND CASE
      WHEN gtype = 'Point' THEN len(parts[1][1][1]) >= 2 AND parts[1][1][1][1] IS NOT NULL AND parts[1][1][1][2] IS NOT NULL
      ELSE parts IS NOT NULL AND len(parts) >= 1 AND list_bool_and(list_transform(parts, lambda part:
             part IS NOT NULL AND len(part) >= 1 AND list_bool_and(list_transform(part, lambda r:
               r IS NOT NULL AND len(r) >= 4
               AND list_bool_and(list_transform(r, lambda q: q IS NOT NULL AND len(q) >= 2 AND q[1] IS NOT NULL AND q[2] IS NOT NULL))
               AND r[1][1:2] = r[len(r)][1:2])))) END, false) AS ok
  FROM p),
m AS (
  SELECT *,
    CASE WHEN ok THEN gtype END AS geometry_type,
    CASE WHEN ok THEN CAST(len(parts) AS BIGINT) END AS parts_n,
    CASE WHEN ok THEN CAST(CASE WHEN gtype = 'Point' THEN 0 ELSE list_sum(list_transform(parts, lambda part: len(part))) END AS BIGINT) END AS rings_n,
    CASE WHEN ok THEN CAST(len(flatten(flatten(parts))) AS BIGINT) END AS vertices_n,
    CASE WHEN ok THEN list_min(list_transform(flatten(flatten(parts)), lambda q: q[1])) END AS min_lon,
    CASE WHEN ok THEN list_min(list_transform(flatten(flatten(parts)), lambda q: q[2])) END AS min_lat,
    CASE WHEN ok THEN list_max(list_transform(flatten(flatten(parts)), lambda q: q[1])) END AS max_lon,
    CASE WHEN ok THEN list_max(list_transform(flatten(flatten(parts)), lambda q: q[2])) END AS max_lat
  FROM v),
cur AS (
  SELECT DISTINCT trim(parcel_number) AS property_id FROM property_records WHERE trim(parcel_number) <> ''),
acc AS (SELECT feature_id, CASE WHEN trim(properties.BRT_ID) <> '' THEN trim(properties.BRT_ID) END AS brt_id, geometry, ok FROM m),
per AS (SELECT brt_id, count(*) AS n FROM acc WHERE brt_id IS NOT NULL GROUP BY 1)
SELECT 'properties' AS measure, count(*) AS count FROM cur
UNION ALL SELECT 'properties_without_parcel', count(*) FROM cur LEFT JOIN per ON per.brt_id = cur.property_id WHERE per.n IS NULL
UNION ALL SELECT 'properties_with_several_parcels', count(*) FROM cur JOIN per ON per.brt_id = cur.property_id WHERE per.n >= 2
UNION ALL SELECT 'parcels', count(*) FROM acc
UNION ALL SELECT 'parcels_without_account', count(*) FROM acc WHERE brt_id IS NULL
UNION ALL SELECT 'parcels_with_unknown_account', count(*) FROM acc WHERE brt_id IS NOT NULL AND brt_id NOT IN (SELECT property_id FROM cur)
UNION ALL SELECT 'parcels_without_geometry', count(*) FROM acc WHERE geometry IS NULL
UNION ALL SELECT 'parcels_with_bad_geometry', count(*) FROM acc WHERE geometry IS NOT NULL AND NOT ok
