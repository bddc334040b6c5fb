-- Core boundary rows: display name and measures of accepted polygon geometry.
WITH g AS (
  SELECT boundary_id, kind, properties, geometry, json_extract_string(geometry, '$.type') AS gtype, json_extract(geometry, '$.coordinates') AS c
  FROM area_boundaries),
p AS (
  SELECT *, CASE gtype
      WHEN 'Polygon' THEN [try(json_transform(c, '[[["DOUBLE"]]]'))]
      WHEN 'MultiPolygon' THEN try(json_transform(c, '[[[["DOUBLE"]]]]'))
      WHEN 'Point' THEN [[[try(json_transform(c, '["DOUBLE"]'))]]] END AS parts
  FROM g),
v AS (
  SELECT *, COALESCE(gtype IN ('Polygon', 'MultiPolygon') AND CASE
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
named AS (
  SELECT boundary_id, kind, COALESCE(
    CASE kind WHEN 'neighborhood' THEN COALESCE(CASE WHEN trim(properties['MAPNAME']) <> '' THEN trim(properties['MAPNAME']) END, CASE WHEN trim(properties['NAME']) <> '' THEN trim(properties['NAME']) END, CASE WHEN trim(properties['name']) <> '' THEN trim(properties['name']) END)
              WHEN 'census_tract' THEN COALESCE(CASE WHEN trim(properties['NAMELSAD10']) <> '' THEN trim(properties['NAMELSAD10']) END, CASE WHEN trim(properties['NAME10']) <> '' THEN trim(properties['NAME10']) END, CASE WHEN trim(properties['TRACTCE10']) <> '' THEN trim(properties['TRACTCE10']) END, CASE WHEN trim(properties['GEOID10']) <> '' THEN trim(properties['GEOID10']) END)
              WHEN 'zipcode' THEN COALESCE(CASE WHEN trim(properties['code']) <> '' THEN trim(properties['code']) END, CASE WHEN trim(properties['CODE']) <> '' THEN trim(properties['CODE']) END, CASE WHEN trim(properties['ZIP_CODE']) <> '' THEN trim(properties['ZIP_CODE']) END, CASE WHEN trim(properties['ZIPCODE']) <> '' THEN trim(properties['ZIPCODE']) END) END,
    trim(list_filter(map_entries(properties), lambda e: trim(e.value) <> '')[1].value),
    'Unknown') AS name
  FROM area_boundaries)
SELECT n.boundary_id, n.kind, n.name, m.geometry_type, m.parts_n AS parts, m.rings_n AS rings, m.vertices_n AS vertices
FROM named n JOIN m USING (boundary_id)
