-- Every Web Mercator tile, zooms 12 to 18, that each usable parcel's bounding box touches.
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
z AS (SELECT feature_id, min_lon, min_lat, max_lon, max_lat, zz AS z, pow(2, zz) AS n FROM m, range(12, 19) t(zz) WHERE ok),
r AS (SELECT feature_id, z,
        least(greatest(floor(n * (min_lon + 180) / 360), 0), n - 1) AS x0,
        least(greatest(floor(n * (max_lon + 180) / 360), 0), n - 1) AS x1,
        least(greatest(floor(n * (1 - ln(tan(radians(max_lat)) + 1 / cos(radians(max_lat))) / pi()) / 2), 0), n - 1) AS y0,
        least(greatest(floor(n * (1 - ln(tan(radians(min_lat)) + 1 / cos(radians(min_lat))) / pi()) / 2), 0), n - 1) AS y1
      FROM z),
tiles AS (
  SELECT feature_id, CAST(z AS INTEGER) AS z, CAST(x AS BIGINT) AS x, CAST(y AS BIGINT) AS y
  FROM r, generate_series(CAST(x0 AS BIGINT), CAST(x1 AS BIGINT)) tx(x), generate_series(CAST(y0 AS BIGINT), CAST(y1 AS BIGINT)) ty(y))
SELECT feature_id, z, x, y FROM tiles
