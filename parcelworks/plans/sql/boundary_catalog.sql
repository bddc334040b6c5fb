-- Distinct names per kind, numeric names first by number, then by text.
WITH named AS (
  SELECT boundary_id, kind, COALESCE(
    CASE kind WHEN 'neighborhood' THEN COALESCE(CASE WHEN trim(properties['MAPNAME']) <> '' THEN trim(properties['MAPNAME']) END, CASE WHEN trim(properties['NAME']) <> '' THEN trim(properties['NAME']) END, CASE WHEN trim(properties['name']) <> '' THEN trim(properties['name']) END)
              WHEN 'census_tract' THEN COALESCE(CASE WHEN trim(properties['NAMELSAD10']) <> '' THEN trim(properties['NAMELSAD10']) END, CASE WHEN trim(properties['NAME10']) <> '' THEN trim(properties['NAME10']) END, CASE WHEN trim(properties['TRACTCE10']) <> '' THEN trim(properties['TRACTCE10']) END, CASE WHEN trim(properties['GEOID10']) <> '' THEN trim(properties['GEOID10']) END)
              WHEN 'zipcode' THEN COALESCE(CASE WHEN trim(properties['code']) <> '' THEN trim(properties['code']) END, CASE WHEN trim(properties['CODE']) <> '' THEN trim(properties['CODE']) END, CASE WHEN trim(properties['ZIP_CODE']) <> '' THEN trim(properties['ZIP_CODE']) END, CASE WHEN trim(properties['ZIPCODE']) <> '' THEN trim(properties['ZIPCODE']) END) END,
    trim(list_filter(map_entries(properties), lambda e: trim(e.value) <> '')[1].value),
    'Unknown') AS name
  FROM area_boundaries),
names AS (SELECT DISTINCT kind, name FROM named WHERE name <> 'Unknown')
SELECT kind, name, CAST(row_number() OVER (PARTITION BY kind ORDER BY
         TRY_CAST(NULLIF(regexp_extract(name, '^[+-]?[0-9]+(\.[0-9]+)?', 0), '') AS DOUBLE) IS NULL,
         TRY_CAST(NULLIF(regexp_extract(name, '^[+-]?[0-9]+(\.[0-9]+)?', 0), '') AS DOUBLE), name) AS INTEGER) AS position
FROM names
