-- Every ranked candidate; the first three with a match take the matched record's details.
WITH first8 AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY rank) AS n FROM geocode_candidates),
kept AS (SELECT * FROM first8 WHERE n <= 8 AND lat IS NOT NULL AND lng IS NOT NULL AND score >= 50),
ranked AS (
  SELECT query_id, rank, row_number() OVER (PARTITION BY query_id ORDER BY rank) - 1 AS position,
         CASE WHEN street IS NOT NULL AND street <> '' THEN street
              WHEN split_part(address, ',', 1) <> '' THEN split_part(address, ',', 1) ELSE address END AS location,
         COALESCE(zip_code, '') AS zip_code
  FROM kept),
tok AS (
  SELECT *, list_filter(string_split_regex(location, '[ \t\x{00A0}]+'), lambda t: t <> '') AS tokens FROM ranked),
house AS (
  SELECT *, COALESCE(regexp_matches(tokens[1], '^[0-9]'), false) AS has_house FROM tok),
rest AS (
  SELECT *, CASE WHEN has_house THEN tokens[1] ELSE '' END AS house_number,
         CASE WHEN has_house THEN tokens[2:] ELSE tokens END AS r1 FROM house),
rest2 AS (SELECT *, CASE WHEN len(r1) > 1 THEN r1[1:len(r1) - 1] ELSE r1 END AS r2 FROM rest),
parsed AS (
  SELECT *, upper(array_to_string(CASE WHEN len(list_filter(r2, lambda t: upper(t) NOT IN ('N', 'S', 'E', 'W', 'NE', 'NW', 'SE', 'SW'))) > 0
                                     THEN list_filter(r2, lambda t: upper(t) NOT IN ('N', 'S', 'E', 'W', 'NE', 'NW', 'SE', 'SW'))
                                     ELSE r2 END, ' ')) AS street_name
  FROM rest2),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, trim(parcel_number) AS property_id,
           row_number() OVER (PARTITION BY trim(parcel_number)
                              ORDER BY landed_at DESC, TRY_CAST(trim(objectid) AS BIGINT) DESC NULLS LAST, objectid DESC) AS rn
    FROM property_records WHERE trim(parcel_number) <> '') WHERE rn = 1),
enriched AS MATERIALIZED (SELECT * FROM parsed WHERE position < 3),
m AS (
  SELECT e.query_id, e.rank, c.property_id, c.zip_code AS prop_zip, e.zip_code AS cand_zip
  FROM enriched e JOIN cur c ON c.house_number = e.house_number AND contains(c.location, e.street_name)
  WHERE e.house_number <> '' AND e.street_name <> ''),
best AS (
  SELECT query_id, rank, count(*) AS matches,
         arg_min(property_id, (CASE WHEN cand_zip <> '' AND prop_zip = cand_zip THEN 0 ELSE 1 END, property_id)) AS parcel_number
  FROM m GROUP BY 1, 2),
hit AS (SELECT e.query_id, e.rank, b.parcel_number FROM enriched e JOIN best b USING (query_id, rank))
SELECT r.query_id, r.rank, CAST(r.position AS INTEGER) AS position,
       CASE WHEN h.parcel_number IS NOT NULL THEN COALESCE(NULLIF(c.property_id, ''), '') ELSE '' END AS parcel_number,
       CASE WHEN h.parcel_number IS NOT NULL THEN COALESCE(NULLIF(c.location, ''), NULLIF(r.location, ''), '') ELSE r.location END AS location,
       CASE WHEN h.parcel_number IS NOT NULL THEN COALESCE(NULLIF(c.zip_code, ''), NULLIF(r.zip_code, ''), '') ELSE r.zip_code END AS zip_code,
       CASE WHEN h.parcel_number IS NOT NULL THEN COALESCE(NULLIF(c.owner_1, ''), '') ELSE '' END AS owner_1,
       CASE WHEN h.parcel_number IS NOT NULL THEN COALESCE(NULLIF(c.building_code_description, ''), '') ELSE '' END AS building_code_description,
       CASE WHEN h.parcel_number IS NOT NULL THEN TRY_CAST(regexp_extract(trim(c.market_value), '^-?[0-9]+', 0) AS BIGINT) END AS market_value,
       CASE WHEN h.parcel_number IS NOT NULL THEN TRY_CAST(regexp_extract(trim(c.sale_price), '^-?[0-9]+', 0) AS BIGINT) END AS sale_price,
       CASE WHEN h.parcel_number IS NOT NULL THEN NULLIF(c.sale_date, '') END AS sale_date,
       CASE WHEN h.parcel_number IS NOT NULL THEN NULLIF(c.year_built, '') END AS year_built
FROM parsed r LEFT JOIN hit h USING (query_id, rank) LEFT JOIN cur c ON c.property_id = h.parcel_number
