-- Typed addresses against every property with the same house number, forgiving one character that is no digit.
WITH typed AS (
  SELECT query_id, string_split(trim(regexp_replace(upper(arg_min(query_text, rank)), '[ \t\x{00A0}]+', ' ', 'g')), ' ') AS words
  FROM geocode_candidates GROUP BY query_id),
asked AS (
  SELECT query_id, CASE WHEN regexp_matches(words[1], '^[0-9]') THEN words[1] ELSE '' END AS house_number,
         array_to_string(CASE WHEN regexp_matches(words[1], '^[0-9]') THEN words[2:] ELSE words END, ' ') AS street
  FROM typed),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, trim(parcel_number) AS property_id,
           row_number() OVER (PARTITION BY trim(parcel_number)
                              ORDER BY landed_at DESC, TRY_CAST(trim(objectid) AS BIGINT) DESC NULLS LAST, objectid DESC) AS rn
    FROM property_records WHERE trim(parcel_number) <> '') WHERE rn = 1),
named AS (
  SELECT property_id, house_number,
         trim(regexp_replace(upper(COALESCE(street_direction, '')), '[ \t\x{00A0}]+', ' ', 'g')) AS d,
         trim(regexp_replace(upper(COALESCE(street_name, '')), '[ \t\x{00A0}]+', ' ', 'g')) AS n,
         trim(regexp_replace(upper(COALESCE(street_designation, '')), '[ \t\x{00A0}]+', ' ', 'g')) AS s
  FROM cur),
forms AS (
  SELECT DISTINCT property_id, house_number, trim(unnest([n, d || ' ' || n, n || ' ' || s, trim(d || ' ' || n) || ' ' || s])) AS form
  FROM named WHERE n <> ''),
pairs AS (
  SELECT a.house_number, a.street, f.property_id, levenshtein(a.street, f.form) AS errors
  FROM (SELECT DISTINCT house_number, street FROM asked WHERE house_number <> '' AND street <> '') a JOIN forms f USING (house_number)
  WHERE a.street = f.form OR (levenshtein(a.street, f.form) = 1
        AND regexp_replace(a.street, '[^0-9]', '', 'g') = regexp_replace(f.form, '[^0-9]', '', 'g'))),
found AS (SELECT house_number, street, property_id, min(errors) AS errors FROM pairs GROUP BY ALL),
fewest AS (SELECT house_number, street, min(errors) AS errors FROM found GROUP BY ALL),
best AS (
  SELECT house_number, street, errors, count(*) AS matches, min(property_id) AS parcel_number
  FROM found JOIN fewest USING (house_number, street, errors) GROUP BY ALL)
SELECT query_id, house_number, street, CAST(errors AS INT) AS errors, COALESCE(matches, 0) AS matches, parcel_number
FROM asked LEFT JOIN best USING (house_number, street)
