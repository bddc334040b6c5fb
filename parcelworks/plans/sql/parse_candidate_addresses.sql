-- House number and upper-case street name of each ranked candidate, by the token rules.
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
  FROM rest2)
SELECT query_id, rank, house_number, street_name FROM parsed
