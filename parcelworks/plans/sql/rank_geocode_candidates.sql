-- Confident located candidates among each search's first eight; the first three are enriched.
WITH first8 AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY rank) AS n FROM geocode_candidates),
kept AS (SELECT * FROM first8 WHERE n <= 8 AND lat IS NOT NULL AND lng IS NOT NULL AND score >= 50)
SELECT query_id, rank,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY rank) - 1 AS INTEGER) AS position,
       row_number() OVER (PARTITION BY query_id ORDER BY rank) - 1 < 3 AS enrich,
       CASE WHEN street IS NOT NULL AND street <> '' THEN street
            WHEN split_part(address, ',', 1) <> '' THEN split_part(address, ',', 1)
            ELSE address END AS location,
       COALESCE(zip_code, '') AS zip_code, score, lat, lng
FROM kept
