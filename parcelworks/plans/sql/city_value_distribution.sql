-- The fullest year's non-negative bins regrouped into eight $125K buckets, zero-filled.
WITH rows AS (SELECT DISTINCT property_id, market_value, market_value_date, assessment_date, landed_at FROM assessment_rows),
typed AS (
  SELECT CASE WHEN regexp_matches(trim(market_value), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(market_value) AS DOUBLE) END AS v,
         year(CASE WHEN regexp_matches(assessment_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$')
                   THEN TRY_CAST(substr(assessment_date, 1, 10) AS DATE) END) AS tax_year
  FROM rows),
bins AS (
  SELECT tax_year, floor(v / 50000) * 50000 AS lower_bound, floor(v / 50000) * 50000 + 50000 AS upper_bound, count(*) AS property_count
  FROM typed WHERE v > 0 GROUP BY 1, 2, 3),
usable AS (SELECT * FROM bins WHERE lower_bound >= 0 AND tax_year IS NOT NULL),
chosen AS (SELECT tax_year FROM (SELECT tax_year, sum(property_count) AS n FROM usable GROUP BY 1)
           ORDER BY n DESC, tax_year LIMIT 1),
sums AS (SELECT CAST(least(floor(lower_bound / 125000), 7) + 1 AS INTEGER) AS bucket, sum(property_count) AS cnt
         FROM usable JOIN chosen USING (tax_year) GROUP BY 1)
SELECT CAST(b.bucket AS INTEGER) AS bucket, CAST(COALESCE(s.cnt, 0) AS BIGINT) AS cnt
FROM chosen CROSS JOIN (SELECT range AS bucket FROM range(1, 9)) b LEFT JOIN sums s ON s.bucket = b.bucket
