-- Bars of the 2025 bins; bins from $1.5M up fold into one tail bar.
WITH rows AS (SELECT DISTINCT property_id, market_value, market_value_date, assessment_date, landed_at FROM assessment_rows),
typed AS (
  SELECT CASE WHEN regexp_matches(trim(market_value), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(market_value) AS DOUBLE) END AS v,
         year(CASE WHEN regexp_matches(assessment_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$')
                   THEN TRY_CAST(substr(assessment_date, 1, 10) AS DATE) END) AS tax_year
  FROM rows),
bins AS (
  SELECT tax_year, floor(v / 50000) * 50000 AS lower_bound, floor(v / 50000) * 50000 + 50000 AS upper_bound, count(*) AS property_count
  FROM typed WHERE v > 0 GROUP BY 1, 2, 3),
bars AS (
  SELECT CASE WHEN lower_bound = 0 THEN '<$50K' ELSE '$' || CAST(CAST(lower_bound / 1000 AS BIGINT) AS VARCHAR) || 'K' END AS label,
         lower_bound, property_count, lower_bound AS o
  FROM bins WHERE tax_year = 2025 AND lower_bound < 1500000
  UNION ALL
  SELECT '≥$1.5M', NULL, sum(property_count), 1e300 FROM bins WHERE tax_year = 2025 AND lower_bound >= 1500000
  HAVING sum(property_count) > 0)
SELECT CAST(row_number() OVER (ORDER BY o) AS INTEGER) AS bar, label, lower_bound, CAST(property_count AS BIGINT) AS property_count FROM bars
