-- Property and date pairs carrying two or more distinct positive values.
WITH typed AS (
  SELECT CASE WHEN trim(property_id) = '' THEN NULL
              WHEN regexp_matches(trim(property_id), '^[0-9]{1,8}$') THEN lpad(trim(property_id), 9, '0')
              ELSE trim(property_id) END AS property_id,
         CASE WHEN regexp_matches(market_value_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$')
              THEN TRY_CAST(substr(market_value_date, 1, 10) AS DATE) END AS market_value_date,
         CASE WHEN regexp_matches(trim(market_value), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(market_value) AS DOUBLE) END AS v
  FROM assessment_rows)
SELECT property_id, market_value_date, count(DISTINCT v) AS distinct_values, min(v) AS min_value, max(v) AS max_value
FROM typed WHERE property_id IS NOT NULL AND market_value_date IS NOT NULL AND v > 0
GROUP BY 1, 2 HAVING count(DISTINCT v) >= 2
