-- Each property's (year, value) history ascending by year then value; repeated years kept.
WITH rows AS (SELECT DISTINCT property_id, market_value, market_value_date, assessment_date, landed_at FROM assessment_rows),
t AS (
  SELECT CASE WHEN trim(property_id) = '' THEN NULL
              WHEN regexp_matches(trim(property_id), '^[0-9]{1,8}$') THEN lpad(trim(property_id), 9, '0')
              ELSE trim(property_id) END AS pid,
         year(COALESCE(
           CASE WHEN regexp_matches(market_value_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$')
                THEN TRY_CAST(substr(market_value_date, 1, 10) AS DATE) END,
           CASE WHEN regexp_matches(assessment_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$')
                THEN TRY_CAST(substr(assessment_date, 1, 10) AS DATE) END)) AS year,
         CASE WHEN regexp_matches(trim(market_value), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(market_value) AS DOUBLE) END AS v
  FROM rows),
hist AS (
  SELECT pid AS property_id, list(struct_pack(year := year, market_value := v) ORDER BY year, v) AS history
  FROM t WHERE pid IS NOT NULL AND year IS NOT NULL AND v > 0 GROUP BY 1)
SELECT property_id, history FROM hist
