-- One row per rule each distinct raw assessment row breaks.
WITH rows AS (SELECT DISTINCT property_id, market_value, market_value_date, assessment_date, landed_at FROM assessment_rows),
flags AS (
  SELECT *,
    trim(property_id) = '' AS blank_id,
    trim(property_id) <> '' AND NOT regexp_matches(trim(property_id), '^[0-9]{1,9}$') AS bad_id,
    NOT COALESCE(regexp_matches(trim(market_value), '^-?[0-9]+(\.[0-9]+)?$'), false) AS no_value,
    COALESCE(regexp_matches(trim(market_value), '^-?[0-9]+(\.[0-9]+)?$'), false) AND TRY_CAST(trim(market_value) AS DOUBLE) <= 0 AS non_positive,
    NOT (COALESCE(regexp_matches(market_value_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$')
                  AND TRY_CAST(substr(market_value_date, 1, 10) AS DATE) IS NOT NULL, false)
      OR COALESCE(regexp_matches(assessment_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$')
                  AND TRY_CAST(substr(assessment_date, 1, 10) AS DATE) IS NOT NULL, false)) AS no_date
  FROM rows)
SELECT 'blank_id' AS reason, property_id, market_value, market_value_date, assessment_date, landed_at FROM flags WHERE blank_id
UNION ALL SELECT 'bad_id', property_id, market_value, market_value_date, assessment_date, landed_at FROM flags WHERE bad_id
UNION ALL SELECT 'no_value', property_id, market_value, market_value_date, assessment_date, landed_at FROM flags WHERE no_value
UNION ALL SELECT 'non_positive', property_id, market_value, market_value_date, assessment_date, landed_at FROM flags WHERE non_positive
UNION ALL SELECT 'no_date', property_id, market_value, market_value_date, assessment_date, landed_at FROM flags WHERE no_date
