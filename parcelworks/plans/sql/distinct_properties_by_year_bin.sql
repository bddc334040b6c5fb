-- Distinct properties per tax year and $50K bin, from one assessed value per property and year.
WITH typed AS (
  SELECT CASE WHEN trim(property_id) = '' THEN NULL
              WHEN regexp_matches(trim(property_id), '^[0-9]{1,8}$') THEN lpad(trim(property_id), 9, '0')
              ELSE trim(property_id) END AS property_id,
         year(CASE WHEN regexp_matches(assessment_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$')
                   THEN TRY_CAST(substr(assessment_date, 1, 10) AS DATE) END) AS tax_year,
         CASE WHEN regexp_matches(trim(market_value), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(market_value) AS DOUBLE) END AS v,
         CASE WHEN regexp_matches(market_value_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$')
              THEN TRY_CAST(substr(market_value_date, 1, 10) AS DATE) END AS d
  FROM assessment_rows),
tya AS (
  SELECT tax_year, property_id, arg_max(v, (d IS NOT NULL, COALESCE(d, DATE '0001-01-01'), v)) AS assessed_value
  FROM typed WHERE property_id IS NOT NULL AND tax_year IS NOT NULL AND v > 0 GROUP BY 1, 2)
SELECT tax_year, floor(assessed_value / 50000) * 50000 AS lower_bound, floor(assessed_value / 50000) * 50000 + 50000 AS upper_bound,
       count(*) AS property_count
FROM tya GROUP BY 1, 2, 3
