-- Median yearly change of properties sold in the year before, against that of the others.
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
  FROM typed WHERE property_id IS NOT NULL AND tax_year IS NOT NULL AND v > 0 GROUP BY 1, 2),
changes AS (
  SELECT t.property_id, t.tax_year, 100.0 * (t.assessed_value - p.assessed_value) / p.assessed_value AS pct_change
  FROM tya t JOIN tya p ON p.property_id = t.property_id AND p.tax_year = t.tax_year - 1),
records AS (
  SELECT *, trim(parcel_number) AS property_id, CASE WHEN regexp_matches(trim(total_livable_area), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(total_livable_area) AS DOUBLE) END AS area, CASE WHEN regexp_matches(trim(sale_price), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(sale_price) AS DOUBLE) END AS price
  FROM property_records WHERE trim(parcel_number) <> ''),
scored AS (
  SELECT property_id FROM (
    SELECT *, row_number() OVER (PARTITION BY property_id
                                 ORDER BY landed_at DESC, TRY_CAST(trim(objectid) AS BIGINT) DESC NULLS LAST, objectid DESC) AS rn FROM records)
  WHERE rn = 1 AND category_code IN ('1', '2', '3') AND area > 100),
sales AS (
  SELECT DISTINCT property_id, year(TRY_CAST(substr(sale_date, 1, 10) AS DATE)) + 1 AS tax_year FROM records
  WHERE price > 5000 AND price < 2000000 AND area > 100 AND category_code IN ('1', '2', '3') AND substr(sale_date, 1, 4) >= '2010'
    AND regexp_matches(sale_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$') AND TRY_CAST(substr(sale_date, 1, 10) AS DATE) IS NOT NULL),
known AS (
  SELECT c.tax_year, c.pct_change, s.property_id IS NOT NULL AS is_sold
  FROM changes c JOIN scored USING (property_id) LEFT JOIN sales s ON s.property_id = c.property_id AND s.tax_year = c.tax_year)
SELECT tax_year, count(*) FILTER (is_sold) AS sold, count(*) FILTER (NOT is_sold) AS unsold,
       median(pct_change) FILTER (is_sold) AS median_sold, median(pct_change) FILTER (NOT is_sold) AS median_unsold,
       median(pct_change) FILTER (is_sold) - median(pct_change) FILTER (NOT is_sold) AS gap
FROM known GROUP BY tax_year
