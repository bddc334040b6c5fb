-- Ten model features per scored property, census figures by exact ZIP text (ZIPs with conflicting rows get none).
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, trim(parcel_number) AS property_id,
           row_number() OVER (PARTITION BY trim(parcel_number)
                              ORDER BY landed_at DESC, TRY_CAST(trim(objectid) AS BIGINT) DESC NULLS LAST, objectid DESC) AS rn
    FROM property_records WHERE trim(parcel_number) <> '') WHERE rn = 1),
scoring AS (
  SELECT *, CASE WHEN regexp_matches(trim(total_livable_area), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(total_livable_area) AS DOUBLE) END AS a
  FROM cur),
census AS (
  SELECT CAST(zip_code AS VARCHAR) AS zip_text, any_value(median_hh_incomeE) AS median_hh_incomeE,
         any_value(pct_college_educated) AS pct_college_educated, any_value(pct_labor_forceE) AS pct_labor_forceE
  FROM (SELECT DISTINCT * FROM zip_census) GROUP BY 1 HAVING count(*) = 1)
SELECT s.property_id, ln(s.a) AS log_livable_area, s.number_of_bathrooms, s.interior_condition, s.quality_grade, s.garage_spaces,
       s.central_air, s.zip_code, c.median_hh_incomeE, c.pct_college_educated, c.pct_labor_forceE
FROM scoring s LEFT JOIN census c ON c.zip_text = s.zip_code
WHERE s.category_code IN ('1', '2', '3') AND s.a > 100
