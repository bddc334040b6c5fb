-- ZIP texts of scored properties and how many distinct census rows each matches.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, trim(parcel_number) AS property_id,
           row_number() OVER (PARTITION BY trim(parcel_number)
                              ORDER BY landed_at DESC, TRY_CAST(trim(objectid) AS BIGINT) DESC NULLS LAST, objectid DESC) AS rn
    FROM property_records WHERE trim(parcel_number) <> '') WHERE rn = 1),
scoring AS (SELECT property_id, zip_code FROM cur WHERE category_code IN ('1', '2', '3') AND CASE WHEN regexp_matches(trim(total_livable_area), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(total_livable_area) AS DOUBLE) END > 100),
census AS (SELECT CAST(zip_code AS VARCHAR) AS zip_text, count(*) AS census_rows
           FROM (SELECT DISTINCT * FROM zip_census) GROUP BY 1)
SELECT s.zip_code, count(*) AS properties, COALESCE(max(c.census_rows), 0) AS census_rows, COALESCE(max(c.census_rows), 0) = 1 AS matched
FROM scoring s LEFT JOIN census c ON s.zip_code = c.zip_text
GROUP BY 1
