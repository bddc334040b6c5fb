-- Distinct census rows with the ZIP also as decimal text.
SELECT zip_code, CAST(zip_code AS VARCHAR) AS zip_text, median_hh_incomeE, pct_college_educated, pct_labor_forceE
FROM (SELECT DISTINCT * FROM zip_census)
