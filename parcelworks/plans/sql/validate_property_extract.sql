-- One row per (objectid, reason) for each extract field rule a row breaks.
WITH r AS (SELECT DISTINCT * FROM property_records),
b AS (SELECT *, trim(CASE WHEN strpos(shape, ';') > 0 THEN substr(shape, strpos(shape, ';') + 1) ELSE shape END) AS body FROM r),
f AS (
  SELECT objectid, parcel_number,
    NOT COALESCE(regexp_matches(trim(parcel_number), '^[0-9]{9}$'), false) AS bad_parcel,
    NOT (body IS NULL OR body = '' OR body = 'POINT EMPTY'
         OR COALESCE(regexp_matches(body, '^POINT ?\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$'), false)) AS bad_shape,
    COALESCE(trim(market_value) <> '' AND NOT regexp_matches(trim(market_value), '^-?[0-9]+(\.[0-9]+)?$'), false) AS bad_mv,
    COALESCE(trim(sale_price) <> '' AND NOT regexp_matches(trim(sale_price), '^-?[0-9]+(\.[0-9]+)?$'), false) AS bad_sp,
    COALESCE(trim(total_livable_area) <> '' AND NOT regexp_matches(trim(total_livable_area), '^-?[0-9]+(\.[0-9]+)?$'), false) AS bad_area,
    COALESCE(trim(zip_code) <> '' AND NOT regexp_matches(trim(zip_code), '^([0-9]{5}|[0-9]{9})$'), false) AS bad_zip,
    COALESCE(trim(category_code) <> '' AND category_code NOT IN ('1', '2', '3', '4', '5', '6'), false) AS bad_cat
  FROM b)
SELECT DISTINCT * FROM (
  SELECT objectid, 'parcel_number' AS reason, parcel_number FROM f WHERE bad_parcel
  UNION ALL SELECT objectid, 'shape', parcel_number FROM f WHERE bad_shape
  UNION ALL SELECT objectid, 'market_value', parcel_number FROM f WHERE bad_mv
  UNION ALL SELECT objectid, 'sale_price', parcel_number FROM f WHERE bad_sp
  UNION ALL SELECT objectid, 'total_livable_area', parcel_number FROM f WHERE bad_area
  UNION ALL SELECT objectid, 'zip_code', parcel_number FROM f WHERE bad_zip
  UNION ALL SELECT objectid, 'category_code', parcel_number FROM f WHERE bad_cat)
