-- Current record per parcel with its state-plane shape reprojected to WGS84 degrees.
-- Lambert conformal conic inverse for EPSG:2272 (GRS80, US survey feet); constants:
-- eccentricity 0.08181919104281579, cone constant 0.6487931516193333, F 1.9341685803753625, rho0 7615193.758064943 m,
-- semi-major axis 6378137.0 m, foot 0.3048006096012192 m, false easting 600000.0 m, central meridian -77.75.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, trim(parcel_number) AS property_id,
           row_number() OVER (PARTITION BY trim(parcel_number)
                              ORDER BY landed_at DESC, TRY_CAST(trim(objectid) AS BIGINT) DESC NULLS LAST, objectid DESC) AS rn
    FROM property_records WHERE trim(parcel_number) <> '') WHERE rn = 1),
body AS (
  SELECT *, trim(CASE WHEN strpos(shape, ';') > 0 THEN substr(shape, strpos(shape, ';') + 1) ELSE shape END) AS b FROM cur),
xy AS (
  SELECT *,
    CASE WHEN regexp_matches(b, '^POINT ?\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$')
         THEN CAST(regexp_extract(b, '^POINT ?\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 1) AS DOUBLE) END AS x,
    CASE WHEN regexp_matches(b, '^POINT ?\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$')
         THEN CAST(regexp_extract(b, '^POINT ?\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 2) AS DOUBLE) END AS y
  FROM body),
d AS (SELECT *, x * 0.3048006096012192 - 600000.0 AS dx, 7615193.758064943 - (y * 0.3048006096012192 - 0.0) AS dy FROM xy),
p0 AS (
  SELECT *, pow(sqrt(dx * dx + dy * dy) / 12336392.186729575, 1.541323297732234) AS t,
         degrees(atan2(dx, dy) / 0.6487931516193333) + -77.75 AS lon,
         pi() / 2 - 2 * atan(pow(sqrt(dx * dx + dy * dy) / 12336392.186729575, 1.541323297732234)) AS phi0
  FROM d),
p1 AS (SELECT *, pi() / 2 - 2 * atan(t * pow(2 / (1 + 0.08181919104281579 * sin(phi0)) - 1, 0.040909595521407896)) AS phi1 FROM p0),
p2 AS (SELECT *, pi() / 2 - 2 * atan(t * pow(2 / (1 + 0.08181919104281579 * sin(phi1)) - 1, 0.040909595521407896)) AS phi2 FROM p1),
p3 AS (SELECT *, pi() / 2 - 2 * atan(t * pow(2 / (1 + 0.08181919104281579 * sin(phi2)) - 1, 0.040909595521407896)) AS phi3 FROM p2),
p4 AS (SELECT *, pi() / 2 - 2 * atan(t * pow(2 / (1 + 0.08181919104281579 * sin(phi3)) - 1, 0.040909595521407896)) AS phi4 FROM p3),
p5 AS (SELECT *, pi() / 2 - 2 * atan(t * pow(2 / (1 + 0.08181919104281579 * sin(phi4)) - 1, 0.040909595521407896)) AS phi5 FROM p4),
p6 AS (SELECT *, pi() / 2 - 2 * atan(t * pow(2 / (1 + 0.08181919104281579 * sin(phi5)) - 1, 0.040909595521407896)) AS phi6 FROM p5)
SELECT property_id, objectid, parcel_number, location, zip_code, category_code, market_value, sale_price, sale_date,
       total_livable_area, landed_at, lon, degrees(phi6) AS lat
FROM p6
