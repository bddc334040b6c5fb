"""State-plane (EPSG:2272) to WGS84 reprojection as column arithmetic.

EPSG:2272 is NAD83 / Pennsylvania South in US survey feet: a Lambert
conformal conic projection with two standard parallels on the GRS80
ellipsoid. NAD83 is taken as WGS84, a metre-level approximation. The inverse
follows Snyder, "Map Projections: A Working Manual" (USGS PP 1395, 1987),
eqs. 15-9 to 15-11 and 7-9, evaluated entirely in Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Projection parameters of EPSG:2272 (GRS80, two standard parallels).
SEMI_MAJOR_M = 6378137.0
INVERSE_FLATTENING = 298.257222101
STANDARD_PARALLEL_1 = 40.0 + 58.0 / 60.0
STANDARD_PARALLEL_2 = 39.0 + 56.0 / 60.0
ORIGIN_LATITUDE = 39.0 + 20.0 / 60.0
CENTRAL_MERIDIAN = -77.75
FALSE_EASTING_M = 600000.0
FALSE_NORTHING_M = 0.0
US_SURVEY_FOOT_M = 1200.0 / 3937.0
LATITUDE_ITERATIONS = 6


def _constants():
    f = 1.0 / INVERSE_FLATTENING
    e = math.sqrt(2 * f - f * f)

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def t(phi):
        s = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - s) / (1 + s)) ** (e / 2)

    p1, p2, p0 = (math.radians(v) for v in (STANDARD_PARALLEL_1, STANDARD_PARALLEL_2, ORIGIN_LATITUDE))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho0 = SEMI_MAJOR_M * big_f * t(p0) ** n
    return e, n, big_f, rho0


_E, _N, _F, _RHO0 = _constants()


def forward(lon: float, lat: float) -> tuple[float, float]:
    """Plain-Python forward projection (degrees to feet), for checks and fixtures."""
    e, n, big_f, rho0 = _E, _N, _F, _RHO0
    phi = math.radians(lat)
    s = e * math.sin(phi)
    t = math.tan(math.pi / 4 - phi / 2) / ((1 - s) / (1 + s)) ** (e / 2)
    rho = SEMI_MAJOR_M * big_f * t**n
    theta = n * math.radians(lon - CENTRAL_MERIDIAN)
    x = rho * math.sin(theta) + FALSE_EASTING_M
    y = rho0 - rho * math.cos(theta) + FALSE_NORTHING_M
    return x / US_SURVEY_FOOT_M, y / US_SURVEY_FOOT_M


def inverse_columns(x_ft: Column, y_ft: Column) -> tuple[Column, Column]:
    """Longitude and latitude (degrees) of state-plane coordinates in feet."""
    e, n, big_f, rho0 = _E, _N, _F, _RHO0
    dx = x_ft * F.lit(US_SURVEY_FOOT_M) - F.lit(FALSE_EASTING_M)
    dy = F.lit(rho0) - (y_ft * F.lit(US_SURVEY_FOOT_M) - F.lit(FALSE_NORTHING_M))
    rho = F.sqrt(dx * dx + dy * dy) * F.lit(math.copysign(1.0, n))
    t = F.pow(rho / F.lit(SEMI_MAJOR_M * big_f), F.lit(1.0 / n))
    theta = F.atan2(dx, dy)
    lon = F.degrees(theta / F.lit(n)) + F.lit(CENTRAL_MERIDIAN)
    phi = F.lit(math.pi / 2) - F.lit(2.0) * F.atan(t)
    for _ in range(LATITUDE_ITERATIONS):
        # (1 - s) / (1 + s) written as 2 / (1 + s) - 1 so each step uses phi once.
        ratio = F.lit(2.0) / (F.lit(1.0) + F.lit(e) * F.sin(phi)) - F.lit(1.0)
        phi = F.lit(math.pi / 2) - F.lit(2.0) * F.atan(t * F.pow(ratio, F.lit(e / 2)))
    return lon, F.degrees(phi)
