"""Web Mercator (slippy map) tile arithmetic as Spark columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def tile_x(lon: Column, z: Column) -> Column:
    """Tile column of a longitude at zoom z: floor(2^z * (lon + 180) / 360), clamped."""
    n = F.pow(F.lit(2.0), z)
    x = F.floor(n * (lon + F.lit(180.0)) / F.lit(360.0))
    return F.least(F.greatest(x, F.lit(0)), (n - 1).cast("bigint"))


def tile_y(lat: Column, z: Column) -> Column:
    """Tile row of a latitude at zoom z; rows grow southwards."""
    n = F.pow(F.lit(2.0), z)
    rad = F.radians(lat)
    merc = F.log(F.tan(rad) + F.lit(1.0) / F.cos(rad))
    y = F.floor(n * (F.lit(1.0) - merc / F.lit(math.pi)) / F.lit(2.0))
    return F.least(F.greatest(y, F.lit(0)), (n - 1).cast("bigint"))


def tile_bounds(z: int, x: int, y: int) -> tuple[float, float, float, float]:
    """(west, south, east, north) in degrees of one tile, for encoders and tests."""
    n = 2.0**z
    west = x / n * 360.0 - 180.0
    east = (x + 1) / n * 360.0 - 180.0
    north = math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * y / n))))
    south = math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * (y + 1) / n))))
    return west, south, east, north
