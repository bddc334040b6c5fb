"""Areas that polygons share, and figures carried over from one set of areas to another.

A polygon is a signed sum of the strips under its edges: plus for edges above
its inside, minus for edges below it. The area that two polygons share is
therefore a signed sum over pairs of their edges, of what lies under both.
Only edges that overlap in longitude count, so edges meet in vertical bands,
and only for polygons whose bounding boxes overlap. Areas are in square
degrees, with straight edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR_CELL_DEG = 0.05
BAND_DEG = 0.00125
LEAST_SHARE = 1e-9  # of an area; smaller overlaps are rounding along shared borders


def _rings(polygons: DataFrame, key: str) -> DataFrame:
    """Every ring's edges, the area inside it with its sign (plus when counter-clockwise), and 1 for outlines, -1 for holes."""
    rings = polygons.select(key, F.explode("coords").alias("rings")).select(key, F.posexplode("rings").alias("ring", "line"))
    n = F.size("line") - 1
    edges = F.zip_with(F.slice("line", 1, n), F.slice("line", 2, n), lambda a, b: F.struct(
        F.get(a, 0).alias("ax"), F.get(a, 1).alias("ay"), F.get(b, 0).alias("bx"), F.get(b, 1).alias("by")))
    base = F.get(F.get("line", 0), 1)
    staged = rings.select(key, "ring", edges.alias("edges"), base.alias("base"))
    area = F.aggregate("edges", F.lit(0.0), lambda total, e: total + (e.ax - e.bx) * ((e.ay - F.col("base")) + (e.by - F.col("base"))) / 2)
    return staged.select(key, "edges", area.alias("turn"), F.when(F.col("ring") == 0, 1).otherwise(-1).alias("part"))


def polygon_areas(polygons: DataFrame, key: str) -> DataFrame:
    """``(key, area)``, holes excluded."""
    return _rings(polygons, key).groupBy(key).agg(F.sum(F.abs("turn") * F.col("part")).alias("area"))


def _listed_edges(polygons: DataFrame, key: str, side: str) -> DataFrame:
    """Edges from left to right with their sign, under each vertical band they span; vertical ones have no strip."""
    edges = _rings(polygons, key).select(key, (F.signum("turn") * F.col("part")).alias("way"), F.explode("edges").alias("e"))
    edges = edges.select(key, "way", "e.*").where("ax != bx")
    leftward = F.col("ax") > F.col("bx")
    ends = [F.when(leftward, F.col(a)).otherwise(F.col(b)).alias(f"{side}_{to}") for a, b, to in
            (("bx", "ax", "x0"), ("by", "ay", "y0"), ("ax", "bx", "x1"), ("ay", "by", "y1"))]
    edges = edges.select(key, (F.col("way") * F.when(leftward, 1).otherwise(-1)).alias(f"{side}_sign"), *ends)
    first, last = (F.floor(F.col(f"{side}_{x}") / BAND_DEG) for x in ("x0", "x1"))
    return edges.withColumn(f"{side}_first", first).withColumn("band", F.explode(F.sequence(first, last)))


def _boxes(polygons: DataFrame, key: str, side: str) -> DataFrame:
    """Bounding boxes under each grid cell they touch."""
    box = polygons.select(key, *[F.col(c).alias(f"{side}_{c}") for c in ("min_lon", "min_lat", "max_lon", "max_lat")])
    for cell, axis in (("cx", "lon"), ("cy", "lat")):
        first, last = (F.floor(F.col(f"{side}_{end}_{axis}") / PAIR_CELL_DEG) for end in ("min", "max"))
        box = box.withColumn(f"{side}_{cell}", first).withColumn(cell, F.explode(F.sequence(first, last)))
    return box


def shared_areas(polygons: DataFrame, others: DataFrame, key: str, other: str) -> DataFrame:
    """``(key, other, shared)`` for polygons whose bounding boxes overlap; 0 or a rounding error where they only touch.

    Both tables have their key, coords and bounding box.
    """
    pairs = _boxes(polygons, key, "a").join(_boxes(others, other, "b"), ["cx", "cy"]).where(
        (F.col("cx") == F.greatest("a_cx", "b_cx")) & (F.col("cy") == F.greatest("a_cy", "b_cy"))
        & (F.col("a_min_lon") < F.col("b_max_lon")) & (F.col("b_min_lon") < F.col("a_max_lon"))
        & (F.col("a_min_lat") < F.col("b_max_lat")) & (F.col("b_min_lat") < F.col("a_max_lat"))
    ).select(key, other, F.col("a_min_lat").alias("base"))
    met = pairs.join(_listed_edges(polygons, key, "a"), key).join(_listed_edges(others, other, "b"), [other, "band"])
    met = met.where(F.col("band") == F.greatest("a_first", "b_first"))
    met = met.withColumn("west", F.greatest("a_x0", "b_x0")).withColumn("east", F.least("a_x1", "b_x1")).where("west < east")

    def height(side: str, x: str) -> Column:
        x0, y0, x1, y1 = (F.col(f"{side}_{c}") for c in ("x0", "y0", "x1", "y1"))
        return (y0 - F.col("base")) + (y1 - y0) * ((F.col(x) - x0) / (x1 - x0))

    met = met.select(key, other, (F.col("a_sign") * F.col("b_sign")).alias("sign"), (F.col("east") - F.col("west")).alias("width"),
                     *[height(side, x).alias(f"{side}_{x}") for side in "ab" for x in ("west", "east")])
    gap_west, gap_east = F.col("a_west") - F.col("b_west"), F.col("a_east") - F.col("b_east")
    low_west, low_east = F.least("a_west", "b_west"), F.least("a_east", "b_east")
    at = gap_west / (gap_west - gap_east)  # where the edges cross, as a part of the width
    crossing = F.col("a_west") + at * (F.col("a_east") - F.col("a_west"))
    under = F.when(gap_west * gap_east < 0, at * (low_west + crossing) + (1 - at) * (crossing + low_east)).otherwise(low_west + low_east)
    return met.groupBy(key, other).agg(F.sum(F.col("sign") * F.col("width") * under / 2).alias("shared"))


def carried_over(polygons: DataFrame, sources: DataFrame, key: str, source: str, figures: list[str]) -> DataFrame:
    """Each polygon's figures as the mean over the source areas it overlaps, weighted by overlap.

    ``sources`` also has the ``figures``. A missing figure takes no part in
    its mean; a polygon without any gets NULL. ``covered_share`` is the part
    of the polygon that lies in source areas, with figures or without. Polygons
    without an area give no row.
    """
    areas = polygon_areas(polygons, key).where("area > 0")
    shared = shared_areas(polygons, sources, key, source).join(areas, key).where(F.col("shared") >= LEAST_SHARE * F.col("area"))
    weighed = shared.join(sources.select(source, *figures), source)

    def mean(c: str) -> Column:
        value = F.sum(F.col("shared") * F.col(c)) / F.sum(F.when(F.col(c).isNotNull(), F.col("shared")))
        return F.least(F.greatest(value, F.min(c)), F.max(c)).cast("double").alias(c)  # rounding must not leave the range

    found = weighed.groupBy(key).agg(F.sum("shared").alias("covered"), *[mean(c) for c in figures])
    share = F.coalesce(F.col("covered") / F.col("area"), F.lit(0.0))
    return areas.join(found, key, "left").select(key, share.alias("covered_share"), *figures)
