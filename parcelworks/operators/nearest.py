"""The nearest sales around each property, by straight-line distance, however far away.

Cells of a square grid are nested: each level doubles the side of the one
below. For each place, the finest cell around it that holds enough sales
bounds the search, as the answer is no farther than the nearest of that cell's
sales. Only the few cells of that level which the bound reaches are searched, so
dense blocks search feet and remote places search miles. Each cell's sales are
one list, from which a place takes the few nearest at once: no pairs are sorted
or shuffled. Places and sales at one point (a condominium tower) are searched
once and held to the few that can win.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FINEST_CELL_FT = 50.0
BLOCK_LEVEL = 6  # cells of 3,200 ft


def _cell(value: Column, low: float, level: Column | None = None) -> Column:
    side = F.lit(FINEST_CELL_FT) * F.pow(F.lit(2.0), F.col("level") if level is None else level)
    return F.floor((value - F.lit(low)) / side)


def nearest_sales(subjects: DataFrame, sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest sales of each subject other than itself, ties to the smaller property id.

    ``subjects`` has property_id, x and y; ``sales`` also sale_price and
    sale_date. Coordinates are feet on a plane and not NULL.
    """
    sold = sales.select(F.col("property_id").alias("sale_property_id"), F.col("x").alias("sale_x"), F.col("y").alias("sale_y"),
                        "sale_price", "sale_date")
    places = subjects.select("x", "y").distinct()
    box = subjects.select("x", "y").union(sales.select("x", "y")).agg(
        F.min("x").alias("x"), F.min("y").alias("y"), F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y")).alias("span")).first()
    low_x, low_y, span = box.x or 0.0, box.y or 0.0, box.span or 0.0
    # One cell of the top level holds every point.
    top = math.floor(math.log2(max(span / FINEST_CELL_FT, 1.0))) + 1
    levels = F.explode(F.sequence(F.lit(0), F.lit(top))).alias("level")

    # One more than k, as a subject may be a sale itself.
    at_point = Window.partitionBy("sale_x", "sale_y").orderBy("sale_property_id")
    held = sold.withColumn("_n", F.row_number().over(at_point)).where(F.col("_n") <= k + 1).drop("_n")
    cells = held.select("*", levels).withColumns({"cx": _cell(F.col("sale_x"), low_x), "cy": _cell(F.col("sale_y"), low_y)})
    enough = cells.groupBy("level", "cx", "cy").agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > k) | (F.col("level") == top))
    around = places.select("*", levels).withColumns({"cx": _cell(F.col("x"), low_x), "cy": _cell(F.col("y"), low_y)})
    bounded = around.join(enough, ["level", "cx", "cy"]).groupBy("x", "y").agg(F.min("level").alias("level"))

    # The sales of a cell are one list, or one for each block in cells that are larger than a block.
    blocks = [F.when(F.col("level") > BLOCK_LEVEL, _cell(F.col(c), low, F.lit(BLOCK_LEVEL))).alias(to) for c, low, to in (("sale_x", low_x, "bx"), ("sale_y", low_y, "by"))]
    listed = cells.groupBy("level", "cx", "cy", *blocks).agg(F.collect_list(F.struct(*sold.columns)).alias("sales")).drop("bx", "by")

    def closest(within: Column | None = None) -> Column:
        """The k + 1 sales of a list that are nearest to the place, in order."""
        def measured(s: Column) -> Column:
            dx, dy = F.col("x") - s.sale_x, F.col("y") - s.sale_y
            return F.struct(F.sqrt(dx * dx + dy * dy).alias("distance_ft"), s.sale_property_id.alias("sale_property_id"),
                            s.sale_price.alias("sale_price"), s.sale_date.alias("sale_date"))

        found = F.transform("sales", measured)
        return F.slice(F.array_sort(found if within is None else F.filter(found, lambda s: s.distance_ft <= within)), 1, k + 1)

    # The sales of a place's own cell bound its search, at most by the cell's diagonal.
    # A little is added, so rounding loses no sale on the edge.
    diagonal = F.lit(FINEST_CELL_FT * math.sqrt(2.0)) * F.pow(F.lit(2.0), F.col("level"))
    own = bounded.withColumns({"cx": _cell(F.col("x"), low_x), "cy": _cell(F.col("y"), low_y)}).join(listed, ["level", "cx", "cy"])
    reach = own.groupBy("x", "y", "level").agg((F.least(F.min(F.get(closest(), k).distance_ft), F.first(diagonal)) * 1.0001 + 0.001).alias("reach"))

    def reached(c: str, low: float) -> Column:
        return F.explode(F.sequence(_cell(F.col(c) - F.col("reach"), low), _cell(F.col(c) + F.col("reach"), low)))

    searched = reach.withColumn("cx", reached("x", low_x)).withColumn("cy", reached("y", low_y))
    near = searched.join(listed, ["level", "cx", "cy"]).select("x", "y", closest(F.col("reach")).alias("near")).where(F.size("near") > 0)
    near = near.groupBy("x", "y").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k + 1).alias("near"))

    others = F.slice(F.filter("near", lambda s: s.sale_property_id != F.col("property_id")), 1, k)
    ranked = subjects.select("property_id", "x", "y").join(near, ["x", "y"]).select("property_id", F.posexplode(others).alias("sale_rank", "sale"))
    return ranked.select("property_id", (F.col("sale_rank") + 1).alias("sale_rank"), "sale.sale_property_id", "sale.distance_ft", "sale.sale_price", "sale.sale_date")
