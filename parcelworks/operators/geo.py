"""Parcels, boundaries and point-in-polygon location.

Spatial joins are equi-joins on quadtree cells. A polygon is covered by cells
as large as its interior allows: a point in a cell that no edge touches is
settled at once, and only points in cells with edges go on to the exact
even-odd ray test. Small polygons of few edges carry these along, so the test
is part of the join and no pair is passed on that fails it; the other pairs
join the polygon edges in the point's horizontal band. No pair of rows is
compared unless they are close, no long vertex list is walked per point, and a
stray vertex far away costs at most ``MAX_CELLS`` cells.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.functions.geometry import from_wkt, measures, to_wkt, with_geojson
from parcelworks.functions.text import is_blank, ws_trim
from parcelworks.functions.tiles import tile_x, tile_y
from parcelworks.functions.workers import ship_by_value
from parcelworks.sources.store import shared_folder

# Display-name fields of each boundary kind, in priority order (case-sensitive).
BOUNDARY_NAME_KEYS = {
    "neighborhood": ["MAPNAME", "NAME", "name"],
    "census_tract": ["NAMELSAD10", "NAME10", "TRACTCE10", "GEOID10"],
    "zipcode": ["code", "CODE", "ZIP_CODE", "ZIPCODE"],
}
POLYGON_TYPES = ("Polygon", "MultiPolygon")
PARCEL_CELL_DEG = 0.002
BOUNDARY_CELL_DEG = 0.01
MAX_CELLS = 512  # cells that cover one polygon
MAX_OWN_POINTS = 64  # of a small polygon that carries its edges along
SMALLEST_LEVEL = 26  # of the cells listed for small polygons, about 0.6 m wide
MARGIN = 1e-9  # degrees; an edge this close to a cell counts as touching it


def parcel_rows(features: DataFrame) -> DataFrame:
    """Parcel features flattened: lower-case attributes, account key and typed geometry."""
    props = features.select("feature_id", "properties.*", "geometry")
    attrs = [c for c in props.columns if c not in ("feature_id", "geometry")]
    gross = F.col("GROSS_AREA")
    flat = props.select(
        "feature_id",
        F.col("PARCEL_ID").cast("string").alias("property_id"),
        F.when(~is_blank(F.col("BRT_ID")), F.trim("BRT_ID")).alias("brt_id"),
        *[F.col(c).alias(c.lower()) for c in attrs if c not in ("GROSS_AREA", "BRT_ID")],
        F.when(~F.isnan(gross), gross).alias("gross_area"),
        F.col("geometry").alias("geometry_text"),
    )
    return with_geojson(flat, "geometry_text", "geometry")


def with_measures(df: DataFrame, geom: str = "geometry") -> DataFrame:
    m = measures(F.col(geom))
    return df.select("*", F.col(geom).geometry_type.alias("geometry_type"), *[v.alias(k) for k, v in m.items()])


def prepared_parcels(parcels: DataFrame) -> DataFrame:
    """Prepared parcel rows: attributes plus geometry as WKT text (NULL kept) and a reject flag."""
    rejected = F.col("geometry_text").isNotNull() & F.col("geometry").isNull()
    return parcels.withColumn("geometry_rejected", rejected).drop("geometry_text").withColumn("geometry", to_wkt(F.col("geometry")))


def core_parcels(prepared: DataFrame) -> DataFrame:
    """Core parcel table: prepared rows with WKT parsed back into typed geometry."""
    return prepared.withColumn("geometry", from_wkt(F.col("geometry")))


def boundary_names(boundaries: DataFrame) -> DataFrame:
    """Display name of each boundary: kind's priority fields, else first non-blank property, else Unknown."""
    props = F.col("properties")

    def pick(key: str) -> Column:
        v = F.try_element_at(props, F.lit(key))
        return F.when(~is_blank(v), ws_trim(v))

    by_kind = None
    for kind, keys in BOUNDARY_NAME_KEYS.items():
        value = F.coalesce(*[pick(k) for k in keys])
        by_kind = (F.when if by_kind is None else by_kind.when)(F.col("kind") == kind, value)
    first_any = F.get(F.filter(F.map_entries(props), lambda e: ~is_blank(e.value)), 0).value
    name = F.coalesce(by_kind, ws_trim(first_any), F.lit("Unknown"))
    return boundaries.withColumn("name", name)


def boundary_catalog(named: DataFrame) -> DataFrame:
    """Distinct names per kind in display order: numeric names by number first, then by text."""
    num = F.regexp_extract("name", r"^[+-]?[0-9]+(\.[0-9]+)?", 0).try_cast("double")
    names = named.where(F.col("name") != "Unknown").select("kind", "name").distinct()
    w = Window.partitionBy("kind").orderBy(F.col("_num").isNull(), F.col("_num"), F.col("name"))
    return names.withColumn("_num", num).select("kind", "name", F.row_number().over(w).cast("int").alias("position"))


def boundary_shapes(boundaries: DataFrame) -> DataFrame:
    """Boundaries with typed polygon geometry (NULL when absent or unusable)."""
    return with_geojson(boundaries, "geometry", "shape", POLYGON_TYPES)


def _touching(edges, west: float, south: float, size: float):
    """Which of the edges ``(ax, ay, bx, by)`` touch a square cell."""
    import numpy as np

    ax, ay, bx, by = edges[:, :4].T
    west, south, east, north = west - MARGIN, south - MARGIN, west + size + MARGIN, south + size + MARGIN
    near = (np.minimum(ax, bx) <= east) & (np.maximum(ax, bx) >= west) & (np.minimum(ay, by) <= north) & (np.maximum(ay, by) >= south)
    sides = [(bx - ax) * (y - ay) - (by - ay) * (x - ax) for x in (west, east) for y in (south, north)]
    return near & (np.min(sides, axis=0) <= 0) & (np.max(sides, axis=0) >= 0)


def _contains(edges, x: float, y: float) -> bool:
    """Whether a point is inside any part, by the parity of that part's edges to its right."""
    import numpy as np

    ax, ay, bx, by, part = edges[(edges[:, 1] > y) != (edges[:, 3] > y)].T
    right = x < (bx - ax) * (y - ay) / (by - ay) + ax
    return bool((np.bincount(part[right].astype(int)) % 2).any())


def quadtree_cover(parts: list, finest: int) -> list[tuple[int, int, int, bool]]:
    """Cells ``(level, cx, cy, inside)`` that cover a polygon; ``inside`` cells have no edge.

    A cell of level n is 360 / 2**n degrees wide. The largest cells are split
    first, down to the ``finest`` level or until there are ``MAX_CELLS``.
    """
    from collections import deque

    import numpy as np

    rings = [(i, np.array([p[:2] for p in ring], float)) for i, part in enumerate(parts) for ring in part]
    edges = np.vstack([np.column_stack([r[:-1], r[1:], np.full(len(r) - 1, i)]) for i, r in rings])
    low, high = np.minimum(edges[:, :2].min(0), edges[:, 2:4].min(0)) + 180, np.maximum(edges[:, :2].max(0), edges[:, 2:4].max(0)) + 180
    level = min(finest, int(math.log2(360 / max((high - low).max(), 1e-12))))
    (west, south), (east, north) = (low // (360 / 2**level)).astype(int).tolist(), (high // (360 / 2**level)).astype(int).tolist()
    waiting = deque((level, cx, cy, edges) for cx in range(west, east + 1) for cy in range(south, north + 1))
    cells = []
    while waiting:
        level, cx, cy, above = waiting.popleft()
        size = 360 / 2**level
        x, y = cx * size - 180, cy * size - 180
        near = above[_touching(above, x, y, size)]
        if not len(near):
            if _contains(edges, x + size / 2, y + size / 2):
                cells.append((level, cx, cy, True))
        elif level >= finest or len(cells) + len(waiting) >= MAX_CELLS:
            cells.append((level, cx, cy, False))
        else:
            waiting += [(level + 1, 2 * cx + i, 2 * cy + j, near) for i in (0, 1) for j in (0, 1)]
    return cells


def _is_small(finest: int) -> Column:
    size = 360 / 2**finest
    return (F.col("max_lon") - F.col("min_lon") <= size) & (F.col("max_lat") - F.col("min_lat") <= size)


def _few_points() -> Column:
    return F.size(F.flatten(F.flatten("coords"))) <= MAX_OWN_POINTS


def polygon_cells(polygons: DataFrame, key: str, finest: int) -> DataFrame:
    """The quadtree cells of every polygon.

    A polygon smaller than the ``finest`` cells simply lists the cells of about
    its own size under its bounding box, at most four of them, with that box and,
    if it has at most ``MAX_OWN_POINTS``, its edges.
    """
    shared_folder(polygons.sparkSession)
    box = ["min_lon", "min_lat", "max_lon", "max_lat"]
    extent = F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat"), F.lit(360 / 2**SMALLEST_LEVEL))
    own_level = F.greatest(F.floor(F.log2(360 / extent)), F.lit(finest)).cast("int")

    def span(low: str, high: str) -> Column:
        return F.sequence(*[F.floor((F.col(c) + 180) / (360 / F.pow(F.lit(2.0), F.col("level")))) for c in (low, high)])

    def cover(batches):
        import pyarrow as pa

        for batch in batches:
            keys, shapes = (batch.column(name).to_pylist() for name in (key, "coords"))
            rows = [(k, *cell) for k, parts in zip(keys, shapes) for cell in quadtree_cover(parts, finest)]
            columns = zip(*rows) if rows else [[]] * 5
            types = (batch.schema.field(key).type, pa.int32(), pa.int64(), pa.int64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [key, "level", "cx", "cy", "inside"])

    is_small = _is_small(finest)
    own_edges = F.when(_few_points(), part_edges(F.col("coords"))).alias("edges")
    small = polygons.where(is_small).select(key, *box, own_edges, own_level.alias("level")).withColumn("cx", F.explode(span("min_lon", "max_lon")))
    small = small.withColumn("cy", F.explode(span("min_lat", "max_lat"))).withColumn("inside", F.lit(False))
    schema = f"{key} {polygons.schema[key].dataType.simpleString()}, level int, cx long, cy long, inside boolean"
    large = polygons.where(~is_small).select(key, "coords").mapInArrow(cover, schema).checkpoint()
    return small.unionByName(large, allowMissingColumns=True)


def part_edges(coords: Column) -> Column:
    """The non-horizontal edges of each part of a polygon, all rings together."""

    def ring_edges(ring: Column) -> Column:
        ends = F.size(ring) - 1
        return F.zip_with(F.slice(ring, 1, ends), F.slice(ring, 2, ends), lambda a, b: F.struct(
            F.get(a, 0).alias("ax"), F.get(a, 1).alias("ay"), F.get(b, 0).alias("bx"), F.get(b, 1).alias("by")))

    return F.transform(coords, lambda rings: F.filter(F.flatten(F.transform(rings, ring_edges)), lambda e: e.ay != e.by))


def _right_of_point(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Whether a ray from the point (lon, lat) to the east crosses an edge."""
    lon, lat = F.col("lon"), F.col("lat")
    return ((ay > lat) != (by > lat)) & (lon < (bx - ax) * (lat - ay) / (by - ay) + ax)


def polygon_edges(polygons: DataFrame, key: str, band: float) -> DataFrame:
    """Non-horizontal edges of every ring, listed under each horizontal band they span."""
    parts = polygons.select(key, F.posexplode("coords").alias("part", "rings"))
    rings = parts.select(key, "part", F.explode("rings").alias("ring"))
    edge = F.transform(
        F.sequence(F.lit(1), F.size("ring") - 1),
        lambda i: F.struct(
            F.get(F.get(F.col("ring"), i - 1), 0).alias("ax"),
            F.get(F.get(F.col("ring"), i - 1), 1).alias("ay"),
            F.get(F.get(F.col("ring"), i), 0).alias("bx"),
            F.get(F.get(F.col("ring"), i), 1).alias("by"),
        ),
    )
    edges = rings.select(key, "part", F.explode(edge).alias("e")).select(key, "part", "e.*").where(F.col("ay") != F.col("by"))
    lo = F.floor(F.least("ay", "by") / band)
    hi = F.floor(F.greatest("ay", "by") / band)
    return edges.withColumn("band", F.explode(F.sequence(lo, hi)))


def _points_inside(points: DataFrame, polygons: DataFrame, point_key: str, key: str, cell: float, band: float) -> DataFrame:
    """(point_key, key) pairs with the point inside the polygon; a pair may come more than once."""
    finest = round(math.log2(360 / cell))
    cells = polygon_cells(polygons, key, finest)
    levels = sorted(r.level for r in cells.select("level").distinct().collect())  # a few whole numbers
    places = F.array(*[F.struct(F.lit(n).alias("level"), *[F.floor((F.col(c) + 180) / (360 / 2**n)).alias(to) for c, to in (("lon", "cx"), ("lat", "cy"))]) for n in levels or [0]])
    pts = points.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(point_key, "lon", "lat", F.inline(places))
    # The bounding box and the edges are tested within the join, so that only hits are passed on.
    boxed = F.coalesce(F.col("lon").between(F.col("min_lon"), F.col("max_lon")) & F.col("lat").between(F.col("min_lat"), F.col("max_lat")), F.lit(True))
    odd = F.exists("edges", lambda part: F.size(F.filter(part, lambda e: _right_of_point(e.ax, e.ay, e.bx, e.by))) % 2 == 1)
    tested = pts.join(cells.where(F.col("edges").isNotNull()), ["level", "cx", "cy"]).where(boxed & odd)

    met = pts.join(cells.where(F.col("edges").isNull()).drop("edges"), ["level", "cx", "cy"]).where(boxed)
    near = met.where(~F.col("inside")).select(point_key, key, "lon", "lat", F.floor(F.col("lat") / band).alias("band"))
    edges = polygon_edges(polygons.where(~(_is_small(finest) & _few_points())), key, band)
    crossings = (
        near.join(edges, [key, "band"])
        .where(_right_of_point(*[F.col(c) for c in ("ax", "ay", "bx", "by")]))
        .groupBy(point_key, key, "part")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    hits = [tested, met.where(F.col("inside")), crossings.where(F.col("n") % 2 == 1)]
    return reduce(DataFrame.union, [h.select(point_key, key) for h in hits])


def locate_points(points: DataFrame, polygons: DataFrame, point_key: str, key: str, cell: float, band: float) -> DataFrame:
    """Distinct (point_key, key) pairs with the point inside the polygon.

    ``points`` has ``point_key``, lon, lat; ``polygons`` has ``key``, coords
    and a bounding box; ``cell`` is about the width of the finest quadtree
    cells of polygons larger than that. Equi-joins replace any pairwise scan: points meet polygons on
    quadtree cells, then pairs not settled there meet only the edges in the
    point's horizontal band. A ray from the point crosses an odd number of a
    part's edges (outer ring and holes) exactly when it is inside that part;
    the half-open test assigns a point on a shared edge to one side.
    """
    return _points_inside(points, polygons, point_key, key, cell, band).distinct()


def first_polygon(points: DataFrame, polygons: DataFrame, point_key: str, key: str, cell: float, band: float) -> DataFrame:
    """The smallest ``key`` of the polygons around each point, located as in ``locate_points``.

    Where polygons overlap, the smallest is taken before pairs are shuffled, so
    that many shapes on one spot cost no more space than one.
    """
    return _points_inside(points, polygons, point_key, key, cell, band).groupBy(point_key).agg(F.min(key).alias(key))


def self_crossings(polygons: DataFrame, key: str) -> DataFrame:
    """Rings whose edges cross each other, with the number of crossing pairs.

    Each ring is cut into as many horizontal bands as it has edges, and edges
    meet only in the first band they share. Touching ends and edges that run
    along each other are no crossings.
    """
    rings = polygons.select(key, F.posexplode("coords").alias("part", "rings")).select(key, "part", F.posexplode("rings").alias("ring", "line"))
    ys = F.transform("line", lambda p: F.get(p, 1))
    rings = rings.withColumn("low", F.array_min(ys)).withColumn("band", (F.array_max(ys) - F.col("low")) / F.size("line"))
    ends = F.zip_with(F.slice("line", 1, F.size("line") - 1), F.slice("line", 2, F.size("line") - 1), lambda a, b: F.struct(
        F.get(a, 0).alias("ax"), F.get(a, 1).alias("ay"), F.get(b, 0).alias("bx"), F.get(b, 1).alias("by")))
    place = [key, "part", "ring"]
    edges = rings.select(*place, "low", "band", F.posexplode(ends).alias("edge", "e")).select(*place, "low", "band", "edge", "e.*")

    def band_of(y: Column) -> Column:
        return F.when(F.col("band") > 0, F.floor((y - F.col("low")) / F.col("band"))).otherwise(0)

    first, last = band_of(F.least("ay", "by")), band_of(F.greatest("ay", "by"))
    listed = edges.withColumn("first", first).withColumn("at", F.explode(F.sequence(first, last))).drop("low", "band")
    one, two = listed.alias("a"), listed.alias("b")

    def side(line: str, point: str, end: str) -> Column:
        ax, ay, bx, by = (F.col(f"{line}.{c}") for c in ("ax", "ay", "bx", "by"))
        return F.signum((bx - ax) * (F.col(f"{point}.{end}y") - ay) - (by - ay) * (F.col(f"{point}.{end}x") - ax))

    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (*place, "at")]
    pairs = one.join(two, [*same, F.col("a.edge") < F.col("b.edge"), F.col("a.at") == F.greatest("a.first", "b.first")])
    crossed = pairs.where((side("a", "b", "a") * side("a", "b", "b") < 0) & (side("b", "a", "a") * side("b", "a", "b") < 0))
    return crossed.groupBy(*[F.col(f"a.{c}") for c in place]).agg(F.count(F.lit(1)).alias("crossings")).select(
        key, (F.col("part") + 1).alias("part"), (F.col("ring") + 1).alias("ring"), "crossings"
    )


def polygon_table(df: DataFrame, geom: str) -> DataFrame:
    """Rows with usable polygon geometry, flattened to coords and bounding box."""
    m = measures(F.col(geom))
    return df.where(F.col(geom).isNotNull() & F.col(geom).geometry_type.isin(*POLYGON_TYPES)).select(
        "*", F.col(geom).coords.alias("coords"), *[m[k].alias(k) for k in ("min_lon", "min_lat", "max_lon", "max_lat")]
    ).drop(geom)


def boundary_polygons(boundaries: DataFrame) -> DataFrame:
    """boundary_id, kind, coords and bounding box of every usable boundary polygon."""
    return polygon_table(boundary_shapes(boundaries).select("boundary_id", "kind", "shape"), "shape")


def parcel_polygons(parcels: DataFrame) -> DataFrame:
    """feature_id, brt_id, coords and bounding box of every usable parcel polygon."""
    return polygon_table(parcels.select("feature_id", "brt_id", "geometry"), "geometry")


def locate_in_boundaries(points: DataFrame, polys: DataFrame, cell: float = BOUNDARY_CELL_DEG) -> DataFrame:
    """For each point and boundary kind, the smallest boundary_id containing it.

    ``polys`` is ``boundary_polygons`` output, best read from a written table
    so the GeoJSON is parsed once.
    """
    hits = locate_points(points, polys.drop("kind"), "property_id", "boundary_id", cell, cell / 8)
    kinds = polys.select("boundary_id", "kind")
    return hits.join(kinds, "boundary_id").groupBy("property_id", "kind").agg(F.min("boundary_id").alias("boundary_id"))


def locate_in_parcels(points: DataFrame, polys: DataFrame, cell: float = PARCEL_CELL_DEG) -> DataFrame:
    """Every parcel containing each property's point, with an account check.

    ``polys`` is ``parcel_polygons`` output, best read from a written table.
    """
    hits = locate_points(points, polys.drop("brt_id"), "property_id", "feature_id", cell, cell / 4)
    return hits.join(polys.select("feature_id", "brt_id"), "feature_id").select(
        "property_id", "feature_id", F.coalesce(F.col("brt_id") == F.col("property_id"), F.lit(False)).alias("account_match")
    )


def area_value_summary(located: DataFrame, values: DataFrame, names: DataFrame) -> DataFrame:
    """Properties, valued properties and mean positive value per containing boundary.

    ``located`` is (property_id, kind, boundary_id), ``values`` is
    (property_id, v) with v the numeric market value, ``names`` is
    (boundary_id, name). Boundaries holding no property give no row.
    """
    return (
        located.join(values, "property_id")
        .groupBy("kind", "boundary_id")
        .agg(
            F.count(F.lit(1)).alias("properties"),
            F.count(F.when(F.col("v") > 0, 1)).alias("valued"),
            F.avg(F.when(F.col("v") > 0, F.col("v"))).alias("avg_market_value"),
        )
        .join(names, "boundary_id")
    )


def result_extent(points: DataFrame, pad: float = 0.15) -> DataFrame:
    """Bounding box of a result set's points, widened by ``pad`` of its width and height on each side."""
    box = points.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).agg(
        F.min("lon").alias("lo_x"), F.min("lat").alias("lo_y"), F.max("lon").alias("hi_x"), F.max("lat").alias("hi_y")
    )
    dx = (F.col("hi_x") - F.col("lo_x")) * F.lit(pad)
    dy = (F.col("hi_y") - F.col("lo_y")) * F.lit(pad)
    return box.select(
        (F.col("lo_x") - dx).alias("min_lon"), (F.col("lo_y") - dy).alias("min_lat"),
        (F.col("hi_x") + dx).alias("max_lon"), (F.col("hi_y") + dy).alias("max_lat"),
    )


def assign_tiles(parcels: DataFrame, zmin: int = 12, zmax: int = 18) -> DataFrame:
    """Each usable feature against every Web Mercator tile its bounding box touches."""
    usable = parcels.where(F.col("geometry").isNotNull())
    m = measures(F.col("geometry"))
    boxes = usable.select("feature_id", *[m[k].alias(k) for k in ("min_lon", "min_lat", "max_lon", "max_lat")])
    z = F.col("z")
    per_zoom = boxes.withColumn("z", F.explode(F.sequence(F.lit(zmin), F.lit(zmax))))
    xs = F.sequence(tile_x(F.col("min_lon"), z), tile_x(F.col("max_lon"), z))
    ys = F.sequence(tile_y(F.col("max_lat"), z), tile_y(F.col("min_lat"), z))
    return (
        per_zoom.withColumn("x", F.explode(xs))
        .withColumn("y", F.explode(ys))
        .select("feature_id", z.cast("int").alias("z"), F.col("x").cast("bigint"), F.col("y").cast("bigint"))
    )


def tile_feature_counts(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("z", "x", "y").agg(F.count_distinct("feature_id").alias("features"))


def account_coverage(current: DataFrame, parcels: DataFrame) -> DataFrame:
    """How parcel accounts and property ids line up, as (measure, count) rows."""
    ids = current.select("property_id").distinct()
    accounts = parcels.where(F.col("brt_id").isNotNull()).groupBy(F.col("brt_id").alias("property_id")).agg(
        F.count(F.lit(1)).alias("n")
    )
    prop_side = ids.join(accounts, "property_id", "left").agg(
        F.count(F.lit(1)).alias("properties"),
        F.count(F.when(F.col("n").isNull(), 1)).alias("properties_without_parcel"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("properties_with_several_parcels"),
    )
    known = ids.withColumn("known", F.lit(True))
    parcel_side = parcels.join(known, parcels.brt_id == known.property_id, "left").agg(
        F.count(F.lit(1)).alias("parcels"),
        F.count(F.when(F.col("brt_id").isNull(), 1)).alias("parcels_without_account"),
        F.count(F.when(F.col("brt_id").isNotNull() & F.col("known").isNull(), 1)).alias("parcels_with_unknown_account"),
        F.count(F.when(F.col("geometry_text").isNull(), 1)).alias("parcels_without_geometry"),
        F.count(F.when(F.col("geometry_text").isNotNull() & F.col("geometry").isNull(), 1)).alias("parcels_with_bad_geometry"),
    )
    both = prop_side.crossJoin(parcel_side)
    names = both.columns
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("bigint").alias("count")) for n in names]))
    return both.select(stacked.alias("m")).select("m.measure", "m.count")


ship_by_value(__name__)
