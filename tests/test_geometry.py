"""GeoJSON/WKT parsing, measures, point-in-polygon joins (against a brute-force check) and tiles."""

import json
import random

from pyspark.sql import functions as F

from parcelworks.functions.geometry import from_wkt, measures, to_wkt, with_geojson
from parcelworks.functions.tiles import tile_x, tile_y
from parcelworks.operators import geo as G

SQUARE = [[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]
HOLE = [[0.5, 0.5], [1, 0.5], [1, 1], [0.5, 0.5]]


def _shapes(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, geometry string")
    return with_geojson(df, "geometry", "g").orderBy("id")


def test_geojson_validity_rules(spark):
    texts = [
        json.dumps({"type": "Polygon", "coordinates": [SQUARE, HOLE]}),
        json.dumps({"type": "MultiPolygon", "coordinates": [[SQUARE], [[[5, 5], [6, 5], [6, 6], [5, 5]]]]}),
        json.dumps({"type": "Point", "coordinates": [1, 2]}),
        json.dumps({"type": "Polygon", "coordinates": []}),
        json.dumps({"type": "Polygon", "coordinates": [[-75.1, 40.0], [-75.2, 40.0]]}),
        json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, 2], [0, 2]]]}),
        json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 1], [0, 0]]]}),
        json.dumps({"type": "LineString", "coordinates": [[1, 2], [3, 4]]}),
        None,
    ]
    got = [r.g.geometry_type if r.g else None for r in _shapes(spark, texts).collect()]
    assert got == ["Polygon", "MultiPolygon", "Point", None, None, None, None, None, None]


def test_measures_and_wkt_round_trip(spark):
    texts = [json.dumps({"type": "Polygon", "coordinates": [SQUARE, HOLE]}),
             json.dumps({"type": "MultiPolygon", "coordinates": [[SQUARE], [[[5, 5], [6, 5], [6, 6], [5, 5]]]]})]
    df = _shapes(spark, texts)
    m = measures(F.col("g"))
    rows = df.select(*[v.alias(k) for k, v in m.items()], to_wkt("g").alias("wkt")).collect()
    assert [(r.parts, r.rings, r.vertices) for r in rows] == [(1, 2, 9), (2, 2, 9)]
    assert (rows[1].min_lon, rows[1].max_lat) == (0.0, 6.0)
    back = df.select("g", to_wkt("g").alias("wkt")).select("g", from_wkt("wkt").alias("g2")).collect()
    assert all(r.g == r.g2 for r in back)


def _inside(pt, parts):
    """Plain even-odd ray test, for checking."""
    x, y = pt
    for rings in parts:
        crossings = 0
        for ring in rings:
            for (ax, ay), (bx, by) in zip(ring, ring[1:]):
                if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
                    crossings += 1
        if crossings % 2 == 1:
            return True
    return False


def test_locate_points_matches_brute_force(spark):
    rnd = random.Random(7)
    polys = []
    for pid in range(40):
        x0, y0 = rnd.uniform(0, 0.09), rnd.uniform(0, 0.09)
        w, h = rnd.uniform(0.002, 0.03), rnd.uniform(0.002, 0.03)
        outer = [[x0, y0], [x0 + w, y0], [x0 + w / 2, y0 + h * 0.6], [x0 + w, y0 + h], [x0, y0 + h], [x0, y0]]
        hole = [[x0 + w * 0.1, y0 + h * 0.7], [x0 + w * 0.3, y0 + h * 0.7], [x0 + w * 0.2, y0 + h * 0.9], [x0 + w * 0.1, y0 + h * 0.7]]
        parts = [[outer, hole]] if pid % 3 == 0 else [[outer]]
        if pid % 5 == 0:
            parts.append([[[x0 + 0.05, y0], [x0 + 0.06, y0], [x0 + 0.06, y0 + 0.01], [x0 + 0.05, y0]]])
        polys.append((pid, parts))
    pts = [(f"p{i}", rnd.uniform(0, 0.12), rnd.uniform(0, 0.12)) for i in range(600)]
    pts.append(("edge", polys[1][1][0][0][1][0], polys[1][1][0][0][1][1] + 1e-4))
    geo = spark.createDataFrame(
        [(pid, json.dumps({"type": "MultiPolygon", "coordinates": parts})) for pid, parts in polys], "pid int, geometry string"
    )
    table = G.polygon_table(with_geojson(geo, "geometry", "g").drop("geometry"), "g")
    points = spark.createDataFrame(pts, "property_id string, lon double, lat double")
    got = {(r.property_id, r.pid) for r in G.locate_points(points, table, "property_id", "pid", 0.01, 0.002).collect()}
    want = {(name, pid) for name, x, y in pts for pid, parts in polys if _inside((x, y), parts)}
    assert got == want
    assert len(want) > 50


def test_cover_settles_the_interior_and_bounds_stray_shapes():
    ring = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]
    hole = [[0.4, 0.4], [0.6, 0.4], [0.6, 0.6], [0.4, 0.6], [0.4, 0.4]]
    cells = G.quadtree_cover([[ring, hole]], 12)
    rnd = random.Random(3)
    for x, y in ((rnd.uniform(-0.1, 1.1), rnd.uniform(-0.1, 1.1)) for _ in range(3000)):
        hits = [inside for n, cx, cy, inside in cells if (x + 180) // (360 / 2**n) == cx and (y + 180) // (360 / 2**n) == cy]
        assert len(hits) <= 1 and (hits or not _inside((x, y), [[ring, hole]]))
        assert hits != [True] or _inside((x, y), [[ring, hole]])
    assert sum(inside for *_, inside in cells) > 10
    stray = [[-75.0, 40.0], [-75.001, 40.0], [0.0, 0.0], [-75.0, 40.0]]
    assert len(G.quadtree_cover([[stray]], 17)) < 2 * G.MAX_CELLS


def test_parcel_with_a_stray_vertex(spark):
    rnd = random.Random(9)
    shapes = {i: [[[[x, y], [x + 0.001, y], [x + 0.001, y + 0.001], [x, y + 0.001], [x, y]]]] for i, x, y in
              ((i, rnd.uniform(-75.2, -75.0), rnd.uniform(39.9, 40.1)) for i in range(300))}
    shapes[999] = [[[[-75.1, 40.0], [-75.12, 40.02], [0.0, 0.0], [-75.1, 40.0]]]]
    geo = spark.createDataFrame([(i, json.dumps({"type": "MultiPolygon", "coordinates": s})) for i, s in shapes.items()], "pid int, geometry string")
    table = G.polygon_table(with_geojson(geo, "geometry", "g").drop("geometry"), "g")
    pts = [(f"p{i}", rnd.uniform(-75.2, -75.0), rnd.uniform(39.9, 40.1)) for i in range(3000)]
    points = spark.createDataFrame(pts, "property_id string, lon double, lat double")
    got = {tuple(r) for r in G.locate_points(points, table, "property_id", "pid", G.PARCEL_CELL_DEG, G.PARCEL_CELL_DEG / 4).collect()}
    assert got == {(name, pid) for name, x, y in pts for pid, parts in shapes.items() if _inside((x, y), parts)}
    assert any(pid == 999 for _, pid in got)


def test_small_polygons_meet_few_points(spark):
    """In a dense block, a point meets the parcels around it and not all of the block's."""
    side = 0.0001
    corners = {i: (-75.1 + side * (i % 20), 40.0 + side * (i // 20)) for i in range(400)}
    geo = spark.createDataFrame([(i, json.dumps({"type": "Polygon", "coordinates": [[[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]]}))
                                 for i, (x, y) in corners.items()], "pid int, geometry string")
    table = G.polygon_table(with_geojson(geo, "geometry", "g").drop("geometry"), "g")
    cells = G.polygon_cells(table, "pid", 17)
    assert cells.count() <= 4 * len(corners)
    assert cells.groupBy("level", "cx", "cy").count().agg(F.max("count")).first()[0] <= 9
    points = spark.createDataFrame([(f"p{i}", x + side / 2, y + side / 2) for i, (x, y) in corners.items()], "property_id string, lon double, lat double")
    got = {tuple(r) for r in G.locate_points(points, table, "property_id", "pid", G.PARCEL_CELL_DEG, G.PARCEL_CELL_DEG / 4).collect()}
    assert got == {(f"p{i}", i) for i in corners}


def _crossings(ring):
    def side(a, b, p):
        return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])

    edges = list(zip(ring, ring[1:]))
    return sum(side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0 for i, (a, b) in enumerate(edges) for c, d in edges[i + 1 :])


def test_self_crossings_equal_testing_all_pairs_of_edges(spark):
    rnd = random.Random(5)
    shapes = {1: [[[[0, 0], [1, 1], [1, 0], [0, 1], [0, 0]]]], 2: [[[[0, 0], [2, 0], [2, 2], [0, 0]]]], 3: [[[[0, 0], [2, 0], [1, 0], [2, 0], [0, 0]]]]}
    for i in range(4, 40):
        rings = [[[rnd.randrange(9), rnd.uniform(0, 9)] for _ in range(rnd.choice([3, 5, 30]))] for _ in range(3)]
        shapes[i] = [[[*r, r[-1], r[0]] for r in rings[:2]], [[*rings[2], rings[2][0]]]]
    geo = spark.createDataFrame([(i, json.dumps({"type": "MultiPolygon", "coordinates": s})) for i, s in shapes.items()], "pid int, geometry string")
    table = G.polygon_table(with_geojson(geo, "geometry", "g").drop("geometry"), "g")
    want = {(i, p, r, _crossings(ring)) for i, parts in shapes.items() for p, rings in enumerate(parts, 1) for r, ring in enumerate(rings, 1)}
    assert {tuple(r) for r in G.self_crossings(table, "pid").collect()} == {w for w in want if w[3]}


def test_shared_edge_point_goes_to_one_side(spark):
    left = [[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]
    right = [[1, 0], [2, 0], [2, 1], [1, 1], [1, 0]]
    geo = spark.createDataFrame([(1, json.dumps({"type": "Polygon", "coordinates": [left]})),
                                 (2, json.dumps({"type": "Polygon", "coordinates": [right]}))], "pid int, geometry string")
    table = G.polygon_table(with_geojson(geo, "geometry", "g").drop("geometry"), "g")
    points = spark.createDataFrame([("on_edge", 1.0, 0.5)], "property_id string, lon double, lat double")
    assert G.locate_points(points, table, "property_id", "pid", 0.5, 0.1).count() == 1


def test_tile_of_the_city_centre(spark):
    row = spark.range(1).select(
        *[tile_x(F.lit(-75.1652), F.lit(z)).alias(f"x{z}") for z in (12, 16, 18)],
        *[tile_y(F.lit(39.9526), F.lit(z)).alias(f"y{z}") for z in (12, 16, 18)],
    ).first()
    assert (row.x12, row.y12, row.x16, row.y16, row.x18, row.y18) == (1192, 1551, 19084, 24821, 76338, 99287)


def test_boundary_names_and_catalog_order(spark):
    df = spark.createDataFrame([
        (1, "zipcode", {"code": " ", "CODE": "19104"}, None),
        (2, "neighborhood", {}, None),
        (3, "census_tract", {"ALAND10": "5", "NAME10": "  "}, None),
        (4, "census_tract", {"NAMELSAD10": "10"}, None),
        (5, "census_tract", {"NAMELSAD10": "9.5 North"}, None),
        (6, "census_tract", {"NAMELSAD10": "Alpha"}, None),
    ], "boundary_id bigint, kind string, properties map<string,string>, geometry string")
    named = {r.boundary_id: r.name for r in G.boundary_names(df).collect()}
    assert named == {1: "19104", 2: "Unknown", 3: "5", 4: "10", 5: "9.5 North", 6: "Alpha"}
    cat = [(r.name, r.position) for r in G.boundary_catalog(G.boundary_names(df)).where("kind = 'census_tract'").orderBy("position").collect()]
    assert cat == [("5", 1), ("9.5 North", 2), ("10", 3), ("Alpha", 4)]


def test_area_summary_agrees_with_the_neighborhood_summary(spark, sf001):
    from parcelworks.plans import jobs

    areas = jobs.area_value_summary(spark, sf001)
    hoods = jobs.neighborhood_value_summary(spark, sf001)
    got = sorted(map(tuple, areas.where("kind = 'neighborhood'").drop("kind").collect()))
    assert got == sorted(map(tuple, hoods.collect()))
    kinds = {r.kind for r in areas.select("kind").distinct().collect()}
    assert kinds == {"neighborhood", "census_tract", "zipcode"}
    located = jobs.locate_properties_in_boundaries(spark, sf001)
    per_kind = {r.kind: r.n for r in located.groupBy("kind").count().withColumnRenamed("count", "n").collect()}
    totals = {r.kind: r.n for r in areas.groupBy("kind").sum("properties").withColumnRenamed("sum(properties)", "n").collect()}
    assert per_kind == totals
