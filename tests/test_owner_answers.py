from parcelworks.operators import search as S
from parcelworks.operators.geo import polygon_cells


def square(x, y, size):
    return [[[[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]]]


def test_suggestions_in_one_parcel_in_two_and_in_none(spark):
    shapes = [(1, square(0.0, 0.0, 0.01)), (2, square(0.005, 0.005, 0.01)), (3, square(0.02, 0.02, 0.001)), (9, square(0.0, 0.0, 1.0))]
    rows = [(i, s, s[0][0][0][0], s[0][0][0][1], s[0][0][2][0], s[0][0][2][1]) for i, s in shapes]
    polygons = spark.createDataFrame(rows, "feature_id bigint, coords array<array<array<array<double>>>>, min_lon double, min_lat double, max_lon double, max_lat double")
    shown = spark.createDataFrame([("a", 1, 250000.0, 200000.0), ("b", 2, 175.0, 200.0), ("c", 3, -5.0, 100.0)],
                                  "property_id string, feature_id bigint, predicted_value double, market_value double")
    found = [(7, 0, "1 ELM ST, CITY", 0.001, 0.002, 10.0), (7, 1, ", CITY", 0.007, 0.007, 99.0), (7, 2, "3 ELM ST", 0.012, 0.012, 99.0), (7, 3, "4 ELM ST", 0.0205, 0.0205, 99.0),
             (7, 4, "5 ELM ST", 0.5, 0.5, 99.0), (7, 5, "6 ELM ST", None, 0.5, 99.0), (8, 0, "1 ELM ST", 0.001, 0.002, 99.0)] + [(9, i, "far", None, None, 1.0) for i in range(8)] + [(9, 8, "late", 0.001, 0.002, 99.0)]
    candidates = spark.createDataFrame(found, "query_id bigint, rank int, address string, lng double, lat double, score double")
    answers = S.owner_answers(S.located_suggestions(candidates), shown, polygons).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in answers] == [
        (7, 0, "1 ELM ST", "a", 250000.0, 200000.0, "above", 50000.0, 25),
        (7, 1, ", CITY", "a", 250000.0, 200000.0, "above", 50000.0, 25),
        (7, 2, "3 ELM ST", "b", 175.0, 200.0, "below", 25.0, 12),
        (7, 3, "4 ELM ST", "c", -5.0, 100.0, None, None, None),
        (7, 4, "5 ELM ST", None, None, None, None, None, None),
        (8, 0, "1 ELM ST", "a", 250000.0, 200000.0, "above", 50000.0, 25),
    ]


def test_suggestions_in_a_dense_block(spark):
    """Each address meets the few parcels around it, so the search stays small where parcels are many."""
    side = 0.0001
    corners = {i: (side * (i % 15), side * (i // 15)) for i in range(225)}
    rows = [(i, square(x, y, side), x, y, x + side, y + side) for i, (x, y) in corners.items()]
    polygons = spark.createDataFrame(rows, "feature_id bigint, coords array<array<array<array<double>>>>, min_lon double, min_lat double, max_lon double, max_lat double")
    cells = polygon_cells(polygons, "feature_id", 17)
    assert cells.groupBy("level", "cx", "cy").count().agg({"count": "max"}).first()[0] <= 9
    shown = spark.createDataFrame([(str(i), i, 3.0, 2.0) for i in corners], "property_id string, feature_id bigint, predicted_value double, market_value double")
    candidates = spark.createDataFrame([(i, 0, "1 ELM ST", x + side / 3, y + side / 3, 99.0) for i, (x, y) in corners.items()],
                                       "query_id bigint, rank int, address string, lng double, lat double, score double")
    answers = S.owner_answers(S.located_suggestions(candidates), shown, polygons).collect()
    assert {r.query_id: r.property_id for r in answers} == {i: str(i) for i in corners}


def test_suggestions_on_many_shapes_in_one_spot(spark):
    """Small parcels carry their edges, so that only hits leave the join, and of these one for each place."""
    side = 0.0001
    triangle = [[[[0.0, 0.0], [side, 0.0], [0.0, side], [0.0, 0.0]]]]
    polygons = spark.createDataFrame([(i, triangle, 0.0, 0.0, side, side) for i in range(5, 105)],
                                     "feature_id bigint, coords array<array<array<array<double>>>>, min_lon double, min_lat double, max_lon double, max_lat double")
    assert polygon_cells(polygons, "feature_id", 17).where("edges is null").count() == 0
    shown = spark.createDataFrame([(str(i), i, 3.0, 2.0) for i in range(7, 105)], "property_id string, feature_id bigint, predicted_value double, market_value double")
    candidates = spark.createDataFrame([(1, 0, "1 ELM ST", side / 4, side / 4, 99.0), (2, 0, "2 ELM ST", side * 0.9, side * 0.9, 99.0)],
                                       "query_id bigint, rank int, address string, lng double, lat double, score double")
    answers = S.owner_answers(S.located_suggestions(candidates), shown, polygons).collect()
    assert {r.query_id: r.property_id for r in answers} == {1: "7", 2: None}
