"""Raw CSV and GeoJSON readers, the prepared layer and the versioned table store."""

import json

from pyspark.sql import types as T

from parcelworks.operators import geo as G
from parcelworks.sources import raw
from parcelworks.sources.store import TableStore


def test_raw_csv_keeps_quotes_newlines_and_blanks(spark, tmp_path):
    path = tmp_path / "extract.csv"
    # Made-up extract rows: a quoted comma, a doubled quote, a line break and blank cells.
    path.write_text('PARCEL_NUMBER,Location,Owner_1\n"001","12 ""A"" ST, REAR","SMITH\nJOHN"\n002,,\n', encoding="utf-8")
    df = raw.read_raw_csv(spark, str(path), ["PARCEL_NUMBER", "Location", "Owner_1"], partitions=4)
    assert df.columns == ["parcel_number", "location", "owner_1"]
    assert sorted(map(tuple, df.collect())) == [("001", '12 "A" ST, REAR', "SMITH\nJOHN"), ("002", "", "")]


def test_raw_csv_columns_are_found_by_name(spark, tmp_path):
    path = tmp_path / "reordered.csv"
    path.write_text("Owner_1,PARCEL_NUMBER,Extra\nSMITH,001,x\n", encoding="utf-8")
    df = raw.read_raw_csv(spark, str(path), ["PARCEL_NUMBER", "Owner_1"])
    assert [r.asDict() for r in df.collect()] == [{"parcel_number": "001", "owner_1": "SMITH"}]


def test_feature_collection_rows_keep_null_geometry(spark, tmp_path):
    coll = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"BRT_ID": "1", "GROSS_AREA": 12.5}, "geometry": {"type": "Point", "coordinates": [1, 2]}},
        {"type": "Feature", "properties": {"BRT_ID": None}, "geometry": None},
    ]}
    (tmp_path / "a.geojson").write_text(json.dumps(coll))
    rows = raw.read_features(spark, str(tmp_path / "a.geojson")).collect()
    assert rows[0].properties == {"BRT_ID": "1", "GROSS_AREA": "12.5"}
    assert json.loads(rows[0].geometry) == {"type": "Point", "coordinates": [1, 2]}
    assert rows[1].geometry is None


def test_prepared_rows_round_trip_with_explicit_nulls(spark, tmp_path):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.DoubleType())])
    df = spark.createDataFrame([("x", None), (None, 1.5)], schema)
    raw.write_prepared(df, str(tmp_path / "prep"))
    text = "".join(p.read_text() for p in (tmp_path / "prep").glob("*.json"))
    assert '"b":null' in text and '"a":null' in text
    back = raw.read_source(spark, str(tmp_path / "prep"), schema, view="prepared_source")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    assert spark.table("prepared_source").count() == 2


def test_store_versions_never_overwrite(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    store.replace("t", spark.range(3))
    store.replace("t", spark.range(5))
    assert len(store.versions("t")) == 2 and store.read("t").count() == 5


def test_result_extent_pads_fifteen_percent(spark):
    pts = spark.createDataFrame([(0.0, 0.0), (10.0, 20.0), (None, 5.0)], "lon double, lat double")
    r = G.result_extent(pts).first()
    assert (r.min_lon, r.min_lat, r.max_lon, r.max_lat) == (-1.5, -3.0, 11.5, 23.0)


def test_feature_shards_are_valid_collections(spark, tmp_path):
    from pathlib import Path

    from pyspark.sql import functions as F

    from parcelworks.functions.geometry import with_geojson
    from parcelworks.operators import publish
    from parcelworks.sources import export

    # Made-up tile-info rows: a usable square, an unclosed ring, no geometry, and a name with an accent.
    square = json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]})
    open_ring = json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1]]]})
    rows = [(f"{i:09d}", i, float(i) if i % 2 else None, str(i), f"{i} MUÑOZ ST", g)
            for i, g in enumerate([square] * 20 + [open_ring, None])]
    info = spark.createDataFrame(rows, "property_id string, feature_id bigint, predicted_value double, market_value string, "
                                       "address string, geometry string").repartition(3)
    features = publish.tile_features(with_geojson(info, "geometry", "shape"))
    store = TableStore(spark, str(tmp_path / "wh"))
    export.export_features(store, "features", features)
    folder = Path(store.latest_path("features").replace("file:", ""))
    collections = [json.loads(p.read_text(encoding="utf-8")) for p in folder.glob("part-*") if p.stat().st_size]
    assert all(c["type"] == "FeatureCollection" for c in collections)
    feats = [f for c in collections for f in c["features"]]
    assert sorted(f["properties"]["property_id"] for f in feats) == [f"{i:09d}" for i in range(20)]
    assert any(f["properties"]["predicted_value"] is None for f in feats)
    text = "".join(p.read_text(encoding="utf-8") for p in folder.glob("part-*"))
    assert "MUÑOZ" in text
    assert features.where(F.col("geometry_type") != "Polygon").count() == 0


def test_chart_is_one_ordered_array_and_absent_when_empty(spark, tmp_path):
    from pathlib import Path

    from parcelworks.sources import export

    bins = spark.createDataFrame([(2024, 50000.0, 100000.0, 2), (None, 0.0, 50000.0, 1), (2024, 0.0, 50000.0, 3)],
                                 "tax_year bigint, lower_bound double, upper_bound double, property_count bigint").repartition(3)
    store = TableStore(spark, str(tmp_path / "wh"))
    assert export.export_chart(store, "chart", bins, ["tax_year", "lower_bound"]) == 3
    folder = Path(store.latest_path("chart").replace("file:", ""))
    (text,) = [p.read_text() for p in folder.glob("part-*") if p.stat().st_size]
    records = json.loads(text)
    assert [(r["tax_year"], r["lower_bound"]) for r in records] == [(None, 0.0), (2024, 0.0), (2024, 50000.0)]
    assert [tuple(r) for r in export.read_chart(store, "chart", bins.schema).collect()] == [
        (None, 0.0, 50000.0, 1), (2024, 0.0, 50000.0, 3), (2024, 50000.0, 100000.0, 2)]
    assert export.export_chart(store, "empty", bins.limit(0), ["lower_bound"]) == 0
    assert not store.exists("empty") and export.read_chart(store, "empty", bins.schema).count() == 0
