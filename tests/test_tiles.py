"""Vector tiles decode with a separate minimal reader, respect the byte cap and keep the largest features."""

import gzip
import json

import numpy as np
import pandas as pd

from parcelworks.functions.geometry import with_geojson
from parcelworks.operators import tiles as T
from parcelworks.sources.store import TableStore


def _varint(buf, i):
    shift = result = 0
    while True:
        b = buf[i]
        result |= (b & 0x7F) << shift
        i += 1
        if not b & 0x80:
            return result, i
        shift += 7


def _messages(buf):
    i, out = 0, []
    while i < len(buf):
        key, i = _varint(buf, i)
        field, wire = key >> 3, key & 7
        if wire == 0:
            v, i = _varint(buf, i)
        elif wire == 2:
            n, i = _varint(buf, i)
            v, i = buf[i:i + n], i + n
        elif wire == 1:
            v, i = buf[i:i + 8], i + 8
        else:
            raise ValueError(wire)
        out.append((field, v))
    return out


def decode(tile: bytes) -> dict:
    layers = [v for f, v in _messages(gzip.decompress(tile)) if f == 3]
    (layer,) = layers
    fields = _messages(layer)
    feats = [dict(_messages(v)) for f, v in fields if f == 2]
    return {"name": next(v for f, v in fields if f == 1).decode(), "version": next(v for f, v in fields if f == 15),
            "keys": [v.decode() for f, v in fields if f == 3], "features": feats}


def _features(spark, n=30):
    rows = []
    for i in range(n):
        lon0, lat0 = -75.17 + i * 0.0004, 39.95
        ring = [[lon0, lat0], [lon0 + 0.0003, lat0], [lon0 + 0.0003, lat0 + 0.0002 * (1 + i % 4)], [lon0, lat0 + 0.0002], [lon0, lat0]]
        rows.append((f"{i:09d}", i, 1000.0 * i, str(i), f"{i} ELM ST", json.dumps({"type": "Polygon", "coordinates": [ring]})))
    df = spark.createDataFrame(rows, "property_id string, feature_id bigint, predicted_value double, market_value string, "
                                     "address string, geometry string")
    return with_geojson(df, "geometry", "shape")


def test_tiles_decode_and_every_feature_lands_at_zoom_18(spark):
    feats = _features(spark)
    tiles = T.build_tiles(T.encode_pairs(feats, 18, 18)).collect()
    decoded = [decode(bytes(t.tile)) for t in tiles]
    assert all(d["name"] == T.LAYER and d["version"] == 2 and d["keys"] == T.TAG_KEYS for d in decoded)
    ids = {f[1] for d in decoded for f in d["features"]}
    assert ids == set(range(30))
    assert all(t.dropped == 0 for t in tiles)


def test_cap_drops_the_smallest_features_first(spark):
    enc = T.encode_pairs(_features(spark, 55), 12, 12)
    sizes = {r.feature_id: r.size for r in enc.collect()}
    (full,) = T.build_tiles(enc).collect()
    assert full.features == len(sizes) and full.dropped == 0 and full.full_bytes == full.bytes
    cap = full.bytes // 2
    (tile,) = T.build_tiles(enc, cap).collect()
    kept = {f[1] for f in decode(bytes(tile.tile))["features"]}
    dropped = set(sizes) - kept
    assert tile.bytes <= cap < tile.full_bytes
    assert tile.features == len(kept) and tile.dropped == len(dropped) > 0
    assert min(sizes[k] for k in kept) >= max(sizes[d] for d in dropped)


def test_cap_bears_on_the_compressed_size(spark):
    enc = T.encode_pairs(_features(spark, 55), 12, 12)
    (full,) = T.build_tiles(enc).collect()
    assert len(gzip.decompress(bytes(full.tile))) > full.bytes + 1
    (tile,) = T.build_tiles(enc, full.bytes + 1).collect()
    assert tile.dropped == 0


def test_tile_far_above_the_cap_is_measured_whole():
    tile = T._Tile((12, 0, 0), 20_000)
    random = np.random.default_rng(3)
    for i in range(3000):
        tile.add(i, "Polygon", random.bytes(50), f"{i:09d}", 1.0 * i, None, "1 ELM ST")
    *_, kept, dropped, data, size, full = tile.finished()
    assert kept + dropped == 3000 and kept == len(decode(data)["features"])
    assert size == len(data) <= 20_000 and full > 150_000 and len(tile.features) < 1500


def test_tiles_are_written_as_files_to_a_uri(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    tiles = T.publish_tiles(store, _features(spark), 17, 18, files_root=f"file://{tmp_path}/tiles")
    found = {p.relative_to(tmp_path / "tiles").as_posix() for p in (tmp_path / "tiles").rglob("*.pbf")}
    assert found == {f"{t.z}/{t.x}/{t.y}.pbf" for t in tiles.collect()}
    assert all(decode((tmp_path / "tiles" / f).read_bytes())["features"] for f in found)
    report = {r.z: r for r in T.size_report(tiles).collect()}
    assert set(report) == {17, 18} and report[18].features_dropped == report[18].tiles_over_cap == 0
    assert report[18].largest_bytes == max(t.full_bytes for t in tiles.collect() if t.z == 18)


def test_rings_inside_a_tile_are_not_clipped(monkeypatch):
    """Clipping is the slow part, and most rings lie within their tile."""
    def clip(*_):
        raise AssertionError("clipped")

    monkeypatch.setattr(T, "_clip_ring", clip)
    lon, lat = [-75.165, -75.164, -75.164, -75.165], [39.95, 39.95, 39.951, 39.95]
    assert T.encode_geometry("Polygon", lon, lat, [4], [True], 12, 1192, 1551)


def test_each_value_of_a_feature_is_encoded_once(monkeypatch):
    calls, encode = [], T._value
    monkeypatch.setattr(T, "_value", lambda v: calls.append(v) or encode(v))
    tile = T._Tile((12, 0, 0), 10**6)
    for i in range(20):
        tile.add(i, "Point", b"\t\x02\x02", str(i), float(i), "5", None)
    assert tile.finished()[3] == 20
    assert len(calls) == 60


def test_features_encoded_together_equal_those_encoded_alone():
    """Holes, several parts, repeated positions, rings without area, points and shapes across the tile's edge."""
    random, west, south, size = np.random.default_rng(5), -75.234375, 39.909736, 0.087890625
    rows = []
    for i in range(400):
        rings, outer = [], []
        for k in range(1 + i % 3):
            around = random.uniform(-0.02, 1.02, 2) * size
            ring = np.round(around + random.uniform(0, size / 10 ** (1 + i % 4), (3 + i % 6, 2)), 5)
            rings.append(np.vstack([ring, ring[:1]]))
            outer.append(bool((i + k) % 2))
        kind = "Point" if i % 7 == 0 else "Polygon"
        rings, outer = ([rings[0][:1]], [True]) if kind == "Point" else (rings, outer)
        lon, lat = (np.array([west, south]) + np.vstack(rings)).T
        rows.append((12, 1192, 1551, kind, lon, lat, np.array([len(r) for r in rings]), np.array(outer)))
    batch = pd.DataFrame(rows, columns=["z", "x", "y", "geometry_type", "lon", "lat", "ring_sizes", "ring_is_outer"])
    alone = [b"".join(map(T._varint, T.encode_geometry(kind, lon, lat, sizes.tolist(), outer.tolist(), z, x, y)))
             for z, x, y, kind, lon, lat, sizes, outer in rows]
    assert T._encode_geometries(batch) == alone
    assert 0 < sum(g == b"" for g in alone) < 200


def test_cap_is_met_in_few_tries(monkeypatch):
    """Each try compresses the tile anew, which is the slow part of a crowded one."""
    tile, random, tries = T._Tile((12, 0, 0), 200_000), np.random.default_rng(3), []
    for i in range(20_000):
        tile.add(i, "Polygon", random.bytes(50), f"{i:09d}", 1.0 * i, None, "1 ELM ST")
    compressed = tile.compressed
    monkeypatch.setattr(tile, "compressed", lambda count: tries.append(count) or compressed(count))
    kept = tile.finished()[3]
    assert len(compressed(kept)) <= 200_000 < len(compressed(kept + 1))
    assert len(tries) <= 9
