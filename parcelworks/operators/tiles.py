"""Vector tiles of the tile-info features (Mapbox Vector Tile 2.1, one layer).

Plan, for zooms 12-18:

1. Every feature is listed against each tile its bounding box touches
   (explode of tile ranges, JVM-side).
2. Each (feature, tile) pair is clipped to the tile (plus a small buffer),
   snapped to the tile's integer grid and encoded as MVT geometry commands,
   in Arrow batches (``mapInPandas``); the per-feature work is a small numpy
   helper.
3. Encoded features are hash-partitioned by tile and sorted by tile, largest
   first, and each partition is assembled in one streaming ``mapInPandas``
   pass: one gzip-compressed tile per run of rows.
4. The size cap bears on the compressed tile. Only a tile above ``max_bytes``
   loses features, the smallest first. Once a tile has grown to twice the
   cap, further features are measured and counted but not held, so memory
   stays bounded however crowded a tile is.
"""

from __future__ import annotations

import gzip
import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelworks.functions.geometry import positions
from parcelworks.functions.tiles import tile_x, tile_y
from parcelworks.functions.workers import ship_by_value
from parcelworks.sources.store import TableStore, qualified

ship_by_value(__name__)

LAYER = "property_tile_info"
EXTENT = 4096
BUFFER = 64
MAX_TILE_BYTES = 2000000
TAG_KEYS = ["property_id", "predicted_value", "market_value", "address"]
_GEOM_TYPE = {"Point": 1, "Polygon": 3, "MultiPolygon": 3}


# ------------------------------------------------------------ protobuf bits


def _varint(n: int) -> bytes:
    if n < len(_SHORT):
        return _SHORT[n]
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


_SHORT: list[bytes] = []  # the encoded numbers that most geometry consists of
_SHORT = [_varint(n) for n in range(1 << 14)]


def _zigzag(n: int) -> int:
    return (n << 1) ^ (n >> 63)


def _field(num: int, wire: int, payload: bytes) -> bytes:
    key = _varint((num << 3) | wire)
    if wire == 2:
        return key + _varint(len(payload)) + payload
    return key + payload


def _value(v) -> bytes:
    if isinstance(v, str):
        text = v.encode("utf-8")
        return b"\x0a" + _varint(len(text)) + text
    return _field(3, 1, struct.pack("<d", float(v)))


# --------------------------------------------------------------- geometry


def _clip_ring(xs: list[float], ys: list[float], lo: float, hi: float) -> list[tuple[float, float]]:
    """Sutherland-Hodgman clip of a closed ring (without its closing point) to a square."""
    pts = list(zip(xs, ys))
    for axis, bound, keep_below in ((0, lo, False), (0, hi, True), (1, lo, False), (1, hi, True)):
        if not pts:
            break
        out = []
        prev = pts[-1]
        for cur in pts:
            cur_in = cur[axis] <= bound if keep_below else cur[axis] >= bound
            prev_in = prev[axis] <= bound if keep_below else prev[axis] >= bound
            if cur_in != prev_in:
                t = (bound - prev[axis]) / (cur[axis] - prev[axis])
                cross = (prev[0] + t * (cur[0] - prev[0]), prev[1] + t * (cur[1] - prev[1]))
                out.append(cross)
            if cur_in:
                out.append(cur)
            prev = cur
        pts = out
    return pts


def _snap(pts) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for x, y in pts:
        p = (int(round(x)), int(round(y)))
        if not out or out[-1] != p:
            out.append(p)
    if len(out) > 1 and out[0] == out[-1]:
        out.pop()
    return out


def _area2(ring) -> float:
    s = 0
    for i in range(len(ring)):
        x1, y1 = ring[i]
        x2, y2 = ring[(i + 1) % len(ring)]
        s += x1 * y2 - x2 * y1
    return s


def _in_tile(lon, lat, z, x, y) -> tuple[np.ndarray, np.ndarray]:
    """Positions on the grid of their tile; z, x and y are numbers, or one for each position."""
    n = 2.0**z
    lat = np.radians(lat)
    tx = ((lon + 180.0) / 360.0 * n - x) * EXTENT
    ty = ((1.0 - np.log(np.tan(lat) + 1.0 / np.cos(lat)) / math.pi) / 2.0 * n - y) * EXTENT
    return tx, ty


def encode_geometry(gtype: str, lon, lat, ring_sizes, ring_is_outer, z: int, x: int, y: int) -> list[int]:
    """MVT command integers of one feature clipped to tile (z, x, y); [] when nothing remains."""
    tx, ty = _in_tile(np.asarray(lon, dtype=float), np.asarray(lat, dtype=float), z, x, y)
    return _commands(gtype, tx.tolist(), ty.tolist(), ring_sizes, ring_is_outer)


def _commands(gtype: str, tx: list[float], ty: list[float], ring_sizes, ring_is_outer) -> list[int]:
    cmds: list[int] = []
    cx = cy = 0
    lo, hi = -BUFFER, EXTENT + BUFFER
    if gtype == "Point":
        px, py = int(round(tx[0])), int(round(ty[0]))
        if lo <= px <= hi and lo <= py <= hi:
            return [(1 & 7) | (1 << 3), _zigzag(px), _zigzag(py)]
        return []
    start = 0
    for size, outer in zip(ring_sizes, ring_is_outer):
        rx, ry = tx[start:start + size - 1], ty[start:start + size - 1]
        start += size
        whole = lo <= min(rx) and max(rx) <= hi and lo <= min(ry) and max(ry) <= hi
        ring = _snap(zip(rx, ry) if whole else _clip_ring(rx, ry, lo, hi))
        area = _area2(ring) if len(ring) >= 3 else 0
        if area == 0:
            continue
        if (area > 0) != bool(outer):
            ring.reverse()
        cmds.append((1 & 7) | (1 << 3))
        dx, dy = ring[0][0] - cx, ring[0][1] - cy
        cmds += [_zigzag(dx), _zigzag(dy)]
        cx, cy = ring[0]
        cmds.append((2 & 7) | ((len(ring) - 1) << 3))
        for px, py in ring[1:]:
            cmds += [_zigzag(px - cx), _zigzag(py - cy)]
            cx, cy = px, py
        cmds.append((7 & 7) | (1 << 3))
    return cmds


def _varints(values: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The encoded numbers one after another, and the bytes that each takes."""
    length = 1 + sum((values >= 1 << 7 * k).astype(np.int64) for k in range(1, 5))
    start, out = np.cumsum(length) - length, np.empty(int(length.sum()), dtype=np.uint8)
    for k in range(int(length.max(initial=0))):
        has = length > k
        out[start[has] + k] = (values[has] >> 7 * k & 0x7F) | (length[has] > k + 1).astype(np.int64) << 7
    return out.tobytes(), length


def _encode_whole(px: np.ndarray, py: np.ndarray, ring: np.ndarray, outer: np.ndarray, owner: np.ndarray, owners: int) -> list[bytes]:
    """Encoded geometry of ``owners`` features whose rings need no clipping, all at once; the same as `_commands` gives.

    Grid positions come without the closing ones, each with the number of its
    ``ring``; ``outer`` and ``owner`` are those of each ring.
    """
    def bounds(ring: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = np.bincount(ring, minlength=len(outer))
        return count, np.cumsum(count) - count

    moved = np.ones(len(px), dtype=bool)
    moved[1:] = (np.diff(px) != 0) | (np.diff(py) != 0) | (np.diff(ring) != 0)
    px, py, ring = px[moved], py[moved], ring[moved]
    count, first = bounds(ring)
    last = first + count - 1
    open_ring = np.ones(len(px), dtype=bool)
    open_ring[last[(count > 1) & (px[first] == px[last]) & (py[first] == py[last])]] = False
    px, py, ring = px[open_ring], py[open_ring], ring[open_ring]
    count, first = bounds(ring)
    after = np.arange(1, len(px) + 1)
    after[first + count - 1] = first
    area = np.add.reduceat(px * py[after] - px[after] * py, first)
    kept = ((count >= 3) & (area != 0))[ring]
    step = np.arange(len(px)) - first[ring]
    turned = ((area > 0) != outer)[ring]
    order = np.where(turned, first[ring] + count[ring] - 1 - step, np.arange(len(px)))[kept]
    px, py, ring, step = px[order], py[order], ring[kept], step[kept]

    count, _ = bounds(ring)
    length = np.where(count > 0, 2 * count + 3, 0)  # move, first position, line, other positions, close
    start = np.cumsum(length) - length
    commands, used = np.empty(int(length.sum()), dtype=np.int64), count > 0
    commands[start[used]] = 1 | 1 << 3
    commands[start[used] + 3] = 2 | (count[used] - 1) << 3
    commands[start[used] + length[used] - 1] = 7 | 1 << 3
    at = start[ring] + np.where(step == 0, 1, 2 + 2 * step)
    same = np.diff(owner[ring], prepend=-1) == 0
    for i, p in enumerate((px, py)):
        delta = p - np.where(same, np.roll(p, 1), 0)
        commands[at + i] = delta << 1 ^ delta >> 63
    data, sizes = _varints(commands)
    ends = np.cumsum(np.bincount(np.repeat(owner, length), sizes, minlength=owners)).astype(np.int64).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def _encode_geometries(b: pd.DataFrame) -> list[bytes]:
    """Encoded geometry of every pair; only features that cross their tile's edge, and points, are taken one by one."""
    counts = b["lon"].map(len).to_numpy()
    place = [np.repeat(b[c].to_numpy(), counts) for c in ("z", "x", "y")]
    tx, ty = _in_tile(np.concatenate(b["lon"].to_list()), np.concatenate(b["lat"].to_list()), *place)
    starts = np.cumsum(counts) - counts
    inside = np.minimum.reduceat((np.minimum(tx, ty) >= -BUFFER) & (np.maximum(tx, ty) <= EXTENT + BUFFER), starts)
    whole = inside & (b["geometry_type"] != "Point").to_numpy()
    geoms = [b""] * len(b)
    if whole.any():
        sizes, outer = (np.concatenate(b[c].to_numpy()[whole]) for c in ("ring_sizes", "ring_is_outer"))
        owner = np.repeat(np.arange(whole.sum()), b["ring_sizes"].map(len).to_numpy()[whole])
        within = np.repeat(whole, counts)
        closing = np.zeros(int(within.sum()), dtype=bool)
        closing[np.cumsum(sizes) - 1] = True
        px, py = (np.rint(t[within][~closing]).astype(np.int64) for t in (tx, ty))
        ring = np.repeat(np.arange(len(sizes)), sizes - 1)
        for i, geom in zip(np.flatnonzero(whole).tolist(), _encode_whole(px, py, ring, outer.astype(bool), owner, int(whole.sum()))):
            geoms[i] = geom
    types, rings, outer = (b[c].to_numpy() for c in ("geometry_type", "ring_sizes", "ring_is_outer"))
    for i in np.flatnonzero(~whole).tolist():
        span = slice(starts[i], starts[i] + counts[i])
        cmds = _commands(types[i], tx[span].tolist(), ty[span].tolist(), rings[i].tolist(), outer[i].tolist())
        geoms[i] = b"".join(map(_varint, cmds))
    return geoms


def _encode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        if b.empty:
            continue
        geoms, sizes, before, tag_size = _encode_geometries(b), [], None, 0
        for geom, values in zip(geoms, zip(*[b[k].tolist() for k in TAG_KEYS])):
            if values != before:  # the pairs of a feature follow one another
                before, tag_size = values, sum(len(str(v)) + 4 for v in values if v is not None)
            sizes.append(len(geom) + tag_size + 8 if geom else 0)
        out = b[["z", "x", "y", "feature_id", "geometry_type", *TAG_KEYS]].copy()
        out["geom"] = geoms
        out["size"] = np.asarray(sizes, dtype="int64")
        yield out[out["size"] > 0]


ENCODED_SCHEMA = T.StructType(
    [
        T.StructField("z", T.IntegerType()),
        T.StructField("x", T.LongType()),
        T.StructField("y", T.LongType()),
        T.StructField("feature_id", T.LongType()),
        T.StructField("geometry_type", T.StringType()),
        T.StructField("property_id", T.StringType()),
        T.StructField("predicted_value", T.DoubleType()),
        T.StructField("market_value", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("geom", T.BinaryType()),
        T.StructField("size", T.LongType()),
    ]
)


_LAYER_HEAD = _field(15, 0, _varint(2)) + _field(1, 2, LAYER.encode())
_LAYER_KEYS = b"".join(_field(3, 2, k.encode()) for k in TAG_KEYS)
_LAYER_EXTENT = _field(5, 0, _varint(EXTENT))


class _Tile:
    """One tile under assembly; features arrive largest first."""

    def __init__(self, key: tuple, max_bytes: int):
        self.key, self.max_bytes = key, max_bytes
        self.features: list[bytes] = []
        self.values: dict[bytes, int] = {}
        self.values_through: list[int] = []
        self.seen = 0
        self.unmeasured: list[bytes] = []
        self.unmeasured_bytes = 0
        self.meter = None
        self.measured = 0

    def _measure(self, content: bytes) -> None:
        """Count compressed bytes, once there are so many plain ones that the tile may be above the cap."""
        if self.meter is None:
            self.unmeasured.append(content)
            self.unmeasured_bytes += len(content)
            if self.unmeasured_bytes <= self.max_bytes:
                return
            self.meter, content, self.unmeasured = zlib.compressobj(), b"".join(self.unmeasured), []
        self.measured += len(self.meter.compress(content))

    def add(self, fid: int, gtype: str, geom: bytes, *tag_values) -> None:
        self.seen += 1
        present = [(i, _value(v)) for i, v in enumerate(tag_values) if v is not None and v == v]
        self._measure(geom + b"".join([v for _, v in present]))
        if self.measured > 2 * self.max_bytes:
            return
        values = self.values
        tags = b"".join([_SHORT[i] + _varint(values.setdefault(v, len(values))) for i, v in present])
        body = b"".join((b"\x08", _varint(int(fid)), b"\x12", _varint(len(tags)), tags, b"\x18", _SHORT[_GEOM_TYPE[gtype]],
                         b"\x22", _varint(len(geom)), geom))  # fields 1 to 4: id, tags, type, geometry
        self.features.append(b"\x12" + _varint(len(body)) + body)
        self.values_through.append(len(values))

    def compressed(self, count: int) -> bytes:
        """The gzip-compressed tile of the first ``count`` features."""
        used = list(self.values)[: self.values_through[count - 1] if count else 0]
        values = [part for v in used for part in (b"\x22", _varint(len(v)), v)]
        layer = b"".join([_LAYER_HEAD, *self.features[:count], _LAYER_KEYS, *values, _LAYER_EXTENT])
        return gzip.compress(_field(3, 2, layer), mtime=0)

    def _fitting(self, above: int, above_bytes: int) -> tuple[int, bytes]:
        """The most features that meet the cap, fewer than ``above``, and their tile.

        The size grows almost evenly with the features, so each try lies where
        it should meet the cap, moved a little towards the bound that the last one left.
        """
        kept, tile, towards = 0, self.compressed(0), -1
        while above - kept > 1:
            width = above - kept
            share = (self.max_bytes - len(tile)) / max(above_bytes - len(tile), 1)
            tried = min(max(kept + int(width * share) + towards * (width // 64), kept + 1), above - 1)
            data = self.compressed(tried)
            if len(data) <= self.max_bytes:
                kept, tile, towards = tried, data, 1
            else:
                above, above_bytes, towards = tried, len(data), -1
        return kept, tile

    def finished(self) -> tuple:
        """(z, x, y, features, dropped, tile, bytes, full_bytes), dropping the fewest features that meet the cap."""
        kept = len(self.features)
        tile = self.compressed(kept)
        full = len(tile) if kept == self.seen else self.measured + len(self.meter.flush())
        if len(tile) > self.max_bytes:
            kept, tile = self._fitting(kept, len(tile))
        return (*self.key, kept, self.seen - kept, tile, len(tile), full)


TILE_SCHEMA = "z int, x bigint, y bigint, features bigint, dropped bigint, tile binary, bytes bigint, full_bytes bigint"
TILE_COLUMNS = ["z", "x", "y", "features", "dropped", "tile", "bytes", "full_bytes"]


def _assemble_clustered(max_bytes: int):
    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Tiles from rows sorted by tile; a tile whose rows span two Arrow batches is carried over."""
        tile = None
        for b in batches:
            keys = zip(b["z"].tolist(), b["x"].tolist(), b["y"].tolist())
            rows = zip(b["feature_id"].tolist(), b["geometry_type"].tolist(), map(bytes, b["geom"]), *[b[k].tolist() for k in TAG_KEYS])
            done = []
            for key, row in zip(keys, rows):
                if tile is None or key != tile.key:
                    if tile is not None:
                        done.append(tile.finished())
                    tile = _Tile(key, max_bytes)
                tile.add(*row)
            if done:
                yield pd.DataFrame(done, columns=TILE_COLUMNS)
        if tile is not None:
            yield pd.DataFrame([tile.finished()], columns=TILE_COLUMNS)

    return assemble


def tile_pairs(features: DataFrame, zmin: int = 12, zmax: int = 18) -> DataFrame:
    """(feature, tile) pairs for every tile each feature's bounding box touches."""
    pos = positions(F.col("shape"))
    lon = F.transform(pos, lambda p: F.get(p, 0))
    lat = F.transform(pos, lambda p: F.get(p, 1))
    coords = F.col("shape.coords")
    ring_sizes = F.flatten(F.transform(coords, lambda part: F.transform(part, lambda r: F.size(r))))
    ring_outer = F.flatten(F.transform(coords, lambda part: F.transform(part, lambda r, i: i == 0)))
    base = features.select(
        "feature_id", *TAG_KEYS, F.col("shape.geometry_type").alias("geometry_type"),
        lon.alias("lon"), lat.alias("lat"), ring_sizes.alias("ring_sizes"), ring_outer.alias("ring_is_outer"),
    ).withColumns({"min_lon": F.array_min("lon"), "max_lon": F.array_max("lon"),
                   "min_lat": F.array_min("lat"), "max_lat": F.array_max("lat")})
    z = F.col("z")
    per_zoom = base.withColumn("z", F.explode(F.sequence(F.lit(zmin), F.lit(zmax))))
    xs = F.sequence(tile_x(F.col("min_lon"), z), tile_x(F.col("max_lon"), z))
    ys = F.sequence(tile_y(F.col("max_lat"), z), tile_y(F.col("min_lat"), z))
    return per_zoom.withColumn("x", F.explode(xs)).withColumn("y", F.explode(ys)).withColumn("z", z.cast("int"))


def encode_pairs(features: DataFrame, zmin: int = 12, zmax: int = 18) -> DataFrame:
    """Clipped, encoded geometry of every (feature, tile) pair with a non-empty result."""
    # Listing the tiles multiplies rows within a partition, so spread the
    # features over all cores first, while each is still one row.
    spread = features.repartition(int(features.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    pairs = tile_pairs(spread, zmin, zmax).select(
        "z", "x", "y", "feature_id", "geometry_type", *TAG_KEYS, "lon", "lat", "ring_sizes", "ring_is_outer"
    )
    return pairs.mapInPandas(_encode_batches, ENCODED_SCHEMA)


def build_tiles(encoded: DataFrame, max_bytes: int = MAX_TILE_BYTES) -> DataFrame:
    """One gzip-compressed vector tile per (z, x, y) from encoded pairs.

    ``dropped`` counts the features left out to meet the cap and
    ``full_bytes`` is the compressed size with all of them.
    """
    clustered = encoded.repartition("z", "x", "y").sortWithinPartitions("z", "x", "y", F.col("size").desc(), "feature_id")
    return clustered.mapInPandas(_assemble_clustered(max_bytes), TILE_SCHEMA)


def _write_files(root: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, base = fs.FileSystem.from_uri(root)
        folders = set()
        for b in batches:
            for r in b.itertuples(index=False):
                if (r.z, r.x) not in folders:
                    store.create_dir(f"{base}/{r.z}/{r.x}", recursive=True)
                    folders.add((r.z, r.x))
                with store.open_output_stream(f"{base}/{r.z}/{r.x}/{r.y}.pbf") as out:
                    out.write(bytes(r.tile))
            yield b[["z", "x", "y"]]

    return write


def publish_tiles(store: TableStore, features: DataFrame, zmin: int = 12, zmax: int = 18, max_bytes: int = MAX_TILE_BYTES,
                  files_root: str | None = None) -> DataFrame:
    """Build capped tiles, store them as a keyed table and as z/x/y.pbf files; returns sizes and counts per tile.

    Executors write the files to any store that Arrow can open from a URI
    (by default next to the table). A retried task rewrites the same bytes.
    """
    table = store.replace("vector_tiles", build_tiles(encode_pairs(features, zmin, zmax), max_bytes), partition_by=["z"])
    root = qualified(store.spark, files_root or store.location("vector_tile_files"))
    table.select("z", "x", "y", "tile").mapInPandas(_write_files(root), "z int, x bigint, y bigint").write.format("noop").mode("overwrite").save()
    return table.drop("tile")


def size_report(tiles: DataFrame) -> DataFrame:
    """Per zoom: tiles, those above the cap, features dropped to meet it, and the largest tile, for tuning the cap."""
    largest = F.min(F.struct((-F.col("full_bytes")).alias("size"), "x", "y"))
    return tiles.groupBy("z").agg(
        F.count(F.lit(1)).alias("tiles"),
        F.count_if(F.col("dropped") > 0).alias("tiles_over_cap"),
        F.sum("dropped").alias("features_dropped"),
        largest.alias("top"),
    ).select("z", "tiles", "tiles_over_cap", "features_dropped", F.col("top.x").alias("largest_x"),
             F.col("top.y").alias("largest_y"), (-F.col("top.size")).alias("largest_bytes"))
