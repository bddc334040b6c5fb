"""Geometry as Spark columns: GeoJSON and WKT parsing and measures.

Typed geometry is the struct ``geometry_type string, coords
array<array<array<array<double>>>>`` (part, ring, position, lon/lat). A Polygon
is one part; a Point is one part with one ring of one position. Edges are
straight lines in longitude-latitude, which suits parcel-sized shapes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COORDS_TYPE = "array<array<array<array<double>>>>"
ACCEPTED_TYPES = ("Point", "Polygon", "MultiPolygon")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _valid_position(p: Column) -> Column:
    return (F.size(p) >= 2) & F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull()


def _valid_ring(r: Column) -> Column:
    return (
        r.isNotNull()
        & (F.size(r) >= 4)
        & F.forall(r, lambda p: p.isNotNull() & _valid_position(p))
        & (F.slice(F.element_at(r, 1), 1, 2) == F.slice(F.element_at(r, -1), 1, 2))
    )


def _valid_parts(parts: Column) -> Column:
    return (
        parts.isNotNull()
        & (F.size(parts) >= 1)
        & F.forall(parts, lambda part: part.isNotNull() & (F.size(part) >= 1) & F.forall(part, _valid_ring))
    )


def with_geojson(df: DataFrame, text_col: str, out_col: str, allowed=ACCEPTED_TYPES) -> DataFrame:
    """Adds ``out_col``: the typed geometry of GeoJSON text, or NULL when it is not usable.

    Accepted: a Point with two coordinates, or a Polygon / MultiPolygon whose
    every ring is closed and has at least 4 positions. Everything else (NULL
    text, empty coordinates, short or unclosed rings, other types) is NULL.
    The text is parsed once per row in its own projection; the validity
    checks then read the parsed arrays instead of re-parsing.
    """
    head = F.from_json(F.col(text_col), "struct<type:string,coordinates:string>")
    staged = df.withColumn("_gj", head)
    gtype, coords = F.col("_gj.type"), F.col("_gj.coordinates")
    parts = (
        F.when(gtype == "Polygon", F.array(F.from_json(coords, "array<array<array<double>>>")))
        .when(gtype == "MultiPolygon", F.from_json(coords, COORDS_TYPE))
        .when(gtype == "Point", F.array(F.array(F.array(F.from_json(coords, "array<double>")))))
    )
    staged = staged.withColumn("_gt", gtype).withColumn("_parts", parts)
    point = F.get(F.get(F.get(F.col("_parts"), 0), 0), 0)
    ok = F.when(
        F.col("_gt") == "Point", F.coalesce(point.isNotNull() & _valid_position(point), F.lit(False))
    ).otherwise(F.coalesce(_valid_parts(F.col("_parts")), F.lit(False)))
    ok = ok & F.col("_gt").isin(*allowed)
    geom = F.when(ok, F.struct(F.col("_gt").alias("geometry_type"), F.col("_parts").alias("coords")))
    return staged.withColumn(out_col, geom).drop("_gj", "_gt", "_parts")


def _coord_text(p: Column) -> Column:
    return F.concat_ws(" ", F.get(p, 0).cast("string"), F.get(p, 1).cast("string"))


def _ring_text(r: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(r, _coord_text), ", "), F.lit(")"))


def _part_text(part: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(part, _ring_text), ", "), F.lit(")"))


def to_wkt(geom) -> Column:
    """WKT text of a typed geometry; NULL stays NULL."""
    geom = _col(geom)
    gtype = geom.geometry_type
    coords = geom.coords
    return (
        F.when(gtype == "Point", F.concat(F.lit("POINT("), _coord_text(F.get(F.get(F.get(coords, 0), 0), 0)), F.lit(")")))
        .when(gtype == "Polygon", F.concat(F.lit("POLYGON"), _part_text(F.get(coords, 0))))
        .when(
            gtype == "MultiPolygon",
            F.concat(F.lit("MULTIPOLYGON("), F.array_join(F.transform(coords, _part_text), ", "), F.lit(")")),
        )
    )


_WKT_NUMBER = r"[-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?"


def from_wkt(text) -> Column:
    """Typed geometry of WKT text (POINT, POLYGON, MULTIPOLYGON); NULL otherwise."""
    text = F.trim(_col(text))
    gtype = F.upper(F.regexp_extract(text, r"^([A-Za-z]+)", 1))
    body = F.trim(F.regexp_replace(text, r"^[A-Za-z]+\s*", ""))
    as_json = F.regexp_replace(
        F.regexp_replace(
            F.regexp_replace(body, rf"({_WKT_NUMBER})\s+({_WKT_NUMBER})", "[$1,$2]"),
            r"\(",
            "[",
        ),
        r"\)",
        "]",
    )
    read = F.struct(gtype.alias("gtype"), as_json.alias("json"))
    return _bound(read, lambda r: _bound(_wkt_parts(r.gtype, r.json), lambda parts: _wkt_geometry(r.gtype, parts)))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where a costly ``value`` is worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _wkt_parts(gtype: Column, as_json: Column) -> Column:
    return (
        F.when(gtype == "POLYGON", F.array(F.from_json(as_json, "array<array<array<double>>>")))
        .when(gtype == "MULTIPOLYGON", F.from_json(as_json, COORDS_TYPE))
        .when(gtype == "POINT", F.array(F.array(F.array(F.get(F.from_json(as_json, "array<array<double>>"), 0)))))
    )


def _wkt_geometry(gtype: Column, parts: Column) -> Column:
    point = F.get(F.get(F.get(parts, 0), 0), 0)
    name = (
        F.when(gtype == "POINT", F.lit("Point"))
        .when(gtype == "POLYGON", F.lit("Polygon"))
        .when(gtype == "MULTIPOLYGON", F.lit("MultiPolygon"))
    )
    ok = F.when(gtype == "POINT", point.isNotNull() & _valid_position(point)).otherwise(_valid_parts(parts))
    return F.when(name.isNotNull() & ok, F.struct(name.alias("geometry_type"), parts.alias("coords")))


def positions(geom) -> Column:
    """All positions of a typed geometry, closing ones included."""
    return F.flatten(F.flatten(_col(geom).coords))


def measures(geom) -> dict[str, Column]:
    """parts, rings, vertices and the bounding box of a typed geometry."""
    geom = _col(geom)
    coords = geom.coords
    is_point = geom.geometry_type == "Point"
    pos = positions(geom)
    xs = F.transform(pos, lambda p: F.get(p, 0))
    ys = F.transform(pos, lambda p: F.get(p, 1))
    rings = F.aggregate(coords, F.lit(0).cast("bigint"), lambda acc, part: acc + F.size(part))
    return {
        "parts": F.size(coords).cast("bigint"),
        "rings": F.when(is_point, F.lit(0).cast("bigint")).otherwise(rings),
        "vertices": F.size(pos).cast("bigint"),
        "min_lon": F.array_min(xs),
        "min_lat": F.array_min(ys),
        "max_lon": F.array_max(xs),
        "max_lat": F.array_max(ys),
    }
