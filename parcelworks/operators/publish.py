"""Map publishing: the per-parcel tile-info table and its GeoJSON features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.operators.geo import assign_tiles
from parcelworks.sources.export import feature_json


def property_tile_info(predictions: DataFrame, parcels: DataFrame, latest: DataFrame) -> DataFrame:
    """Predictions joined to their parcels (by account) and latest assessments.

    Inner joins, as the map needs a shape and a value: a property without a
    parcel or an assessment gives no row; two parcels sharing an account give
    two rows.
    """
    shapes = parcels.where(F.col("brt_id").isNotNull()).select(
        F.col("brt_id").alias("property_id"), "feature_id", "address", F.col("geometry_text").alias("geometry")
    )
    values = latest.select("property_id", "market_value")
    return predictions.select("property_id", "predicted_value").join(shapes, "property_id").join(values, "property_id").select(
        "property_id", "feature_id", "predicted_value", "market_value", "address", "geometry"
    )


def changed_features(before: DataFrame, after: DataFrame) -> DataFrame:
    """feature_id of every tile-info row that only one side has, or whose shown values differ."""
    key = ["property_id", "feature_id"]
    shown = F.struct("predicted_value", "market_value")
    old, new = before.select(*key, shown.alias("old")), after.select(*key, shown.alias("new"))
    return old.join(new, key, "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("feature_id").distinct()


def stale_tiles(changed: DataFrame, parcels: DataFrame, zmin: int = 12, zmax: int = 18) -> DataFrame:
    """Tiles that show a changed feature, with the number of such features: the ones to rebuild."""
    shapes = parcels.join(changed, "feature_id", "left_semi")
    return assign_tiles(shapes, zmin, zmax).groupBy("z", "x", "y").agg(F.countDistinct("feature_id").alias("stale_features"))


def tile_features(tile_info: DataFrame) -> DataFrame:
    """Tile-info rows whose geometry is usable, each with its Feature text and type.

    ``tile_info`` carries ``shape`` (typed geometry, NULL when unusable) next
    to the raw ``geometry`` text.
    """
    usable = tile_info.where(F.col("shape").isNotNull())
    return usable.select(
        "property_id",
        "feature_id",
        F.col("shape.geometry_type").alias("geometry_type"),
        feature_json("geometry", ["property_id", "predicted_value", "market_value", "address"]).alias("feature"),
    )
