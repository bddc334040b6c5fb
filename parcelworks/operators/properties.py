"""The property extract: current records, ingest, merges and field checks.

A parcel re-appears in a later weekly drop when its record changed. The
current record of a parcel is its row with the latest ``landed_at``, ties to
the larger ``objectid`` read as an integer. Picking it is a ``row_number() =
1`` window: Spark plans a partial per-partition group limit before the
shuffle, so only one row per parcel and partition crosses the network, and
the wide record never sits in an aggregation buffer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.functions.projection import inverse_columns
from parcelworks.functions.text import NUMBER_PATTERN, number

# A state-plane point: 'POINT (x y)', the space after POINT optional.
_COORD = r"-?[0-9]+(?:\.[0-9]+)?"
POINT_PATTERN = rf"^POINT ?\(({_COORD}) ({_COORD})\)$"


def property_id(c="parcel_number") -> Column:
    """The property key: the trimmed parcel number."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def version_order() -> Column:
    """Total order of record versions: landing time, then objectid as an integer."""
    return F.struct(
        F.col("landed_at"),
        F.trim("objectid").try_cast("bigint").alias("oid"),
        F.col("objectid"),
    )


def current_records(records: DataFrame) -> DataFrame:
    """One current record per non-blank property id, all source columns kept.

    Repeated rows are copies of one version, so they need no separate pass.
    """
    cols = records.columns
    latest_first = Window.partitionBy("property_id").orderBy(
        F.col("landed_at").desc(), F.trim("objectid").try_cast("bigint").desc_nulls_last(), F.col("objectid").desc()
    )
    return (
        records.withColumn("property_id", property_id())
        .where(F.col("property_id") != "")
        .withColumn("_version", F.row_number().over(latest_first))
        .where(F.col("_version") == 1)
        .select("property_id", *cols)
    )


def change_log(records: DataFrame) -> DataFrame:
    """Every field that differs between a record's version and the one before it; a missing value reads as ''.

    A repeated row follows its own copy and so changes nothing.
    """
    fields = [c for c in records.columns if c not in ("objectid", "landed_at")]
    in_order = Window.partitionBy("property_id").orderBy("landed_at", F.trim("objectid").try_cast("bigint"), "objectid")
    versions = (
        records.select(property_id().alias("property_id"), "objectid", "landed_at",
                       F.array(*[F.coalesce(F.col(c), F.lit("")) for c in fields]).alias("new_value"))
        .where(F.col("property_id") != "")
        .withColumn("old_value", F.lag("new_value").over(in_order))
        .where(F.col("old_value") != F.col("new_value"))
    )
    names = F.array(*[F.lit(c.lower()) for c in fields]).alias("column_name")
    changes = versions.select("property_id", "objectid", "landed_at", names, "old_value", "new_value")
    return changes.select(
        "property_id", "objectid", "landed_at", F.inline(F.arrays_zip("column_name", "old_value", "new_value"))
    ).where(F.col("old_value") != F.col("new_value"))


def _shape_body(shape_col: str) -> Column:
    """The shape text after its first ';' (an SRID prefix), trimmed."""
    shape = F.col(shape_col)
    return F.trim(F.when(F.instr(shape, ";") > 0, F.regexp_extract(shape, r"^[^;]*;(.*)$", 1)).otherwise(shape))


def plane_points(records: DataFrame, shape_col: str = "shape") -> DataFrame:
    """Records that have a point, with its state-plane x and y in feet."""
    body = _shape_body(shape_col)
    x, y = (F.regexp_extract(body, POINT_PATTERN, part).cast("double") for part in (1, 2))
    return records.where(body.rlike(POINT_PATTERN)).withColumns({"x": x, "y": y})


def with_points(records: DataFrame, shape_col: str = "shape") -> DataFrame:
    """Adds lon, lat (WGS84 degrees) and shape_reject from the state-plane shape.

    Blank and 'POINT EMPTY' give no point and are not rejects; anything else
    that is not 'POINT (x y)' gives no point and is counted as a reject.
    """
    body = _shape_body(shape_col)
    empty = body.isNull() | (body == "") | (body == "POINT EMPTY")
    parsed = F.coalesce(body.rlike(POINT_PATTERN), F.lit(False))
    x = F.when(parsed, F.regexp_extract(body, POINT_PATTERN, 1).cast("double"))
    y = F.when(parsed, F.regexp_extract(body, POINT_PATTERN, 2).cast("double"))
    staged = records.withColumn("_x", x).withColumn("_y", y).withColumn("shape_reject", ~empty & ~parsed)
    lon, lat = inverse_columns(F.col("_x"), F.col("_y"))
    return staged.withColumn("lon", lon).withColumn("lat", lat).drop("_x", "_y")


def core_property_table(current_with_points: DataFrame) -> DataFrame:
    """The core property table: property_id, every source column but shape, and WKT geog."""
    geog = F.when(
        F.col("lon").isNotNull(),
        F.format_string("POINT(%s %s)", F.col("lon").cast("string"), F.col("lat").cast("string")),
    )
    drop = ("property_id", "shape", "lon", "lat", "shape_reject")
    keep = [c for c in current_with_points.columns if c not in drop]
    return current_with_points.select("property_id", *[F.col(c).alias(c.lower()) for c in keep], geog.alias("geog"))


def shape_is_valid(shape_col: str = "shape") -> Column:
    body = _shape_body(shape_col)
    empty = body.isNull() | (body == "") | (body == "POINT EMPTY")
    return empty | F.coalesce(body.rlike(POINT_PATTERN), F.lit(False))


def _not_blank(c: str) -> Column:
    return F.col(c).isNotNull() & (F.trim(F.col(c)) != "")


def quarantine_property_rows(records: DataFrame) -> DataFrame:
    """One row per (objectid, reason) for every extract field rule a row breaks."""
    def not_number(c: str) -> Column:
        return _not_blank(c) & ~F.trim(F.col(c)).rlike(NUMBER_PATTERN)

    rules = [
        ("parcel_number", ~F.coalesce(F.trim("parcel_number").rlike(r"^[0-9]{9}$"), F.lit(False))),
        ("shape", ~shape_is_valid()),
        ("market_value", not_number("market_value")),
        ("sale_price", not_number("sale_price")),
        ("total_livable_area", not_number("total_livable_area")),
        ("zip_code", _not_blank("zip_code") & ~F.trim("zip_code").rlike(r"^([0-9]{5}|[0-9]{9})$")),
        ("category_code", _not_blank("category_code") & ~F.col("category_code").isin("1", "2", "3", "4", "5", "6")),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda r: r.isNotNull(),
    )
    return records.select("objectid", F.explode(reasons).alias("reason"), "parcel_number").distinct()


RESIDENTIAL_CATEGORIES = ("1", "2", "3")


def residential(current: DataFrame, min_area: float = 100.0) -> DataFrame:
    """Residential or mixed-use records with a livable area above ``min_area``, sold or not, with all their columns."""
    return current.where(F.col("category_code").isin(*RESIDENTIAL_CATEGORIES) & (number("total_livable_area") > min_area))


def scoring_population(current: DataFrame) -> DataFrame:
    """Every property the price model scores, with the figures that chose it."""
    return residential(current).select("property_id", number("total_livable_area").alias("total_livable_area"), "category_code", "zip_code")


def sold_residential(
    current: DataFrame,
    min_price: float = 5000.0,
    max_price: float = 2000000.0,
    min_area: float = 100.0,
    min_sale_year: str = "2010",
) -> DataFrame:
    """The records the price model learns from, with all their columns.

    Price bounds and the area bound are strict; the sale year test compares
    the first four characters of sale_date as text, so 'N/A' passes and ''
    does not.
    """
    price = number("sale_price")
    return current.where(
        (price > min_price)
        & (price < max_price)
        & (number("total_livable_area") > min_area)
        & (F.substring("sale_date", 1, 4) >= F.lit(min_sale_year))
        & F.col("category_code").isin(*RESIDENTIAL_CATEGORIES)
    )


def training_population(current: DataFrame) -> DataFrame:
    """Sold residential properties, with the figures that chose them."""
    return sold_residential(current).select(
        "property_id",
        number("sale_price").alias("sale_price"),
        number("total_livable_area").alias("total_livable_area"),
        "sale_date",
        "category_code",
        "zip_code",
    )


def record_versions(records: DataFrame) -> DataFrame:
    """Current record, first landing and the distinct versions (by objectid) of each non-blank property."""
    current = F.max_by(F.struct("objectid", "landed_at", "market_value"), version_order()).alias("current")
    return (
        records.withColumn("property_id", property_id())
        .where(F.col("property_id") != "")
        .groupBy("property_id")
        .agg(current, F.min("landed_at").alias("first_landed_at"), F.sort_array(F.collect_set("objectid")).alias("objectids"))
        .select("property_id", "current.*", "first_landed_at", "objectids")
    )


def merge_versions(core: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Upsert newly landed records into a ``record_versions`` table; merging the same records again changes nothing."""
    updates = record_versions(arrivals)
    a, b = (F.struct(*[F.col(f"{side}.{c}") for c in core.columns]) for side in "ab")
    both = core.alias("a").join(updates.alias("b"), F.col("a.property_id") == F.col("b.property_id"), "full_outer").select(
        F.when(F.col("a.property_id").isNotNull(), a).alias("a"), F.when(F.col("b.property_id").isNotNull(), b).alias("b")
    )

    def order(side: str) -> Column:
        return F.struct(F.col(f"{side}.landed_at"), F.trim(F.col(f"{side}.objectid")).try_cast("bigint"), F.col(f"{side}.objectid"))

    newer = F.when(F.col("a").isNull() | (F.col("b").isNotNull() & (order("b") > order("a"))), F.col("b")).otherwise(F.col("a"))
    none = F.array().cast("array<string>")
    seen = F.sort_array(F.array_union(F.coalesce("a.objectids", none), F.coalesce("b.objectids", none)))
    return both.withColumn("current", newer).select(
        *[F.col(f"current.{c}").alias(c) for c in ("property_id", "objectid", "landed_at", "market_value")],
        F.least("a.first_landed_at", "b.first_landed_at").alias("first_landed_at"),
        seen.alias("objectids"),
    )
