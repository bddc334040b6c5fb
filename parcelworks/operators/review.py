"""Review tables: property cards, value classes, gaps, lookups, peers and search.

The reviewer and owner pages ask one property at a time; here each question
is a batch job over whole tables (a table of lookups in, a table of answers
out), so the same code answers one request or millions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.functions.text import (
    blank_to_null,
    integer_prefix,
    money_text,
    null_to_empty,
    round_half_up,
    standard_id,
    title_case,
)
from parcelworks.operators.properties import property_id, version_order

# Upper limits of the map's value classes 1-5; class 6 is everything above.
VALUE_CLASS_BREAKS = (50000, 100000, 200000, 350000, 600000)


def property_cards(current: DataFrame) -> DataFrame:
    """Report-ready rows: grouped money text, title-cased address, short building type."""
    building = F.trim(F.regexp_extract(F.coalesce("building_code_description", F.lit("")), r"^[^(/]*", 0))
    return current.select(
        F.col("property_id").alias("parcel_number"),
        money_text(integer_prefix("market_value")).alias("market_value_text"),
        title_case("location").alias("address"),
        F.when(building == "", F.lit("Unknown")).otherwise(building).alias("building_type"),
    )


def value_classes(predictions: DataFrame, breaks=VALUE_CLASS_BREAKS) -> DataFrame:
    """Map colour class of each prediction; class 0 is no data (NULL or not above 0)."""
    t = F.when(F.col("predicted_value").isNotNull(), F.col("predicted_value").cast("bigint"))
    cls = F.when(t.isNull() | (t <= 0), F.lit(0))
    for i, b in enumerate(breaks, start=1):
        cls = cls.when(t < b, F.lit(i))
    cls = cls.otherwise(F.lit(len(breaks) + 1))
    return predictions.select("property_id", "predicted_value", cls.cast("int").alias("value_class"))


def value_change(base: Column, new: Column) -> dict[str, Column]:
    delta = new - base
    return {
        "delta": delta,
        "pct_change": F.lit(100.0) * delta / base,
        "direction": F.when(delta > 0, "up").when(delta < 0, "down").otherwise("same"),
    }


def value_change_cards(predictions: DataFrame, latest: DataFrame) -> DataFrame:
    """Latest assessed value against the predicted value: dollar change, percent, direction."""
    joined = predictions.select("property_id", F.col("predicted_value").alias("base_value")).join(
        latest.select("property_id", F.col("value").alias("new_value")), "property_id"
    )
    kept = joined.where(
        F.col("base_value").isNotNull() & F.col("new_value").isNotNull() & (F.col("base_value") != 0) & (F.col("new_value") != 0)
    )
    ch = value_change(F.col("base_value"), F.col("new_value"))
    return kept.select("property_id", "base_value", "new_value", *[v.alias(k) for k, v in ch.items()])


def _finite_positive(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c > 0) & (c < F.lit(float("inf")))


def owner_value_summary(predictions: DataFrame) -> DataFrame:
    """Whether the prediction is above or below the assessed value, by how much and what percent.

    ``predictions`` carries property_id, predicted_value and market_value (numbers).
    """
    p, m = F.col("predicted_value"), F.col("market_value")
    diff = p - m
    return predictions.where(_finite_positive(p) & _finite_positive(m)).select(
        "property_id",
        "predicted_value",
        "market_value",
        F.when(diff >= 0, "above").otherwise("below").alias("position"),
        F.abs(diff).alias("gap"),
        F.abs(round_half_up(F.lit(100.0) * diff / m)).cast("bigint").alias("gap_pct"),
    )


def valuation_gap_by_zip(summary: DataFrame, current: DataFrame) -> DataFrame:
    """Above/below counts and the mean signed percent gap per trimmed ZIP."""
    zips = current.select("property_id", F.trim("zip_code").alias("zip_code"))
    pct = F.lit(100.0) * (F.col("predicted_value") - F.col("market_value")) / F.col("market_value")
    return (
        summary.join(zips, "property_id")
        .groupBy("zip_code")
        .agg(
            F.count(F.lit(1)).alias("properties"),
            F.count(F.when(F.col("position") == "above", 1)).alias("above"),
            F.count(F.when(F.col("position") == "below", 1)).alias("below"),
            F.avg(pct).alias("mean_gap_pct"),
        )
    )


def search_properties(
    current: DataFrame,
    address: str | None = None,
    min_value: int | None = None,
    max_value: int | None = None,
    limit: int = 100,
    area_ids: DataFrame | None = None,
) -> DataFrame:
    """Reviewer search: address text (case ignored) and inclusive value range, first ``limit`` by parcel.

    ``area_ids`` (property_id) restricts results to an area, e.g. from
    locating properties in a boundary.
    """
    value = integer_prefix("market_value")
    rows = current.select(
        F.col("property_id").alias("parcel_number"), "location", "zip_code", value.alias("market_value")
    )
    if address:
        rows = rows.where(F.lower(F.coalesce("location", F.lit(""))).contains(address.lower()))
    if min_value is not None:
        rows = rows.where(F.col("market_value") >= min_value)
    if max_value is not None:
        rows = rows.where(F.col("market_value") <= max_value)
    if area_ids is not None:
        rows = rows.join(area_ids.select(F.col("property_id").alias("parcel_number")), "parcel_number", "left_semi")
    return rows.orderBy("parcel_number").limit(limit)


def search_areas(members: DataFrame, min_value: int, max_value: int, limit: int = 100) -> DataFrame:
    """The reviewer search run for every area at once: its first ``limit`` properties in the value range, by id.

    ``members`` lists each area's (kind, name) properties with location, market_value, lon and lat.
    """
    by_id = Window.partitionBy("kind", "name").orderBy("property_id")
    found = members.withColumn("market_value", integer_prefix("market_value")).where(F.col("market_value").between(min_value, max_value))
    return found.withColumn("_n", F.row_number().over(by_id)).where(F.col("_n") <= limit).select(
        "kind", "name", "property_id", "location", "market_value", "lon", "lat")


def area_overview(catalog: DataFrame, results: DataFrame, pad: float = 0.15) -> DataFrame:
    """Result count, mean value and padded map view of every listed area; 0 and NULLs for one without results."""
    stats = results.groupBy("kind", "name").agg(
        F.count(F.lit(1)).alias("n"), round_half_up(F.avg("market_value")).cast("bigint").alias("avg_market_value"),
        *[f(c).alias(f"{side}_{c}") for c in ("lon", "lat") for side, f in (("min", F.min), ("max", F.max))])

    def moved(side: str, c: str) -> Column:
        margin = (F.col(f"max_{c}") - F.col(f"min_{c}")) * F.lit(pad)
        return (F.col(f"{side}_{c}") + (margin if side == "max" else -margin)).alias(f"{side}_{c}")

    return catalog.select("kind", "name").join(stats, ["kind", "name"], "left").select(
        "kind", "name", F.coalesce("n", F.lit(0)).cast("bigint").alias("results"), "avg_market_value",
        moved("min", "lon"), moved("min", "lat"), moved("max", "lon"), moved("max", "lat"))


def result_stats(current: DataFrame, by: str = "zip_code") -> DataFrame:
    """Count and rounded mean value per group; a value without digits counts as 0."""
    return (
        current.select(F.trim(by).alias(by), F.coalesce(integer_prefix("market_value"), F.lit(0)).alias("v"))
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("properties"), round_half_up(F.avg("v")).cast("bigint").alias("avg_market_value"))
    )


def sales_ratios(sales: DataFrame) -> DataFrame:
    """How closely (median_ratio, cod) and evenly (prd) assessed values follow sale prices in each boundary.

    ``sales`` carries boundary_id, assessed and sale_price, both above 0. The
    median is exact: it is ranked among the ratios between two estimated
    percentiles around it, about a fiftieth of a large boundary's sales.
    """
    ratio = F.col("ratio")
    rated = sales.select("boundary_id", "assessed", "sale_price", (F.col("assessed") / F.col("sale_price")).alias("ratio"))
    totals = rated.groupBy("boundary_id").agg(
        F.count(F.lit(1)).alias("sales"),
        (F.avg("ratio") / (F.sum("assessed") / F.sum("sale_price"))).alias("prd"),
        F.percentile_approx("ratio", [0.49, 0.51]).alias("around"),
    )
    low, high = F.get("around", F.lit(0)), F.get("around", F.lit(1))
    placed = rated.join(totals, "boundary_id")
    below = placed.groupBy("boundary_id").agg(F.count_if(ratio < low).alias("below"))
    rank = F.col("below") + F.row_number().over(Window.partitionBy("boundary_id").orderBy("ratio"))
    medians = (
        placed.where(ratio.between(low, high))
        .join(below, "boundary_id")
        .withColumn("rank", rank)
        .where(F.col("rank").between(F.floor((F.col("sales") + 1) / 2), F.floor(F.col("sales") / 2) + 1))
        .groupBy("boundary_id")
        .agg(F.avg("ratio").alias("median_ratio"))
    )
    spread = (
        rated.join(medians, "boundary_id")
        .groupBy("boundary_id", "median_ratio")
        .agg((100 * F.avg(F.abs(ratio - F.col("median_ratio"))) / F.col("median_ratio")).alias("cod"))
    )
    return totals.join(spread, "boundary_id").select("boundary_id", "sales", "median_ratio", "cod", "prd")


def lookup_keys(requests: DataFrame, col: str = "parcel_number") -> DataFrame:
    """Distinct standard parcel ids asked for; blank ones dropped."""
    return requests.select(standard_id(col).alias("parcel_number")).where(F.col("parcel_number").isNotNull()).distinct()


def property_details(keys: DataFrame, current: DataFrame) -> DataFrame:
    """Ten detail fields of each looked-up parcel's current record; unknown keys give nothing."""
    details = current.select(
        F.col("property_id").alias("parcel_number"),
        null_to_empty("location").alias("location"),
        null_to_empty("zip_code").alias("zip_code"),
        null_to_empty("owner_1").alias("owner_1"),
        null_to_empty("owner_2").alias("owner_2"),
        null_to_empty("building_code_description").alias("building_code_description"),
        integer_prefix("market_value").alias("market_value"),
        integer_prefix("sale_price").alias("sale_price"),
        blank_to_null("sale_date").alias("sale_date"),
        blank_to_null("year_built").alias("year_built"),
    )
    return keys.join(details, "parcel_number")


def lookup_histories(keys: DataFrame, histories: DataFrame) -> DataFrame:
    """Each looked-up parcel's history, or an empty history."""
    empty = F.array().cast("array<struct<year:bigint,market_value:double>>")
    return keys.join(histories.withColumnRenamed("property_id", "parcel_number"), "parcel_number", "left").select(
        "parcel_number", F.coalesce("history", empty).alias("history")
    )


def _peer_candidates(current: DataFrame) -> DataFrame:
    return current.select(
        F.trim("zip_code").alias("zip_code"),
        F.col("property_id").alias("peer_parcel_number"),
        F.col("location").alias("peer_location"),
        integer_prefix("market_value").alias("peer_market_value"),
    ).where((F.col("zip_code") != "") & (F.col("peer_market_value") > 0))


def zip_peers(subjects: DataFrame, current: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-valued other properties in each subject's ZIP.

    Only the top k+1 per ZIP can survive removing the subject itself, so the
    per-ZIP ranking is limited first (Spark plans a partial per-partition
    limit before the shuffle, which keeps a ZIP holding a fifth of the city
    cheap); subjects then join that small table.
    """
    order = [F.col("peer_market_value").desc(), F.col("peer_parcel_number").asc()]
    top = (
        _peer_candidates(current)
        .withColumn("_r", F.row_number().over(Window.partitionBy("zip_code").orderBy(*order)))
        .where(F.col("_r") <= k + 1)
        .drop("_r")
    )
    subj = subjects.select(F.trim("zip_code").alias("zip_code"), standard_id("parcel_number").alias("parcel_number"))
    subj = subj.where(F.col("zip_code") != "").select("zip_code", F.coalesce("parcel_number", F.lit("")).alias("parcel_number")).distinct()
    pairs = subj.join(top, "zip_code").where(F.col("peer_parcel_number") != F.col("parcel_number"))
    w = Window.partitionBy("zip_code", "parcel_number").orderBy(*order)
    return (
        pairs.withColumn("peer_rank", F.row_number().over(w).cast("int"))
        .where(F.col("peer_rank") <= k)
        .select("zip_code", "parcel_number", "peer_rank", "peer_parcel_number", "peer_location", "peer_market_value")
    )


def zip_peer_counts(details: DataFrame, current: DataFrame, k: int = 5) -> DataFrame:
    """least(k, other valued current records in the parcel's trimmed ZIP); 0 for a blank ZIP."""
    per_zip = _peer_candidates(current).groupBy("zip_code").agg(F.count(F.lit(1)).alias("n"))
    own = _peer_candidates(current).select(F.col("peer_parcel_number").alias("parcel_number"), F.lit(1).alias("own"))
    subj = details.select("parcel_number", F.trim("zip_code").alias("zip_code"))
    joined = subj.join(per_zip, "zip_code", "left").join(own, "parcel_number", "left")
    others = F.coalesce("n", F.lit(0)) - F.coalesce("own", F.lit(0))
    peers = F.when(F.col("zip_code") == "", F.lit(0)).otherwise(F.least(F.lit(k), others))
    return joined.select("parcel_number", peers.cast("bigint").alias("peers"))


def owner_lookup_report(
    details: DataFrame, predictions: DataFrame, histories: DataFrame, peer_counts: DataFrame
) -> DataFrame:
    """One row per looked-up parcel: value, prediction, gap summary, history length, peers."""
    summary = owner_value_summary(predictions).select(
        F.col("property_id").alias("parcel_number"), "position", "gap", "gap_pct"
    )
    preds = predictions.select(F.col("property_id").alias("parcel_number"), "predicted_value")
    return (
        details.select("parcel_number", "market_value")
        .join(preds, "parcel_number", "left")
        .join(summary, "parcel_number", "left")
        .join(histories.select("parcel_number", F.size("history").cast("bigint").alias("history_entries")), "parcel_number", "left")
        .join(peer_counts, "parcel_number", "left")
        .select(
            "parcel_number",
            "market_value",
            "predicted_value",
            "position",
            "gap",
            "gap_pct",
            F.coalesce("history_entries", F.lit(0)).cast("bigint").alias("history_entries"),
            F.coalesce("peers", F.lit(0)).cast("bigint").alias("peers"),
        )
    )


def changed_answers(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Lookups answered with an assessed value that the property's record no longer has.

    The value shown is that of the latest record landed by the time of the
    request; a request from before the first record was shown nothing.
    """
    asked = requests.dropDuplicates(["request_id"]).withColumn("parcel_number", standard_id("parcel_number"))
    value = F.struct(integer_prefix("market_value").alias("value"))
    versions = records.select(property_id().alias("property_id"), "landed_at", value.alias("of"), version_order().alias("version"))
    current = versions.groupBy("property_id").agg(F.max_by("of", "version").alias("current"))
    shown = (
        asked.join(versions, (asked["parcel_number"] == versions["property_id"]) & (versions["landed_at"] <= asked["requested_at"]))
        .groupBy("request_id", "parcel_number", "surface", "requested_at")
        .agg(F.max_by("of", "version").alias("shown"))
    )
    both = shown.join(current, shown["parcel_number"] == current["property_id"])
    return both.where(~F.col("shown.value").eqNullSafe(F.col("current.value"))).select(
        "request_id", "parcel_number", "surface", "requested_at", F.col("shown.value").alias("shown_value"), F.col("current.value").alias("current_value")
    )
