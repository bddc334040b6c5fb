"""Value distributions for the reviewer: bins, labelled chart bars and KPIs.

Inputs here are already-aggregated bins (a few hundred rows at most), so the
small single-partition windows used for bar numbering stay bounded no matter
how large the assessment table grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.functions.text import round_half_up
from parcelworks.operators.assessments import BIN_WIDTH, bin_lower


def value_bins(values: DataFrame, value_col: str = "predicted_value", width: float = BIN_WIDTH) -> DataFrame:
    """Count non-NULL values in bins of ``width``; zero and negative values are kept."""
    return (
        values.where(F.col(value_col).isNotNull())
        .select(bin_lower(F.col(value_col), width).alias("lower_bound"))
        .groupBy("lower_bound")
        .agg(F.count(F.lit(1)).alias("property_count"))
        .select("lower_bound", (F.col("lower_bound") + F.lit(width)).alias("upper_bound"), "property_count")
    )


def _thousands(lower: Column) -> Column:
    return (F.abs(lower) / F.lit(1000)).cast("bigint").cast("string")


def _numbered(bars: DataFrame, extra: list[str]) -> DataFrame:
    w = Window.orderBy("_order")
    return bars.select(
        F.row_number().over(w).cast("int").alias("bar"), "label", "lower_bound", "property_count", *extra
    )


def assessed_value_chart(year_bins: DataFrame, year: int = 2025, cap: float = 1500000.0) -> DataFrame:
    """One tax year's bins as labelled bars, bins from ``cap`` up folded into one tail bar."""
    bins = year_bins.where(F.col("tax_year") == F.lit(year))
    regular = bins.where(F.col("lower_bound") < cap).select(
        F.when(F.col("lower_bound") == 0, F.lit("<$50K"))
        .otherwise(F.concat(F.lit("$"), _thousands(F.col("lower_bound")), F.lit("K")))
        .alias("label"),
        "lower_bound",
        "property_count",
        F.col("lower_bound").alias("_order"),
    )
    tail = (
        bins.where(F.col("lower_bound") >= cap)
        .agg(F.sum("property_count").alias("property_count"))
        .where(F.col("property_count") > 0)
        .select(
            F.lit("≥$1.5M").alias("label"),
            F.lit(None).cast("double").alias("lower_bound"),
            "property_count",
            F.lit(float("inf")).alias("_order"),
        )
    )
    return _numbered(regular.unionByName(tail), [])


def predicted_value_chart(
    pred_bins: DataFrame, low: float = -1000000.0, high: float = 1500000.0
) -> DataFrame:
    """Predicted-value bins as bars with both tails folded and negative bins flagged.

    The bin starting exactly at ``low`` is not folded.
    """
    lower = F.col("lower_bound")
    label = (
        F.when(lower < 0, F.concat(F.lit("-$"), _thousands(lower), F.lit("K")))
        .when(lower == 0, F.lit("$0"))
        .otherwise(F.concat(F.lit("$"), _thousands(lower), F.lit("K")))
    )
    middle = pred_bins.where((lower >= low) & (lower < high)).select(
        label.alias("label"), "lower_bound", "property_count", (lower < 0).alias("is_negative"), lower.alias("_order")
    )

    def tail(cond: Column, name: str, negative: bool, order: float) -> DataFrame:
        return (
            pred_bins.where(cond)
            .agg(F.sum("property_count").alias("property_count"))
            .where(F.col("property_count") > 0)
            .select(
                F.lit(name).alias("label"),
                F.lit(None).cast("double").alias("lower_bound"),
                "property_count",
                F.lit(negative).alias("is_negative"),
                F.lit(order).alias("_order"),
            )
        )

    bars = tail(lower < low, "≤-$1M", True, float("-inf")).unionByName(middle).unionByName(
        tail(lower >= high, "≥$1.5M", False, float("inf"))
    )
    return _numbered(bars, ["is_negative"])


def _weighted_mean(bins: DataFrame, name: str) -> DataFrame:
    mid = (F.col("lower_bound") + F.col("upper_bound")) / F.lit(2.0)
    return bins.agg(
        round_half_up(F.try_divide(F.sum(mid * F.col("property_count")), F.sum("property_count"))).alias(name),
        F.coalesce(F.sum("property_count"), F.lit(0)).cast("bigint").alias(f"{name}_total"),
    )


def overview_kpis(year_bins: DataFrame, pred_bins: DataFrame, year: int = 2025) -> DataFrame:
    """Property total and count-weighted mean bin midpoints, assessed and predicted."""
    assessed = _weighted_mean(year_bins.where(F.col("tax_year") == F.lit(year)), "avg_assessed")
    predicted = _weighted_mean(pred_bins, "avg_predicted")
    return assessed.crossJoin(predicted).select(
        F.col("avg_assessed_total").alias("total_properties"),
        F.col("avg_assessed").cast("bigint").alias("avg_assessed"),
        F.col("avg_predicted").cast("bigint").alias("avg_predicted"),
        (F.col("avg_assessed") - F.col("avg_predicted")).cast("bigint").alias("avg_change"),
    )


def year_totals(year_bins: DataFrame) -> DataFrame:
    return (
        year_bins.where(F.col("tax_year").isNotNull())
        .groupBy("tax_year")
        .agg(F.sum("property_count").alias("property_count"))
    )


def year_coverage(year_bins: DataFrame, exclude: tuple[int, ...] = (2021, 2023)) -> DataFrame:
    """Years for the year picker with totals; the fullest (earliest on a tie) is the default."""
    totals = year_totals(year_bins).where(~F.col("tax_year").isin(*exclude))
    w = Window.orderBy(F.col("property_count").desc(), F.col("tax_year").asc())
    return totals.select("tax_year", "property_count", (F.row_number().over(w) == 1).alias("is_default"))


def city_distribution(year_bins: DataFrame, bucket_width: float = 125000.0, buckets: int = 8) -> DataFrame:
    """The fullest year's non-negative bins regrouped into ``buckets`` wider buckets.

    Buckets go by lower bound alone; the last is open-ended. Always all
    buckets, zero-filled, unless no bin qualifies.
    """
    usable = year_bins.where((F.col("lower_bound") >= 0) & F.col("tax_year").isNotNull())
    w = Window.orderBy(F.col("property_count").desc(), F.col("tax_year").asc())
    chosen = year_totals(usable).select("tax_year", F.row_number().over(w).alias("rn")).where("rn = 1").select("tax_year")
    bucket = F.least(F.floor(F.col("lower_bound") / F.lit(bucket_width)), F.lit(buckets - 1)) + 1
    sums = (
        usable.join(chosen, "tax_year")
        .groupBy(bucket.cast("int").alias("bucket"))
        .agg(F.sum("property_count").alias("cnt"))
    )
    frame = chosen.crossJoin(F.broadcast(usable.sparkSession.range(1, buckets + 1).select(F.col("id").cast("int").alias("bucket"))))
    return frame.join(sums, "bucket", "left").select(
        "bucket", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt")
    )


def latest_year_bins(year_bins: DataFrame) -> DataFrame:
    """Bins of the largest non-NULL tax year."""
    latest = year_bins.agg(F.max("tax_year").alias("tax_year"))
    return year_bins.join(latest, "tax_year").select("tax_year", "lower_bound", "upper_bound", "property_count")
