"""ZIP-level census figures and their join to properties.

The census table is small and fixed (one row per ZIP area), so it is joined
by broadcast; its ZIP is an integer and properties carry ZIP text, so the
join key is the integer's decimal text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CENSUS_FEATURES = ["median_hh_incomeE", "pct_college_educated", "pct_labor_forceE"]


def census_table(census: DataFrame) -> DataFrame:
    """The core census table: distinct rows, plus the ZIP as decimal text."""
    return census.distinct().select(
        "zip_code", F.col("zip_code").cast("string").alias("zip_text"), *CENSUS_FEATURES
    )


def census_by_zip(census: DataFrame) -> DataFrame:
    """One row of census features per ZIP text; a ZIP whose distinct rows disagree is left out."""
    distinct = census_table(census)
    return (
        distinct.groupBy("zip_text")
        .agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in CENSUS_FEATURES])
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def with_census(df: DataFrame, by_zip: DataFrame, zip_col: str = "zip_code") -> DataFrame:
    """Left join of census features on exact ZIP text; unmatched rows keep NULL features."""
    return df.join(F.broadcast(by_zip), F.col(zip_col) == by_zip.zip_text, "left").drop("zip_text")


def census_coverage(scoring: DataFrame, census: DataFrame) -> DataFrame:
    """Per distinct ZIP text of scored properties: count, matching census rows, matched flag."""
    per_zip = scoring.groupBy("zip_code").agg(F.count(F.lit(1)).alias("properties"))
    rows = census_table(census).groupBy("zip_text").agg(F.count(F.lit(1)).alias("census_rows"))
    joined = per_zip.join(F.broadcast(rows), per_zip.zip_code == rows.zip_text, "left")
    n = F.coalesce("census_rows", F.lit(0)).cast("bigint")
    return joined.select("zip_code", "properties", n.alias("census_rows"), (n == 1).alias("matched"))
