"""Assessment history: typing, histograms, latest values and per-property series.

Assessment rows are the largest input, and one master parcel (condominium
units filed under it) can hold a large share of them. Every "one value per
key" choice here is therefore an aggregate with a total order (partial
aggregation collapses a hot key on the map side) rather than a window that
would sort a hot key's rows in one task. Rows repeated whole count once
wherever counting is involved; max-style choices are idempotent and need no
deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelworks.functions.text import NUMBER_PATTERN, number, parse_date, standard_id, utc_date

RAW_COLUMNS = ["property_id", "market_value", "market_value_date", "assessment_date", "landed_at"]
BIN_WIDTH = 50000.0


def bin_lower(v: Column, width: float = BIN_WIDTH) -> Column:
    """Lower bound of a value's bin: floor(v / width) * width, as a double."""
    return F.floor(v / F.lit(width)).cast("double") * F.lit(width)


def tax_year(*date_cols: str) -> Column:
    """Year of the first of ``date_cols`` whose text starts with a valid yyyy-MM-dd date, else NULL.

    Histograms use the assessment date alone; histories try the market-value
    date first, then the assessment date.
    """
    return F.year(F.coalesce(*[parse_date(c) for c in date_cols])).cast("bigint")


def with_tax_year(df: DataFrame, date_cols: tuple[str, ...] = ("assessment_date",), name: str = "tax_year") -> DataFrame:
    return df.withColumn(name, tax_year(*date_cols))


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with whole-row repeats counted once."""
    return raw.select(*RAW_COLUMNS).distinct()


def _is_typed(rows: DataFrame) -> bool:
    return rows.schema["market_value"].dataType == T.DoubleType()


def typed_rows(rows: DataFrame) -> DataFrame:
    """Assessment rows with a standard id, numeric value and real dates; those of the core table have them."""
    if _is_typed(rows):
        return rows
    return rows.select(
        standard_id("property_id").alias("property_id"),
        number("market_value").alias("market_value"),
        parse_date("market_value_date").alias("market_value_date"),
        parse_date("assessment_date").alias("assessment_date"),
        "landed_at",
    )


def core_assessments(rows: DataFrame) -> DataFrame:
    """The typed core assessment table of raw rows, repeats counted once; rows read from it are taken as they are."""
    return rows if _is_typed(rows) else typed_rows(distinct_rows(rows))


def valid_values(rows: DataFrame) -> DataFrame:
    """Distinct rows, raw or of the core table, with a positive numeric value, and the assessment-date tax year."""
    return (
        core_assessments(rows)
        .select(
            F.col("market_value").alias("v"),
            F.year("assessment_date").cast("bigint").alias("tax_year"),
            "property_id",
        )
        .where(F.col("v") > 0)
    )


def tax_year_bins(raw: DataFrame, width: float = BIN_WIDTH) -> DataFrame:
    """Rows per tax year and value bin (assessment rows, not distinct properties).

    A row whose assessment date does not parse still counts, under a NULL year.
    """
    return (
        valid_values(raw)
        .select("tax_year", bin_lower(F.col("v"), width).alias("lower_bound"))
        .groupBy("tax_year", "lower_bound")
        .agg(F.count(F.lit(1)).alias("property_count"))
        .select(
            "tax_year",
            "lower_bound",
            (F.col("lower_bound") + F.lit(width)).alias("upper_bound"),
            "property_count",
        )
    )


def latest_assessments(raw: DataFrame) -> DataFrame:
    """Each property's most recent assessment row, with no value filter.

    Order: latest parsed market_value_date (unparsable last), then the larger
    numeric value (non-numbers last), then the larger value text; the raw date
    text and landing time only break the remaining ties deterministically.
    """
    best = F.max(
        F.struct(
            parse_date("market_value_date").alias("d"),
            number("market_value").alias("value"),
            F.col("market_value"),
            F.col("market_value_date"),
            F.col("landed_at"),
        )
    )
    return (
        raw.select(standard_id("property_id").alias("property_id"), "market_value", "market_value_date", "landed_at")
        .where(F.col("property_id").isNotNull())
        .groupBy("property_id")
        .agg(best.alias("b"))
        .select("property_id", "b.market_value", "b.market_value_date", "b.value")
    )


def history_rows(rows: DataFrame) -> DataFrame:
    """Distinct rows that enter a property history: id, year and positive value.

    The year is that of market_value_date, else of assessment_date.
    """
    return (
        core_assessments(rows)
        .select(
            "property_id",
            F.year(F.coalesce("market_value_date", "assessment_date")).cast("bigint").alias("year"),
            "market_value",
        )
        .where(F.col("property_id").isNotNull() & F.col("year").isNotNull() & (F.col("market_value") > 0))
    )


def property_histories(raw: DataFrame) -> DataFrame:
    """Per property, all kept (year, value) entries ascending by year then value.

    Entries are first counted per (property, year, value), so a property with
    millions of rows ships only its distinct pairs through the shuffle; the
    repeated entries are restored after the grouped sort.
    """
    pairs = history_rows(raw).groupBy("property_id", "year", "market_value").agg(F.count(F.lit(1)).alias("n"))
    grouped = pairs.groupBy("property_id").agg(
        F.sort_array(F.collect_list(F.struct("year", "market_value", "n"))).alias("pairs")
    )
    history = F.flatten(
        F.transform(
            F.col("pairs"),
            lambda e: F.array_repeat(F.struct(e.year.alias("year"), e.market_value.alias("market_value")), e.n.cast("int")),
        )
    )
    return grouped.select("property_id", history.alias("history"))


def tax_year_assessments(rows: DataFrame) -> DataFrame:
    """One assessed value per property and tax year.

    The value of the row with the latest market_value_date (missing dates
    last), then the largest value. Rows without a tax year, id or positive
    value are left out.
    """
    return (
        typed_rows(rows)
        .select(
            "property_id",
            F.year("assessment_date").cast("bigint").alias("tax_year"),
            F.col("market_value").alias("v"),
            F.col("market_value_date").alias("d"),
        )
        .where(F.col("property_id").isNotNull() & F.col("tax_year").isNotNull() & (F.col("v") > 0))
        .groupBy("tax_year", "property_id")
        .agg(F.max(F.struct("d", "v")).v.alias("assessed_value"))
    )


def year_over_year_change(tya: DataFrame) -> DataFrame:
    """Each property's value against its value in the previous tax year."""
    w = Window.partitionBy("property_id").orderBy("tax_year")
    with_prior = tya.select(
        "property_id",
        "tax_year",
        "assessed_value",
        F.lag("tax_year").over(w).alias("prior_year"),
        F.lag("assessed_value").over(w).alias("prior_value"),
    ).where(F.col("prior_year") == F.col("tax_year") - 1)
    delta = F.col("assessed_value") - F.col("prior_value")
    return with_prior.select(
        "property_id",
        "tax_year",
        "prior_value",
        "assessed_value",
        delta.alias("delta"),
        (F.lit(100.0) * delta / F.col("prior_value")).alias("pct_change"),
        F.when(delta > 0, "up").when(delta < 0, "down").otherwise("same").alias("direction"),
    )


def distinct_properties_by_year_bin(tya: DataFrame, width: float = BIN_WIDTH) -> DataFrame:
    """Properties (not rows) per tax year and value bin."""
    return (
        tya.select("tax_year", bin_lower(F.col("assessed_value"), width).alias("lower_bound"))
        .groupBy("tax_year", "lower_bound")
        .agg(F.count(F.lit(1)).alias("property_count"))
        .select("tax_year", "lower_bound", (F.col("lower_bound") + F.lit(width)).alias("upper_bound"), "property_count")
    )


def assessment_corrections(raw: DataFrame) -> DataFrame:
    """Property and market-value-date pairs that carry two or more distinct values."""
    return (
        raw.select(
            standard_id("property_id").alias("property_id"),
            parse_date("market_value_date").alias("market_value_date"),
            number("market_value").alias("v"),
        )
        .where(F.col("property_id").isNotNull() & F.col("market_value_date").isNotNull() & (F.col("v") > 0))
        .groupBy("property_id", "market_value_date")
        .agg(
            F.count_distinct("v").alias("distinct_values"),
            F.min("v").alias("min_value"),
            F.max("v").alias("max_value"),
        )
        .where(F.col("distinct_values") >= 2)
    )


def quarantine_assessment_rows(raw: DataFrame) -> DataFrame:
    """One row per (reason, distinct raw row) for every rule the row breaks."""
    pid = F.trim("property_id")
    value = F.trim("market_value")
    is_number = F.coalesce(value.rlike(NUMBER_PATTERN), F.lit(False))
    has_date = parse_date("market_value_date").isNotNull() | parse_date("assessment_date").isNotNull()
    rules = [
        ("blank_id", pid == ""),
        ("bad_id", (pid != "") & ~pid.rlike(r"^[0-9]{1,9}$")),
        ("no_value", ~is_number),
        ("non_positive", is_number & (value.try_cast("double") <= 0)),
        ("no_date", ~has_date),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda r: r.isNotNull(),
    )
    return distinct_rows(raw).select(F.explode(reasons).alias("reason"), *RAW_COLUMNS)


def value_quantiles_by_year(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p10..p90 of valid values per tax year (relative rank error 1/accuracy)."""
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    agg = valid_values(raw).groupBy("tax_year").agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx("v", qs, accuracy).alias("p")
    )
    return agg.select(
        "tax_year", "rows", *[F.get(F.col("p"), i).alias(f"p{int(q * 100)}") for i, q in enumerate(qs)]
    )


def approx_distinct_properties_by_bin(raw: DataFrame, rsd: float = 0.01, width: float = BIN_WIDTH) -> DataFrame:
    """Estimated distinct properties per tax-year bin (HyperLogLog++, relative SD ``rsd``)."""
    return (
        valid_values(raw)
        .select(
            "tax_year",
            bin_lower(F.col("v"), width).alias("lower_bound"),
            F.coalesce(F.col("property_id"), F.lit("")).alias("property_id"),
        )
        .groupBy("tax_year", "lower_bound")
        .agg(F.approx_count_distinct("property_id", rsd).alias("properties"))
        .select("tax_year", "lower_bound", (F.col("lower_bound") + F.lit(width)).alias("upper_bound"), "properties")
    )


# ------------------------------------------------------------ roll progress


def drop_week(landed_at: str = "landed_at") -> Column:
    """The Monday (UTC) of the week in which a row landed."""
    return F.trunc(utc_date(landed_at), "week")


def summarize_drops(raw: DataFrame, precision: int = 14) -> DataFrame:
    """Per tax year and weekly drop: its valid rows, and a mergeable sketch of their properties."""
    valid = distinct_rows(raw).select(
        tax_year("assessment_date").alias("tax_year"), drop_week().alias("drop_week"),
        standard_id("property_id").alias("property_id"), number("market_value").alias("value"),
    ).where("value > 0 and tax_year is not null and property_id is not null")
    return valid.groupBy("tax_year", "drop_week").agg(F.count(F.lit(1)).alias("new_rows"), F.hll_sketch_agg("property_id", precision).alias("sketch"))


def roll_progress(summaries: DataFrame) -> DataFrame:
    """About how many distinct properties each tax year's roll held after every drop."""
    so_far = Window.partitionBy("tax_year").orderBy("drop_week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    properties = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far))
    return summaries.select("tax_year", "drop_week", "new_rows", properties.alias("properties"))


def sales_chasing(changes: DataFrame, sales: DataFrame) -> DataFrame:
    """Per tax year, the median change of properties sold in the year before against that of the others.

    A gap means that assessments chase sale prices. ``changes`` has
    property_id, tax_year and pct_change; ``sales`` has property_id and sold_on.
    """
    just_sold = sales.select("property_id", (F.year("sold_on") + 1).alias("tax_year"), F.lit(True).alias("sold")).distinct()
    known = changes.join(just_sold, ["property_id", "tax_year"], "left").withColumn("sold", F.coalesce("sold", F.lit(False)))
    of_sold, of_others = F.when(F.col("sold"), F.col("pct_change")), F.when(~F.col("sold"), F.col("pct_change"))
    medians = known.groupBy("tax_year").agg(
        F.count(of_sold).alias("sold"), F.count(of_others).alias("unsold"), F.median(of_sold).alias("median_sold"), F.median(of_others).alias("median_unsold")
    )
    return medians.withColumn("gap", F.col("median_sold") - F.col("median_unsold"))
