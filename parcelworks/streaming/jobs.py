"""Structured Streaming jobs over landed drop files.

Each job reads a landing folder of drop files (oldest first), keeps its
progress in a checkpoint folder, and can be stopped and restarted at any
point: a replayed micro-batch finds its rows stored and adds nothing.
Runs use ``availableNow``, which processes everything landed so far in
bounded micro-batches and stops; a scheduler re-runs the job as drops land.

Rows are compared with the stored table, not with streaming state, so a row
may land at any time after its neighbours. Lookup counts alone keep their
state for ``LOOKUP_DELAY``; requests later than that are dropped by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions.text import number, parse_date, standard_id, utc_date
from parcelworks.operators.assessments import BIN_WIDTH, RAW_COLUMNS, bin_lower
from parcelworks.operators.census import census_by_zip
from parcelworks.operators.model import CATEGORY_FEATURES, model_inputs, score
from parcelworks.operators.properties import current_records, property_id, residential, version_order
from parcelworks.sources.store import TableStore
from parcelworks.sources.tables import stream_table
from parcelworks.streaming.merging import merge_rows, read_or_empty

# Requests may be 30 days late; the minute keeps one that is exactly so late.
LOOKUP_DELAY = "30 days 1 minute"


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


CORE_ASSESSMENT = "property_id string, market_value double, market_value_date date, assessment_date date, landed_at timestamp"
STORED_ASSESSMENT = f"{CORE_ASSESSMENT}, row_a long, row_b long, landed_month string, batch_id long"


def _typed_assessments(rows: DataFrame) -> DataFrame:
    """Typed rows with their landing month and two hashes that tell different raw rows apart."""
    raw = [x for c in RAW_COLUMNS for x in (F.col(c), F.col(c).isNull())]
    return rows.select(
        standard_id("property_id").alias("property_id"),
        number("market_value").alias("market_value"),
        parse_date("market_value_date").alias("market_value_date"),
        parse_date("assessment_date").alias("assessment_date"),
        "landed_at",
        F.xxhash64(*raw).alias("row_a"),
        F.xxhash64(F.lit(1), *raw).alias("row_b"),
        F.coalesce(F.date_format(utc_date("landed_at"), "yyyy-MM"), F.lit("none")).alias("landed_month"),
    )


def distinct_assessments(rows: DataFrame) -> DataFrame:
    """Typed rows, each once. They are dealt out first, so that no task sorts a whole drop file to find its few repeats."""
    return _typed_assessments(rows).repartition("row_a", "row_b").dropDuplicates(["row_a", "row_b"])


def _accept_assessments(spark: SparkSession, landing: str, table_path: str, checkpoint: str, files_per_batch: int, after=None) -> DataFrame:
    """Append the rows of each micro-batch that the table does not hold yet; returns the table.

    A repeated row has the same landing time, so only the table's rows of the
    batch's landing months are compared. ``after(rows, batch_id)`` then gets the
    batch's stored rows. Rows are gathered by month before they are written, so
    a batch adds few files, and a large month is split over several.
    """
    layout = ["landed_month", "batch_id"]
    spark.createDataFrame([], STORED_ASSESSMENT).write.mode("append").partitionBy(*layout).parquet(table_path)

    def stored() -> DataFrame:
        return spark.read.schema(STORED_ASSESSMENT).parquet(table_path)

    def accept(batch: DataFrame, batch_id: int) -> None:
        typed = distinct_assessments(batch)
        months = [r.landed_month for r in typed.select("landed_month").distinct().collect()]
        seen = stored().where(F.col("landed_month").isin(months)).select("row_a", "row_b")
        fresh = typed.join(seen, ["row_a", "row_b"], "left_anti").withColumn("batch_id", F.lit(batch_id).cast("long"))
        fresh.hint("rebalance", "landed_month").write.mode("append").partitionBy(*layout).parquet(table_path)
        if after is not None:
            after(stored().where(F.col("batch_id") == batch_id), batch_id)

    rows = stream_table(spark, landing, "assessment_rows", files_per_batch)
    _run(rows.writeStream.foreachBatch(accept), checkpoint)
    return stored()


def assessment_drops(spark: SparkSession, landing: str, table_path: str, checkpoint: str, files_per_batch: int = 4) -> DataFrame:
    """Append typed assessment rows to the core table as drops land; returns the table."""
    core = _accept_assessments(spark, landing, table_path, checkpoint, files_per_batch)
    return core.select(*[c.split()[0] for c in CORE_ASSESSMENT.split(", ")])


def tax_year_bins(spark: SparkSession, landing: str, table_path: str, checkpoint: str, files_per_batch: int = 4) -> DataFrame:
    """Keep assessment-row counts per tax year and $50K bin current as drops land.

    Each batch adds the counts of the rows it stored, once: the table names the last batch counted.
    """
    table, schema = TableStore(spark, table_path), "tax_year bigint, lower_bound double, property_count bigint, batch_id bigint"

    def count(accepted: DataFrame, batch_id: int) -> None:
        before = read_or_empty(table, "bins", schema)
        last = before.agg(F.max("batch_id")).first()[0]
        if last is not None and last >= batch_id:
            return
        valid = accepted.where("market_value > 0").withColumn("tax_year", F.year("assessment_date").cast("bigint"))
        new = valid.groupBy("tax_year", bin_lower(F.col("market_value")).alias("lower_bound")).agg(F.count(F.lit(1)).alias("property_count"))
        both = before.drop("batch_id").unionByName(new).groupBy("tax_year", "lower_bound").agg(F.sum("property_count").alias("property_count"))
        table.replace("bins", both.withColumn("batch_id", F.lit(batch_id).cast("bigint")))

    _accept_assessments(spark, landing, table.location("rows"), checkpoint, files_per_batch, count)
    return read_or_empty(table, "bins", schema).select(
        "tax_year", "lower_bound", (F.col("lower_bound") + F.lit(BIN_WIDTH)).alias("upper_bound"), "property_count"
    )


def latest_assessments(spark: SparkSession, landing: str, table_path: str, checkpoint: str, files_per_batch: int = 4) -> DataFrame:
    """Each property's latest assessment, merged as drops land.

    The order is the batch job's, so a late row with an older date never wins
    and one with a newer date does, whatever the arrival order.
    """
    table = TableStore(spark, table_path)
    order = F.struct("dated", "value", "market_value", "market_value_date", "landed_at")

    def merge(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.select(
            standard_id("property_id").alias("property_id"), "market_value", "market_value_date",
            number("market_value").alias("value"), parse_date("market_value_date").alias("dated"), "landed_at",
        )
        merge_rows(table, "latest_assessments", rows.where(F.col("property_id").isNotNull()), ["property_id"], order)

    _run(stream_table(spark, landing, "assessment_rows", files_per_batch).writeStream.foreachBatch(merge), checkpoint)
    schema = "property_id string, market_value string, market_value_date string, value double"
    return read_or_empty(table, "latest_assessments", schema).select("property_id", "market_value", "market_value_date", "value")


def property_upserts(spark: SparkSession, landing: str, table_path: str, checkpoint: str, files_per_batch: int = 4) -> DataFrame:
    """Merge landed property records into the core table by property id."""
    table = TableStore(spark, table_path)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.select(property_id().alias("property_id"), "objectid", "landed_at", "market_value", "location")
        merge_rows(table, "core_properties", rows.where("property_id != ''"), ["property_id"], version_order())

    _run(stream_table(spark, landing, "property_records", files_per_batch).writeStream.foreachBatch(merge), checkpoint)
    return read_or_empty(table, "core_properties", "property_id string, objectid string, landed_at timestamp, market_value string, location string")


# What choosing, scoring and ordering of records read; the rest of a wide record is not shuffled.
SCORING_COLUMNS = ["parcel_number", "objectid", "landed_at", "category_code", "total_livable_area", *CATEGORY_FEATURES]


def current_predictions(spark: SparkSession, landing: str, census: DataFrame, model: DataFrame, table_path: str, checkpoint: str,
                        as_of: str | None = None, files_per_batch: int = 4) -> DataFrame:
    """Keep predicted values current as property records land; the stored ``model`` is applied, never refitted.

    Only properties whose current record changed are scored again. The table
    of versions also names the properties that are not scored, so an older
    record that lands late can't bring one back; the predictions table leaves
    them out.
    """
    table, by_zip = TableStore(spark, table_path), census_by_zip(census)
    schema = "property_id string, objectid string, landed_at timestamp, predicted_value double, predicted_at timestamp"

    def rescore(batch: DataFrame, _batch_id: int) -> None:
        known = read_or_empty(table, "scored_versions", schema).select("property_id", version_order().alias("known"))
        arrived = current_records(batch.select(*SCORING_COLUMNS)).join(known, "property_id", "left")
        changed = table.replace("changed_records", arrived.where(F.col("known").isNull() | (version_order() > F.col("known"))).drop("known"))
        scored = score(model, model_inputs(residential(changed), by_zip), as_of)
        rows = changed.select("property_id", "objectid", "landed_at").join(scored, "property_id", "left")
        merge_rows(table, "scored_versions", rows, ["property_id"], version_order())

    _run(stream_table(spark, landing, "property_records", files_per_batch).writeStream.foreachBatch(rescore), checkpoint)
    return table.replace("current_predictions", read_or_empty(table, "scored_versions", schema).where("predicted_at is not null"))


def lookup_daily_counts(spark: SparkSession, landing: str, table_path: str, checkpoint: str, files_per_batch: int = 2) -> DataFrame:
    """Lookups per UTC day and surface: distinct requests and distinct parcels.

    Requests are deduplicated by id within a 30-day watermark; state per
    (day window, surface, parcel) holds request counts and is dropped once
    the watermark passes the day, so both distinct counts come from one
    stateful aggregation and a cheap read-side rollup.
    """
    rows = stream_table(spark, landing, "lookup_requests", files_per_batch)
    deduped = rows.withWatermark("requested_at", LOOKUP_DELAY).dropDuplicates(["request_id", "requested_at"])
    per_parcel = (
        deduped.groupBy(
            F.window("requested_at", "1 day").alias("w"),
            "surface",
            F.coalesce(standard_id("parcel_number"), F.lit("")).alias("parcel"),
        )
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(utc_date("w.start").alias("day"), "surface", "parcel", "requests")
    )
    table = TableStore(spark, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        counted = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        merge_rows(table, "parcel_requests", counted, ["day", "surface", "parcel"], F.col("batch_id"))

    _run(per_parcel.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    current = read_or_empty(table, "parcel_requests", "day date, surface string, parcel string, requests bigint")
    return current.groupBy("day", "surface").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.count(F.when(F.col("parcel") != "", 1)).cast("bigint").alias("parcels"),
    )

