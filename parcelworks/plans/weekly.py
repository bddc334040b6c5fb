"""The weekly run: ingest, load, train, score, bin and publish.

Stages run in order and publish their tables to the warehouse, where later
jobs find them. Each stage records a marker in the run's own folder when it
completes, so re-running with the same ``run_id`` after a failure skips what
is done and resumes at the first unfinished stage. Later stages read what earlier ones wrote (the core
tables, the stored model, the current predictions), never a recomputation of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions.geometry import with_geojson
from parcelworks.operators import distributions as D
from parcelworks.operators import geo as G
from parcelworks.operators import publish as PB
from parcelworks.operators import tiles as TL
from parcelworks.plans import jobs
from parcelworks.sources import export as X
from parcelworks.sources.store import TableStore, run_store
from parcelworks.sources.tables import read_table


def _publish_map(spark: SparkSession, tables_dir: str, st: TableStore, with_tiles: bool) -> DataFrame:
    parcels = G.parcel_rows(read_table(spark, tables_dir, "parcel_features"))
    info = PB.property_tile_info(st.read("current_predictions"), parcels, jobs.latest_assessments(spark, tables_dir))
    info = st.replace("property_tile_info", info)
    shaped = st.replace("shaped_tile_info", with_geojson(info, "geometry", "shape"))
    X.export_features(st, "property_features", PB.tile_features(shaped))
    if with_tiles:
        TL.publish_tiles(st, shaped.where(F.col("shape").isNotNull()))
    return info


def _publish_charts(st: TableStore) -> DataFrame:
    """Both chart files of the reviewer page, from the bins stored before; returns the records of each."""
    charts = {"tax_year_bins_chart": ("tax_year_assessment_bins", ["tax_year", "lower_bound"]),
              "predicted_chart": ("current_assessment_bins", ["lower_bound"])}
    counts = [(chart, X.export_chart(st, chart, st.read(table), order)) for chart, (table, order) in charts.items()]
    return st.replace("published_charts", st.spark.createDataFrame(counts, "chart string, records bigint"))


def weekly_refresh(spark: SparkSession, tables_dir: str, run_id: str | None = None, with_tiles: bool = True) -> DataFrame:
    """Run (or resume) the weekly refresh; returns one row per stage with its row count and status."""
    run_folder, st = run_store(spark, run_id), jobs.warehouse(spark, tables_dir)
    stages = [
        ("ingest_properties", lambda: jobs.ingest_property_extract(spark, tables_dir, store=st)),
        ("ingest_parcels", lambda: jobs.ingest_parcel_features(spark, tables_dir, store=st)),
        ("ingest_boundaries", lambda: jobs.ingest_area_boundaries(spark, tables_dir, store=st)),
        ("load_assessments", lambda: jobs.load_core_assessments(spark, tables_dir, store=st)),
        ("load_census", lambda: jobs.load_zip_census(spark, tables_dir, store=st)),
        ("model_inputs", lambda: jobs.assessment_inputs(spark, tables_dir, store=st, current=st.read("core_properties"))),
        ("train", lambda: jobs.train_price_model(spark, tables_dir, store=st, current=st.read("core_properties"))),
        ("score", lambda: jobs.score_properties(spark, tables_dir, store=st, current=st.read("core_properties"))),
        ("tax_year_bins", lambda: jobs.tax_year_assessment_bins(spark, tables_dir, store=st, core=st.read("core_assessments"))),
        ("predicted_bins", lambda: st.replace("current_assessment_bins", D.value_bins(st.read("current_predictions")))),
        ("tax_year_assessments", lambda: jobs.tax_year_assessments(spark, tables_dir, store=st, core=st.read("core_assessments"))),
        ("publish_charts", lambda: _publish_charts(st)),
        ("publish_histories", lambda: jobs.export_property_histories(spark, tables_dir, store=st, core=st.read("core_assessments"))),
        ("publish_map", lambda: _publish_map(spark, tables_dir, st, with_tiles)),
    ]
    done = []
    for name, run in stages:
        marker = f"_stage_{name}"
        if run_folder.exists(marker):
            done.append(run_folder.read(marker).withColumn("status", F.lit("skipped")))
            continue
        rows = run().count()
        written = run_folder.replace(marker, spark.createDataFrame([(name, rows)], "stage string, rows bigint"))
        done.append(written.withColumn("status", F.lit("done")))
    order = {name: i for i, (name, _) in enumerate(stages)}
    result = done[0]
    for d in done[1:]:
        result = result.unionByName(d)
    position = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    return result.withColumn("position", position[F.col("stage")]).select("position", "stage", "rows", "status")
