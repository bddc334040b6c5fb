"""Runnable jobs: each reads the landed tables under ``tables_dir`` and returns a DataFrame.

Jobs that publish or replace a table write it into a table store (by
default the warehouse kept for ``tables_dir`` under the cluster's shared
folder) and return the written rows read back, so the returned frame is what
readers will see.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions.text import number, utc_timestamp
from parcelworks.operators import assessments as A
from parcelworks.operators import distributions as D
from parcelworks.operators import geo as G
from parcelworks.operators import model as M
from parcelworks.operators import nearest as N
from parcelworks.operators import overlay as O
from parcelworks.operators import price_index as I
from parcelworks.operators import properties as P
from parcelworks.operators import review as R
from parcelworks.operators import search as S
from parcelworks.operators import zip_effects as Z
from parcelworks.operators.census import CENSUS_FEATURES, census_by_zip, census_coverage, census_table
from parcelworks.sources import export as X
from parcelworks.sources.store import TableStore, shared_folder
from parcelworks.sources.tables import read_table


def warehouse(spark: SparkSession, tables_dir: str) -> TableStore:
    """The lasting store of what is derived from the tables in ``tables_dir``: a later job finds what an earlier one stored."""
    name = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return TableStore(spark, f"{shared_folder(spark)}/parcelworks/warehouse/{name}")


def _store(spark: SparkSession, tables_dir: str, store: TableStore | None) -> TableStore:
    return store or warehouse(spark, tables_dir)


def current_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current record per parcel of the landed property extract."""
    return P.current_records(read_table(spark, tables_dir, "property_records"))


def located_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records with their WGS84 point (lon, lat)."""
    return P.with_points(current_properties(spark, tables_dir))


def property_points(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Written table of each current record's point and market value text.

    Spatial jobs join this table rather than the projection expression, so
    filters on lon/lat cannot drag the reprojection maths into other stages.
    """
    points = located_properties(spark, tables_dir).select("property_id", "lon", "lat", "market_value")
    return _store(spark, tables_dir, store).replace("property_points", points)


def parcel_shapes(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Written table of usable parcel polygons (GeoJSON parsed once)."""
    parcels = G.parcel_rows(read_table(spark, tables_dir, "parcel_features"))
    return _store(spark, tables_dir, store).replace("parcel_polygons", G.parcel_polygons(parcels))


def boundary_shapes(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Written table of usable boundary polygons (GeoJSON parsed once)."""
    boundaries = read_table(spark, tables_dir, "area_boundaries")
    return _store(spark, tables_dir, store).replace("boundary_polygons", G.boundary_polygons(boundaries))


# ---------------------------------------------------------------- assessments


def _assessments(spark: SparkSession, tables_dir: str, core: DataFrame | None) -> DataFrame:
    """The rows of the core assessment table where the caller has it, else the landed ones."""
    return read_table(spark, tables_dir, "assessment_rows") if core is None else core


def tax_year_assessment_bins(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                             core: DataFrame | None = None) -> DataFrame:
    """Replace the table of assessment rows per tax year and $50K value bin (the flagship histogram)."""
    bins = A.tax_year_bins(_assessments(spark, tables_dir, core))
    return _store(spark, tables_dir, store).replace("tax_year_assessment_bins", bins)


def stored_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored assessment bins; made first where there are none yet."""
    st = warehouse(spark, tables_dir)
    return st.read("tax_year_assessment_bins") if st.exists("tax_year_assessment_bins") else tax_year_assessment_bins(spark, tables_dir, st)


def load_core_assessments(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace the typed core assessment table (partitioned by assessment year)."""
    core = A.core_assessments(read_table(spark, tables_dir, "assessment_rows"))
    core = core.withColumn("assessment_year", F.year("assessment_date"))
    written = _store(spark, tables_dir, store).replace("core_assessments", core, partition_by=["assessment_year"])
    return written.select("property_id", "market_value", "market_value_date", "assessment_date", "landed_at")


def latest_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.latest_assessments(read_table(spark, tables_dir, "assessment_rows"))


def tax_year_assessments(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                         core: DataFrame | None = None) -> DataFrame:
    """Replace the derived table of one assessed value per property and tax year."""
    tya = A.tax_year_assessments(_assessments(spark, tables_dir, core))
    return _store(spark, tables_dir, store).replace("tax_year_assessments", tya).select("tax_year", "property_id", "assessed_value")


def year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.year_over_year_change(A.tax_year_assessments(read_table(spark, tables_dir, "assessment_rows")))


def sales_chasing_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether properties that had just sold were reassessed differently from the others."""
    scored = scoring_population(spark, tables_dir).select("property_id")
    changes = year_over_year_change(spark, tables_dir).join(scored, "property_id", "left_semi")
    return A.sales_chasing(changes, I.dated_sales(read_table(spark, tables_dir, "property_records"), since="2010"))


def distinct_properties_by_year_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.distinct_properties_by_year_bin(A.tax_year_assessments(read_table(spark, tables_dir, "assessment_rows")))


def assessment_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.assessment_corrections(read_table(spark, tables_dir, "assessment_rows"))


def validate_assessment_rows(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Quarantine failing assessment rows with their reasons; report counts per reason."""
    st = _store(spark, tables_dir, store)
    bad = st.replace("assessment_quarantine", A.quarantine_assessment_rows(read_table(spark, tables_dir, "assessment_rows")))
    counts = {r["reason"]: r["n"] for r in bad.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    st.write_report("assessment_quarantine", counts)
    return bad


def export_property_histories(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                              core: DataFrame | None = None) -> DataFrame:
    """Publish each property's history as a compact JSON array in one keyed table."""
    hist = A.property_histories(_assessments(spark, tables_dir, core))
    st = _store(spark, tables_dir, store)
    written = X.export_histories(st, hist)
    st.write_report("property_histories", {"properties": written.count()})
    return written.select("property_id", F.from_json("history", "array<struct<year:bigint,market_value:double>>").alias("history"))


def lookup_property_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = R.lookup_keys(read_table(spark, tables_dir, "lookup_requests"))
    hist = A.property_histories(read_table(spark, tables_dir, "assessment_rows"))
    return R.lookup_histories(keys, hist)


def assessment_roll_progress(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """How each tax year's roll filled up with the weekly drops.

    Stored summaries of earlier drops are kept; only rows landed since the
    last one's week began are read.
    """
    st, name = _store(spark, tables_dir, store), "assessment_drop_summaries"
    rows = read_table(spark, tables_dir, "assessment_rows")
    last = st.read(name).agg(F.max("drop_week")).first()[0] if st.exists(name) else None
    if last is None:
        return A.roll_progress(st.replace(name, A.summarize_drops(rows)))
    fresh = A.summarize_drops(rows.where(F.col("landed_at") >= utc_timestamp(f"{last} 00:00:00")))
    return A.roll_progress(st.replace(name, st.read(name).where(F.col("drop_week") < F.lit(last)).unionByName(fresh)))


def approx_value_quantiles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.value_quantiles_by_year(read_table(spark, tables_dir, "assessment_rows"))


def approx_distinct_properties_by_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_properties_by_bin(read_table(spark, tables_dir, "assessment_rows"))


# ------------------------------------------------------------ distributions


def assessed_value_chart(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    return D.assessed_value_chart(stored_bins(spark, tables_dir), year=year)


def year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.year_coverage(stored_bins(spark, tables_dir))


def city_value_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.city_distribution(stored_bins(spark, tables_dir))


def export_latest_year_chart(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish the latest tax year's bins as one ordered JSON array."""
    bins = D.latest_year_bins(stored_bins(spark, tables_dir))
    st = _store(spark, tables_dir, store)
    n = X.export_chart(st, "latest_year_chart", bins, ["lower_bound"])
    st.write_report("latest_year_chart", {"records": n})
    return X.read_chart(st, "latest_year_chart", bins.schema)


def export_tax_year_bins_chart(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish every tax year's bins (NULL year first) as one ordered JSON array."""
    st = _store(spark, tables_dir, store)
    bins = tax_year_assessment_bins(spark, tables_dir, st)
    n = X.export_chart(st, "tax_year_bins_chart", bins, ["tax_year", "lower_bound"])
    st.write_report("tax_year_bins_chart", {"records": n})
    return X.read_chart(st, "tax_year_bins_chart", bins.schema)


# ---------------------------------------------------------------- properties


def ingest_property_extract(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Landed extract to the core property table: current record, lower-case columns, WGS84 point."""
    st = _store(spark, tables_dir, store)
    records = read_table(spark, tables_dir, "property_records")
    located = P.with_points(P.current_records(records))
    prepared = st.replace("prepared_properties", located)
    rejects = prepared.where("shape_reject").count()
    st.replace("core_properties", P.core_property_table(prepared))
    st.write_report("core_properties", {"rejected_shapes": rejects})
    cols = ["property_id", "objectid", "parcel_number", "location", "zip_code", "category_code", "market_value",
            "sale_price", "sale_date", "total_livable_area", "landed_at", "lon", "lat"]
    return prepared.select(*cols)


def upsert_core_properties(spark: SparkSession, tables_dir: str, cutoff: str = "2025-07-01 00:00:00",
                           store: TableStore | None = None) -> DataFrame:
    """Merge the drops since ``cutoff`` into the stored core table by property id.

    The first run loads the table as of the cutoff; a later one merges into what is stored.
    """
    st, name = _store(spark, tables_dir, store), "core_property_versions"
    records = read_table(spark, tables_dir, "property_records")
    if not st.exists(name):
        st.replace(name, P.record_versions(records.where(F.col("landed_at") < utc_timestamp(cutoff))))
    merged = st.replace(name, P.merge_versions(st.read(name), records.where(F.col("landed_at") >= utc_timestamp(cutoff))))
    return merged.withColumn("versions", F.size("objectids").cast("bigint")).drop("objectids")


def validate_property_extract(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    st = _store(spark, tables_dir, store)
    bad = st.replace("property_quarantine", P.quarantine_property_rows(read_table(spark, tables_dir, "property_records")))
    counts = {r["reason"]: r["n"] for r in bad.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    st.write_report("property_quarantine", counts)
    return bad


def property_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each drop altered: every changed field between successive versions of a property's record."""
    return P.change_log(read_table(spark, tables_dir, "property_records"))


def training_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.training_population(current_properties(spark, tables_dir))


def scoring_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.scoring_population(current_properties(spark, tables_dir))


def load_zip_census(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    return _store(spark, tables_dir, store).replace("core_census", census_table(read_table(spark, tables_dir, "zip_census")))


def census_join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census_coverage(scoring_population(spark, tables_dir), read_table(spark, tables_dir, "zip_census"))


def _inputs(spark: SparkSession, tables_dir: str, records: DataFrame, *keep: Column) -> DataFrame:
    return M.model_inputs(records, census_by_zip(read_table(spark, tables_dir, "zip_census")), keep)


def assessment_inputs(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                      current: DataFrame | None = None) -> DataFrame:
    """Replace the derived model-input table: ten features per scored property."""
    inputs = _inputs(spark, tables_dir, P.residential(current or current_properties(spark, tables_dir)))
    return _store(spark, tables_dir, store).replace("assessment_inputs", inputs)


def split_training_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.split_inputs(training_population(spark, tables_dir))


def _training_frame(spark: SparkSession, tables_dir: str, current: DataFrame) -> DataFrame:
    """Training population inputs with the label and the held-out flag."""
    inputs = _inputs(spark, tables_dir, P.sold_residential(current), number("sale_price").alias("sale_price"))
    return inputs.withColumn("is_holdout", M.holdout_flag(F.col("property_id")))


def _fit_and_store(spark: SparkSession, tables_dir: str, st: TableStore, current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The training frame (cached) and the model fitted on its train side, stored."""
    frame = _training_frame(spark, tables_dir, current).cache()
    return frame, st.replace("price_model", M.train_price_model(frame.where(~F.col("is_holdout"))))


def train_price_model(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                      current: DataFrame | None = None) -> DataFrame:
    """Fit on the train side, replace the stored model, report held-out R²."""
    st = _store(spark, tables_dir, store)
    frame, model = _fit_and_store(spark, tables_dir, st, current or current_properties(spark, tables_dir))
    scored = M.predict(model, frame).select("is_holdout", F.col("sale_price").alias("y"), F.col("prediction").alias("p"))
    metrics = M.fit_metrics(scored, "is_holdout")
    out = metrics.agg(
        F.sum(F.when(~F.col("is_holdout"), F.col("rows"))).alias("rows_train"),
        F.sum(F.when(F.col("is_holdout"), F.col("rows"))).alias("rows_holdout"),
        F.max(F.when(F.col("is_holdout"), F.col("r2"))).alias("r2_holdout"),
    )
    result = out.select(F.coalesce("rows_train", F.lit(0)).cast("bigint").alias("rows_train"),
                        F.coalesce("rows_holdout", F.lit(0)).cast("bigint").alias("rows_holdout"), "r2_holdout")
    written = st.replace("price_model_metrics", result)
    frame.unpersist()
    return written


def stored_model(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The stored price model; trained first where there is none yet."""
    st = _store(spark, tables_dir, store)
    if not st.exists("price_model"):
        _fit_and_store(spark, tables_dir, st, current_properties(spark, tables_dir))[0].unpersist()
    return st.read("price_model")


def score_properties(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01 00:00:00",
                     store: TableStore | None = None, current: DataFrame | None = None) -> DataFrame:
    """Apply the stored model to every scoring-population property; replace current predictions."""
    st = _store(spark, tables_dir, store)
    current = current or current_properties(spark, tables_dir)
    model = stored_model(spark, tables_dir, st)
    inputs = _inputs(spark, tables_dir, P.residential(current))
    return st.replace("current_predictions", M.score(model, inputs, as_of))


def evaluate_price_model(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Accuracy of the stored model's predictions on the train and held-out sides."""
    st = _store(spark, tables_dir, store)
    preds = score_properties(spark, tables_dir, store=st)
    pop = training_population(spark, tables_dir)
    sides = pop.select("property_id", F.col("sale_price").alias("y")).join(M.split_inputs(pop), "property_id")
    scored = sides.join(preds.select("property_id", F.col("predicted_value").alias("p")), "property_id").select(
        F.when(F.col("is_holdout"), "holdout").otherwise("train").alias("side"), "y", "p"
    )
    return M.fit_metrics(scored, "side")


def current_assessment_bins(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Bin the stored model's predictions in $50K bins; replace the derived predicted-bins table."""
    st = _store(spark, tables_dir, store)
    preds = score_properties(spark, tables_dir, store=st)
    return st.replace("current_assessment_bins", D.value_bins(preds))


def publish_weekly_charts(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish both chart files of the reviewer page: bins per tax year, and bins of the stored predictions."""
    st = _store(spark, tables_dir, store)
    if not st.exists("current_predictions"):
        score_properties(spark, tables_dir, store=st)
    predicted = st.replace("current_assessment_bins", D.value_bins(st.read("current_predictions")))
    assessed = tax_year_assessment_bins(spark, tables_dir, st)
    X.export_chart(st, "charts/tax_year_assessment_bins", assessed, ["tax_year", "lower_bound"])
    X.export_chart(st, "charts/current_assessment_bins", predicted, ["lower_bound"])
    assessed, predicted = (
        bins.agg(F.lit(chart).alias("chart"), F.count(F.lit(1)).alias("records"), F.sum("property_count").alias("property_count"))
        for chart, bins in (("tax_year_assessment_bins", assessed), ("current_assessment_bins", predicted))
    )
    return assessed.union(predicted).where("records > 0")


def fit_price_model_least_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact least-squares fitted sale prices over the whole training population."""
    rows = _training_frame(spark, tables_dir, current_properties(spark, tables_dir))
    return M.least_squares_fit(rows)


def screen_price_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlations of candidate features left out of the model, over the training population."""
    records = P.sold_residential(current_properties(spark, tables_dir))
    return M.pairwise_correlations(M.screening_variables(records))


def feature_collinearity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each price feature repeats of the others and adds on its own, over the training population."""
    records = P.sold_residential(current_properties(spark, tables_dir))
    found = M.collinearity(M.collinearity_inputs(records, census_by_zip(read_table(spark, tables_dir, "zip_census"))))
    return found.replace("garages", "garage_spaces", "feature")


def cross_validate_price_model(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every sale's price as predicted without its fold; the accuracy per fold and over all is stored beside it."""
    st = _store(spark, tables_dir, store)
    predicted = st.replace("cross_validated_prices", Z.cross_validate(_training_frame(spark, tables_dir, current_properties(spark, tables_dir))))
    scored = predicted.select(F.explode(F.array(F.col("fold").cast("string"), F.lit("all"))).alias("fold"), F.col("sale_price").alias("y"), F.col("predicted_value").alias("p"))
    st.replace("cross_validation_accuracy", M.fit_metrics(scored, "fold"))
    return predicted


def fit_pooled_price_model(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the price model with pooled ZIP effects, and its held-out accuracy beside the plain model's; return the effects."""
    st = _store(spark, tables_dir, store)
    frame = st.replace("training_inputs", _training_frame(spark, tables_dir, current_properties(spark, tables_dir)))
    train, held_out = frame.where(~F.col("is_holdout")), frame.where("is_holdout")
    models = {"plain": M.train_price_model(train), "pooled": Z.fit_pooled(train)[0]}
    scored = [M.predict(m, held_out).select(F.lit(name).alias("model"), F.col("sale_price").alias("y"), F.col("prediction").alias("p")) for name, m in models.items()]
    st.replace("pooled_model_accuracy", M.fit_metrics(scored[0].union(scored[1]), "model"))
    model, effects = Z.fit_pooled(frame)
    st.replace("pooled_price_model", model)
    return st.replace("zip_effects", effects)


def repeat_sales_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How sale prices moved from year to year, from properties sold more than once."""
    return I.repeat_sales_index(I.dated_sales(read_table(spark, tables_dir, "property_records")))


def search_properties(spark: SparkSession, tables_dir: str, address: str = "nd st", min_value: int = 100000,
                      max_value: int = 500000, limit: int = 100) -> DataFrame:
    return R.search_properties(current_properties(spark, tables_dir), address, min_value, max_value, limit)


def search_result_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.result_stats(current_properties(spark, tables_dir))


def property_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.property_cards(current_properties(spark, tables_dir))


def approx_zip_median_values(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    current = current_properties(spark, tables_dir)
    v = number("market_value")
    return (
        current.where(v > 0)
        .groupBy(F.trim("zip_code").alias("zip_code"))
        .agg(F.count(F.lit(1)).alias("properties"), F.percentile_approx(v, 0.5, accuracy).alias("median_value"))
    )


# ------------------------------------------------------------------- lookups


def lookup_property_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = R.lookup_keys(read_table(spark, tables_dir, "lookup_requests"))
    return R.property_details(keys, current_properties(spark, tables_dir))


def changed_lookup_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookups whose answer has changed since, for telling the people who asked."""
    return R.changed_answers(read_table(spark, tables_dir, "lookup_requests"), read_table(spark, tables_dir, "property_records"))


def zip_value_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.zip_peers(read_table(spark, tables_dir, "lookup_requests"), current_properties(spark, tables_dir))


# -------------------------------------------------------------------- search


def rank_geocode_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.rank_candidates(read_table(spark, tables_dir, "geocode_candidates"))


def parse_candidate_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.parse_addresses(rank_geocode_candidates(spark, tables_dir)).select("query_id", "rank", "house_number", "street_name")


def match_address_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    enriched = S.parse_addresses(rank_geocode_candidates(spark, tables_dir).where("enrich"))
    return S.match_candidates(enriched, current_properties(spark, tables_dir))


def address_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = rank_geocode_candidates(spark, tables_dir)
    current = current_properties(spark, tables_dir)
    matches = S.match_candidates(S.parse_addresses(ranked.where("enrich")), current)
    return S.search_results(ranked, matches, current)


def resolve_typed_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What people typed, matched straight to property records."""
    typed = S.typed_addresses(read_table(spark, tables_dir, "geocode_candidates"))
    return S.resolve_typed(typed, current_properties(spark, tables_dir))


# ------------------------------------------------------------------ geometry


def ingest_parcel_features(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Parcel features to prepared WKT rows and the typed core parcel table; report rejects."""
    st = _store(spark, tables_dir, store)
    parcels = G.parcel_rows(read_table(spark, tables_dir, "parcel_features"))
    prepared = st.replace("prepared_parcels", G.prepared_parcels(parcels))
    core = st.replace("core_parcels", G.core_parcels(prepared))
    rejects = prepared.where("geometry_rejected").count()
    st.write_report("core_parcels", {"rejected_geometries": rejects})
    out = G.with_measures(core)
    return out.select("feature_id", "property_id", "brt_id", "address", "gross_area", "geometry_type", "parts",
                      "rings", "vertices", "min_lon", "min_lat", "max_lon", "max_lat")


def boundary_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.boundary_names(read_table(spark, tables_dir, "area_boundaries")).select("boundary_id", "kind", "name")


def boundary_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.boundary_catalog(G.boundary_names(read_table(spark, tables_dir, "area_boundaries")))


def boundary_extents(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    return boundary_shapes(spark, tables_dir, store).select("boundary_id", "kind", "min_lon", "min_lat", "max_lon", "max_lat")


def ingest_area_boundaries(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load boundaries into one core table with names and typed geometry; report rejects."""
    st = _store(spark, tables_dir, store)
    raw = read_table(spark, tables_dir, "area_boundaries")
    shaped = G.boundary_shapes(G.boundary_names(raw))
    core = st.replace("core_boundaries", shaped.select("boundary_id", "kind", "name", "properties", F.col("shape").alias("geometry"),
                                                        F.col("geometry").isNotNull().alias("_has_text")))
    rejects = core.where(F.col("_has_text") & F.col("geometry").isNull()).count()
    st.write_report("core_boundaries", {"rejected_geometries": rejects})
    m = G.measures(F.col("geometry"))
    return core.select("boundary_id", "kind", "name", F.col("geometry.geometry_type").alias("geometry_type"),
                       m["parts"].alias("parts"), m["rings"].alias("rings"), m["vertices"].alias("vertices"))


def locate_properties_in_boundaries(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    st = _store(spark, tables_dir, store)
    return G.locate_in_boundaries(property_points(spark, tables_dir, st), boundary_shapes(spark, tables_dir, st))


def locate_points_in_parcels(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    st = _store(spark, tables_dir, store)
    return G.locate_in_parcels(property_points(spark, tables_dir, st), parcel_shapes(spark, tables_dir, st))


def _area_summary(spark: SparkSession, tables_dir: str, st: TableStore, kinds: tuple[str, ...] | None) -> DataFrame:
    points = property_points(spark, tables_dir, st)
    polys = boundary_shapes(spark, tables_dir, st)
    if kinds:
        polys = polys.where(F.col("kind").isin(*kinds))
    located = G.locate_in_boundaries(points, polys)
    names = G.boundary_names(read_table(spark, tables_dir, "area_boundaries")).select("boundary_id", "name")
    values = points.select("property_id", number("market_value").alias("v"))
    return G.area_value_summary(located, values, names)


def neighborhood_value_summary(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Properties and assessed values per neighborhood containing them."""
    summary = _area_summary(spark, tables_dir, _store(spark, tables_dir, store), ("neighborhood",))
    return summary.select("boundary_id", "name", "properties", "valued", "avg_market_value")


def area_value_summary(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Properties and assessed values per containing neighborhood, census tract and ZIP area."""
    summary = _area_summary(spark, tables_dir, _store(spark, tables_dir, store), None)
    return summary.select("kind", "boundary_id", "name", "properties", "valued", "avg_market_value")


def area_census_estimates(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Income, education and labour force of every neighborhood and census tract, from the ZIP areas they overlap."""
    polys = boundary_shapes(spark, tables_dir, store)
    named = G.boundary_names(read_table(spark, tables_dir, "area_boundaries")).select("boundary_id", "kind", "name").distinct()
    by_zip = census_by_zip(read_table(spark, tables_dir, "zip_census"))
    is_zip = F.col("kind").eqNullSafe("zipcode")
    zips = polys.where(is_zip).join(named.select("boundary_id", "name"), "boundary_id")
    zips = zips.join(by_zip, F.col("name") == by_zip.zip_text, "left").withColumnRenamed("boundary_id", "zip_id")
    found = O.carried_over(polys.where(~is_zip), zips, "boundary_id", "zip_id", CENSUS_FEATURES)
    return found.join(named, "boundary_id").select("boundary_id", "kind", "name", "covered_share", *CENSUS_FEATURES)


def sales_ratio_study(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """How closely and evenly assessed values follow sale prices in each neighborhood."""
    st = _store(spark, tables_dir, store)
    sold = P.sold_residential(current_properties(spark, tables_dir)).where(number("market_value") > 0)
    sales = st.replace("located_sales", P.with_points(sold).select(
        "property_id", "lon", "lat", number("market_value").alias("assessed"), number("sale_price").alias("sale_price")))
    neighborhoods = boundary_shapes(spark, tables_dir, st).where(F.col("kind") == "neighborhood")
    located = G.locate_in_boundaries(sales, neighborhoods).join(sales, "property_id")
    ratios = R.sales_ratios(st.replace("neighborhood_sales", located.select("boundary_id", "assessed", "sale_price")))
    names = G.boundary_names(read_table(spark, tables_dir, "area_boundaries")).select("boundary_id", "name")
    return ratios.join(names, "boundary_id").select("boundary_id", "name", "sales", "median_ratio", "cod", "prd")


def reviewer_area_search(spark: SparkSession, tables_dir: str, min_value: int = 100000, max_value: int = 500000,
                         store: TableStore | None = None) -> DataFrame:
    """Store the reviewer's search results for every area of the area filter; return each area's statistics and map view."""
    st = _store(spark, tables_dir, store)
    points = st.replace("searched_points", located_properties(spark, tables_dir).select("property_id", "location", "market_value", "lon", "lat"))
    named = G.boundary_names(read_table(spark, tables_dir, "area_boundaries")).select("boundary_id", "kind", "name").distinct()
    located = G.locate_in_boundaries(points, boundary_shapes(spark, tables_dir, st))
    members = located.join(named, ["boundary_id", "kind"]).join(points, "property_id")
    results = st.replace("area_search_results", R.search_areas(members, min_value, max_value))
    return R.area_overview(G.boundary_catalog(named), results)


def nearest_sales(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The five nearest sales around every scored property: the evidence its value is compared with."""
    st = _store(spark, tables_dir, store)
    current = current_properties(spark, tables_dir)
    subjects = st.replace("scored_points", P.plane_points(P.residential(current)).select("property_id", "x", "y"))
    sales = st.replace("sale_points", P.plane_points(P.sold_residential(current)).select(
        "property_id", "x", "y", number("sale_price").alias("sale_price"), "sale_date"))
    return N.nearest_sales(subjects, sales)


def self_crossing_parcels(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Parcels whose outline crosses itself, whose area and location results can't be trusted."""
    return G.self_crossings(parcel_shapes(spark, tables_dir, store), "feature_id")


def parcel_account_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    parcels = G.parcel_rows(read_table(spark, tables_dir, "parcel_features"))
    return G.account_coverage(current_properties(spark, tables_dir), parcels)


def assign_parcel_tiles(spark: SparkSession, tables_dir: str, zmin: int = 12, zmax: int = 18) -> DataFrame:
    parcels = G.parcel_rows(read_table(spark, tables_dir, "parcel_features"))
    return G.assign_tiles(parcels, zmin, zmax)


def tile_feature_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.tile_feature_counts(assign_parcel_tiles(spark, tables_dir))
