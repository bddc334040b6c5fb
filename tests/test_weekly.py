"""The weekly refresh runs every stage once and, re-run with the same id, resumes instead of redoing work."""

from parcelworks.plans import jobs, weekly
from parcelworks.sources.export import read_chart
from parcelworks.sources.store import new_run_id, run_store


def test_weekly_refresh_resumes_from_completed_stages(spark, data_root):
    tables = str(data_root / "sf0.001")
    run_id = new_run_id()
    first = {r.stage: (r.status, r.rows) for r in weekly.weekly_refresh(spark, tables, run_id=run_id, with_tiles=False).collect()}
    assert set(s for s, _ in first.values()) == {"done"}
    assert first["score"][1] == first["model_inputs"][1] > 0
    again = {r.stage: (r.status, r.rows) for r in weekly.weekly_refresh(spark, tables, run_id=run_id, with_tiles=False).collect()}
    assert set(s for s, _ in again.values()) == {"skipped"}
    assert {k: v[1] for k, v in again.items()} == {k: v[1] for k, v in first.items()}


def test_weekly_charts_hold_the_stored_predictions(spark, data_root):
    tables = str(data_root / "sf0.01")
    store = run_store(spark)
    charts = {r.chart: r for r in jobs.publish_weekly_charts(spark, tables, store).collect()}
    bins = read_chart(store, "charts/current_assessment_bins", store.read("current_assessment_bins").schema).collect()
    assert [b.lower_bound for b in bins] == sorted(b.lower_bound for b in bins)
    assert sum(b.property_count for b in bins) == charts["current_assessment_bins"].property_count == jobs.scoring_population(spark, tables).count()
    assert charts["tax_year_assessment_bins"].records == store.read("tax_year_assessment_bins").count()


def test_later_stages_read_the_core_tables(spark, data_root, monkeypatch):
    """Current records are picked and assessments typed once, by the stages that store them."""
    read, used = jobs.read_table, []
    monkeypatch.setattr(jobs, "read_table", lambda s, folder, name: used.append(name) or read(s, folder, name))
    weekly.weekly_refresh(spark, str(data_root / "sf0.001"), with_tiles=False)
    assert used.count("property_records") == 1
    assert used.count("assessment_rows") == 2  # the map shows the value as it was written
