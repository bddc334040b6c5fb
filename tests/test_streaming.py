"""Streams resume after a stop with the same result as one uninterrupted run, and match the batch jobs."""

import datetime as dt

from pyspark.sql import functions as F

from parcelworks.operators import assessments as A
from parcelworks.operators import model as M
from parcelworks.operators import properties as P
from parcelworks.operators.census import census_by_zip
from parcelworks.sources.store import TableStore
from parcelworks.sources.tables import ASSESSMENT_ROWS, LOOKUP_REQUESTS, PROPERTY_RECORDS, ZIP_CENSUS, read_table
from parcelworks.streaming import jobs as S


def _drops(spark, folder, name_rows, schema):
    for name, rows in name_rows:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/drop={name}")


def _rows(week, pid, value, date):
    return (pid, value, date, date, dt.datetime(2025, 1, 6) + dt.timedelta(days=7 * week))


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_assessment_streams_survive_a_restart(spark, tmp_path):
    first = [("00", [_rows(0, "1", "100", "2024-01-01"), _rows(0, "1", "100", "2024-01-01"), _rows(0, " 2 ", "abc", "")]),
             ("01", [_rows(1, "1", "150", "2024-06-01"), _rows(1, "3", "70000", "2023-02-01")])]
    second = [("02", [_rows(2, "1", "120", "2024-03-01"), _rows(2, "3", "70000", "2023-02-01")]),
              ("03", [_rows(3, "2", "5", "2025-01-01 00:00:00"), _rows(3, "2", "5", "2025-01-01 00:00:00")])]
    landing = str(tmp_path / "landing")
    _drops(spark, landing, first, ASSESSMENT_ROWS)
    out = {n: (str(tmp_path / n / "t"), str(tmp_path / n / "c")) for n in ("core", "bins", "latest")}
    S.assessment_drops(spark, landing, *out["core"], files_per_batch=1)
    S.tax_year_bins(spark, landing, *out["bins"], files_per_batch=1)
    S.latest_assessments(spark, landing, *out["latest"], files_per_batch=1)
    _drops(spark, landing, second, ASSESSMENT_ROWS)
    core = S.assessment_drops(spark, landing, *out["core"], files_per_batch=1)
    bins = S.tax_year_bins(spark, landing, *out["bins"], files_per_batch=1)
    latest = S.latest_assessments(spark, landing, *out["latest"], files_per_batch=1)
    everything = spark.createDataFrame([r for _, rows in first + second for r in rows], ASSESSMENT_ROWS)
    assert _sorted(core) == _sorted(A.core_assessments(everything))
    assert _sorted(bins) == _sorted(A.tax_year_bins(everything).select(*bins.columns))
    assert _sorted(latest) == _sorted(A.latest_assessments(everything).select(*latest.columns))
    again = S.assessment_drops(spark, landing, *out["core"], files_per_batch=1)
    assert again.count() == core.count()


def test_assessments_may_land_in_any_order(spark, tmp_path):
    weeks = [0, 8, 9, 1, 10, 8]
    drops = [(f"{i:02d}", [_rows(week, str(week), "70000", "2024-01-01")]) for i, week in enumerate(weeks)]
    landing = str(tmp_path / "landing")
    _drops(spark, landing, drops, ASSESSMENT_ROWS)
    core = S.assessment_drops(spark, landing, str(tmp_path / "t"), str(tmp_path / "c"), files_per_batch=1)
    bins = S.tax_year_bins(spark, landing, str(tmp_path / "b"), str(tmp_path / "d"), files_per_batch=1)
    assert sorted(r.landed_at for r in core.collect()) == sorted({rows[0][4] for _, rows in drops})
    assert [r.property_count for r in bins.collect()] == [5]


def test_lookup_counts_accept_late_rows_and_repeats(spark, tmp_path):
    t = dt.datetime(2025, 3, 10, 12)
    drops = [("00", [(1, "123", "19104", t, "owner_view"), (2, " 000000123", "", t, "owner_view")]),
             ("01", [(3, "", "", t + dt.timedelta(days=1), "search"), (1, "123", "19104", t, "owner_view")]),
             ("02", [(4, "555", "", t - dt.timedelta(days=20), "owner_view")]),
             ("03", [(5, "555", "", t - dt.timedelta(days=29), "reviewer")])]
    landing = str(tmp_path / "landing")
    _drops(spark, landing, drops, LOOKUP_REQUESTS)
    got = S.lookup_daily_counts(spark, landing, str(tmp_path / "t"), str(tmp_path / "c"), files_per_batch=1)
    rows = {(r.day.isoformat(), r.surface): (r.requests, r.parcels) for r in got.collect()}
    assert rows == {("2025-03-10", "owner_view"): (2, 1), ("2025-03-11", "search"): (1, 0), ("2025-02-18", "owner_view"): (1, 1),
                    ("2025-02-09", "reviewer"): (1, 1)}
    assert got.agg(F.sum("requests")).first()[0] == 5


def _record(oid, pid, week, area="1000", category="1", zip_code="19104"):
    given = {"objectid": oid, "parcel_number": pid, "total_livable_area": area, "category_code": category, "zip_code": zip_code,
             "location": "1 ELM ST", "landed_at": dt.datetime(2025, 1, 6) + dt.timedelta(days=7 * week)}
    return tuple(given.get(f.name) for f in PROPERTY_RECORDS)


def test_predictions_follow_the_records_in_any_order(spark, tmp_path):
    drops = [[_record("1", "a", 0), _record("2", "b", 0), _record("3", " c", 0, category="4")],
             [_record("4", "a", 3, category="4"), _record("5", "b", 1, area="2000"), _record("5", "b", 1, area="2000")],
             [_record("6", "a", 2), _record("7", "c", 4, zip_code=None), _record("8", "b", 1, area="50"), _record("9", "", 1)],
             [_record("10", "d", 1, area="3000"), _record("11", "b", 5, area="3000")]]
    model = spark.createDataFrame([("intercept", None, 0.0, 1.0, 5.0), ("log_livable_area", None, 0.0, 1.0, 2.0), ("zip_code", "19104", 0.0, 1.0, 7.0)], M.MODEL_SCHEMA)
    census = spark.createDataFrame([], ZIP_CENSUS)
    everything = spark.createDataFrame([r for rows in drops for r in rows], PROPERTY_RECORDS)
    inputs = M.model_inputs(P.residential(P.current_records(everything)), census_by_zip(census))
    expected = sorted((r.property_id, r.predicted_value) for r in M.score(model, inputs).collect())
    assert [p for p, _ in expected] == ["b", "c", "d"]
    for order in ((0, 1, 2, 3), (3, 1, 2, 0)):
        folder = tmp_path / "".join(map(str, order))
        landing, table, checkpoint = (str(folder / n) for n in ("landing", "table", "checkpoint"))
        for half in (order[:2], order[2:]):  # stopped and restarted in between
            _drops(spark, landing, [(f"{order.index(i):02d}", drops[i]) for i in half], PROPERTY_RECORDS)
            found = S.current_predictions(spark, landing, census, model, table, checkpoint, "2026-01-01 00:00:00", files_per_batch=1)
        assert sorted((r.property_id, r.predicted_value) for r in found.collect()) == expected
        assert {r.property_id: r.objectid for r in found.collect()} == {"b": "11", "c": "7", "d": "10"}
    changed = TableStore(spark, table).read("changed_records").columns
    assert set(changed) == {"property_id", *S.SCORING_COLUMNS}  # owners, shapes and the like are not shuffled


def test_repeats_are_looked_for_after_the_rows_are_dealt_out(spark, sf001):
    """No task sorts or gathers the rows of a whole drop file."""
    rows = S.distinct_assessments(read_table(spark, sf001, "assessment_rows"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Exchange"):]
    assert "Aggregate" in plan and "Aggregate" not in below and "Sort " not in below
