"""Assessment histograms, latest values, histories and quarantine on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from parcelworks.operators import assessments as A
from parcelworks.sources.tables import ASSESSMENT_ROWS

T0 = dt.datetime(2025, 1, 6)


def rows(spark, data):
    return spark.createDataFrame([(*r, T0) if len(r) == 4 else r for r in data], ASSESSMENT_ROWS)


def test_bins_drop_bad_values_and_keep_a_null_year(spark):
    df = rows(spark, [
        ("1", "49999.99", "", "2024-05-01"), ("2", "50000", "", "2024-05-01"), ("3", "0", "", "2024-05-01"),
        ("4", "-5", "", "2024-05-01"), ("5", "", "", "2024-05-01"), ("6", "abc", "", "2024-05-01"),
        ("7", "60000", "", ""), ("7", "60000", "", ""),
    ])
    got = {(r.tax_year, r.lower_bound): r.property_count for r in A.tax_year_bins(df).collect()}
    assert got == {(2024, 0.0): 1, (2024, 50000.0): 1, (None, 50000.0): 1}


def test_latest_prefers_parsed_date_then_value_then_text(spark):
    df = rows(spark, [
        ("12", "100", "2024-01-01", ""), ("12", "90", "2024-06-01", ""), ("000000012", "95", "2024-06-01", ""),
        ("12", "", "not a date", ""), (" 7 ", "0", "", ""),
    ])
    got = {r.property_id: (r.market_value, r.value) for r in A.latest_assessments(df).collect()}
    assert got == {"000000012": ("95", 95.0), "000000007": ("0", 0.0)}


def test_histories_sort_by_year_then_value_and_keep_repeated_years(spark):
    df = rows(spark, [
        ("9", "243700", "2024-02-01", ""), ("9", "230000", "2023-02-01", ""), ("9", "230000", "", "2023-05-01 00:00:00"),
        ("9", "-1", "2022-01-01", ""), ("", "5", "2022-01-01", ""),
    ])
    (h,) = A.property_histories(df).collect()
    assert h.property_id == "000000009"
    assert [(e.year, e.market_value) for e in h.history] == [(2023, 230000.0), (2023, 230000.0), (2024, 243700.0)]


def test_tax_year_value_uses_latest_market_value_date(spark):
    df = rows(spark, [
        ("1", "100", "2024-01-01", "2024-05-16"), ("1", "200", "2024-03-01", "2024-05-16"),
        ("1", "300", "", "2024-05-16"), ("1", "400", "2023-01-01", "2023-05-16"),
    ])
    got = {r.tax_year: r.assessed_value for r in A.tax_year_assessments(df).collect()}
    assert got == {2024: 200.0, 2023: 400.0}
    yoy = A.year_over_year_change(A.tax_year_assessments(df)).collect()
    assert [(r.tax_year, r.delta, r.direction) for r in yoy] == [(2024, -200.0, "down")]


def test_corrections_list_conflicting_values(spark):
    df = rows(spark, [("1", "100", "2024-01-01", ""), ("1", "120", "2024-01-01T00:00:00", ""), ("2", "5", "2024-01-01", "")])
    (r,) = A.assessment_corrections(df).collect()
    assert (r.property_id, r.distinct_values, r.min_value, r.max_value) == ("000000001", 2, 100.0, 120.0)


def test_quarantine_reasons(spark):
    df = rows(spark, [(" ", "abc", "", ""), ("12x", "-4", "2024-01-01", ""), ("1", "5", "", "2024-01-01")])
    got = sorted((r.reason, r.property_id) for r in A.quarantine_assessment_rows(df).collect())
    assert got == [("bad_id", "12x"), ("blank_id", " "), ("no_date", " "), ("no_value", " "), ("non_positive", "12x")]


def test_bin_counts_sum_to_valid_rows_on_real_tables(spark, sf001):
    from parcelworks.sources.tables import read_table

    raw = read_table(spark, sf001, "assessment_rows")
    total = A.tax_year_bins(raw).agg(F.sum("property_count")).first()[0]
    assert total == A.valid_values(raw).count()


def test_roll_progress_takes_in_drops_one_by_one(spark, tmp_path):
    import datetime as dt

    from parcelworks.plans import jobs
    from parcelworks.sources.store import TableStore
    from parcelworks.sources.tables import ASSESSMENT_ROWS

    monday = dt.datetime(2025, 1, 6, 3)
    rows = [(f"{i % 700}", "70000", "", f"{2023 + i % 2}-05-01", monday + dt.timedelta(days=i // 60)) for i in range(2400)]
    rows += rows[:50] + [("", "5", "", "2024-01-01", monday), ("1", "0", "", "2024-01-01", monday), ("1", "5", "", "2024", monday)]
    store, tables = TableStore(spark, str(tmp_path / "store")), str(tmp_path)
    for end in (900, len(rows)):  # the second run finds the summaries of the first
        folder = f"{tables}/{end}"
        spark.createDataFrame(rows[:end], ASSESSMENT_ROWS).write.parquet(f"{folder}/assessment_rows.parquet")
        found = jobs.assessment_roll_progress(spark, folder, store).collect()
    valid = {r for r in rows if r[0] and r[1] != "0" and len(r[3]) > 4}
    week = lambda t: (t - dt.timedelta(days=t.weekday())).date()
    expected = {(int(r[3][:4]), week(r[4])) for r in valid}
    assert {(r.tax_year, r.drop_week) for r in found} == expected and len(found) == len(expected)
    for r in found:
        assert r.new_rows == sum(int(v[3][:4]) == r.tax_year and week(v[4]) == r.drop_week for v in valid)
        exact = len({v[0] for v in valid if int(v[3][:4]) == r.tax_year and week(v[4]) <= r.drop_week})
        assert abs(r.properties - exact) <= max(2, 0.05 * exact)


def test_core_rows_give_what_the_raw_rows_give(spark, sf001):
    """Two raw rows that differ in text alone are two rows, in the core table as well."""
    t = dt.datetime(2025, 1, 6)
    rows = [("1", "100", "2024-01-01", "2024-01-01", t), ("000000001", "100", "2024-01-01", "2024-01-01", t),
            ("1", "100", "2024-01-01", "2024-01-01", t), ("2", "x", "", "2023-01-01", t), (None, "70000", None, "n/a", t)]
    raw = spark.createDataFrame(rows, ASSESSMENT_ROWS).union(spark.read.schema(ASSESSMENT_ROWS).parquet(f"{sf001}/assessment_rows.parquet"))
    core = A.core_assessments(raw)
    for derive in (A.tax_year_bins, A.tax_year_assessments, A.property_histories):
        expected, found = derive(raw), derive(core)
        assert expected.exceptAll(found).isEmpty() and found.exceptAll(expected).isEmpty() and not found.isEmpty()
