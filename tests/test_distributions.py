"""Chart bars, tails, KPIs, year picker and the city-wide buckets."""

from parcelworks.operators import distributions as D

BINS = "tax_year bigint, lower_bound double, upper_bound double, property_count bigint"
PBINS = "lower_bound double, upper_bound double, property_count bigint"


def test_assessed_chart_folds_the_upper_tail(spark):
    bins = spark.createDataFrame([(2025, 0.0, 50000.0, 3), (2025, 1450000.0, 1500000.0, 2), (2025, 1500000.0, 1550000.0, 4),
                                  (2025, 2000000.0, 2050000.0, 1), (2024, 0.0, 50000.0, 9)], BINS)
    got = [(r.bar, r.label, r.lower_bound, r.property_count) for r in D.assessed_value_chart(bins, 2025).orderBy("bar").collect()]
    assert got == [(1, "<$50K", 0.0, 3), (2, "$1450K", 1450000.0, 2), (3, "≥$1.5M", None, 5)]


def test_predicted_chart_folds_both_tails_but_not_minus_one_million(spark):
    bins = spark.createDataFrame([(-1050000.0, -1000000.0, 1), (-1000000.0, -950000.0, 2), (-50000.0, 0.0, 3), (0.0, 50000.0, 4),
                                  (1500000.0, 1550000.0, 5)], PBINS)
    got = [(r.label, r.property_count, r.is_negative) for r in D.predicted_value_chart(bins).orderBy("bar").collect()]
    assert got == [("≤-$1M", 1, True), ("-$1000K", 2, True), ("-$50K", 3, True), ("$0", 4, False), ("≥$1.5M", 5, False)]


def test_kpis_match_the_worked_example_and_handle_empty_inputs(spark):
    bins = spark.createDataFrame([(2025, 0.0, 50000.0, 1420), (2025, 50000.0, 100000.0, 3812)], BINS)
    pred = spark.createDataFrame([(-50000.0, 0.0, 1)], PBINS)
    r = D.overview_kpis(bins, pred, 2025).first()
    assert (r.total_properties, r.avg_assessed, r.avg_predicted, r.avg_change) == (5232, 61430, -25000, 86430)
    empty = D.overview_kpis(bins.limit(0), pred.limit(0), 2025).first()
    assert (empty.total_properties, empty.avg_assessed, empty.avg_predicted, empty.avg_change) == (0, None, None, None)


def test_year_coverage_skips_incomplete_years_and_picks_earliest_fullest(spark):
    bins = spark.createDataFrame([(2021, 0.0, 50000.0, 99), (2022, 0.0, 50000.0, 10), (2024, 0.0, 50000.0, 10),
                                  (None, 0.0, 50000.0, 500)], BINS)
    got = {r.tax_year: r.is_default for r in D.year_coverage(bins).collect()}
    assert got == {2022: True, 2024: False}


def test_city_buckets_regroup_by_lower_bound(spark):
    bins = spark.createDataFrame([(2024, 100000.0, 150000.0, 1), (2024, 150000.0, 200000.0, 2), (2024, 900000.0, 950000.0, 3),
                                  (2023, 0.0, 50000.0, 1)], BINS)
    got = {r.bucket: r.cnt for r in D.city_distribution(bins).collect()}
    assert got == {1: 1, 2: 2, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 3}
    assert D.city_distribution(bins.limit(0)).count() == 0


def test_value_bins_keep_zero_and_negative_values(spark):
    vals = spark.createDataFrame([(-1.0,), (0.0,), (None,)], "predicted_value double")
    got = {r.lower_bound: r.property_count for r in D.value_bins(vals).collect()}
    assert got == {-50000.0: 1, 0.0: 1}
