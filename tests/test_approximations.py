"""Approximate statistics stay within their stated error of the exact ones."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import ceil

from pyspark.sql import functions as F

from parcelworks.functions.text import number
from parcelworks.operators.assessments import valid_values
from parcelworks.plans import jobs
from parcelworks.sources.tables import read_table


def grouped(rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def close_in_rank(values, share, found):
    """Whether ``found`` stands within 1 % of the rows, or one row, of the exact rank."""
    rank, slack = ceil(share * len(values)), max(1, 0.01 * len(values))
    first, last = bisect_left(values, found) + 1, bisect_right(values, found)
    return first <= last and first - slack <= rank <= last + slack


def test_value_quantiles_by_year(spark, sf001):
    exact = grouped(valid_values(read_table(spark, sf001, "assessment_rows")).select("tax_year", "v").collect())
    found = {r.tax_year: r for r in jobs.approx_value_quantiles_by_year(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    for year, values in exact.items():
        assert found[year]["rows"] == len(values)
        assert all(close_in_rank(values, q / 100, found[year][f"p{q}"]) for q in (10, 25, 50, 75, 90))


def test_median_value_by_zip(spark, sf001):
    current = jobs.current_properties(spark, sf001).select(F.trim("zip_code"), number("market_value").alias("v"))
    exact = grouped(current.where("v > 0").collect())
    found = {r.zip_code: r for r in jobs.approx_zip_median_values(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    for code, values in exact.items():
        assert found[code].properties == len(values) and close_in_rank(values, 0.5, found[code].median_value)


def test_distinct_properties_by_bin(spark, sf001):
    rows = valid_values(read_table(spark, sf001, "assessment_rows")).select("tax_year", "v", "property_id").collect()
    exact = defaultdict(set)
    for r in rows:
        exact[r.tax_year, r.v // 50_000 * 50_000].add(r.property_id or "")
    found = {(r.tax_year, r.lower_bound): r.properties for r in jobs.approx_distinct_properties_by_bin(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - len(ids)) <= max(2, 0.05 * len(ids)) for k, ids in exact.items())
