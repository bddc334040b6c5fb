"""Nearest sales against a comparison of every pair, with towers, remote places and ties."""

import random

import pytest

from parcelworks.operators.nearest import nearest_sales

POINTS = "property_id string, x double, y double"
SALES = POINTS + ", sale_price double, sale_date string"


def _brute(subjects, sales, k=5):
    out = {}
    for pid, x, y in subjects:
        near = sorted((((x - s[1]) ** 2 + (y - s[2]) ** 2) ** 0.5, s[0]) for s in sales if s[0] != pid)
        out.update({(pid, i + 1): (s, d) for i, (d, s) in enumerate(near[:k])})
    return out


@pytest.mark.parametrize("sold", [300, 4, 0])
def test_nearest_sales_match_every_pair_compared(spark, sold):
    rnd = random.Random(4)
    points = [(f"{i:04d}", rnd.gauss(2.7e6, 900), rnd.gauss(2.4e5, 900)) for i in range(250)]
    points += [(f"{i:04d}", 2.7e6, 2.4e5) for i in range(250, 320)]  # a tower
    points += [(f"{i:04d}", 2.71e6 + 100 * (i % 8), 2.4e5 + 100 * (i // 8)) for i in range(320, 384)]  # equal distances
    points += [("0900", 0.0, 0.0), ("0901", 3.1e6, -5.0)]
    sales = [(*p, 1000.0, "2024-01-01") for p in rnd.sample(points, sold)]
    found = nearest_sales(spark.createDataFrame(points, POINTS), spark.createDataFrame(sales, SALES)).collect()
    got = {(r.property_id, r.sale_rank): (r.sale_property_id, r.distance_ft) for r in found}
    want = _brute(points, sales)
    assert len(found) == len(got) and got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1]) for k in want)


def test_compared_pairs_are_not_sorted_or_shuffled(spark):
    points = spark.createDataFrame([(f"{i:04d}", float(i % 20), float(i // 20)) for i in range(400)], POINTS)
    sales = points.selectExpr("*", "1000.0D as sale_price", "'2024-01-01' as sale_date")
    plan = nearest_sales(points, sales)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "distance_ft" in line and ("Window" in line or "Sort " in line)]
