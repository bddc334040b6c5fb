import datetime as dt

import numpy as np

from parcelworks.operators.price_index import repeat_sales_index


def test_levels_are_the_least_squares_fit_of_all_pairs(spark):
    rnd = np.random.default_rng(3)
    sales = [(f"p{i}", dt.date(2015 + int(y), 5, 1), float(rnd.uniform(1e5, 3e5))) for i in range(60) for y in rnd.choice(6, rnd.integers(1, 4), replace=False)]
    sales += [("p0", dt.date(2015, 7, 1), 5e5), ("old", dt.date(1990, 1, 1), 1e5), ("old", dt.date(1992, 1, 1), 2e5)]
    by_property = {}
    for p, day, price in sorted(sales):
        by_property.setdefault(p, []).append((day.year, np.log(price)))
    pairs = [(a, b) for s in by_property.values() for a, b in zip(s, s[1:]) if a[0] != b[0]]
    years = sorted({y for pair in pairs for y, _ in pair})
    design = np.array([[(y == b[0]) - (y == a[0]) for y in years[2:-1]] for a, b in pairs if a[0] > 2000], float)
    levels, *_ = np.linalg.lstsq(design, np.array([b[1] - a[1] for a, b in pairs if a[0] > 2000]), rcond=None)
    found = repeat_sales_index(spark.createDataFrame(sales, "property_id string, sold_on date, price double")).orderBy("sale_year").collect()
    assert [r.sale_year for r in found] == years
    assert [r.pairs for r in found] == [sum(y in (a[0], b[0]) for a, b in pairs) for y in years]
    assert [r.price_index for r in found[:2]] == [None, None] and found[-1].price_index == 100
    assert np.allclose([r.price_index for r in found[2:-1]], 100 * np.exp(levels))
    assert repeat_sales_index(spark.createDataFrame([], "property_id string, sold_on date, price double")).count() == 0
