"""A price index from properties sold more than once.

Each pair of successive sales tells how prices moved between two years, free
of differences between properties. The yearly levels are the least-squares fit
to all pairs, which needs only their number and sum of log ratios per pair of
years: a table that grows with the years, not with the sales.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.functions.text import number, parse_date
from parcelworks.operators.properties import property_id, sold_residential


def dated_sales(records: DataFrame, since: str = "") -> DataFrame:
    """The residential sales that any record version tells of: one price, the highest, per property and date.

    ``since`` is the first year that counts.
    """
    sales = sold_residential(records, min_sale_year=since).select(
        property_id().alias("property_id"), parse_date("sale_date").alias("sold_on"), number("sale_price").alias("price")
    )
    return sales.where("property_id != '' and sold_on is not null").groupBy("property_id", "sold_on").agg(F.max("price").alias("price"))


def year_pairs(sales: DataFrame) -> DataFrame:
    """Number and summed log price ratio of successive sales, per pair of years."""
    by_date = Window.partitionBy("property_id").orderBy("sold_on")
    ratio = F.log(F.col("price") / F.lag("price").over(by_date))
    moves = sales.select(F.year(F.lag("sold_on").over(by_date)).alias("earlier"), F.year("sold_on").alias("later"), ratio.alias("ratio"))
    return moves.where("earlier != later").groupBy("earlier", "later").agg(F.count(F.lit(1)).alias("n"), F.sum("ratio").alias("ratios"))


def repeat_sales_index(sales: DataFrame) -> DataFrame:
    """Price level of each year, the latest being 100; NULL for years that no chain of pairs links to it."""
    moves = year_pairs(sales).collect()
    years = sorted({y for m in moves for y in (m.earlier, m.later)})
    at = {y: i for i, y in enumerate(years)}
    system, right, pairs = np.zeros((len(years), len(years))), np.zeros(len(years)), dict.fromkeys(years, 0)
    for m in moves:
        a, b = at[m.earlier], at[m.later]
        system[[a, b], [a, b]] += m.n
        system[[a, b], [b, a]] -= m.n
        right[b] += m.ratios
        right[a] -= m.ratios
        pairs[m.earlier] += m.n
        pairs[m.later] += m.n
    linked = {len(years) - 1} if years else set()
    while more := {int(j) for i in linked for j in np.flatnonzero(system[i])} - linked:
        linked |= more
    free = sorted(linked)[:-1]
    levels = dict(zip(free, np.linalg.solve(system[np.ix_(free, free)], right[free]))) | {len(years) - 1: 0.0}
    rows = [(y, pairs[y], float(100 * np.exp(levels[at[y]])) if at[y] in levels else None) for y in years]
    return sales.sparkSession.createDataFrame(rows, "sale_year bigint, pairs bigint, price_index double")
