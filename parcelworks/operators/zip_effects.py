"""Price models that shrink the effects of ZIPs with few sales, from sums over the sales.

ZIPs are many and most have few sales, so they are never laid out as columns.
Both models below leave a quadratic form per ZIP once its effect is solved
for, which needs only the ZIP's row count and sums. One pass over the sales
gives these sums and one small matrix of cross products; every fit after that
reads the sums, not the sales.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.functions.workers import ship_by_value
from parcelworks.operators.model import MODEL_SCHEMA, NUMERIC_FEATURES, terms_of
from parcelworks.sources.store import shared_folder

ship_by_value(__name__)

FOLDS = 5


def _cross_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum of each part's rows times themselves."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, rows in batch.groupby("part")["row"]:
            block = np.vstack(rows.to_numpy())
            sums[part] = sums.get(part, 0) + block.T @ block
    if sums:
        yield pd.DataFrame({"part": list(sums), "sums": [m.ravel() for m in sums.values()]})


def _added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, values in zip(batch["part"], batch["sums"]):
            sums[part] = sums.get(part, 0) + values
    if sums:
        yield pd.DataFrame({"part": list(sums), "sums": list(sums.values())})


def cross_products(rows: DataFrame) -> dict[int, np.ndarray]:
    """The matrix of cross products of ``row`` for each ``part``, added up in a small tree."""
    schema = "part long, sums array<double>"
    groups = max(1, math.isqrt(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    added = rows.select(F.col("part").cast("long"), "row").mapInPandas(_cross_products, schema).repartition(groups).mapInPandas(_added, schema)
    out: dict[int, np.ndarray] = {}
    for r in added.toLocalIterator():
        values = np.array(r["sums"])
        side = math.isqrt(len(values))
        out[r["part"]] = out.get(r["part"], 0) + values.reshape(side, side)
    return out


def _sums(rows: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Sums of the array ``row`` per key, as an array again."""
    summed = rows.groupBy(*keys).agg(*[F.sum(F.col("row")[i]).alias(f"s{i}") for i in range(width)])
    return summed.select(*keys, F.array(*[f"s{i}" for i in range(width)]).alias("row"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _zip() -> Column:
    return F.coalesce(F.col("zip_code"), F.lit("")).alias("zip")


# ------------------------------------------------------------ cross-validation


def fold_of(key: Column) -> Column:
    """The last character as a digit, modulo ``FOLDS``; 0 if it is none."""
    last = F.substring(key, -1, 1)
    return F.when(last.rlike("^[0-9]$"), last.try_cast("int") % FOLDS).otherwise(0)


def _rescaled(products: np.ndarray) -> np.ndarray:
    """Columns to standardised features: numbers by the mean and deviation of the rows summed here, the rest as they are.

    Columns are 1, then a value (0 if missing) and a flag (0 if missing) for each number, then the rest.
    """
    k, size = len(NUMERIC_FEATURES), len(products)
    change = np.zeros((size, size - k))
    change[0, 0] = 1
    for i in range(k):
        value, flag = 1 + i, 1 + k + i
        present = products[0, flag]
        mean = products[0, value] / present if present else 0.0
        spread = (products[value, value] - mean * mean * present) / products[0, 0]
        if spread > 1e-12:
            change[value, 1 + i], change[flag, 1 + i] = 1 / math.sqrt(spread), -mean / math.sqrt(spread)
    change[1 + 2 * k :, 1 + k :] = np.eye(size - 1 - 2 * k)
    return change


def cross_validate(rows: DataFrame, label: str = "sale_price") -> DataFrame:
    """Every row's price as predicted by a ridge model (penalty 1) fitted without the row's fold.

    The sums of the other folds are the total less the own ones.
    """
    shared_folder(rows.sparkSession)
    terms = terms_of(rows)
    flags = [F.col(c).isNotNull().cast("double") for c in NUMERIC_FEATURES]
    numbers, codes = terms[: len(NUMERIC_FEATURES)], terms[len(NUMERIC_FEATURES) :]
    price = F.col(label).cast("double")
    row = F.array(F.lit(1.0), *[t.column() for t in numbers], *flags, *[t.column() for t in codes], price)
    width = 2 + 2 * len(numbers) + len(codes)
    design = rows.select("property_id", fold_of(F.col("property_id")).alias("fold"), _zip(), price.alias("sale_price"), row.alias("row")).checkpoint()

    own = cross_products(design.withColumn("part", F.col("fold")))
    every_fold = F.array(*[F.lit(i) for i in range(FOLDS)])
    per_zip = _sums(design, ["zip", "fold"], width).withColumn("fold", F.explode(F.array_except(every_fold, F.array("fold"))))
    others = _sums(per_zip, ["zip", "fold"], width).checkpoint()
    shrunk = F.transform("row", lambda x: x / F.sqrt(F.col("row")[0] + 1))
    of_zips = cross_products(others.select(F.col("fold").alias("part"), shrunk.alias("row")))

    coefficients = []
    for fold in range(FOLDS):
        products = sum((m for part, m in own.items() if part != fold), np.zeros((width, width)))
        if not products[0, 0]:
            coefficients.append(None)
            continue
        change = _rescaled(products)
        system = change.T @ (products - of_zips[fold]) @ change
        penalty = np.diag([0.0] + [1.0] * (len(system) - 2))
        beta = np.linalg.solve(system[:-1, :-1] + penalty, system[:-1, -1])
        coefficients.append((change[:, :-1] @ beta).tolist())
    weights = F.array(*[F.array(*map(F.lit, c)) if c else F.lit(None).cast("array<double>") for c in coefficients])[F.col("fold")]
    effect = (F.col("row")[width - 1] - _dot(F.col("row"), weights)) / (F.col("row")[0] + 1)
    effects = others.select("zip", "fold", effect.alias("effect"))
    value = _dot(F.col("row"), weights) + F.coalesce("effect", F.lit(0.0))
    return design.join(effects, ["zip", "fold"], "left").select("property_id", "fold", "sale_price", value.alias("predicted_value"))


# -------------------------------------------------------------- pooled effects


def _most_likely(total: np.ndarray, by_size: dict[int, tuple[int, np.ndarray]]) -> tuple[float, np.ndarray]:
    """The ratio of ZIP variance to error variance of highest likelihood, and the coefficients at that ratio."""
    rows = total[0, 0]
    sizes = np.array(list(by_size), float)
    zips, products = np.array([n for n, _ in by_size.values()], float), np.stack([m for _, m in by_size.values()])

    def fit(ratio: float) -> tuple[float, np.ndarray]:
        system = total - np.tensordot(ratio / (1 + sizes * ratio), products, 1)
        beta = np.linalg.lstsq(system[:-1, :-1], system[:-1, -1], rcond=1e-10)[0]
        squares = max(system[-1, -1] - beta @ system[:-1, -1], 1e-300)
        return rows * math.log(squares / rows) + float(zips @ np.log1p(sizes * ratio)), beta

    grid = np.linspace(-18, 12, 61)
    costs = [fit(math.exp(x))[0] for x in grid]
    at = int(np.argmin(costs))
    low, high = grid[max(at - 1, 0)], grid[min(at + 1, len(grid) - 1)]
    golden = (math.sqrt(5) - 1) / 2
    while high - low > 1e-9:
        a, b = high - golden * (high - low), low + golden * (high - low)
        low, high = (low, b) if fit(math.exp(a))[0] <= fit(math.exp(b))[0] else (a, high)
    ratio = math.exp((low + high) / 2)
    return (ratio, fit(ratio)[1]) if fit(ratio)[0] < fit(0.0)[0] else (0.0, fit(0.0)[1])


def fit_pooled(rows: DataFrame, label: str = "sale_price") -> tuple[DataFrame, DataFrame]:
    """The price model with ZIP effects drawn from one normal distribution, by maximum likelihood.

    Returns the table of terms, which ``model.predict`` takes, and each ZIP's
    ``sales``, ``own_effect`` and ``pooled_effect``. ZIPs with equally many
    sales are summed into one matrix for the search over variances; sales
    adding up to N allow fewer than sqrt(2 N) different counts.
    """
    shared_folder(rows.sparkSession)
    terms = terms_of(rows)
    width = 2 + len(terms)
    row = F.array(F.lit(1.0), *[t.column() for t in terms], F.col(label).cast("double"))
    design = rows.select(_zip(), row.alias("row"))
    zips = _sums(design, ["zip"], width).withColumn("sales", F.col("row")[0].cast("long")).checkpoint()
    total = cross_products(design.withColumn("part", F.lit(0))).get(0)
    counts = {r.sales: r["count"] for r in zips.groupBy("sales").count().collect()}
    by_size = cross_products(zips.withColumn("part", F.col("sales")))
    ratio, beta = _most_likely(total, {n: (counts[n], m) for n, m in by_size.items()}) if counts else (0.0, np.zeros(width - 1))

    fixed = _dot(F.col("row"), F.array(*[F.lit(float(b)) for b in beta], F.lit(0.0)))
    own = (F.col("row")[width - 1] - fixed) / F.col("sales")
    share = F.col("sales") * ratio / (F.col("sales") * ratio + 1)
    effects = zips.select(F.col("zip").alias("zip_code"), "sales", own.alias("own_effect"), (own * share).alias("pooled_effect"))
    named = [("intercept", None, 0.0, 1.0, float(beta[0]))] + [(*t, float(b)) for t, b in zip(terms, beta[1:])]
    of_zips = effects.select(F.lit("zip_code").alias("feature"), F.col("zip_code").alias("value"), F.lit(0.0).alias("fill"), F.lit(1.0).alias("scale"),
                             F.col("pooled_effect").alias("coefficient"))
    return rows.sparkSession.createDataFrame(named, MODEL_SCHEMA).unionByName(of_zips), effects
