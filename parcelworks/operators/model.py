"""The sale-price model: inputs, split, training, scoring, evaluation.

Ten features: log livable area and three ZIP census figures (numbers), and
six text codes treated as categories (bathrooms, interior condition, quality
grade, garage spaces, central air, ZIP). NULL numbers take the training mean;
each code has one 0/1 indicator per value seen, NULL and '' being one value.

The fit is exact least squares at every size. ZIP texts grow with the city
(nine digits name a few houses), so their indicators are never laid out as
columns: taking each ZIP's means off its rows removes them from the problem
without changing the fit (Frisch-Waugh-Lovell), and each ZIP's effect follows
from its means. Census figures are functions of the ZIP, so their deviations
vanish and the ZIP effects carry them. About 50 columns remain, reduced to one
triangular factor by a tall-skinny QR.

Only fixed-size summaries reach the driver: column means, the short code
lists and that factor. ZIP effects stay a distributed table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.functions.text import number, utc_timestamp
from parcelworks.operators.census import CENSUS_FEATURES, with_census
from parcelworks.sources.store import shared_folder
from parcelworks.functions.workers import ship_by_value

ship_by_value(__name__)

CATEGORY_FEATURES = ["number_of_bathrooms", "interior_condition", "quality_grade", "garage_spaces", "central_air", "zip_code"]
NUMERIC_FEATURES = ["log_livable_area", *CENSUS_FEATURES]
HOLDOUT_PERCENT = 20
MODEL_SCHEMA = "feature string, value string, fill double, scale double, coefficient double"


def model_inputs(records: DataFrame, census_zip: DataFrame, keep: tuple[Column, ...] = ()) -> DataFrame:
    """The ten model features of each record and the columns to ``keep``; census figures by exact ZIP text (left join)."""
    base = records.select(
        "property_id",
        F.log(number("total_livable_area")).alias("log_livable_area"),
        *CATEGORY_FEATURES,
        *keep,
    )
    kept = base.columns[2 + len(CATEGORY_FEATURES) :]
    joined = with_census(base, census_zip)
    return joined.select("property_id", "log_livable_area", *CATEGORY_FEATURES, *CENSUS_FEATURES, *kept)


def holdout_flag(key: Column, percent: int = HOLDOUT_PERCENT) -> Column:
    """Stable held-out flag from a hash of the key alone (independent of partitioning)."""
    return F.pmod(F.xxhash64(key), F.lit(100)) < percent


def split_inputs(population: DataFrame, percent: int = HOLDOUT_PERCENT) -> DataFrame:
    return population.select("property_id", holdout_flag(F.col("property_id"), percent).alias("is_holdout"))


def _qr_factor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Triangular factor of the stacked [X | y] rows of one partition."""
    r = None
    for batch in batches:
        if batch.empty:
            continue
        block = np.vstack(batch["row"].to_numpy())
        stacked = block if r is None else np.vstack([r, block])
        r = np.linalg.qr(stacked, mode="r")
    if r is not None:
        yield pd.DataFrame({"row": [row for row in r]})


def _fitted(beta: np.ndarray):
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if b.empty:
                continue
            w = np.vstack(b["w"].to_numpy())
            yield pd.DataFrame(
                {"property_id": b["property_id"], "sale_price": b["y"], "fitted_value": b["m_y"] + w @ beta}
            )

    return apply


class Term(NamedTuple):
    """One design column: a number, filled and scaled, or the indicator of one value of a code."""

    feature: str
    value: str | None
    fill: float
    scale: float

    def column(self) -> Column:
        if self.value is None:
            fill = F.lit(self.fill)
            return (F.coalesce(F.col(self.feature), fill) - fill) / F.lit(self.scale)
        return (F.coalesce(F.col(self.feature), F.lit("")) == F.lit(self.value)).cast("double")


def terms_of(rows: DataFrame) -> list[Term]:
    """Design columns of all features but the ZIP, from the values that ``rows`` hold."""
    codes = [c for c in CATEGORY_FEATURES if c != "zip_code"]
    stats = rows.agg(
        *[F.avg(c).alias(f"m_{c}") for c in NUMERIC_FEATURES],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in NUMERIC_FEATURES],
        *[F.sort_array(F.collect_set(F.coalesce(F.col(c), F.lit("")))).alias(f"l_{c}") for c in codes],
    ).first()
    numbers = [Term(c, None, stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 1.0) for c in NUMERIC_FEATURES]
    return numbers + [Term(c, level, 0.0, 1.0) for c in codes for level in stats[f"l_{c}"]]


def _design(rows: DataFrame, terms: list[Term], label: str) -> tuple[DataFrame, DataFrame]:
    """Design columns w0, w1, ... and label ``y`` of every row, and their means and row count per ZIP."""
    names = [f"w{i}" for i in range(len(terms))]
    design = rows.select(
        "property_id",
        F.coalesce(F.col("zip_code"), F.lit("")).alias("zip"),
        F.col(label).cast("double").alias("y"),
        *[t.column().alias(n) for t, n in zip(terms, names)],
    )
    means = design.groupBy("zip").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("m_y"), *[F.avg(n).alias(f"m_{n}") for n in names]
    )
    return design, means


def _within(design: DataFrame, means: DataFrame, width: int) -> DataFrame:
    """Deviations of every row from its ZIP's means: ``w`` of the design columns, ``dy`` of the label."""
    return design.join(means, "zip").select(
        "property_id",
        "y",
        "m_y",
        F.array(*[F.col(f"w{i}") - F.col(f"m_w{i}") for i in range(width)]).alias("w"),
        (F.col("y") - F.col("m_y")).alias("dy"),
    )


def _solve(within: DataFrame, width: int, rcond: float = 1e-9) -> np.ndarray:
    """Least-squares coefficients of ``dy`` on ``w``.

    Each partition reduces its rows to a triangular factor, factors merge in
    a small tree, and the driver solves the last one with a relative rank cut.
    """
    groups = max(1, int(math.sqrt(int(within.sparkSession.conf.get("spark.sql.shuffle.partitions")))))
    factors = within.select(F.concat("w", F.array("dy")).alias("row")).mapInPandas(_qr_factor, "row array<double>")
    merged = factors.repartition(groups).mapInPandas(_qr_factor, "row array<double>")
    final = [np.asarray(r["row"], dtype=float) for r in merged.repartition(1).mapInPandas(_qr_factor, "row array<double>").collect()]
    if not final:
        return np.zeros(width)
    r = np.vstack(final)
    return np.linalg.lstsq(r[:, :width], r[:, width], rcond=rcond)[0]


def _weighted(columns: list[Column], weights: list[float]) -> Column:
    """Sum of the columns times their weights, as one flat expression."""
    products = F.array(*[c * F.lit(float(w)) for c, w in zip(columns, weights)])
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def train_price_model(train: DataFrame, label: str = "sale_price") -> DataFrame:
    """The fitted model as a table of terms: encoding and coefficient of each design column and each ZIP.

    The intercept is the mean price at mean features, so a code or ZIP unseen
    in training contributes nothing, and the mean prediction over the
    training rows equals their mean price.
    """
    terms = terms_of(train)
    design, means = _design(train, terms, label)
    beta = _solve(_within(design, means, len(terms)), len(terms))
    level = F.col("m_y") - _weighted([F.col(f"m_w{i}") for i in range(len(terms))], list(beta))
    levels = means.select("zip", "n", level.alias("level"))
    intercept = levels.agg(F.try_divide(F.sum(F.col("level") * F.col("n")), F.sum("n"))).first()[0] or 0.0
    rows = [("intercept", None, 0.0, 1.0, intercept)] + [(*t, float(b)) for t, b in zip(terms, beta)]
    zips = levels.select(F.lit("zip_code").alias("feature"), F.col("zip").alias("value"), F.lit(0.0).alias("fill"),
                         F.lit(1.0).alias("scale"), (F.col("level") - F.lit(intercept)).alias("coefficient"))
    return train.sparkSession.createDataFrame(rows, MODEL_SCHEMA).unionByName(zips)


def predict(model: DataFrame, inputs: DataFrame) -> DataFrame:
    """``inputs`` with the model's ``prediction``."""
    fixed = model.where("feature <> 'zip_code'").collect()
    intercept = next(r.coefficient for r in fixed if r.feature == "intercept")
    terms = [r for r in fixed if r.feature != "intercept"]
    columns = [Term(r.feature, r.value, r.fill, r.scale).column() for r in terms]
    effects = model.where("feature = 'zip_code'").select(F.col("value").alias("_zip"), F.col("coefficient").alias("_effect"))
    known = inputs.join(effects, F.coalesce(inputs["zip_code"], F.lit("")) == F.col("_zip"), "left")
    price = F.lit(intercept) + _weighted(columns, [r.coefficient for r in terms]) + F.coalesce("_effect", F.lit(0.0))
    return known.withColumn("prediction", price).drop("_zip", "_effect")


def score(model: DataFrame, inputs: DataFrame, as_of: str | None = None) -> DataFrame:
    """Predicted value of every input row, unclamped, stamped with ``as_of`` (or now)."""
    stamp = utc_timestamp(as_of) if as_of else F.current_timestamp()
    return predict(model, inputs).select("property_id", F.col("prediction").alias("predicted_value"), stamp.alias("predicted_at"))


def least_squares_fit(rows: DataFrame, label: str = "sale_price") -> DataFrame:
    """Least-squares fitted values of ``label`` over the ten features (orthogonal projection).

    Each fitted value is its ZIP's mean plus the fit of the deviations from
    it, computed in Arrow batches.
    """
    terms = terms_of(rows)
    design, means = _design(rows, terms, label)
    shared_folder(rows.sparkSession)
    # Read twice (QR factors, then fitted values): checkpoint into the shared
    # folder so the inputs are not recomputed and survive executor loss.
    within = _within(design, means, len(terms)).checkpoint()
    beta = _solve(within, len(terms))
    return within.mapInPandas(_fitted(beta), "property_id string, sale_price double, fitted_value double")


def fit_metrics(scored: DataFrame, by: str) -> DataFrame:
    """rows, R² (1 - SSE/SST around the group mean) and mean absolute error per group."""
    y, p = F.col("y"), F.col("p")
    stats = scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((y - p) * (y - p)).alias("sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
        F.avg(F.abs(y - p)).alias("mean_abs_error"),
        F.min(y).alias("lo"),
        F.max(y).alias("hi"),
    )
    r2 = F.when((F.col("rows") >= 2) & (F.col("lo") != F.col("hi")), F.lit(1.0) - F.col("sse") / F.col("sst"))
    return stats.select(by, "rows", r2.alias("r2"), "mean_abs_error")


# --------------------------------------------------------------- screening

SCREEN_VARIABLES = ["age", "age_squared", "bedrooms", "rooms", "sale_price"]


def _digits(c: str) -> Column:
    text = F.trim(c)
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("double"))


def screening_columns(reference_year: int = 2026) -> list[Column]:
    """Candidate features left out of the model, as numbers (NULL when missing)."""
    yb = F.trim("year_built")
    year_ok = yb.rlike(r"^[0-9]{4}$") & (yb.try_cast("int") >= 1700) & (yb.try_cast("int") <= reference_year)
    age = F.when(year_ok, F.lit(reference_year) - yb.try_cast("int")).cast("double")
    return [age.alias("age"), (age * age).alias("age_squared"), _digits("number_of_bedrooms").alias("bedrooms"), _digits("number_of_rooms").alias("rooms")]


def screening_variables(records: DataFrame, reference_year: int = 2026) -> DataFrame:
    return records.select(*screening_columns(reference_year), number("sale_price").alias("sale_price"))


def pairwise_correlations(variables: DataFrame, names: list[str] = SCREEN_VARIABLES) -> DataFrame:
    """Pearson correlation of every unordered pair over rows where both are present, in one pass.

    Built from population covariance and variances, so a constant variable
    gives NULL rather than a division error.
    """
    pairs = [(a, b) for i, a in enumerate(sorted(names)) for b in sorted(names)[i + 1:]]
    aggs = []
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [
            F.count(F.when(both, 1)).alias(f"{a}|{b}|n"),
            F.covar_pop(xa, xb).alias(f"{a}|{b}|c"),
            F.var_pop(xa).alias(f"{a}|{b}|va"),
            F.var_pop(xb).alias(f"{a}|{b}|vb"),
        ]
    wide = variables.agg(*aggs)

    def cell(a: str, b: str) -> Column:
        n, c, va, vb = (F.col(f"`{a}|{b}|{k}`") for k in ("n", "c", "va", "vb"))
        ok = (n >= 2) & (va > 0) & (vb > 0)
        r = F.try_divide(c, F.sqrt(va * vb))
        return F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), n.alias("n"),
                        F.when(ok, r).alias("correlation"))

    return wide.select(F.explode(F.array(*[cell(a, b) for a, b in pairs])).alias("c")).select("c.*")


COMPARED_FEATURES = [*NUMERIC_FEATURES, "age", "age_squared", "bedrooms", "rooms", "bathrooms", "garages"]


def collinearity_inputs(records: DataFrame, census_zip: DataFrame) -> DataFrame:
    """The numeric features in the model and those left out of it, with the sale price."""
    counted = (_digits("number_of_bathrooms").alias("bathrooms"), _digits("garage_spaces").alias("garages"))
    inputs = model_inputs(records, census_zip, (*screening_columns(), *counted, number("sale_price").alias("sale_price")))
    return inputs.select(*COMPARED_FEATURES, "sale_price")


def _left_over(corr: np.ndarray, of: list[int], others: list[int]) -> np.ndarray:
    """Correlations of what a least-squares fit on ``others`` leaves of the variables ``of``."""
    known, cross = corr[np.ix_(others, others)], corr[np.ix_(others, of)]
    return corr[np.ix_(of, of)] - cross.T @ np.linalg.lstsq(known, cross, rcond=1e-11)[0]


def collinearity(rows: DataFrame, features: list[str] = COMPARED_FEATURES, label: str = "sale_price", least: float = 1e-9) -> DataFrame:
    """How far each feature repeats the others (``vif``), and its correlation with the label beyond them.

    Only rows with all features count. One pass gives the covariances; the
    rest is a matrix of their number. A feature that is constant, or that the
    others determine, has neither figure.
    """
    names = [*features, label]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    complete = rows.select(*[F.col(c).cast("double") for c in names]).dropna()
    varies = F.array(*[F.coalesce(F.min(c) < F.max(c), F.lit(False)) for c in names])
    sums = complete.agg(F.count(F.lit(1)), *[F.covar_pop(names[i], names[j]) for i, j in pairs], varies).first()
    cov = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, sums[1:-1]):
        cov[i, j] = cov[j, i] = value or 0.0
    varying = [i for i in range(len(names)) if sums[-1][i]]
    spread = np.sqrt(np.where(cov.diagonal() > 0, cov.diagonal(), 1))
    corr, y = cov / np.outer(spread, spread), len(features)
    out = []
    for i, name in enumerate(features):
        vif = partial = None
        if i in varying:
            left = _left_over(corr, [i, y], [j for j in varying if j not in (i, y)])
            if left[0, 0] >= least:
                vif = max(1.0, 1 / float(left[0, 0]))
                partial = float(left[0, 1] / np.sqrt(left[0, 0] * left[1, 1])) if y in varying and left[1, 1] >= least else None
        out.append((name, sums[0], vif, partial))
    return rows.sparkSession.createDataFrame(out, "feature string, n bigint, vif double, partial_correlation double")
