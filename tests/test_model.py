"""The price model: exact least squares against numpy, training laws, stable split, screening."""

import numpy as np
from pyspark.sql import functions as F

from parcelworks.operators import model as M
from parcelworks.operators import zip_effects as Z
from parcelworks.plans import jobs

INPUTS = ("property_id string, log_livable_area double, number_of_bathrooms string, interior_condition string, "
          "quality_grade string, garage_spaces string, central_air string, zip_code string, median_hh_incomeE double, "
          "pct_college_educated double, pct_labor_forceE double, sale_price double")


def _rows(n=300, seed=5):
    """Made-up model inputs whose census columns are functions of the ZIP (collinear on purpose)."""
    rnd = np.random.default_rng(seed)
    census = {"19101": (40000.0, 0.2, 0.6), "19102": (60000.0, 0.4, 0.7), "19103": (80000.0, 0.5, 0.5)}
    rows = []
    for i in range(n):
        z = rnd.choice(["19101", "19102", "19103", "191019999", ""])
        inc, col, lab = census.get(z, (None, None, None))
        area = None if i % 17 == 0 else float(np.log(rnd.uniform(500, 3000)))
        bath = rnd.choice(["1", "2", "", None])
        price = 50000 + 40000 * (area or 7) + (inc or 50000) * 0.5 + (20000 if bath == "2" else 0) + rnd.normal(0, 5000)
        rows.append((f"{i:09d}", area, bath, str(rnd.integers(1, 5)), rnd.choice(["A", "B", "C"]), "0",
                     rnd.choice(["Y", "N", ""]), z, inc, col, lab, float(price)))
    return rows


def _design(rows):
    cols = list(zip(*rows))
    names = INPUTS.split(", ")
    idx = {n.split()[0]: i for i, n in enumerate(names)}
    design = [np.ones(len(rows))]
    for c in M.NUMERIC_FEATURES:
        v = np.array([np.nan if x is None else x for x in cols[idx[c]]], dtype=float)
        design.append(np.where(np.isnan(v), np.nanmean(v) if not np.all(np.isnan(v)) else 0.0, v))
    for c in M.CATEGORY_FEATURES:
        v = ["" if x is None else x for x in cols[idx[c]]]
        for level in sorted(set(v)):
            design.append(np.array([1.0 if x == level else 0.0 for x in v]))
    return np.column_stack(design), np.array(cols[idx["sale_price"]], dtype=float)


def test_least_squares_fit_is_the_projection(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, INPUTS).repartition(5)
    got = {r.property_id: r.fitted_value for r in M.least_squares_fit(df).collect()}
    x, y = _design(rows)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    want = x @ beta
    assert max(abs(got[r[0]] - w) for r, w in zip(rows, want)) < 1e-6 * max(abs(y))


def test_training_keeps_mean_and_scores_unseen_categories(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, INPUTS)
    model = M.train_price_model(df)
    scored = M.score(model, df, "2026-01-01 00:00:00").join(df.select("property_id", "sale_price"), "property_id")
    mean_p, mean_y = scored.agg(F.avg("predicted_value"), F.avg("sale_price")).first()
    assert abs(mean_p - mean_y) / mean_y < 1e-3
    unseen = spark.createDataFrame([("x", None, "9", "9", "Z", "9", "Q", "00000", None, None, None, 0.0)], INPUTS)
    (p,) = M.score(model, unseen).collect()
    assert np.isfinite(p.predicted_value)


def test_trains_with_as_many_zip_texts_as_properties(spark):
    rows = spark.range(50_000).select(
        F.format_string("%09d", "id").alias("property_id"), (6 + F.rand(1)).alias("log_livable_area"),
        *[F.lit("1").alias(c) for c in M.CATEGORY_FEATURES[:-1]], F.format_string("19%07d", "id").alias("zip_code"),
        *[F.lit(0.5).alias(c) for c in M.CENSUS_FEATURES])
    rows = rows.withColumn("sale_price", 1000 * F.col("log_livable_area"))
    scored = M.score(M.train_price_model(rows), rows).join(rows, "property_id")
    mean_p, mean_y = scored.agg(F.avg("predicted_value"), F.avg("sale_price")).first()
    assert abs(mean_p - mean_y) / mean_y < 1e-3


def test_scoring_uses_the_model_that_training_stored(spark, data_root, monkeypatch):
    tables = str(data_root / "sf0.01")
    assert jobs.train_price_model(spark, tables).first().r2_holdout > 0
    monkeypatch.setattr(M, "train_price_model", None)
    assert jobs.score_properties(spark, tables).count() > 0


def test_training_frame_scans_the_records_once(spark, data_root):
    tables = str(data_root / "sf0.001")
    frame = jobs._training_frame(spark, tables, jobs.current_properties(spark, tables))
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2  # the property records and the census


def test_split_depends_on_the_id_alone(spark):
    ids = spark.range(5000).select(F.format_string("%09d", "id").alias("property_id"))
    a = {r.property_id: r.is_holdout for r in M.split_inputs(ids).collect()}
    b = {r.property_id: r.is_holdout for r in M.split_inputs(ids.repartition(7).orderBy(F.rand(1))).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.17 <= share <= 0.23


def test_pairwise_correlations_null_when_undefined(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0), (None, 1.0, 5.0)], "a double, b double, c double")
    got = {(r.feature_a, r.feature_b): (r.n, r.correlation) for r in M.pairwise_correlations(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")][0] == 3 and got[("a", "b")][1] > 0.98
    assert got[("a", "c")] == (3, None)
    assert got[("b", "c")] == (4, None)


def _ridge_without(rows, fold, folds):
    """The fold's predictions by a ridge fit on the other rows, with every ZIP and code laid out."""
    names = [n.split()[0] for n in INPUTS.split(", ")]
    table = [dict(zip(names, r)) for r in rows]
    fitted = [r for r, f in zip(table, folds) if f != fold]

    def columns(part):
        out = [np.ones(len(part))]
        for c in M.NUMERIC_FEATURES:
            known = [r[c] for r in fitted if r[c] is not None]
            mean = np.mean(known) if known else 0.0
            spread = np.std([mean if r[c] is None else r[c] for r in fitted])
            out.append(np.array([0.0 if spread == 0 or r[c] is None else (r[c] - mean) / spread for r in part]))
        for c in M.CATEGORY_FEATURES:
            out += [np.array([float((r[c] or "") == level) for r in part]) for level in sorted({r[c] or "" for r in fitted})]
        return np.column_stack(out)

    x, y = columns(fitted), np.array([r["sale_price"] for r in fitted])
    beta = np.linalg.solve(x.T @ x + np.diag([0.0] + [1.0] * (x.shape[1] - 1)), x.T @ y)
    return columns([r for r, f in zip(table, folds) if f == fold]) @ beta


def test_cross_validation_equals_separate_ridge_fits(spark):
    rows = [(r[0][:-1] + "x", *r[1:]) if i % 40 == 0 else r for i, r in enumerate(_rows())]
    folds = [int(r[0][-1]) % 5 if r[0][-1].isdigit() else 0 for r in rows]
    got = {(r.property_id, r.fold): r.predicted_value for r in Z.cross_validate(spark.createDataFrame(rows, INPUTS).repartition(3)).collect()}
    assert len(got) == len(rows)
    for fold in range(5):
        ids = [r[0] for r, f in zip(rows, folds) if f == fold]
        assert np.allclose([got[i, fold] for i in ids], _ridge_without(rows, fold, folds), rtol=1e-7)
    alone = spark.createDataFrame([r for r, f in zip(rows, folds) if f == 2], INPUTS)
    assert {r.predicted_value for r in Z.cross_validate(alone).collect()} == {None}


def test_pooled_effects_are_the_most_likely(spark):
    rnd = np.random.default_rng(4)
    zips = [f"191{i:02d}" for i in range(40) for _ in range(1 + i % 9)]
    shift = {z: rnd.normal(0, 30000) for z in sorted(set(zips))}
    rows = []
    for i, z in enumerate(zips):
        area = float(rnd.normal(7, 0.4))
        rows.append((f"{i:09d}", area, "1", "1", "A", "0", "Y", z, 1.0, None, 0.5, float(1e5 + 4e4 * area + shift[z] + rnd.normal(0, 15000))))
    model, effects = Z.fit_pooled(spark.createDataFrame(rows, INPUTS))
    found = {r.zip_code: r for r in effects.collect()}
    x, y = np.column_stack([np.ones(len(rows)), [r[1] for r in rows]]), np.array([r[-1] for r in rows])
    same = np.array([[a == b for a in zips] for b in zips], float)

    def cost(ratio):
        weight = np.linalg.inv(np.eye(len(y)) + ratio * same)
        beta = np.linalg.solve(x.T @ weight @ x, x.T @ weight @ y)
        left = y - x @ beta
        return len(y) * np.log(left @ weight @ left) + np.linalg.slogdet(np.eye(len(y)) + ratio * same)[1], left

    ratios = {r.pooled_effect / ((r.own_effect - r.pooled_effect) * r.sales) for r in found.values()}
    ratio = np.mean(list(ratios))
    assert max(ratios) - min(ratios) < 1e-6 * ratio
    assert cost(ratio)[0] <= min(cost(ratio * 0.999)[0], cost(ratio * 1.001)[0])
    left = cost(ratio)[1]
    for z, r in found.items():
        own = np.mean([e for e, code in zip(left, zips) if code == z])
        assert abs(r.own_effect - own) < 1e-3 and abs(r.pooled_effect) <= abs(r.own_effect)
    scored = M.predict(model, spark.createDataFrame(rows, INPUTS)).select("property_id", "zip_code", "prediction").collect()
    assert all(abs(r.prediction - (y[int(r.property_id)] - left[int(r.property_id)]) - found[r.zip_code].pooled_effect) < 1e-3 for r in scored)


def test_collinearity_equals_separate_fits(spark):
    rnd = np.random.default_rng(6)
    n = 200
    a, b = rnd.normal(size=n), rnd.normal(size=n)
    data = {"a": a, "b": b, "c": a + 0.3 * b + 0.1 * rnd.normal(size=n), "same": 1 + 2 * b, "flat": np.full(n, 3.3), "y": a + rnd.normal(size=n)}
    rows = [tuple(map(float, r)) for r in zip(*data.values())] + [(None, 1.0, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in data))
    found = {r.feature: r for r in M.collinearity(df, ["a", "b", "c", "same", "flat"], "y").collect()}
    assert all(r.n == n for r in found.values())
    assert [found[c].vif for c in ("b", "same", "flat")] == [None] * 3 == [found[c].partial_correlation for c in ("b", "same", "flat")]
    for name, others in (("a", "bc"), ("c", "ab")):
        x = np.column_stack([np.ones(n), *[data[c] for c in others]])
        left = [v - x @ np.linalg.lstsq(x, v, rcond=None)[0] for v in (data[name], data["y"])]
        assert np.isclose(found[name].vif, np.var(data[name]) / np.var(left[0]))
        assert np.isclose(found[name].partial_correlation, np.corrcoef(*left)[0, 1])


def test_fit_metrics_equal_numpy(spark):
    rnd = np.random.default_rng(8)
    rows = [(side, float(rnd.normal(2e5, 5e4)), float(rnd.normal(2e5, 3e4))) for side in ("train", "holdout") for _ in range(40)] + [("one", 1.0, 2.0), ("flat", 3.0, 1.0), ("flat", 3.0, 2.0)]
    found = {r.side: r for r in M.fit_metrics(spark.createDataFrame(rows, "side string, y double, p double"), "side").collect()}
    assert found["one"].r2 is None and found["flat"].r2 is None and found["flat"].mean_abs_error == 1.5
    for side in ("train", "holdout"):
        y, p = (np.array([r[i] for r in rows if r[0] == side]) for i in (1, 2))
        assert found[side].rows == 40 and np.isclose(found[side].mean_abs_error, np.abs(y - p).mean())
        assert np.isclose(found[side].r2, 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum())
