"""Regression reports built on the IRLS fitter: linear and logistic models,
model comparison and selection, scoring, diagnostics and smoothers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.dist import chi2_sf, exp_or_inf, nan_to_none, norm_ppf, t_ppf
from cohortkit.operators.describe import with_total
from cohortkit.operators.glm import (
    INTERCEPT,
    cached_design,
    Z975,
    ModelSpec,
    coefficient_rows,
    fit_many,
    linear_predictor,
    logistic,
    separated,
)
from cohortkit.operators.ranks import cumulative_by_value

CHI2_1_95 = 3.841459


def _df(spark, rows, schema):
    return spark.createDataFrame([tuple(nan_to_none(v) if isinstance(v, float) else v for v in r) for r in rows],
                                 schema)


# --- linear regression ------------------------------------------------------

def linear_fit(df: DataFrame, y: str, xs: Sequence[str]):
    spec = ModelSpec([INTERCEPT, *xs])
    fit = fit_many(df, y, [spec], "gaussian")[0]
    null = fit_many(df, y, [ModelSpec([INTERCEPT], mask=list(xs))], "gaussian")[0]
    return fit, null


def linear_regression_report(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """Coefficients with t tests and Wald intervals; n, RSS, TSS, R^2 and AIC on every row."""
    fit, null = linear_fit(df, y, xs)
    n, p = fit.n, len(fit.spec.cols)
    dev, tss = fit.deviance, null.deviance
    r2 = 1 - dev / tss if tss else None
    aic = n * math.log(2 * math.pi * dev / n) + n + 2 * (p + 1) if n and dev > 0 else None
    rows = [(t, est, se, st, pv, est - Z975 * se, est + Z975 * se, n, dev, tss, r2, aic)
            for t, est, se, st, pv in coefficient_rows(fit, "t", n - p)]
    return _df(df.sparkSession, rows, "term string, estimate double, se double, t double, p double, ci_lo double, "
               "ci_hi double, n bigint, deviance double, null_deviance double, r2 double, aic double")


def fitted_rows(df: DataFrame, y: str, xs: Sequence[str], key: str = "patid") -> DataFrame:
    """Actual, fitted and response residual per used row."""
    fit, _ = linear_fit(df, y, xs)
    used = df.filter(F.col(y).isNotNull())
    for x in xs:
        used = used.filter(F.col(x).isNotNull())
    pred = linear_predictor(fit.spec.cols, fit.beta)
    return used.select(key, F.col(y).cast("double").alias("actual"), pred.alias("predicted"),
                       (F.col(y).cast("double") - pred).alias("residual"))


def _normal_quantile_udf():
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("double")
    def qnorm(p: pd.Series) -> pd.Series:
        return p.map(norm_ppf)

    return qnorm


def qq_points(residuals: DataFrame, value: str = "residual") -> DataFrame:
    """Normal Q-Q points: i-th smallest value against the normal quantile of (i - a)/(n + 1 - 2a).

    Positions come from cumulative counts per distinct value (no global
    ordered window); the normal quantile is an Arrow-batched pandas UDF.
    """
    v = residuals.select(F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    stats = v.agg(F.count(F.lit(1)).alias("n"),
                  F.percentile("v", F.array(F.lit(0.25), F.lit(0.75))).alias("q")).first()
    n = stats["n"]
    schema = "i bigint, theoretical double, sample double, slope double, intercept double"
    if not n:
        return _df(residuals.sparkSession, [], schema)
    a = 3.0 / 8.0 if n <= 10 else 0.5
    z1, z3 = norm_ppf(0.25), norm_ppf(0.75)
    q1, q3 = stats["q"]
    slope = (q3 - q1) / (z3 - z1)
    intercept = q1 - slope * z1
    cum = cumulative_by_value(v, "v")
    pos = cum.select("v", F.explode(F.sequence(F.col("n_below") + 1, F.col("n_below") + F.col("n"))).alias("i"))
    p = (F.col("i") - F.lit(a)) / F.lit(n + 1 - 2 * a)
    qnorm = _normal_quantile_udf()
    return pos.select(F.col("i").cast("bigint").alias("i"), qnorm(p).alias("theoretical"), F.col("v").alias("sample"),
                      F.lit(slope).alias("slope"), F.lit(intercept).alias("intercept"))


def loo_linear(df: DataFrame, y: str, xs: Sequence[str], key: str = "patid") -> DataFrame:
    """Leverages and leave-one-out residuals e_i / (1 - h_i) of the linear fit, with PRESS / n."""
    fit, _ = linear_fit(df, y, xs)
    xtx_inv = fit.cov / fit.dispersion
    cols = fit.spec.cols
    used = df.filter(F.col(y).isNotNull())
    for x in xs:
        used = used.filter(F.col(x).isNotNull())
    xcols = [F.lit(1.0) if c == INTERCEPT else F.col(c).cast("double") for c in cols]
    h = F.lit(0.0)
    for a in range(len(cols)):
        for b in range(len(cols)):
            h = h + xcols[a] * xcols[b] * F.lit(float(xtx_inv[a, b]))
    res = F.col(y).cast("double") - linear_predictor(cols, fit.beta)
    rows = used.select(key, h.alias("leverage"), (res / (F.lit(1.0) - h)).alias("loo_residual"))
    press = rows.agg(F.avg(F.col("loo_residual") * F.col("loo_residual")).alias("press_mse"))
    return with_total(rows, press)


def trend_band(df: DataFrame, y: str, x: str, points: int = 80) -> DataFrame:
    """Fitted line with a 95 % confidence band at equally spaced x."""
    fit, _ = linear_fit(df, y, [x])
    used = df.filter(F.col(y).isNotNull() & F.col(x).isNotNull())
    s = used.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.avg(x).alias("mx"),
                 F.var_samp(F.col(x).cast("double")).alias("vx"), F.count(F.lit(1)).alias("n")).first()
    n = s["n"]
    schema = "point int, x double, fit double, lo double, hi double"
    if n is None or n < 3:
        return _df(df.sparkSession, [], schema)
    sxx = s["vx"] * (n - 1)
    s2 = fit.deviance / (n - 2)
    q = t_ppf(0.975, n - 2)
    b0, b1 = fit.beta
    rows = []
    for i in range(points):
        xv = float(s["lo"]) + (float(s["hi"]) - float(s["lo"])) * i / (points - 1)
        f = b0 + b1 * xv
        se = math.sqrt(s2 * (1 / n + (xv - s["mx"]) ** 2 / sxx)) if sxx > 0 else math.nan
        rows.append((i, xv, f, f - q * se, f + q * se))
    return _df(df.sparkSession, rows, schema)


def loess_curve(df: DataFrame, y: str, x: str, points: int = 80, span: float = 0.75) -> DataFrame:
    """Local quadratic regression (tricube weights) at an equally spaced grid.

    Rows are first reduced to distinct x with count and sum of y; each grid
    point then sees the distinct x values (window per grid point ordered by
    distance) to find its neighbourhood radius, and the weighted sums of the
    local quadratic fit are one grouped aggregation.
    """
    spark = df.sparkSession
    used = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    cells = used.groupBy("x").agg(F.count(F.lit(1)).alias("c"), F.sum("y").alias("sy"))
    s = cells.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.sum("c").alias("n")).first()
    schema = "point int, x double, fit double"
    if not s["n"]:
        return _df(spark, [], schema)
    n = s["n"]
    q = math.ceil(span * n)
    lo, hi = float(s["lo"]), float(s["hi"])
    # Every distinct x meets each of the ``points`` grid values: a fixed fan-out per distinct x.
    grid = F.array(*[F.struct(F.lit(i).alias("point"), F.lit(lo + (hi - lo) * i / (points - 1)).alias("g"))
                     for i in range(points)])
    pairs = cells.select("x", "c", "sy", F.explode(grid).alias("gp")).select("x", "c", "sy", "gp.point", "gp.g")
    d = F.abs(F.col("x") - F.col("g"))
    pairs = pairs.withColumn("d", d)
    w = Window.partitionBy("point").orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pairs = pairs.withColumn("cum", F.sum("c").over(w))
    dmax = pairs.filter(F.col("cum") >= q).groupBy("point").agg(F.min("d").alias("dmax"))
    j = pairs.join(dmax, "point")
    u = F.col("d") / F.col("dmax")
    wt = F.when(F.col("d") < F.col("dmax"), F.pow(F.lit(1.0) - F.pow(u, 3), 3)).otherwise(F.lit(0.0))
    t = F.col("x") - F.col("g")
    sums = j.groupBy("point", "g").agg(
        *[F.sum(wt * F.col("c") * F.pow(t, k)).alias(f"s{k}") for k in range(5)],
        *[F.sum(wt * F.col("sy") * F.pow(t, k)).alias(f"r{k}") for k in range(3)]).collect()
    rows = []
    for r in sorted(sums, key=lambda r: r["point"]):
        a = np.array([[r["s0"], r["s1"], r["s2"]], [r["s1"], r["s2"], r["s3"]], [r["s2"], r["s3"], r["s4"]]])
        b = np.array([r["r0"], r["r1"], r["r2"]])
        try:
            fitv = float(np.linalg.solve(a, b)[0])
        except np.linalg.LinAlgError:
            fitv = float(np.linalg.lstsq(a, b, rcond=None)[0][0])
        rows.append((r["point"], r["g"], fitv))
    return _df(spark, rows, schema)


# --- logistic regression ----------------------------------------------------

def logistic_report(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """Unpenalised logistic fit on complete rows: Wald z, p, odds ratios and intervals."""
    cols = [INTERCEPT, *xs]
    fit, null = fit_many(df, y, [ModelSpec(cols), ModelSpec([INTERCEPT], mask=list(xs))], "binomial")
    sep = separated(fit)
    rows = []
    for t, est, se, z, p in coefficient_rows(fit):
        if sep:
            rows.append((t, None, None, None, None, None, None, None, fit.n, fit.deviance, null.deviance,
                         fit.deviance + 2 * len(cols)))
        else:
            rows.append((t, est, se, z, p, exp_or_inf(est), exp_or_inf(est - Z975 * se), exp_or_inf(est + Z975 * se),
                         fit.n, fit.deviance, null.deviance, fit.deviance + 2 * len(cols)))
    return _df(df.sparkSession, rows, "term string, estimate double, se double, z double, p double, "
               "odds_ratio double, or_lo double, or_hi double, n bigint, deviance double, null_deviance double, "
               "aic double")


def profile_ci(df: DataFrame, y: str, xs: Sequence[str], level_chi2: float = CHI2_1_95,
               grid: int = 16, rounds: int = 3) -> DataFrame:
    """Profile-likelihood intervals: {b : dev(b) - dev_hat <= chi2_1}.

    Candidate values of each coefficient are fitted together -- the
    coefficient held fixed as an offset, the others refitted from the full
    fit -- for every term and both sides in one multi-model IRLS.  A coarse
    grid brackets each crossing, finer grids narrow the bracket, and the
    limit is interpolated linearly inside it.
    """
    cols = [INTERCEPT, *xs]
    with cached_design(df, [y, *xs]) as design:
        full = fit_many(design, y, [ModelSpec(cols)], "binomial")[0]
        if separated(full):  # no finite maximum, so nothing bounds it
            return _df(df.sparkSession, [(t, None, None, None) for t in cols], "term string, estimate double, lo double, hi double")
        dev0 = full.deviance
        est = {t: float(b) for t, b in zip(cols, full.beta)}
        se = {t: math.sqrt(full.cov[j, j]) for j, t in enumerate(cols)}

        def profile(points):
            specs = []
            for term, v in points:
                others = [c for c in cols if c != term]
                specs.append(ModelSpec(others, fixed={term: v}, mask=list(cols),
                                       start=[est[c] for c in others]))
            return [f.deviance - dev0 for f in fit_many(design, y, specs, "binomial")] if specs else []

        keys = [(t, side) for t in cols for side in (-1, 1)]
        coarse = {k: [est[k[0]] + k[1] * se[k[0]] * m for m in np.linspace(0.25, 8, grid)] for k in keys}
        flat = [(k, v) for k in keys for v in coarse[k]]
        devs = profile([(k[0], v) for k, v in flat])
        bracket = {}
        for k in keys:
            inner, d_in, outer, d_out = est[k[0]], 0.0, None, None
            for (kk, v), dv in zip(flat, devs):
                if kk != k:
                    continue
                if dv > level_chi2:
                    outer, d_out = v, dv
                    break
                inner, d_in = v, dv
            if outer is not None:
                bracket[k] = (inner, d_in, outer, d_out)
        # Farther limits: double the distance until the deviance crosses the level or stops rising.
        reach, last = 8.0, {k: dv for (k, _), dv in zip(flat, devs) if k not in bracket}
        while last:
            reach *= 2
            far = [(k, est[k[0]] + k[1] * se[k[0]] * reach) for k in last]
            for (k, v), dv in zip(far, profile([(k[0], v) for k, v in far])):
                if dv > level_chi2:
                    bracket[k] = (est[k[0]] + k[1] * se[k[0]] * reach / 2, last[k], v, dv)
                if dv > level_chi2 or not dv > last[k] + 1e-6:
                    del last[k]
                else:
                    last[k] = dv
        for _ in range(rounds):
            pts = [(k, v) for k, (a, _, b, _) in bracket.items() for v in np.linspace(a, b, 6)[1:-1]]
            dv = profile([(k[0], v) for k, v in pts])
            for k in list(bracket):
                a, da, b, db = bracket[k]
                for (kk, v), d in zip(pts, dv):
                    if kk != k:
                        continue
                    if d > level_chi2:
                        b, db = v, d
                        break
                    a, da = v, d
                bracket[k] = (a, da, b, db)
    out = []
    for t in cols:
        lim = []
        for side in (-1, 1):
            if (t, side) not in bracket:
                lim.append(None)
                continue
            a, da, b, db = bracket[(t, side)]
            frac = (level_chi2 - da) / (db - da) if db != da else 0.5
            lim.append(a + frac * (b - a))
        out.append((t, est[t], lim[0], lim[1]))
    return _df(df.sparkSession, out, "term string, estimate double, lo double, hi double")


def nested_lrt(df: DataFrame, y: str, models: Sequence[tuple[str, Sequence[str]]], frozen: Sequence[str]) -> DataFrame:
    """Likelihood-ratio tests of nested logistic models on one frozen row set."""
    specs = [ModelSpec([INTERCEPT, *xs], mask=list(frozen), name=name) for name, xs in models]
    fits = fit_many(df, y, specs, "binomial")
    rows = []
    prev = None
    for f in fits:
        k = len(f.spec.cols)
        if prev is None:
            rows.append((f.spec.name, k, f.deviance, f.deviance + 2 * k, None, None, None))
        else:
            lr = prev.deviance - f.deviance
            dof = k - len(prev.spec.cols)
            rows.append((f.spec.name, k, f.deviance, f.deviance + 2 * k, lr, dof, chi2_sf(lr, dof)))
        prev = f
    return _df(df.sparkSession, rows, "model string, n_params int, deviance double, aic double, lr double, df int, "
               "p double")


def univariate_screening(df: DataFrame, y: str, candidates: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """One logistic model per candidate on its own complete rows, ranked by p."""
    specs = [ModelSpec([INTERCEPT, c], name=c) for c in candidates]
    fits = fit_many(df, y, specs, "binomial")
    rows = []
    for f in fits:
        term = coefficient_rows(f)[1]
        est, p = term[1], term[4]
        rows.append([f.spec.name, f.n, est, exp_or_inf(est), p])
    order = sorted(rows, key=lambda r: (math.inf if r[4] is None or math.isnan(r[4]) else r[4], r[0]))
    out = [(r[0], r[1], r[2], r[3], r[4], int(r[4] is not None and r[4] <= alpha), i + 1) for i, r in enumerate(order)]
    return _df(df.sparkSession, out, "variable string, n bigint, estimate double, odds_ratio double, p double, "
               "selected int, rank int")


def stepwise_aic(df: DataFrame, y: str, scope: Sequence[tuple[str, Sequence[str]]], direction: str,
                 frozen: Sequence[str]) -> list[tuple]:
    """Stepwise logistic selection by AIC; a scope term is a block of design columns.

    Each step fits all candidate additions/removals in one multi-model IRLS.
    Returns (step, term, action, aic) tuples.
    """
    names = [t for t, _ in scope]
    block = dict(scope)
    with cached_design(df, [y, *frozen]) as design:
        return _stepwise(design, y, names, block, direction, frozen)


def _stepwise(df, y, names, block, direction, frozen):
    cur = [] if direction in ("forward", "both") else list(names)

    def spec(terms):
        cols = [INTERCEPT] + [c for t in terms for c in block[t]]
        return ModelSpec(cols, mask=list(frozen), name="+".join(terms))

    def aic(f):
        return f.deviance + 2 * len(f.spec.cols)

    base = fit_many(df, y, [spec(cur)], "binomial")[0]
    cur_aic = aic(base)
    steps = [(0, None, None, float(cur_aic))]
    for step in range(1, len(names) * 2 + 2):
        cands = []
        if direction in ("backward", "both"):
            cands += [("drop", t, [u for u in cur if u != t]) for t in names if t in cur]
        if direction in ("forward", "both"):
            cands += [("add", t, cur + [t]) for t in names if t not in cur]
        if not cands:
            break
        fits = fit_many(df, y, [spec(terms) for _, _, terms in cands], "binomial")
        scored = [(aic(f), 0 if act == "drop" else 1, names.index(t), act, t, terms)
                  for f, (act, t, terms) in zip(fits, cands)]
        best = min(scored, key=lambda s: (s[0], s[1], s[2]))
        if best[0] >= cur_aic:
            break
        cur_aic, cur = best[0], best[5]
        steps.append((step, best[4], best[3], float(cur_aic)))
    return steps


def score_logistic(df: DataFrame, y: str, xs: Sequence[str], key: str = "patid", threshold: float = 0.2) -> DataFrame:
    """Fit y ~ xs on complete rows and score them: probability and class at ``threshold``."""
    cols = [INTERCEPT, *xs]
    fit = fit_many(df, y, [ModelSpec(cols)], "binomial")[0]
    used = df.filter(F.col(y).isNotNull())
    for x in xs:
        used = used.filter(F.col(x).isNotNull())
    p = logistic(linear_predictor(cols, fit.beta))
    return used.select(key, F.col(y).cast("int").alias("actual"), p.alias("predicted"),
                       F.when(p >= threshold, 1).otherwise(0).cast("int").alias("predicted_class"))
