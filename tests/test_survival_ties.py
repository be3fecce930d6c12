"""Cox fits with many tied deaths, their robust variance and the test of proportional hazards, term by term."""

from __future__ import annotations

import math

import numpy as np
import pytest
from conftest import data_dir

from cohortkit.functions.dist import chi2_sf
from cohortkit.operators import survival as V
from cohortkit.plans import survival_jobs as J

COVS = ("trt", "age")


def rows_with_ties(n: int, days: int, seed: int = 5):
    rng = np.random.default_rng(seed)
    trt, age = rng.integers(0, 2, n), rng.normal(60, 9, n)
    time = np.ceil(rng.exponential(days / 2, n) * np.exp(-0.5 * trt)) % days + 1
    return [(k, float(time[k]), int(rng.random() < 0.7), float(trt[k]), float(age[k]), float(rng.uniform(0.5, 2)), k % (n // 3)) for k in range(n)]


def terms(rows, beta, centre):
    """(time, l / d, dead rows, risk, mean, variance, mean weight) of every tied term, in a plain loop."""
    t, ev, w = (np.array([r[c] for r in rows], float) for c in (1, 2, 5))
    x = np.array([[r[3], r[4]] for r in rows]) - centre
    r = w * np.exp(x @ beta)
    for at in sorted(set(t[ev == 1])):
        dead, live = (t == at) & (ev == 1), t >= at
        d = int(dead.sum())
        for k in range(d):
            part = r * (live - k / d * dead)
            mean = part @ x / part.sum()
            yield at, k / d, dead, part.sum(), mean, (x * part[:, None]).T @ x / part.sum() - np.outer(mean, mean), w[dead].mean()


@pytest.mark.parametrize("n,days", [(60, 12), (600, 4)])
def test_fit_and_clustered_variance_equal_the_plain_loop(spark, n, days):
    rows = rows_with_ties(n, days)
    df = spark.createDataFrame(rows, "patid long, time double, status int, trt double, age double, w double, grp long")
    fit = V.cox_fit(df, COVS, weight="w")
    x = np.array([[r[3], r[4]] for r in rows]) - fit["means"]
    w, ev = np.array([r[5] for r in rows]), np.array([r[2] for r in rows])
    eta = x @ fit["beta"]
    loglik, score, info, u = float((w * ev) @ eta), (w * ev) @ x, np.zeros((2, 2)), ev[:, None] * x
    for at, share, dead, risk, mean, var, wbar in terms(rows, fit["beta"], fit["means"]):
        loglik -= wbar * math.log(risk)
        score = score - wbar * mean
        info += wbar * var
        u = u - dead[:, None] * mean / dead.sum()
        held = (np.array([r[1] for r in rows]) >= at) - share * dead
        u = u - (held * np.exp(eta) * wbar / risk)[:, None] * (x - mean)
    assert fit["loglik"] == pytest.approx(loglik, rel=1e-10)
    assert np.allclose(score, 0, atol=1e-3) and np.allclose(fit["info"], info, rtol=1e-8)
    inv = np.linalg.inv(info)
    for cluster in (None, "grp"):
        parts = w[:, None] * u
        if cluster:
            parts = np.array([parts[[r[6] == g for r in rows]].sum(axis=0) for g in sorted({r[6] for r in rows})])
        want = np.sqrt(np.diag(inv @ (parts.T @ parts) @ inv))
        got = {r["term"]: r["robust_se"] for r in V.cox_robust_report(df, COVS, "w", cluster).collect()}
        assert [got[c] for c in COVS] == pytest.approx(list(want), rel=1e-7)


def test_proportional_hazards_test_equals_the_plain_loop(spark):
    rows = [r[:5] + (1.0,) + r[6:] for r in rows_with_ties(80, 10, seed=9)]
    df = spark.createDataFrame(rows, "patid long, time double, status int, trt double, age double, w double, grp long")
    fit = V.cox_fit(df, COVS)
    km = V.km_table(V.stratified(df, None))
    curve = sorted((r["time"], r["surv"]) for r in km.collect())
    g = {t: 1 - next((s for u, s in reversed(curve) if u < t), 1.0) for t, _ in curve}
    middle = np.mean([g[r[1]] for r in rows if r[2]])
    u, i11, i12, i22 = np.zeros(2), np.zeros((2, 2)), np.zeros((2, 2)), np.zeros((2, 2))
    for r in rows:
        if r[2]:
            u += (g[r[1]] - middle) * (np.array([r[3], r[4]]) - fit["means"])
    for at, _, _, _, mean, var, _ in terms(rows, fit["beta"], fit["means"]):
        c = g[at] - middle
        u, i11, i12, i22 = u - c * mean, i11 + var, i12 + c * var, i22 + c * c * var
    v = i22 - i12 @ np.linalg.inv(i11) @ i12
    got = {r["term"]: r for r in V.zph_test(df, COVS, km).collect()}
    for k, c in enumerate(COVS):
        assert got[c]["chi2"] == pytest.approx(u[k] ** 2 / v[k, k], rel=1e-6)
    whole = u @ np.linalg.solve(v, u)
    assert got["GLOBAL"]["chi2"] == pytest.approx(whole, rel=1e-6) and got["GLOBAL"]["p"] == pytest.approx(chi2_sf(whole, 2), rel=1e-6)


def test_endless_coefficient_is_infinite(spark):
    rows = [(k, float(k + 1), int(k < 5), float(k < 5), float(k % 3)) for k in range(12)]
    got = {r["term"]: r for r in V.cox_report(spark.createDataFrame(rows, "patid long, time double, status int, trt double, age double"), COVS).collect()}
    assert got["trt"]["coef"] == math.inf and got["trt"]["hr"] == math.inf and got["trt"]["se"] is None


def test_reports_run_on_the_mart(spark):
    root = data_dir("sf0.1")
    ph = {r["term"]: r for r in J.ph_assumption_test(spark, root).collect()}
    assert ph["GLOBAL"]["df"] == len(ph) - 1 and all(r["chi2"] >= 0 and 0 <= r["p"] <= 1 for r in ph.values())
    fits: dict = {}
    for r in J.aft_models(spark, root).collect():
        fits.setdefault(r["dist"], []).append(r)
    for name, part in fits.items():
        assert len(part) == len(J.COX_COVARIATES) + 1 + (name != "exponential")
        assert part[0]["aic"] == pytest.approx(-2 * part[0]["loglik"] + 2 * len(part))
    # The exponential model is the Weibull one with its scale held at 1.
    assert fits["weibull"][0]["loglik"] >= fits["exponential"][0]["loglik"] - 1e-6
