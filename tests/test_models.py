"""Regression reports against closed forms and brute-force numpy fits."""

from __future__ import annotations

import math

import numpy as np
import pytest
from conftest import assert_same, data_dir, duck

from cohortkit.operators import cohort_sql as CQ
from cohortkit.operators import glm as G
from cohortkit.operators import regression_sql as RQ
from cohortkit.plans import model_jobs as J

ROOT = "sf0.1"


@pytest.fixture(scope="module")
def analytic_pd():
    return duck(data_dir(ROOT)).execute(CQ.ANALYTIC_DATASET_SQL).fetchdf()


@pytest.fixture(scope="module")
def augmented_pd():
    return duck(data_dir(ROOT)).execute(CQ.AUGMENTED_DATASET_SQL).fetchdf()


def _irls(x, y, iters=50):
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        mu = 1 / (1 + np.exp(-(x @ beta)))
        w = mu * (1 - mu)
        beta = beta + np.linalg.solve((x * w[:, None]).T @ x, x.T @ (y - mu))
    mu = 1 / (1 + np.exp(-(x @ beta)))
    dev = -2 * np.sum(y * np.log(mu) + (1 - y) * np.log(1 - mu))
    cov = np.linalg.inv((x * (mu * (1 - mu))[:, None]).T @ x)
    return beta, dev, cov


def test_linear_regression_closed_form(spark, analytic_pd):
    d = analytic_pd[(analytic_pd.riluzole_dur > 0) & analytic_pd.age_at_dx_date1.notna()]
    x, y = d.age_at_dx_date1.astype(float).to_numpy(), d.riluzole_dur.astype(float).to_numpy()
    b1, b0 = np.polyfit(x, y, 1)
    rows = {r.term: r for r in J.linear_regression(spark, data_dir(ROOT)).collect()}
    assert abs(rows["(Intercept)"].estimate - b0) < 1e-6 * max(1, abs(b0))
    assert abs(rows["age_at_dx_date1"].estimate - b1) < 1e-6 * max(1, abs(b1))
    rss = float(np.sum((y - b0 - b1 * x) ** 2))
    r = rows["age_at_dx_date1"]
    assert r.n == len(x) and abs(r.deviance - rss) < 1e-6 * rss
    se1 = math.sqrt(rss / (len(x) - 2) / np.sum((x - x.mean()) ** 2))
    assert abs(r.se - se1) < 1e-8 * max(1, se1)
    assert abs(r.aic - (len(x) * math.log(2 * math.pi * rss / len(x)) + len(x) + 6)) < 1e-8


def test_residuals_match_sql(spark):
    assert_same(J.regression_residuals(spark, data_dir(ROOT)), duck(data_dir(ROOT)), RQ.REGRESSION_RESIDUALS_SQL,
                digits=4)


def test_logistic_matches_numpy(spark, augmented_pd):
    cols = ["riluzole_dur", "riluzole_ind", "age_at_dx_date1", "bmi"]
    d = augmented_pd.dropna(subset=cols + ["mort_1yr"])
    x = np.column_stack([np.ones(len(d))] + [d[c].astype(float).to_numpy() for c in cols])
    beta, dev, cov = _irls(x, d.mort_1yr.astype(float).to_numpy())
    rows = {r.term: r for r in J.logistic_regression(spark, data_dir(ROOT)).collect()}
    for j, t in enumerate(["(Intercept)"] + cols):
        assert abs(rows[t].estimate - beta[j]) < 1e-5 * max(1, abs(beta[j]))
        assert abs(rows[t].se - math.sqrt(cov[j, j])) < 1e-5 * max(1, math.sqrt(cov[j, j]))
    assert abs(rows["bmi"].deviance - dev) < 1e-6
    assert rows["bmi"].n == len(d)


def test_nested_lrt_and_scoring(spark, analytic_pd):
    rows = {r.model: r for r in J.nested_model_lrt(spark, data_dir(ROOT)).collect()}
    assert rows["m1"].lr is None
    assert abs(rows["m2"].lr - (rows["m1"].deviance - rows["m2"].deviance)) < 1e-9
    assert rows["m3"].deviance <= rows["m2"].deviance + 1e-9 <= rows["m1"].deviance + 2e-9
    d = analytic_pd.dropna(subset=["age_at_dx_date1"])
    x = np.column_stack([np.ones(len(d)), d.age_at_dx_date1.astype(float).to_numpy()])
    beta, _, _ = _irls(x, d.mort_1yr.astype(float).to_numpy())
    sc = J.glm_scoring(spark, data_dir(ROOT)).toPandas().set_index("patid")
    want = 1 / (1 + np.exp(-(x @ beta)))
    got = sc.loc[d.patid.to_numpy(), "predicted"].to_numpy()
    assert np.max(np.abs(got - want)) < 1e-7
    assert ((sc.predicted >= 0.2).astype(int) == sc.predicted_class).all()


def test_profile_limits_hit_the_chi2_level(spark, analytic_pd):
    d = analytic_pd.dropna(subset=["age_at_dx_date1"])
    x = np.column_stack([np.ones(len(d)), d.age_at_dx_date1.astype(float).to_numpy()])
    y = d.mort_1yr.astype(float).to_numpy()
    _, dev0, _ = _irls(x, y)
    rows = {r.term: r for r in J.profile_likelihood_ci(spark, data_dir(ROOT)).collect()}
    r = rows["age_at_dx_date1"]
    for b in (r.lo, r.hi):
        # refit the intercept with the slope held at the limit
        b0 = 0.0
        for _ in range(100):
            mu = 1 / (1 + np.exp(-(b0 + b * x[:, 1])))
            b0 += np.sum(y - mu) / np.sum(mu * (1 - mu))
        mu = 1 / (1 + np.exp(-(b0 + b * x[:, 1])))
        dev = -2 * np.sum(y * np.log(mu) + (1 - y) * np.log(1 - mu))
        assert abs((dev - dev0) - 3.841459) < 1e-3
    assert r.lo < r.estimate < r.hi


def test_stepwise_paths(spark):
    fwd = J.forward_stepwise_aic(spark, data_dir(ROOT)).orderBy("step").collect()
    bwd = J.backward_elimination_aic(spark, data_dir(ROOT)).orderBy("step").collect()
    both = J.bidirectional_stepwise_aic(spark, data_dir(ROOT)).orderBy("step").collect()
    for path in (fwd, bwd, both):
        aics = [r.aic for r in path]
        assert aics == sorted(aics, reverse=True)
        assert path[0].step == 0 and path[0].term is None
    assert both[0].aic == fwd[0].aic


def test_screening_ranks(spark):
    rows = sorted(J.univariate_screening(spark, data_dir(ROOT)).collect(), key=lambda r: r.rank)
    ps = [r.p for r in rows]
    assert ps == sorted(ps)
    assert all(r.selected == int(r.p <= 0.05) for r in rows)


def test_diagnostics_against_numpy(spark, analytic_pd):
    d = analytic_pd[(analytic_pd.riluzole_dur > 0) & analytic_pd.age_at_dx_date1.notna()]
    x = np.column_stack([np.ones(len(d)), d.age_at_dx_date1.astype(float).to_numpy()])
    y = d.riluzole_dur.astype(float).to_numpy()
    h = np.diag(x @ np.linalg.inv(x.T @ x) @ x.T)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    e = y - x @ beta
    loo = J.loo_cv_linear(spark, data_dir(ROOT)).toPandas().set_index("patid").loc[d.patid.to_numpy()]
    assert np.max(np.abs(loo.leverage.to_numpy() - h)) < 1e-9
    assert np.max(np.abs(loo.loo_residual.to_numpy() - e / (1 - h))) < 1e-6 * np.max(np.abs(e))
    qq = J.qq_points(spark, data_dir(ROOT)).orderBy("i").toPandas()
    assert np.allclose(qq["sample"].to_numpy(), np.sort(e), rtol=1e-9, atol=1e-6)
    assert list(qq["i"]) == list(range(1, len(e) + 1))


def test_loess_against_brute_force(spark, analytic_pd):
    d = analytic_pd.dropna(subset=["age_at_dx_date1", "riluzole_dur"])
    x, y = d.age_at_dx_date1.astype(float).to_numpy(), d.riluzole_dur.astype(float).to_numpy()
    got = J.loess_curve(spark, data_dir(ROOT)).orderBy("point").toPandas()
    q = math.ceil(0.75 * len(x))
    for _, r in got.iloc[::9].iterrows():
        dist = np.abs(x - r.x)
        dmax = np.sort(dist)[q - 1]
        w = np.where(dist < dmax, (1 - (dist / dmax) ** 3) ** 3, 0.0)
        t = x - r.x
        a = np.column_stack([np.ones_like(t), t, t * t])
        fit = np.linalg.lstsq(a * np.sqrt(w)[:, None], y * np.sqrt(w), rcond=None)[0][0]
        assert abs(r.fit - fit) < 1e-6 * max(1, abs(fit))


def test_fit_many_masks_rows(spark):
    # made-up rows: x2 missing on some rows, so the two models use different rows
    rows = [(float(i % 2), float(i), None if i % 5 == 0 else float(i % 3)) for i in range(40)]
    df = spark.createDataFrame(rows, "y double, x1 double, x2 double")
    f1, f2 = G.fit_many(df, "y", [G.ModelSpec([G.INTERCEPT, "x1"]), G.ModelSpec([G.INTERCEPT, "x2"])])
    assert f1.n == 40 and f2.n == 32
