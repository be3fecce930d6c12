"""Propensity scores, weights and balance against numpy versions over the analytic set."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import data_dir, duck

from cohortkit.operators import cohort_sql as CQ
from cohortkit.plans import survival_jobs as J

ROOT = "sf0.1"


@pytest.fixture(scope="module")
def s_pd():
    d = duck(data_dir(ROOT)).execute(CQ.ANALYTIC_DATASET_SQL).fetchdf()
    d = d[(d.days_to_outcome > 0) & d.age_at_dx_date1.notna()].copy()
    d["sex_f"] = (d.sex == "F").astype(float)
    return d


def _logistic(x, y, iters=50):
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        mu = 1 / (1 + np.exp(-(x @ beta)))
        beta = beta + np.linalg.solve((x * (mu * (1 - mu))[:, None]).T @ x, x.T @ (y - mu))
    return 1 / (1 + np.exp(-(x @ beta)))


def test_propensity_and_weights(spark, s_pd):
    x = np.column_stack([np.ones(len(s_pd)), s_pd.age_at_dx_date1.astype(float), s_pd.sex_f])
    y = s_pd.riluzole_ind.astype(float).to_numpy()
    ps = dict(zip(s_pd.patid, _logistic(x, y)))
    got = J.ipw_weights(spark, data_dir(ROOT)).collect()
    assert len(got) == len(s_pd)
    for r in got:
        assert abs(r.ps - ps[r.patid]) < 1e-7
        assert abs(r.w - (1 / r.ps if r.treat == 1 else 1 / (1 - r.ps))) < 1e-9
    for arm in (0, 1):
        w = np.array([r.w for r in got if r.treat == arm])
        assert all(abs(r.ess - w.sum() ** 2 / (w * w).sum()) < 1e-9 for r in got if r.treat == arm)


def test_covariate_balance(spark, s_pd):
    got = {(r.covariate, r.sample): r for r in J.covariate_balance(spark, data_dir(ROOT)).collect()}
    w = {r.patid: r.w for r in J.ipw_weights(spark, data_dir(ROOT)).collect()}
    d = s_pd[s_pd.patid.isin(list(w))].copy()
    d["w"] = d.patid.map(w)
    t1, t0 = d[d.riluzole_ind == 1], d[d.riluzole_ind == 0]
    s1 = t1.age_at_dx_date1.std(ddof=1)
    for c in ("age_at_dx_date1", "sex_f"):
        u = got[(c, "unadjusted")]
        assert abs(u.m1 - t1[c].mean()) < 1e-9 and abs(u.m0 - t0[c].mean()) < 1e-9
        wm1 = np.average(t1[c], weights=t1.w)
        wm0 = np.average(t0[c], weights=t0.w)
        g = got[(c, "weighted")]
        assert abs(g.m1 - wm1) < 1e-9 and abs(g.m0 - wm0) < 1e-9
        want = (wm1 - wm0) / s1 if c == "age_at_dx_date1" else wm1 - wm0
        assert abs(g.diff - want) < 1e-9 and g.flag == int(abs(want) > 0.2)
