"""Survival reports against brute-force Python versions on small built rows
and on the analytic set of the sf0.1 mart."""

from __future__ import annotations

import math

import numpy as np
import pytest
from conftest import data_dir, duck

from cohortkit.operators import cohort_sql as CQ
from cohortkit.operators import survival as V
from cohortkit.plans import survival_jobs as J

ROOT = "sf0.1"

# small survival rows: tied event times, tied censorings, an event and a
# censoring at the same time, and a stratum with a single row
ROWS = [
    (1, 5.0, 1, "a", 60.0, 1.0), (2, 5.0, 1, "a", 71.0, 0.0), (3, 5.0, 0, "a", 55.0, 1.0),
    (4, 8.0, 1, "b", 80.0, 0.0), (5, 12.0, 0, "b", 49.0, 1.0), (6, 12.0, 0, "a", 66.0, 0.0),
    (7, 15.0, 1, "a", 90.0, 1.0), (8, 20.0, 1, "b", 58.0, 0.0), (9, 20.0, 1, "a", 62.0, 1.0),
    (10, 22.0, 0, "b", 75.0, 1.0), (11, 30.0, 1, "b", 68.0, 0.0), (12, 3.0, 1, "c", 70.0, 1.0),
]
SCHEMA = "patid long, time double, status int, grp string, age double, trt double"


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def km_brute(rows):
    out = []
    surv, gw = 1.0, 0.0
    for t in sorted({r[1] for r in rows}):
        n = sum(1 for r in rows if r[1] >= t)
        d = sum(1 for r in rows if r[1] == t and r[2] == 1)
        c = sum(1 for r in rows if r[1] == t and r[2] == 0)
        surv *= 1 - d / n
        if n > d:
            gw += d / (n * (n - d))
        out.append((t, n, d, c, surv, surv * math.sqrt(gw) if surv > 0 else None))
    return out


def test_kaplan_meier_matches_brute_force(spark, small):
    km = V.km_table(V.stratified(small, "grp", ("a", "b", "c")))
    got = {(r.stratum, r.time): r for r in km.collect()}
    for label in ("a", "b", "c", "all"):
        part = [r for r in ROWS if label == "all" or r[3] == label]
        for t, n, d, c, s, se in km_brute(part):
            r = got[(label, t)]
            assert (r.n_risk, r.n_event, r.n_censor) == (n, d, c)
            assert abs(r.surv - s) < 1e-12
            if se is None:
                assert r.std_err is None
            else:
                assert abs(r.std_err - se) < 1e-12
                assert r.hi <= 1.0
    assert len(got) == sum(len(km_brute([r for r in ROWS if lab == "all" or r[3] == lab]))
                           for lab in ("a", "b", "c", "all"))


def test_logrank_matches_brute_force(spark, small):
    two = small.filter("grp in ('a', 'b')")
    rows = [r for r in ROWS if r[3] in ("a", "b")]
    o1 = e1 = var = 0.0
    for t in sorted({r[1] for r in rows if r[2] == 1}):
        n = sum(1 for r in rows if r[1] >= t)
        n1 = sum(1 for r in rows if r[1] >= t and r[3] == "a")
        d = sum(1 for r in rows if r[1] == t and r[2] == 1)
        o1 += sum(1 for r in rows if r[1] == t and r[2] == 1 and r[3] == "a")
        e1 += d * n1 / n
        if n > 1:
            var += d * (n - d) / (n - 1) * n1 / n * (1 - n1 / n)
    chi2 = (o1 - e1) ** 2 / var
    got = {r.grp: r for r in V.logrank(two, "grp").collect()}
    assert abs(got["a"].expected - e1) < 1e-12 and got["a"].observed == o1
    assert abs(got["a"].chi2 - chi2) < 1e-10 and abs(got["b"].chi2 - chi2) < 1e-10


def efron_loglik(time, status, x, beta):
    eta = x @ beta
    ll = 0.0
    for t in np.unique(time[status == 1]):
        risk = time >= t
        ev = (time == t) & (status == 1)
        d = ev.sum()
        rs, es = np.exp(eta[risk]).sum(), np.exp(eta[ev]).sum()
        ll += eta[ev].sum() - sum(math.log(rs - l / d * es) for l in range(d))
    return ll


def newton_numeric(f, beta, iters=40, h=1e-5):
    p = len(beta)
    for _ in range(iters):
        g = np.array([(f(beta + h * e) - f(beta - h * e)) / (2 * h) for e in np.eye(p)])
        hm = np.array([[(f(beta + h * a + h * b) - f(beta + h * a - h * b) - f(beta - h * a + h * b)
                         + f(beta - h * a - h * b)) / (4 * h * h) for b in np.eye(p)] for a in np.eye(p)])
        beta = beta - np.linalg.solve(hm, g)
    return beta


def test_cox_efron_matches_numeric_maximum(spark, small):
    covs = ("age", "trt")
    fit = V.cox_fit(small, covs)
    arr = np.array([(r[1], r[2], r[4], r[5]) for r in ROWS])
    x = arr[:, 2:] - arr[:, 2:].mean(axis=0)
    beta = newton_numeric(lambda b: efron_loglik(arr[:, 0], arr[:, 1].astype(int), x, b), np.zeros(2))
    assert np.allclose(fit["beta"], beta, atol=1e-5)
    assert abs(fit["loglik"] - efron_loglik(arr[:, 0], arr[:, 1].astype(int), x, beta)) < 1e-8
    rows = {r.term: r for r in V.cox_report(small, covs).collect()}
    assert abs(rows["age"].hr - math.exp(rows["age"].coef)) < 1e-12
    assert rows["age"].n == len(ROWS) and rows["age"].n_event == sum(r[2] for r in ROWS)


def aft_loglik(dist, y, ev, x, theta):
    p = x.shape[1]
    sigma = 1.0 if dist == "exponential" else math.exp(theta[p])
    z = (np.log(y) - x @ theta[:p]) / sigma
    if dist in ("exponential", "weibull"):
        logf, logs = z - np.exp(z), -np.exp(z)
    elif dist == "loglogistic":
        logf, logs = z - 2 * np.logaddexp(0, z), -np.logaddexp(0, z)
    else:
        logf = -0.5 * z * z - 0.5 * math.log(2 * math.pi)
        logs = np.log(np.array([0.5 * math.erfc(v / math.sqrt(2)) for v in z]))
    return float(np.sum(np.where(ev == 1, logf - math.log(sigma) - np.log(y), logs)))


@pytest.mark.parametrize("dist", V.AFT_DISTS)
def test_aft_fit_is_a_likelihood_maximum(spark, small, dist):
    fit = V.aft_fit(small, ("age", "trt"), dist)
    arr = np.array([(r[1], r[2], r[4], r[5]) for r in ROWS])
    x = np.column_stack([np.ones(len(arr)), arr[:, 2], arr[:, 3]])
    theta = np.concatenate([fit["beta"], [] if dist == "exponential" else [fit["log_scale"]]])

    def f(t):
        return aft_loglik(dist, arr[:, 0], arr[:, 1], x, t)

    assert abs(f(theta) - fit["loglik"]) < 1e-8
    for j in range(len(theta)):
        e = np.zeros(len(theta))
        e[j] = 1e-4 * max(1.0, abs(theta[j]))
        assert f(theta + e) <= f(theta) + 1e-9 and f(theta - e) <= f(theta) + 1e-9


@pytest.fixture(scope="module")
def surv_pd():
    d = duck(data_dir(ROOT)).execute(CQ.ANALYTIC_DATASET_SQL).fetchdf()
    return d[d.days_to_outcome > 0]


def test_kaplan_meier_job_on_the_mart(spark, surv_pd):
    got = {(r.stratum, r.time): r for r in J.kaplan_meier(spark, data_dir(ROOT)).collect()}
    rows = [(0, float(t), int(s), str(g)) for t, s, g in
            zip(surv_pd.days_to_outcome, surv_pd.outcome_status, surv_pd.riluzole_ind)]
    for label in ("0", "1", "all"):
        part = [r for r in rows if label == "all" or r[3] == label]
        brute = km_brute(part)
        assert len([k for k in got if k[0] == label]) == len(brute)
        for t, n, d, c, s, _se in brute:
            r = got[(label, t)]
            assert (r.n_risk, r.n_event, r.n_censor) == (n, d, c) and abs(r.surv - s) < 1e-9


def test_risk_table_job_on_the_mart(spark, surv_pd):
    got = {(r.stratum, r.brk): r for r in J.risk_table(spark, data_dir(ROOT)).collect()}
    tmax = float(surv_pd.days_to_outcome.max())
    for label in ("0", "1"):
        part = surv_pd[surv_pd.riluzole_ind.astype(str) == label]
        brk = 0.0
        while brk <= tmax:
            r = got[(label, brk)]
            assert r.n_risk == int((part.days_to_outcome >= brk).sum())
            assert r.n_event_cum == int(((part.days_to_outcome <= brk) & (part.outcome_status == 1)).sum())
            brk += 500.0


def test_survival_model_aic_ranks(spark):
    rows = J.survival_model_aic(spark, data_dir("sf0.01")).collect()
    assert {r.model for r in rows} == {"exponential", "weibull", "loglogistic", "lognormal", "cox"}
    full = sorted((r for r in rows if r.likelihood == "full"), key=lambda r: r.rank)
    assert [r.rank for r in full] == [1, 2, 3, 4]
    assert all(a.aic <= b.aic for a, b in zip(full, full[1:]))


def test_weighted_cox_robust_variance_matches_brute_force(spark):
    # distinct event times, so Efron and Breslow agree and score residuals have a closed form
    rows = [(1, 2.0, 1, 60.0, 1.0, 1.5), (2, 3.0, 1, 70.0, 0.0, 0.7), (3, 4.0, 0, 55.0, 1.0, 2.0),
            (4, 5.0, 1, 80.0, 0.0, 1.1), (5, 6.0, 0, 49.0, 1.0, 0.9), (6, 7.0, 1, 66.0, 0.0, 1.3),
            (7, 8.0, 1, 90.0, 1.0, 0.6), (8, 9.0, 0, 58.0, 0.0, 1.8), (9, 10.0, 1, 62.0, 1.0, 1.0),
            (10, 11.0, 0, 75.0, 1.0, 0.8), (11, 12.0, 1, 68.0, 0.0, 1.2), (12, 13.0, 1, 52.0, 1.0, 1.4)]
    df = spark.createDataFrame(rows, "patid long, time double, status int, age double, trt double, w double")
    covs = ("trt", "age")
    fit = V.cox_fit(df, covs, weight="w")
    arr = np.array([r[1:] for r in rows])
    t, d, w = arr[:, 0], arr[:, 1], arr[:, 4]
    x = arr[:, [3, 2]] - fit["means"]
    risk = np.exp(x @ fit["beta"])
    info = np.zeros((2, 2))
    xbar = {}
    for tj in t[d == 1]:
        r = t >= tj
        s0 = np.sum(w[r] * risk[r])
        s1 = (w[r] * risk[r]) @ x[r]
        s2 = (x[r] * (w[r] * risk[r])[:, None]).T @ x[r]
        xbar[tj] = (s1 / s0, 1.0 / s0)
        wi = w[t == tj].sum()
        info += wi * (s2 / s0 - np.outer(s1 / s0, s1 / s0))
    u = np.zeros((len(t), 2))
    for i in range(len(t)):
        if d[i] == 1:
            u[i] += x[i] - xbar[t[i]][0]
        for tj in t[d == 1]:
            if tj <= t[i]:
                wj = w[t == tj].sum()
                u[i] -= risk[i] * (x[i] - xbar[tj][0]) * wj * xbar[tj][1]
    inv = np.linalg.inv(info)
    robust = inv @ ((u * (w * w)[:, None]).T @ u) @ inv
    got = {r.term: r for r in V.cox_robust_report(df, covs, "w").collect()}
    assert abs(got["trt"].robust_se - math.sqrt(robust[0, 0])) < 1e-6 * math.sqrt(robust[0, 0])
    assert abs(got["age"].robust_se - math.sqrt(robust[1, 1])) < 1e-6 * math.sqrt(robust[1, 1])
