"""Descriptive reports against SQL; hypothesis tests against brute-force versions."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest
from conftest import assert_same, data_dir, duck

from cohortkit.functions import dist
from cohortkit.operators import cohort_sql as CQ
from cohortkit.operators import describe_sql as Q
from cohortkit.operators import hypothesis as H
from cohortkit.plans import stats_jobs as J

SQL_CASES = [
    (J.frequency_table, Q.FREQUENCY_TABLE_SQL),
    (J.contingency_table, Q.CONTINGENCY_TABLE_SQL),
    (J.table_one_overall, Q.TABLE_ONE_OVERALL_SQL),
    (J.summary_statistics, Q.SUMMARY_STATISTICS_SQL),
    (J.race_agegroup_share, Q.RACE_AGEGROUP_SHARE_SQL),
    (J.histogram_bins, Q.HISTOGRAM_BINS_SQL),
    (J.boxplot_stats, Q.BOXPLOT_STATS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_descriptive_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql, tol=1e-9)


@pytest.fixture(scope="module")
def analytic_pd():
    return duck(data_dir("sf0.1")).execute(CQ.ANALYTIC_DATASET_SQL).fetchdf()


def _xy(pdf):
    d = pdf[["age_at_dx_date1", "riluzole_dur"]].dropna().astype(float)
    return d["age_at_dx_date1"].to_numpy(), d["riluzole_dur"].to_numpy()


def _avg_rank(a):
    order = np.argsort(a, kind="mergesort")
    ranks = np.empty(len(a))
    ranks[order] = np.arange(1, len(a) + 1)
    for v in np.unique(a):
        m = a == v
        ranks[m] = ranks[m].mean()
    return ranks


def test_pearson_and_spearman(spark, analytic_pd):
    x, y = _xy(analytic_pd)
    r = np.corrcoef(x, y)[0, 1]
    got = J.pearson_correlation_test(spark, data_dir("sf0.1")).first()
    assert got.n == len(x) and abs(got.r - r) < 1e-9
    t = r * math.sqrt((len(x) - 2) / (1 - r * r))
    assert abs(got.t - t) < 1e-7 and abs(got.p - dist.t_two_sided(t, len(x) - 2)) < 1e-9
    rho = np.corrcoef(_avg_rank(x), _avg_rank(y))[0, 1]
    sp = J.spearman_correlation_test(spark, data_dir("sf0.1")).first()
    assert abs(sp.rho - rho) < 1e-9


def test_kendall_matches_pairwise_count(spark, analytic_pd):
    x, y = _xy(analytic_pd)
    s = sum(np.sign(x[i] - x[j]) * np.sign(y[i] - y[j]) for i, j in combinations(range(len(x)), 2))
    n0 = len(x) * (len(x) - 1) / 2
    n1 = sum(c * (c - 1) / 2 for c in np.unique(x, return_counts=True)[1])
    n2 = sum(c * (c - 1) / 2 for c in np.unique(y, return_counts=True)[1])
    got = J.kendall_tau_test(spark, data_dir("sf0.1")).first()
    assert abs(got.tau_b - s / math.sqrt((n0 - n1) * (n0 - n2))) < 1e-9


def test_kendall_buckets_agree(spark):
    # made-up small pairs with ties in both variables, counted with many buckets
    rows = [(float(i % 7), float((i * 5) % 11)) for i in range(60)] + [(3.0, 3.0)] * 5
    df = spark.createDataFrame(rows, "x double, y double")
    xs, ys = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    s = sum(np.sign(xs[i] - xs[j]) * np.sign(ys[i] - ys[j]) for i, j in combinations(range(len(rows)), 2))
    for b in (1, 3, 16):
        assert abs(H.kendall_s(df, buckets=b) - s) < 1e-9


def test_group_tests(spark, analytic_pd):
    d = analytic_pd.dropna(subset=["riluzole_dur"])
    f = d[d.sex == "F"].riluzole_dur.astype(float).to_numpy()
    m = d[d.sex == "M"].riluzole_dur.astype(float).to_numpy()
    w = J.welch_t_test(spark, data_dir("sf0.1")).first()
    se2 = f.var(ddof=1) / len(f) + m.var(ddof=1) / len(m)
    assert abs(w.t - (f.mean() - m.mean()) / math.sqrt(se2)) < 1e-9
    assert abs(w.p_two - 2 * min(w.p_greater, 1 - w.p_greater)) < 1e-9
    # Kruskal-Wallis by brute-force ranks
    g = d.dropna(subset=["sex"])
    vals = g.riluzole_dur.astype(float).to_numpy()
    ranks = _avg_rank(vals)
    n = len(vals)
    h0 = 12 / (n * (n + 1)) * sum(ranks[(g.sex == s).to_numpy()].sum() ** 2 / (g.sex == s).sum()
                                  for s in g.sex.unique()) - 3 * (n + 1)
    ties = sum(c ** 3 - c for c in np.unique(vals, return_counts=True)[1])
    kw = J.kruskal_wallis_test(spark, data_dir("sf0.1")).first()
    assert abs(kw.h - h0 / (1 - ties / (n ** 3 - n))) < 1e-8
    an = J.one_way_anova(spark, data_dir("sf0.1")).collect()
    ss = {r.source: r.ss for r in an}
    grand = vals.mean()
    ssb = sum(((g.sex == s).sum()) * (vals[(g.sex == s).to_numpy()].mean() - grand) ** 2 for s in g.sex.unique())
    assert abs(ss["group"] - ssb) < 1e-6


def test_ks_statistic(spark, analytic_pd):
    a = analytic_pd.age_at_dx_date1.dropna().astype(float).to_numpy()
    b = analytic_pd.riluzole_dur.dropna().astype(float).to_numpy()
    vs = np.union1d(a, b)
    d = max(abs((a <= v).mean() - (b <= v).mean()) for v in vs)
    got = J.ks_two_sample_test(spark, data_dir("sf0.1")).first()
    assert abs(got.d - d) < 1e-12 and got.n == len(a) and got.m == len(b)


def test_two_by_two(spark, analytic_pd):
    d = analytic_pd.dropna(subset=["sex"])
    cell = {(s, str(r)): ((d.sex == s) & (d.riluzole_ind == r)).sum() for s in d.sex.unique() for r in (0, 1)}
    a, b, c, e = cell.get(("F", "0"), 0), cell.get(("F", "1"), 0), cell.get(("M", "0"), 0), cell.get(("M", "1"), 0)
    o = J.odds_ratio_exact(spark, data_dir("sf0.1")).first()
    if b * c:
        assert abs(o.or_wald - a * e / (b * c)) < 1e-9
    assert o.lo <= o.or_midp <= o.hi
    assert 0 <= o.p_fisher <= 1 and 0 <= o.p_midp <= 1
    s = J.association_strength(spark, data_dir("sf0.1")).first()
    phi = (a * e - b * c) / math.sqrt((a + b) * (c + e) * (a + c) * (b + e))
    assert abs(s.phi - phi) < 1e-9


def test_exact_or_known_table():
    # Fisher p of the classic tea-tasting table 3 1 / 1 3 is 0.4857
    o = H.odds_ratio_exact(3, 1, 1, 3)
    assert abs(o["p_fisher"] - 0.4857142857) < 1e-6
    assert abs(o["or_wald"] - 9.0) < 1e-12
    assert o["lo"] < o["or_midp"] < o["hi"]


def test_kernel_density_close_to_exact(spark, analytic_pd):
    got = J.kernel_density(spark, data_dir("sf0.1")).toPandas()
    for grp, part in got.groupby("grp"):
        v = analytic_pd[analytic_pd.riluzole_ind == grp].age_at_dx_date1.dropna().astype(float).to_numpy()
        q1, q3 = np.quantile(v, [0.25, 0.75])
        sd = v.std(ddof=1)
        h = 0.9 * (min(sd, (q3 - q1) / 1.34) if q3 > q1 else sd) * len(v) ** -0.2
        xs = part.sort_values("point").x.to_numpy()
        exact = np.exp(-0.5 * ((xs[:, None] - v[None, :]) / h) ** 2).sum(1) / (len(v) * h * math.sqrt(2 * math.pi))
        dens = part.sort_values("point").density.to_numpy()
        assert len(xs) == 512
        assert np.max(np.abs(dens - exact)) <= 0.01 * exact.max()


def test_stratified_table_has_tests(spark):
    rows = J.table_one_stratified(spark, data_dir("sf0.1")).collect()
    tests = [r for r in rows if r.stratum == "test"]
    assert {r.variable for r in tests} == {"sex", "race", "ethnicity", "riluzole_ind", "outcome_status",
                                          "age_at_dx_date1", "riluzole_dur"}
    assert all(r.p is None or 0 <= r.p <= 1 for r in tests)
