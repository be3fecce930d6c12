"""Seeded splits and samples, DeLong AUC and power transforms."""

from __future__ import annotations

import math

import pytest
from conftest import assert_same, data_dir, duck

from cohortkit.operators import classify as C
from cohortkit.operators import cleaning_sql as Q
from cohortkit.operators import sampling as S
from cohortkit.plans import model_jobs as J
from cohortkit.plans import prep_jobs as P


def test_split_is_stable_and_near_seventy_percent(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "patid")
    a = {r.patid: r.split for r in S.train_test_split(ids, "patid", 7).collect()}
    b = {r.patid: r.split for r in S.train_test_split(ids.repartition(13), "patid", 7).collect()}
    sub = {r.patid: r.split for r in S.train_test_split(ids.filter("patid % 3 = 0"), "patid", 7).collect()}
    assert a == b and all(a[k] == v for k, v in sub.items())
    share = sum(v == "train" for v in a.values()) / len(a)
    assert abs(share - 0.7) <= 3 / math.sqrt(len(a))
    other = {r.patid: r.split for r in S.train_test_split(ids, "patid", 8).collect()}
    assert other != a


def test_random_sample_reproducible(spark):
    rows = J.random_row_sample(spark, data_dir("sf0.01")).collect()
    again = J.random_row_sample(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 5 and len({r.patid for r in rows}) == 5
    assert sorted(r.patid for r in rows) == sorted(r.patid for r in again)
    ids = spark.range(0, 3).withColumnRenamed("id", "patid")
    assert S.random_rows(ids, "patid", 5, 1).count() == 3


def auc_brute(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    v10 = [sum((p > q) + 0.5 * (p == q) for q in neg) / len(neg) for p in pos]
    v01 = [sum((p > q) + 0.5 * (p == q) for p in pos) / len(pos) for q in neg]

    def var(v):
        mu = sum(v) / len(v)
        return sum((x - mu) ** 2 for x in v) / (len(v) - 1)

    auc = sum(v10) / len(pos)
    return auc, math.sqrt(var(v10) / len(pos) + var(v01) / len(neg))


def test_auc_delong_matches_brute_force(spark):
    pairs = [(0.1, 0), (0.2, 0), (0.2, 1), (0.35, 0), (0.35, 0), (0.5, 1), (0.5, 0), (0.7, 1), (0.9, 1), (0.05, 0)]
    r = C.auc_delong(spark.createDataFrame(pairs, "predicted double, actual int")).first()
    auc, se = auc_brute(pairs)
    assert (r.m, r.n) == (4, 6)
    assert r.auc == pytest.approx(auc) and r.se == pytest.approx(se)
    assert r.ci_lo == pytest.approx(max(0, auc - 1.959964 * se)) and r.ci_hi == pytest.approx(min(1, auc + 1.959964 * se))


def test_auc_job_on_the_mart(spark):
    pairs = [(r.predicted, r.actual) for r in J.glm_scoring(spark, data_dir("sf0.1")).collect()]
    auc, se = auc_brute(pairs)
    r = J.auc_delong_ci(spark, data_dir("sf0.1")).first()
    assert r.auc == pytest.approx(auc) and r.se == pytest.approx(se)


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_power_transforms_match_sql(spark, root):
    assert_same(P.power_transforms(spark, data_dir(root)), duck(data_dir(root)), Q.POWER_TRANSFORMS_SQL, digits=9)
