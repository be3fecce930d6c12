"""Exposure that starts during follow-up, dropped covariates and the treatment-effect job."""

from __future__ import annotations

import math

import numpy as np
import pytest
from conftest import data_dir

from cohortkit.operators import effects as E
from cohortkit.operators import survival as V
from cohortkit.plans import effect_jobs as J
from cohortkit.plans.study import stage_folder
from cohortkit.sources.stage_store import StageStore

SCHEMA = "patid long, time double, status int, age double, first int"


def patients(n: int = 300, seed: int = 3):
    """Made-up follow-up times with ties; some patients start the drug before, during or after them."""
    rng = np.random.default_rng(seed)
    first = [None if rng.random() < 0.4 else int(rng.integers(-5, 60)) for _ in range(n)]
    return [(k, float(rng.integers(1, 50)), int(rng.random() < 0.6), float(rng.normal(60, 9)), first[k]) for k in range(n)]


def loglik(rows, beta):
    """Efron partial likelihood with each patient's exposure looked up at every death time."""
    total = 0.0
    for t in sorted({r[1] for r in rows if r[2]}):
        eta = {r[0]: beta[0] * (r[4] is not None and r[4] < t) + beta[1] * (r[3] - 60) for r in rows if r[1] >= t}
        dead = [r[0] for r in rows if r[1] == t and r[2]]
        risk, tied = sum(map(math.exp, eta.values())), sum(math.exp(eta[k]) for k in dead)
        total += sum(eta[k] for k in dead) - sum(math.log(risk - i / len(dead) * tied) for i in range(len(dead)))
    return total


def test_switching_patients_equal_a_plain_likelihood(spark):
    rows = patients()
    got = {r["term"]: r for r in E.switch_cox_report(spark.createDataFrame(rows, SCHEMA), "first", ["age"]).collect()}
    at = np.array([got["exposed"]["coef"], got["age"]["coef"]])
    assert got["exposed"]["n"] == 300 and got["exposed"]["n_event"] == sum(r[2] for r in rows)
    h = np.diag([1e-3, 1e-4])
    best = loglik(rows, at)
    for k in range(2):
        assert best > max(loglik(rows, at + h[k]), loglik(rows, at - h[k]))
    curve = np.array([[(loglik(rows, at + h[i] + h[j]) - loglik(rows, at + h[i] - h[j]) - loglik(rows, at - h[i] + h[j])
                        + loglik(rows, at - h[i] - h[j])) / (4 * h[i, i] * h[j, j]) for j in range(2)] for i in range(2)])
    assert np.sqrt(np.diag(np.linalg.inv(-curve))) == pytest.approx([got["exposed"]["se"], got["age"]["se"]], rel=1e-3)


def test_exposure_before_the_start_equals_a_fixed_flag(spark):
    rows = [(*r[:4], None if r[4] is None else -abs(r[4])) for r in patients()]
    df = spark.createDataFrame(rows, SCHEMA)
    got = E.switch_cox_report(df, "first", ["age"]).first()
    want = V.cox_report(df.selectExpr("*", "int(first is not null) as exposed"), ["exposed", "age"]).first()
    assert (got["coef"], got["se"]) == pytest.approx((want["coef"], want["se"]), rel=1e-9)


def test_no_estimates_if_only_unexposed_patients_die(spark):
    rows = [(k, float(k + 1), k % 2, 50.0 + (k * 7) % 11, -1 if k % 2 == 0 else None) for k in range(40)]
    got = E.switch_cox_report(spark.createDataFrame(rows, SCHEMA), "first", ["age"]).collect()
    assert all(r["coef"] is None and r["p"] is None and r["n"] == 40 and r["n_event"] == 20 for r in got)


def test_constant_and_combined_covariates_are_left_out(spark):
    df = spark.range(20).selectExpr("id as a", "id * id as b", "5 as five", "3 * id - id * id + 2 as mix", "id % 3 as c")
    assert E.independent(df, ["a", "five", "b", "mix", "c"]) == ["a", "b", "c"]


def test_effect_study_writes_its_tables(spark):
    root = data_dir("sf0.1")
    got = {r["method"]: r for r in J.treatment_effect_study(spark, root).collect()}
    store = StageStore(spark, f"{stage_folder(spark, root)}/treatment-effect")
    data = store.current("confounders")
    assert set(got) == {"crude", "adjusted", "weighted"} and all(r["n"] == data.count() for r in got.values())
    plain = V.cox_report(data, ["riluzole_ind"]).first()
    assert got["crude"]["coef"] == pytest.approx(plain["coef"]) and got["crude"]["hr_lo"] < got["crude"]["hr"]
    balance = store.current("balance").collect()
    assert {r["sample"] for r in balance} == {"unadjusted", "weighted", "matched"}
    assert all(r["flag"] == int(r["diff"] is not None and abs(r["diff"]) > 0.2) for r in balance)
    matched = store.current("matched")
    assert matched.count() == data.count() and matched.filter("riluzole_ind = 1 and weight <> 1").isEmpty()
    assert store.current("matched_cox").count() == 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_run_on_few_or_odd_rows(spark, folder):
    assert J.treatment_effect_study(spark, data_dir(folder)).count() == 3
    assert J.exposure_switch_cox(spark, data_dir(folder)).count() == 2
