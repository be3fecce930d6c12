"""Results at the edges: exact halves, ties, overflow, white space, separation and distant limits."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortkit.operators.classify import optimal_cutoff
from cohortkit.operators.regression import logistic_report, profile_ci
from cohortkit.operators.survival import cox_rows, km_table, median_survival
from cohortkit.sources.delimited import roundtrip


@pytest.mark.parametrize("n", [12, 30, 32, 58])
def test_median_between_two_deaths_is_their_middle(spark, n):
    rows = [(float(t), 1, "all") for t in range(1, n + 1)]
    km = km_table(spark.createDataFrame(rows, "time double, status int, stratum string"))
    assert median_survival(km).first()["median"] == n / 2 + 0.5


def test_all_tied_cutoffs_are_kept(spark):
    rows = [(0.1, 0.9, 0.7), (0.2, 0.8, 0.6), (0.3, 0.5, 0.3), (0.4, 0.9, 0.1)]
    found = optimal_cutoff(spark.createDataFrame(rows, "threshold double, sensitivity double, specificity double"))
    assert sorted(r["threshold"] for r in found.filter("criterion = 'balance'").collect()) == [0.1, 0.2, 0.3]


def test_hazard_ratio_without_finite_maximum_is_infinite():
    fit = {"covs": ["x"], "active": ["x"], "beta": np.array([800.0]), "cov": np.array([[1e12]])}
    (_, coef, hr, *_, hr_lo, hr_hi), = cox_rows(fit)
    assert (coef, hr, hr_lo, hr_hi) == (800.0, math.inf, 0.0, math.inf)


def test_delimited_text_keeps_blanks_and_empty_strings(spark, tmp_path):
    rows = [(1, " M"), (2, "M "), (3, ""), (4, None), (5, 'a"|b,')]
    df = spark.createDataFrame(rows, "id int, sex string")
    assert sorted(map(tuple, roundtrip(df, str(tmp_path / "text")).collect())) == rows


def test_small_units_are_no_separation(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 0.01, 400)
    y = (rng.uniform(size=400) < 1 / (1 + np.exp(-300 * (x - 0.005)))).astype(int)
    df = spark.createDataFrame([(int(b), float(a)) for a, b in zip(x, y)], "y int, x double")
    slope = logistic_report(df, "y", ["x"]).filter("term = 'x'").first()["estimate"]
    assert 150 < slope < 450
    apart = spark.createDataFrame([(int(k > 5), float(k)) for k in range(12)], "y int, x double")
    assert all(r["estimate"] is None for r in logistic_report(apart, "y", ["x"]).collect())


def test_distant_profile_limit_is_found_and_an_endless_one_is_null(spark):
    # x = 1 never has y = 0, so its coefficient has no upper limit.
    rows = [(1, 1.0)] * 6 + [(1, 0.0)] * 10 + [(0, 0.0)] * 10
    own = profile_ci(spark.createDataFrame(rows, "y int, x double"), "y", ["x"]).filter("term = 'x'").first()
    assert own["hi"] is None and own["lo"] is not None
