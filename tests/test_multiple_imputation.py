"""Completed sets and pooled estimates on rows with planted gaps; the values are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import data_dir
from cohortkit.plans import prep_jobs as J


@pytest.fixture(scope="module")
def gappy():
    rng = np.random.default_rng(4)
    age, sex = rng.integers(30, 80, 240), rng.integers(0, 2, 240)
    bmi = 15 + 0.2 * age + 2 * sex + rng.normal(0, 1, 240)
    return [(k, None if k % 4 == 0 else float(bmi[k]), None if k % 11 == 0 else float(age[k]), float(sex[k])) for k in range(240)], bmi


def test_pooled_estimates_of_the_mart(spark):
    got = J.rubin_pooled_estimates(spark, data_dir("sf0.1")).collect()
    assert [r["term"] for r in got] == ["(Intercept)", "age_at_dx_date1", "sex_f", "riluzole_ind"]
    assert all(r["se"] > 0 and r["lo"] < r["estimate"] < r["hi"] for r in got)
