"""Tail probabilities against closed forms, published table values and each other."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortkit.functions import dist as D


@pytest.mark.parametrize("x", [0.01, 0.5, 1.0, 3.84, 20.0, 300.0])
def test_chi_square_tails_with_closed_forms(x):
    assert D.chi2_sf(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-11)
    assert D.chi2_sf(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-11)
    assert D.chi2_sf(x, 6) == pytest.approx(math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(3)), rel=1e-11)


def test_large_degrees_of_freedom_near_the_normal():
    df = 1e6
    cube = ((1.0 - 2 / (9 * df)) + 1.5 * math.sqrt(2 / (9 * df))) ** 3 * df
    assert D.chi2_sf(cube, df) == pytest.approx(D.norm_sf(1.5), rel=1e-4)
    assert D.t_sf(2.0, 1e8) == pytest.approx(D.norm_sf(2.0), rel=1e-5)


@pytest.mark.parametrize("t", [-3.0, -0.2, 0.0, 0.7, 4.0, 1e4])
def test_student_tails_with_closed_forms(t):
    assert D.t_sf(t, 1) == pytest.approx(0.5 - math.atan(t) / math.pi, rel=1e-8)
    assert D.t_sf(t, 2) == pytest.approx(0.5 - t / (2 * math.sqrt(2 + t * t)), rel=1e-6)


def test_beta_and_f_tails():
    for a, b, x in [(3, 4, 0.3), (3, 4, 0.8), (1, 1, 0.42), (20, 30, 0.4), (2, 50, 0.01)]:
        n = a + b - 1
        exact = sum(math.comb(n, k) * x ** k * (1 - x) ** (n - k) for k in range(a, n + 1))
        assert D.betainc(a, b, x) == pytest.approx(exact, rel=1e-11)
    assert D.f_sf(4.0, 2, 10) == pytest.approx((1 + 2 * 4.0 / 10) ** -5, rel=1e-11)


def test_quantiles_match_tables():
    assert D.norm_ppf(0.975) == pytest.approx(1.959963984540054, abs=1e-12)
    assert D.t_ppf(0.975, 10) == pytest.approx(2.228138852, abs=1e-8)
    assert D.norm_ppf(0.0) == -math.inf and D.norm_ppf(1.0) == math.inf


def test_normal_tail_near_and_far():
    z = np.array([-40.0, -8.0, -2.0, -1.99, -0.3, 0.0, 1.0, 1.999, 2.0, 2.001, 5.0, 30.0])
    logs, hazard = D.normal_tail(z)
    tail = np.array([D.norm_sf(v) for v in z])
    assert np.allclose(logs, np.log(tail), rtol=1e-10, atol=1e-14)
    assert np.allclose(hazard, np.array([D.norm_pdf(v) for v in z]) / tail, rtol=1e-9)
    # Far beyond the smallest double the tail follows its expansion.
    logs, hazard = D.normal_tail(np.array([200.0]))
    assert logs[0] == pytest.approx(-20000 - math.log(200 * math.sqrt(2 * math.pi)) + math.log1p(-1 / 40000), rel=1e-12)
    assert hazard[0] == pytest.approx(200.005, rel=1e-6)
