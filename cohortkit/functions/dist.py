"""Distribution functions for test statistics.

Normal, Student t, chi-square and F tails plus quantiles.  The incomplete
gamma and beta functions behind them are integrated numerically.  They are
applied to a handful of statistics per report, never to data-sized columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

import numpy as np


def norm_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def norm_sf(x: float) -> float:
    return 0.5 * math.erfc(x / math.sqrt(2.0))


def norm_pdf(x: float) -> float:
    return math.exp(-0.5 * x * x) / math.sqrt(2.0 * math.pi)


def norm_ppf(p: float) -> float:
    """Standard normal quantile."""
    if not 0.0 <= p <= 1.0:
        raise ValueError("p outside [0, 1]")
    return NormalDist().inv_cdf(p) if 0.0 < p < 1.0 else math.inf * (p - 0.5)


def normal_tail(z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log P(Z > z) and the hazard, density over tail, for whole arrays and however far out.

    Between -2 and 2 the distribution function is a power series; beyond, the
    ratio of tail and density is a continued fraction in |z|.
    """
    size = np.abs(z)
    density = np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    far = np.maximum(size, 2.0)
    fraction = far
    for k in range(160, 0, -1):
        fraction = far + k / fraction
    near = np.clip(z, -2.0, 2.0)
    term = total = near
    for k in range(1, 40):
        term = term * near * near / (2 * k + 1)
        total = total + term
    middle = 0.5 - total * density
    with np.errstate(divide="ignore", invalid="ignore"):
        log_tail = np.where(size < 2, np.log(np.maximum(middle, 1e-9)),
                            np.where(z > 0, -0.5 * z * z - 0.5 * math.log(2 * math.pi) - np.log(fraction), np.log1p(-density / fraction)))
    return log_tail, np.where(z >= 2, fraction, density / np.exp(np.maximum(log_tail, -5.0)))


# --- incomplete gamma and beta -------------------------------------------------

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(24)


def _integral(log_f: Callable[[np.ndarray], np.ndarray], scale: float) -> float:
    """Integral over (0, inf) of a falling function, given by its log; each octave of the axis is one Gauss rule."""
    low = scale * np.exp2(np.arange(-60.0, 40.0))
    start = np.concatenate([[0.0], low])
    width = np.concatenate([low[:1], low])
    at = start[:, None] + width[:, None] * (_NODES + 1) / 2
    return float(np.sum(np.exp(log_f(at)) * _WEIGHTS * width[:, None] / 2))


def gammainc_upper(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x); the smaller tail is integrated."""
    if x <= 0:
        return 1.0
    if math.isinf(x):
        return 0.0
    if x >= a:
        head = (a - 1) * math.log(x) - x - math.lgamma(a)
        return min(1.0, _integral(lambda s: head + (a - 1) * np.log1p(s / x) - s, 1.0))
    head = a * math.log(x) - math.lgamma(a)
    return max(0.0, 1.0 - _integral(lambda s: head - a * s - x * np.exp(-s), 1.0 / a))


def chi2_sf(x: float, df: float) -> float:
    if x is None or df is None or df <= 0 or math.isnan(x):
        return math.nan
    return gammainc_upper(df / 2.0, x / 2.0)


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b); the smaller tail is integrated."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > a / (a + b):
        return max(0.0, 1.0 - betainc(b, a, 1 - x)) if 1 - x < b / (a + b) else 1.0
    head = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x)
    rest = 1 - x
    return min(1.0, _integral(lambda s: head - a * s + (b - 1) * np.log(rest - x * np.expm1(-s)), 1.0 / a))


def t_sf(t: float, df: float) -> float:
    """P(T >= t) for Student t with ``df`` degrees of freedom."""
    if df is None or df <= 0 or t is None or math.isnan(t):
        return math.nan
    if math.isinf(t):
        return 0.0 if t > 0 else 1.0
    tail = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
    return tail if t >= 0 else 1.0 - tail


def t_two_sided(t: float, df: float) -> float:
    return min(1.0, 2.0 * t_sf(abs(t), df))


def t_ppf(p: float, df: float) -> float:
    """Student t quantile by bisection + Newton on ``t_sf``."""
    if not 0 < p < 1:
        raise ValueError("p outside (0, 1)")
    lo, hi = -1.0, 1.0
    while 1 - t_sf(lo, df) > p:
        lo *= 2
    while 1 - t_sf(hi, df) < p:
        hi *= 2
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if 1 - t_sf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-12 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def f_sf(f: float, df1: float, df2: float) -> float:
    """P(F >= f) for the F distribution."""
    if f is None or math.isnan(f) or df1 <= 0 or df2 <= 0:
        return math.nan
    if f <= 0:
        return 1.0
    return betainc(df2 / 2.0, df1 / 2.0, df2 / (df2 + df1 * f))


def kolmogorov_sf(lam: float) -> float:
    """Asymptotic two-sided Kolmogorov tail 2 sum (-1)^(k-1) exp(-2 k^2 lam^2), clipped."""
    if lam <= 0:
        return 1.0
    total = 0.0
    for k in range(1, 200):
        term = 2 * (-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam)
        total += term
        if abs(term) < 1e-16:
            break
    return min(1.0, max(0.0, total))


def exp_or_inf(x: float) -> float:
    """``math.exp`` that gives infinity where the result is too large, as for a fit without a finite maximum."""
    return math.exp(x) if x < 709.0 else math.inf if x == x else math.nan


def nan_to_none(x):
    if x is None:
        return None
    try:
        return None if math.isnan(x) or math.isinf(x) else float(x)
    except TypeError:
        return x
