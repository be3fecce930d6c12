"""Generalised linear models fitted by IRLS over Spark aggregations.

A design is a DataFrame of numeric columns.  ``fit_many`` fits several
models at once -- different column subsets, row masks (complete cases of the
model's own columns) and fixed coefficients (offsets, for profile
likelihood) -- and every IRLS iteration is ONE distributed pass: each partition computes its
partial X'WX, X'Wz and deviance for every model with numpy (``mapInPandas``),
a group-by adds the partials, and (p^2 + p + 2) numbers per model reach the
driver, which solves the small systems.  Coefficients travel in the task
closure, so no per-iteration code generation is needed.
Stepwise searches, univariate screening and profile-likelihood grids are
therefore a handful of passes over the data instead of one pass per fit.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dist import chi2_sf, nan_to_none, norm_sf, t_two_sided

Z975 = 1.959964
INTERCEPT = "(Intercept)"


@dataclass
class ModelSpec:
    """Columns of a model (intercept is the column '(Intercept)' when listed)."""
    cols: list[str]
    fixed: dict[str, float] = field(default_factory=dict)   # column -> coefficient held fixed
    mask: list[str] | None = None                           # rows needing these non-null (default: cols + fixed)
    name: str = ""
    start: list[float] | None = None                        # initial coefficients (warm start)


@dataclass
class Fit:
    spec: ModelSpec
    beta: np.ndarray
    cov: np.ndarray | None
    deviance: float
    null_deviance: float | None
    n: int
    iterations: int
    converged: bool
    dispersion: float = 1.0

    @property
    def n_params(self) -> int:
        return len(self.spec.cols)

    @property
    def aic_binomial(self) -> float:
        return self.deviance + 2 * self.n_params




def _col(name: str) -> Column:
    return F.lit(1.0) if name == INTERCEPT else F.col(f"`{name}`").cast("double")










def _partition_stats(payload, response: str, weight: str | None, family: str):
    """mapInPandas function: per-partition IRLS sums of every model, long format (m, k, v).

    For model i with p columns the keys are 0 = weight total, 1 = deviance,
    2..2+p = X'Wz, then the upper triangle of X'WX row by row.
    """
    import numpy as np
    import pandas as pd

    def arr(pdf, c):
        if c == INTERCEPT:
            return np.ones(len(pdf))
        return pdf[c].to_numpy(dtype=float, na_value=np.nan)

    def fn(batches):
        acc = {i: np.zeros(2 + len(cols) + len(cols) * (len(cols) + 1) // 2)
               for i, (cols, _, _, _) in payload.items()}
        for pdf in batches:
            if pdf.empty:
                continue
            y = arr(pdf, response)
            pw = arr(pdf, weight) if weight else np.ones(len(pdf))
            for i, (cols, fixed, mask_cols, beta) in payload.items():
                m = ~np.isnan(y)
                for c in mask_cols:
                    m &= ~np.isnan(arr(pdf, c))
                if not m.any():
                    continue
                yy, ww = y[m], pw[m]
                x = np.column_stack([arr(pdf, c)[m] for c in cols]) if cols else np.zeros((m.sum(), 0))
                off = np.zeros(m.sum())
                for c, b in fixed.items():
                    off += b * arr(pdf, c)[m]
                if family == "gaussian":
                    eta = x @ (beta if beta is not None else np.zeros(len(cols))) + off
                    w, z, dev = np.ones_like(yy), yy, (yy - eta) ** 2
                else:
                    if beta is None:
                        mu = (yy + 0.5) / 2.0
                        eta = np.log(mu / (1 - mu))
                    else:
                        eta = x @ beta + off
                        mu = np.exp(-np.logaddexp(0.0, -eta))
                    w = np.maximum(mu * (1 - mu), 1e-12)
                    z = eta + (yy - mu) / w
                    dev = 2.0 * (yy * np.logaddexp(0.0, -eta) + (1 - yy) * np.logaddexp(0.0, eta))
                wt = w * ww
                p = len(cols)
                a = acc[i]
                a[0] += ww.sum()
                a[1] += (dev * ww).sum()
                if p:
                    a[2:2 + p] += x.T @ (wt * (z - off))
                    xtx = (x * wt[:, None]).T @ x
                    a[2 + p:] += xtx[np.triu_indices(p)]
        rows = [(i, k, float(v)) for i, vec in acc.items() for k, v in enumerate(vec)]
        yield pd.DataFrame(rows, columns=["m", "k", "v"]).astype({"m": "int32", "k": "int32", "v": "float64"})

    return fn


def _iteration_sums(design: DataFrame, response: str, weight: str | None, family: str, payload: dict) -> dict:
    """One distributed pass: per-partition numpy sums, reduced by a Spark group-by."""
    fn = _partition_stats(payload, response, weight, family)
    used = dict.fromkeys([response, *([weight] if weight else []), *(c for cols, fixed, mask, _ in payload.values()
                                                                    for c in (*cols, *fixed, *mask) if c != INTERCEPT)])
    rows = (design.select(*[F.col(f"`{c}`") for c in used]).mapInPandas(fn, "m int, k int, v double")
            .groupBy("m", "k").agg(F.sum("v").alias("v")).collect())
    out = {i: np.zeros(2 + len(c) + len(c) * (len(c) + 1) // 2) for i, (c, _, _, _) in payload.items()}
    for r in rows:
        out[r["m"]][r["k"]] = r["v"]
    return out


def _unpack(vec: np.ndarray, p: int):
    a = np.zeros((p, p))
    if p:
        a[np.triu_indices(p)] = vec[2 + p:]
        a = a + np.triu(a, 1).T
    return a, vec[2:2 + p].copy(), vec[0], vec[1]


def fit_many(design: DataFrame, response: str, specs: Sequence[ModelSpec], family: str = "binomial",
             weight: str | None = None, max_iter: int = 100, tol: float = 1e-8) -> list[Fit]:
    """Fit every spec by IRLS; one distributed pass per iteration for all of them.

    Convergence: relative deviance change below ``tol`` (binomial); the
    Gaussian family is solved in one step.
    """
    specs = list(specs)
    betas: list = [np.array(s.start, dtype=float) if s.start is not None
                   else (None if family == "binomial" and not s.fixed else np.zeros(len(s.cols))) for s in specs]
    masks = [[c for c in (s.mask if s.mask is not None else s.cols + list(s.fixed)) if c != INTERCEPT]
             for s in specs]
    good: list = [None] * len(specs)  # the last estimates that lowered the deviance
    done = [False] * len(specs)
    devs = [math.inf] * len(specs)
    info: list = [None] * len(specs)
    iters = [0] * len(specs)
    for it in range(max_iter + 1):
        active = [i for i in range(len(specs)) if not done[i]]
        if not active:
            break
        payload = {i: (list(specs[i].cols), dict(specs[i].fixed), masks[i], betas[i]) for i in active}
        sums = _iteration_sums(design, response, weight, family, payload)
        for i in active:
            p = len(specs[i].cols)
            a, b, n, dev = _unpack(sums[i], p)
            started = betas[i] is not None
            if started:
                info[i] = (a, n)
            if family == "gaussian":
                betas[i] = _solve(a, b) if p else np.zeros(0)
                info[i] = (a, n)
                done[i] = True
                iters[i] = 1
                continue
            if started and not dev <= devs[i] + tol * (abs(devs[i]) + 0.1) and good[i] is not None:
                # The step went too far: go back half of it.
                betas[i] = (betas[i] + good[i]) / 2
                iters[i] = it + 1
                continue
            if started and abs(dev - devs[i]) / (abs(dev) + 0.1) < tol:
                devs[i] = dev
                done[i] = True
                iters[i] = it
                continue
            if started:
                devs[i] = dev
            iters[i] = it + 1
            if p == 0:
                info[i] = (a, n)
                devs[i] = dev
                done[i] = True
                continue
            if it == max_iter:
                continue
            good[i] = betas[i]
            betas[i] = _solve(a, b)
    for i in range(len(specs)):
        if info[i] is None:
            info[i] = (np.zeros((len(specs[i].cols),) * 2), 0.0)
        if betas[i] is None:
            betas[i] = np.full(len(specs[i].cols), np.nan)
    if family == "gaussian":
        payload = {i: (list(s.cols), dict(s.fixed), masks[i], np.nan_to_num(betas[i])) for i, s in enumerate(specs)}
        sums = _iteration_sums(design, response, weight, family, payload)
        for i in range(len(specs)):
            devs[i] = sums[i][1]
    fits = []
    unfinished = [s.cols for s, ok in zip(specs, done) if not ok]
    if unfinished:
        warnings.warn(f"no convergence in {max_iter} steps for the models of {unfinished}", RuntimeWarning, stacklevel=2)
    for i, s in enumerate(specs):
        a, n = info[i]
        p = len(s.cols)
        cov = None
        if p and not np.any(np.isnan(betas[i])):
            cov = np.linalg.pinv(a) if np.linalg.matrix_rank(a) < p else np.linalg.inv(a)
        disp = 1.0
        if family == "gaussian":
            disp = devs[i] / (n - p) if n - p > 0 else math.nan
            if cov is not None:
                cov = cov * disp
        fits.append(Fit(s, betas[i], cov, devs[i], None, int(round(n)), iters[i], done[i], disp))
    return fits


def _solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Solve the normal equations; a singular system (aliased columns) gets the least-squares solution."""
    try:
        return np.linalg.solve(a, b)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(a, b, rcond=None)[0]


class cached_design:
    """Context manager: the design columns persisted while a model search runs.

    Iterative fits read the same small design many times; caching it keeps
    each IRLS pass an in-memory scan.  Lost cached blocks are recomputed
    from the (short) lineage, and the cache is released afterwards.
    """

    def __init__(self, df: DataFrame, cols: Sequence[str]):
        self.df = df.select(*[F.col(f"`{c}`") for c in dict.fromkeys(cols)])

    def __enter__(self) -> DataFrame:
        self.df = self.df.persist()
        return self.df

    def __exit__(self, *exc):
        self.df.unpersist()
        return False


def null_deviance(design: DataFrame, response: str, mask_cols: Sequence[str], family: str = "binomial") -> float:
    """Deviance of the intercept-only model on the rows complete in ``mask_cols``."""
    return fit_many(design, response, [ModelSpec([INTERCEPT], mask=list(mask_cols))], family)[0].deviance


def separated(fit: Fit) -> bool:
    """Whether a logistic fit separates its classes: every fitted probability reaches its label.

    The deviance then falls to nothing, whatever the units of the predictors.
    """
    return fit.cov is None or bool(np.any(np.isnan(fit.beta))) or fit.deviance < 1e-6 * max(fit.n, 1)


def coefficient_rows(fit: Fit, test: str = "z", df_resid: float | None = None):
    """(term, estimate, se, stat, p) per coefficient."""
    out = []
    for j, term in enumerate(fit.spec.cols):
        est = float(fit.beta[j])
        se = float(math.sqrt(fit.cov[j, j])) if fit.cov is not None and fit.cov[j, j] >= 0 else math.nan
        stat = est / se if se and se > 0 else math.nan
        if test == "t":
            p = t_two_sided(stat, df_resid) if not math.isnan(stat) else math.nan
        else:
            p = min(1.0, 2 * norm_sf(abs(stat))) if not math.isnan(stat) else math.nan
        out.append((term, est, se, stat, p))
    return out


def linear_predictor(cols: Sequence[str], beta: Sequence[float]) -> Column:
    """Column expression b0 + b1 x1 + ... for fitted coefficients (intercept named '(Intercept)')."""
    eta = F.lit(0.0)
    for c, b in zip(cols, beta):
        eta = eta + _col(c) * F.lit(float(b))
    return eta


def logistic(eta: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def lrt_p(dev_small: float, dev_big: float, df: int) -> float:
    return chi2_sf(dev_small - dev_big, df)


def clean(v):
    return nan_to_none(v)
