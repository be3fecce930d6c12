"""Survival analysis: Kaplan-Meier, life tables, medians, risk tables, log-rank,
Cox proportional hazards (Efron ties, weights, robust variance), the
proportional-hazards score test and accelerated failure time models.

Follow-up times are whole days, so every per-time table has at most one row
per distinct day of the study span, however many patients there are.  The
patient-level work -- grouping rows by time, the exp(x'b) risk sums of each
Newton step, per-patient score residuals, AFT likelihood terms -- runs on
Spark; the per-time tables (bounded by the span, not by the data) and the
p x p Newton systems are finished on the driver.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.dist import chi2_sf, exp_or_inf, norm_sf, normal_tail
from cohortkit.operators.joins import checked_broadcast
from cohortkit.session import cut_lineage

Z975 = 1.959964
# Curves come from sums of logs, so a level counts as reached within this distance.
HALF_TOLERANCE = 1e-9
# Standard errors, per standard deviation of the covariate, from which a likelihood counts as flat.
ENDLESS_SE = 50.0


def _df(spark, rows, schema):
    """Rows as a DataFrame; numbers without a value (NaN) become NULL, infinite ones stay."""
    return spark.createDataFrame([tuple(_plain(v) for v in r) for r in rows], schema)


def _plain(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(v)
    return v


# --- Kaplan-Meier -----------------------------------------------------------

def km_table(surv: DataFrame, time: str = "time", status: str = "status", stratum: str = "stratum") -> DataFrame:
    """Kaplan-Meier curve per stratum with Greenwood errors and log-type limits.

    One grouped pass gives events and censorings per (stratum, time); the
    at-risk counts are reverse cumulative sums and the survival product a
    cumulative sum of logs, both windows partitioned by stratum over the
    per-time table.
    """
    per_time = (surv.groupBy(stratum, time)
                .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(F.col(status).cast("long")).alias("n_event")))
    back = Window.partitionBy(stratum).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, 0)
    fwd = Window.partitionBy(stratum).orderBy(F.col(time).asc()).rowsBetween(Window.unboundedPreceding, 0)
    t = per_time.withColumn("n_risk", F.sum("n_rows").over(back))
    d, n = F.col("n_event"), F.col("n_risk")
    t = (t.withColumn("zero", F.sum(F.when(d == n, 1).otherwise(0)).over(fwd))
         .withColumn("logs", F.sum(F.when(d < n, F.log1p(-d / n)).otherwise(0.0)).over(fwd))
         .withColumn("gw", F.sum(F.when(d < n, d / (n * (n - d))).otherwise(0.0)).over(fwd)))
    s = F.when(F.col("zero") > 0, F.lit(0.0)).otherwise(F.exp("logs"))
    alive = F.col("zero") == 0
    return t.select(
        F.col(stratum).alias("stratum"), F.col(time).cast("double").alias("time"),
        F.col("n_risk").cast("bigint").alias("n_risk"), F.col("n_event").cast("bigint").alias("n_event"),
        (F.col("n_rows") - F.col("n_event")).cast("bigint").alias("n_censor"),
        s.alias("surv"),
        F.when(alive, s * F.sqrt("gw")).alias("std_err"),
        F.when(alive, s * F.exp(-Z975 * F.sqrt("gw"))).alias("lo"),
        F.when(alive, F.least(F.lit(1.0), s * F.exp(Z975 * F.sqrt("gw")))).alias("hi"))


def stratified(surv: DataFrame, by: str | None, labels: Sequence[str] = (), with_all: bool = True) -> DataFrame:
    """Rows of ``surv`` tagged with stratum 'all' and/or the text value of ``by``."""
    parts = []
    if with_all:
        parts.append(surv.withColumn("stratum", F.lit("all")))
    if by is not None:
        s = surv.withColumn("stratum", F.col(by).cast("string"))
        if labels:
            s = s.filter(F.col("stratum").isin(list(labels)))
        parts.append(s)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def life_table(surv: DataFrame, km_all: DataFrame, points: Sequence[float]) -> DataFrame:
    """Curve values at given times (last curve time <= point), at-risk and cumulative events."""
    spark = surv.sparkSession
    per_time = surv.groupBy("time").agg(F.count(F.lit(1)).alias("n"), F.sum("status").alias("d")).collect()
    curve = sorted((r["time"], r["surv"], r["std_err"], r["lo"], r["hi"]) for r in km_all.collect())
    tmax = max((r["time"] for r in per_time), default=None)
    rows = []
    for p in points:
        if tmax is None or p > tmax:
            continue
        before = [c for c in curve if c[0] <= p]
        s, se, lo, hi = (before[-1][1:] if before else (1.0, 0.0, 1.0, 1.0))
        n_risk = sum(r["n"] for r in per_time if r["time"] >= p)
        n_event = sum(r["d"] for r in per_time if r["time"] <= p)
        rows.append((float(p), n_risk, n_event, s, se, lo, hi))
    return _df(spark, rows, "time double, n_risk bigint, n_event bigint, surv double, std_err double, lo double, "
               "hi double")


def _first_time(curve, col, level=0.5):
    for r in curve:
        v = r[col]
        if v is not None and v <= level + HALF_TOLERANCE:
            return r
    return None


def median_survival(km: DataFrame) -> DataFrame:
    """Median (midpoint rule when S hits 0.5 exactly) and limits per stratum."""
    rows = km.collect()
    out = []
    for st in sorted({r["stratum"] for r in rows}):
        curve = sorted((r for r in rows if r["stratum"] == st), key=lambda r: r["time"])
        med = None
        hit = _first_time(curve, "surv")
        if hit is not None:
            med = hit["time"]
            if abs(hit["surv"] - 0.5) <= HALF_TOLERANCE:
                later = [r for r in curve if r["time"] > hit["time"] and r["n_event"] > 0]
                if later:
                    med = (hit["time"] + later[0]["time"]) / 2.0
        lo = _first_time(curve, "hi")
        hi = _first_time(curve, "lo")
        out.append((st, med, lo["time"] if lo else None, hi["time"] if hi else None))
    return _df(km.sparkSession, out, "stratum string, median double, lo double, hi_t double")


def risk_table(surv: DataFrame, by: str, step: float = 500.0) -> DataFrame:
    """At-risk counts and cumulative events at regular breaks per stratum (from per-time counts)."""
    tmax = surv.agg(F.max("time")).first()[0]
    schema = "stratum string, brk double, n_risk bigint, n_event_cum bigint"
    if tmax is None:
        return _df(surv.sparkSession, [], schema)
    breaks = [i * step for i in range(int(tmax // step) + 1)]
    per = (surv.groupBy(F.col(by).cast("string").alias("stratum"), "time")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("status").alias("d")))
    grid = F.array(*[F.lit(float(b)) for b in breaks])
    x = per.select("stratum", "time", "n", "d", F.explode(grid).alias("brk"))
    return (x.groupBy("stratum", "brk")
            .agg(F.sum(F.when(F.col("time") >= F.col("brk"), F.col("n")).otherwise(0)).cast("bigint").alias("n_risk"),
                 F.sum(F.when(F.col("time") <= F.col("brk"), F.col("d")).otherwise(0)).cast("bigint")
                 .alias("n_event_cum")))


def logrank(surv: DataFrame, by: str) -> DataFrame:
    """Two-group log-rank test from per-(time, group) counts."""
    per = (surv.groupBy(F.col(by).cast("string").alias("g"), "time")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("status").alias("d")).collect())
    groups = sorted({r["g"] for r in per})
    times = sorted({r["time"] for r in per})
    ix = {t: i for i, t in enumerate(times)}
    n_at = {g: np.zeros(len(times)) for g in groups}
    d_at = {g: np.zeros(len(times)) for g in groups}
    for r in per:
        n_at[r["g"]][ix[r["time"]]] += r["n"]
        d_at[r["g"]][ix[r["time"]]] += r["d"]
    risk = {g: np.cumsum(n_at[g][::-1])[::-1] for g in groups}
    n_tot = sum(risk.values())
    d_tot = sum(d_at.values())
    exp_ = {g: float(np.sum(np.where(n_tot > 0, d_tot * risk[g] / np.where(n_tot > 0, n_tot, 1), 0))) for g in groups}
    chi2 = p = None
    if len(groups) == 2:
        g1 = groups[0]
        ok = n_tot > 1
        frac = np.where(ok, risk[g1] / np.where(ok, n_tot, 1), 0)
        v = float(np.sum(np.where(ok, d_tot * (n_tot - d_tot) / np.where(ok, n_tot - 1, 1) * frac * (1 - frac), 0)))
        o1 = float(d_at[g1].sum())
        if v > 0:
            chi2 = (o1 - exp_[g1]) ** 2 / v
            p = chi2_sf(chi2, 1)
    rows = [(g, int(n_at[g].sum()), int(d_at[g].sum()), exp_[g], chi2, p) for g in groups]
    return _df(surv.sparkSession, rows, "grp string, n bigint, observed bigint, expected double, chi2 double, p double")


# --- Cox proportional hazards ----------------------------------------------

def _per_time_fn(covs: Sequence[str], beta: np.ndarray, means: np.ndarray, weight: str | None):
    """mapInPandas: per-partition, per-time risk and event sums (long format)."""
    import pandas as pd

    p = len(covs)
    iu = np.triu_indices(p)

    def fn(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[list(covs)].to_numpy(dtype=float) - means
            w = pdf[weight].to_numpy(dtype=float) if weight else np.ones(len(pdf))
            ev = pdf["status"].to_numpy(dtype=float)
            e = w * np.exp(x @ beta)
            xx = (x[:, :, None] * x[:, None, :])[:, iu[0], iu[1]]
            cols = {"r0": e}
            for j in range(p):
                cols[f"r1_{j}"] = e * x[:, j]
                cols[f"a1_{j}"] = ev * e * x[:, j]
                cols[f"u_{j}"] = ev * w * x[:, j]
            for k in range(xx.shape[1]):
                cols[f"r2_{k}"] = e * xx[:, k]
                cols[f"a2_{k}"] = ev * e * xx[:, k]
            cols["a0"] = ev * e
            cols["d"] = ev
            cols["dw"] = ev * w
            cols["ueta"] = ev * w * (x @ beta)
            frame = pd.DataFrame(cols)
            frame["time"] = pdf["time"].to_numpy(dtype=float)
            yield frame.groupby("time", as_index=False).sum()

    return fn


def _per_time_schema(p: int) -> str:
    names = ["time", "r0"] + [f"r1_{j}" for j in range(p)] + [f"a1_{j}" for j in range(p)] + \
            [f"u_{j}" for j in range(p)] + [f"r2_{k}" for k in range(p * (p + 1) // 2)] + \
            [f"a2_{k}" for k in range(p * (p + 1) // 2)] + ["a0", "d", "dw", "ueta"]
    return ", ".join(f"{n} double" for n in names)


def _per_time(data: DataFrame, covs, beta, means, weight):
    p = len(covs)
    fn = _per_time_fn(covs, beta, means, weight)
    schema = _per_time_schema(p)
    cols = [c.split(" ")[0] for c in schema.split(", ") if not c.startswith("time")]
    rows = (data.mapInPandas(fn, schema).groupBy("time").agg(*[F.sum(c).alias(c) for c in cols])
            .orderBy("time").collect())
    return rows, cols


# Tied deaths of a day whose terms are added one by one; the sum over any more has a closed form.
_SINGLE_TERMS = 32


def _many_ties(first: np.ndarray, step: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of log(x), 1/x and 1/x^2 over x = first, first - step, ... with ``n`` terms each.

    Euler-Maclaurin sums at midpoints; the last x must be many steps above 0.
    """
    high = first / step + 0.5
    low = high - n

    def corrected(integral, d1, d3, d5):
        return integral - (d1(high) - d1(low)) / 24 + 7 * (d3(high) - d3(low)) / 5760 - 31 * (d5(high) - d5(low)) / 967680

    logs = corrected(n * np.log(low) + high * np.log1p(n / low) - n, lambda x: 1 / x, lambda x: 2 / x ** 3, lambda x: 24 / x ** 5)
    ones = corrected(np.log1p(n / low), lambda x: -1 / x ** 2, lambda x: -6 / x ** 4, lambda x: -120 / x ** 6)
    squares = corrected(n / low / high, lambda x: -2 / x ** 3, lambda x: -24 / x ** 5, lambda x: -720 / x ** 7)
    return logs + n * np.log(step), ones / step, squares / step ** 2


def _outer(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a[:, :, None] * b[:, None, :]


def _efron(rows, p: int):
    """Log partial likelihood, score, information and the parts of each event time, from per-time sums.

    With d deaths at a time, term l = 0 .. d - 1 takes the share l / d of the
    dead out of the risk set.  The work depends on the number of times, not on
    the deaths.
    """
    upper = np.triu_indices(p)

    def vectors(name):
        return np.array([[r[f"{name}_{j}"] for j in range(p)] for r in rows], float).reshape(len(rows), p)

    def matrices(name):
        out = np.zeros((len(rows), p, p))
        values = np.array([[r[f"{name}_{k}"] for k in range(len(upper[0]))] for r in rows], float).reshape(len(rows), -1)
        out[:, upper[0], upper[1]] = values
        out[:, upper[1], upper[0]] = values
        return out

    def at_risk(x):
        return np.cumsum(x[::-1], axis=0)[::-1]

    one = {c: np.array([r[c] for r in rows], float) for c in ("time", "r0", "a0", "d", "dw", "ueta")}
    d = np.rint(one["d"])
    dead = d > 0
    s0, s1, s2 = (at_risk(x)[dead] for x in (one["r0"], vectors("r1"), matrices("r2")))
    a0, a1, a2, u = one["a0"][dead], vectors("a1")[dead], matrices("a2")[dead], vectors("u")[dead]
    d, dw = d[dead], one["dw"][dead]
    wbar = dw / d

    # Sums over the terms: log of the risk, 1 / risk, mean, variance, mean / risk, and the
    # last two but one weighted by the share of the dead still in the set.
    logs, inv, own = np.zeros((3, len(d)))
    mean, slope, own_slope = np.zeros((3, len(d), p))
    var = np.zeros((len(d), p, p))
    for back in range(1, _SINGLE_TERMS + 1):
        on = (d >= back).astype(float)
        f = np.maximum(d - back, 0) / d
        risk = s0 - f * a0
        m = (s1 - f[:, None] * a1) / risk[:, None]
        logs += on * np.log(risk)
        inv += on / risk
        own += on * (1 - f) / risk
        mean += on[:, None] * m
        slope += (on / risk)[:, None] * m
        own_slope += (on * (1 - f) / risk)[:, None] * m
        var += on[:, None, None] * ((s2 - f[:, None, None] * a2) / risk[:, None, None] - _outer(m, m))
    many = d > _SINGLE_TERMS
    if many.any():
        n, c0, c1, c2 = (d - _SINGLE_TERMS)[many], a0[many], a1[many], a2[many]
        log_sum, ones, squares = _many_ties(s0[many], c0 / d[many], n)
        # Each term's sums are a fixed part plus one in proportion to the risk: s - f a = fixed + risk * a / a0.
        ratio = s0[many] / c0
        fixed, part = s1[many] - ratio[:, None] * c1, c1 / c0[:, None]
        fixed2, part2 = s2[many] - ratio[:, None, None] * c2, c2 / c0[:, None, None]
        n1, o1, q1 = n[:, None], ones[:, None], squares[:, None]
        n2, o2, q2 = n1[:, None], o1[:, None], q1[:, None]
        logs[many] += log_sum
        inv[many] += ones
        own[many] += (1 - ratio) * ones + n / c0
        mean[many] += fixed * o1 + n1 * part
        slope[many] += fixed * q1 + part * o1
        own_slope[many] += (1 - ratio)[:, None] * (fixed * q1 + part * o1) + (fixed * o1 + n1 * part) / c0[:, None]
        var[many] += (fixed2 * o2 + n2 * part2 - _outer(fixed, fixed) * q2 - (_outer(fixed, part) + _outer(part, fixed)) * o2
                      - n2 * _outer(part, part))
    w1 = wbar[:, None]
    loglik = float(one["ueta"].sum() - (wbar * logs).sum())
    events = {"time": one["time"][dead], "d": d, "dw": dw, "u": u, "h0": wbar * inv, "mean": w1 * mean, "var": w1[:, None] * var,
              "h1": w1 * slope, "own_h0": wbar * own, "own_h1": w1 * own_slope}
    return loglik, (u - w1 * mean).sum(axis=0), events["var"].sum(axis=0), events


def cox_fit(data: DataFrame, covs: Sequence[str], weight: str | None = None, max_iter: int = 50,
            tol: float = 1e-9) -> dict:
    """Newton-Raphson for the Efron partial likelihood; one Spark pass per step.

    ``data`` has columns time, status, the covariates (and the weight).
    Covariates are centred by their means (estimates unchanged).  Constant
    covariates are reported with NULL estimates, and a fit that does not
    settle warns.  ``endless`` marks coefficients without a finite maximum.
    """
    stats = data.agg(F.count(F.lit(1)).alias("n"), F.sum("status").alias("d"),
                     *[F.avg(c).alias(f"m_{c}") for c in covs],
                     *[F.stddev_samp(c).alias(f"s_{c}") for c in covs]).first()
    n, n_event = stats["n"], int(stats["d"] or 0)
    active = [c for c in covs if stats[f"s_{c}"] is not None and stats[f"s_{c}"] > 0]
    means = np.array([stats[f"m_{c}"] for c in active], dtype=float)
    p = len(active)
    beta = np.zeros(p)
    ll0 = ll = None
    info = np.zeros((p, p))
    events: dict = {}
    if p and n_event:
        rows, _ = _per_time(data, active, beta, means, weight)
        ll, score, info, events = _efron(rows, p)
        ll0 = ll
        converged = False
        for _ in range(max_iter):
            try:
                step = np.linalg.solve(info, score)
            except np.linalg.LinAlgError:
                step = np.linalg.lstsq(info, score, rcond=None)[0]
            new = beta + step
            for _half in range(20):
                rows, _ = _per_time(data, active, new, means, weight)
                ll_new, score_new, info_new, events_new = _efron(rows, p)
                if ll_new >= ll - 1e-12 or not math.isfinite(ll):
                    break
                new = beta + (new - beta) / 2
            converged = abs(ll_new - ll) <= tol * (abs(ll) + 1e-12)
            beta, ll, score, info, events = new, ll_new, score_new, info_new, events_new
            if converged:
                break
        if not converged:
            warnings.warn(f"no convergence in {max_iter} steps for the survival model of {active}", RuntimeWarning, stacklevel=2)
    cov = np.linalg.inv(info) if p and n_event and np.linalg.matrix_rank(info) == p else None
    spread = np.array([stats[f"s_{c}"] for c in active], dtype=float)
    endless = np.sqrt(np.maximum(np.diag(cov), 0)) * spread > ENDLESS_SE if cov is not None else np.zeros(p, bool)
    return {"covs": list(covs), "active": active, "beta": beta, "cov": cov, "loglik": ll, "loglik0": ll0,
            "n": n, "n_event": n_event, "means": means, "info": info, "events": events, "times": [r["time"] for r in rows] if events else [],
            "weight": weight, "endless": endless}


def cox_rows(fit: dict, robust_se: np.ndarray | None = None):
    out = []
    se_all = robust_se if robust_se is not None else (np.sqrt(np.diag(fit["cov"])) if fit["cov"] is not None else None)
    for c in fit["covs"]:
        if c in fit["active"] and se_all is not None:
            j = fit["active"].index(c)
            b, se = float(fit["beta"][j]), float(se_all[j])
            if j in np.flatnonzero(fit.get("endless", ())):  # the likelihood keeps rising, so only the direction is known
                b = math.copysign(math.inf, b)
                out.append((c, b, math.inf if b > 0 else 0.0, None, None, None, None, None))
                continue
            z = b / se if se > 0 else math.nan
            p = min(1.0, 2 * norm_sf(abs(z))) if not math.isnan(z) else math.nan
            out.append((c, b, exp_or_inf(b), se, z, p, exp_or_inf(b - Z975 * se), exp_or_inf(b + Z975 * se)))
        else:
            out.append((c, None, None, None, None, None, None, None))
    return out


COX_SCHEMA = ("term string, coef double, hr double, se double, z double, p double, hr_lo double, hr_hi double, "
              "n bigint, n_event bigint, loglik double, lr_test double")


def cox_report(data: DataFrame, covs: Sequence[str]) -> DataFrame:
    fit = cox_fit(cut_lineage(data), covs)
    lr = 2 * (fit["loglik"] - fit["loglik0"]) if fit["loglik"] is not None else None
    rows = [r + (fit["n"], fit["n_event"], fit["loglik"], lr) for r in cox_rows(fit)]
    return _df(data.sparkSession, rows, COX_SCHEMA)


def cox_robust_report(data: DataFrame, covs: Sequence[str], weight: str, cluster: str | None = None) -> DataFrame:
    """Weighted Cox fit with the sandwich variance I^-1 (sum U U') I^-1 of weighted score residuals U.

    Residuals are added up per ``cluster`` first, if one is named.  Each row
    gets the hazard sums up to its own time from a table with one row for each
    distinct time.
    """
    data = cut_lineage(data)
    fit = cox_fit(data, covs, weight=weight)
    spark = data.sparkSession
    schema = "term string, coef double, hr double, robust_se double, z double, p double, hr_lo double, hr_hi double"
    active, events = fit["active"], fit["events"]
    p = len(active)
    if fit["cov"] is None or not p:
        return _df(spark, [(c, None, None, None, None, None, None, None) for c in covs], schema)
    # Rows still at risk after a time carry its whole hazard; those that die at it only their share.
    hazard = np.column_stack([events["h0"], events["h1"]])
    own = np.column_stack([events["own_h0"], events["own_h1"]])
    total = np.vstack([np.zeros(p + 1), np.cumsum(hazard, axis=0)])
    times = np.array(fit["times"], float)
    after = np.searchsorted(events["time"], times, "right")
    here = np.isin(times, events["time"])
    at = np.maximum(after - 1, 0)
    dying = np.where(here[:, None], total[at] + own[at], 0.0)
    centre = np.where(here[:, None], (events["mean"] / events["dw"][:, None])[at], 0.0)
    names = ["time", *[f"h_{k}" for k in range(p + 1)], *[f"o_{k}" for k in range(p + 1)], *[f"c_{k}" for k in range(p)]]
    table = spark.createDataFrame(np.column_stack([times, total[after], dying, centre]).tolist(), ", ".join(f"{c} double" for c in names))
    rows = data.select("time", "status", F.col(weight).cast("double").alias("w"), (F.col(cluster) if cluster else F.lit(None)).alias("cluster"),
                       *[(F.col(c).cast("double") - float(m)).alias(f"x_{k}") for k, (c, m) in enumerate(zip(active, fit["means"]))])
    risk = F.exp(sum((F.col(f"x_{k}") * float(b) for k, b in enumerate(fit["beta"])), F.lit(0.0)))
    died = F.col("status") == 1

    def hazard_sum(k):
        return F.when(died, F.col(f"o_{k}")).otherwise(F.col(f"h_{k}"))

    residuals = [(F.col("w") * (F.when(died, F.col(f"x_{k}") - F.col(f"c_{k}")).otherwise(0.0)
                                - risk * (F.col(f"x_{k}") * hazard_sum(0) - hazard_sum(k + 1)))).alias(f"u_{k}") for k in range(p)]
    scores = rows.join(checked_broadcast(table), "time").select("cluster", *residuals)
    if cluster:
        scores = scores.groupBy("cluster").agg(*[F.sum(f"u_{k}").alias(f"u_{k}") for k in range(p)])
    sums = scores.agg(*[F.sum(F.col(f"u_{a}") * F.col(f"u_{b}")).alias(f"s_{a}_{b}") for a in range(p) for b in range(p)]).first()
    meat = np.array([[sums[f"s_{a}_{b}"] for b in range(p)] for a in range(p)])
    robust = fit["cov"] @ meat @ fit["cov"]
    return _df(spark, cox_rows(fit, np.sqrt(np.diag(robust))), schema)


def zph_test(data: DataFrame, covs: Sequence[str], km_all: DataFrame) -> DataFrame:
    """Score test of proportional hazards against g(t) = 1 - KM(t-), centred over events."""
    data = cut_lineage(data)
    fit = cox_fit(data, covs)
    spark = data.sparkSession
    active = fit["active"]
    p = len(active)
    schema = "term string, chi2 double, df int, p double"
    if fit["cov"] is None or not p:
        return _df(spark, [], schema)
    curve = sorted((r["time"], r["surv"]) for r in km_all.collect())
    steps, survival = np.array([t for t, _ in curve], float), np.array([1.0, *(v for _, v in curve)], float)
    events = fit["events"]
    g = 1.0 - survival[np.searchsorted(steps, events["time"], "left")]
    g = g - np.sum(g * events["d"]) / np.sum(events["d"])
    # Schoenfeld residuals at a time: the covariates of its dead minus the Efron means of the tied terms.
    u2 = g @ (events["u"] - events["mean"])
    i12, i22 = (np.tensordot(x, events["var"], 1) for x in (g, g * g))
    vmat = i22 - i12.T @ np.linalg.inv(fit["info"]) @ i12
    out = []
    for k, c in enumerate(active):
        chi = u2[k] ** 2 / vmat[k, k] if vmat[k, k] > 0 else math.nan
        out.append((c, chi, 1, chi2_sf(chi, 1)))
    glob = float(u2 @ np.linalg.solve(vmat, u2))
    out.append(("GLOBAL", glob, p, chi2_sf(glob, p)))
    return _df(spark, out, schema)


# --- accelerated failure time models ------------------------------------------

AFT_DISTS = ("exponential", "weibull", "loglogistic", "lognormal")


def _aft_fn(covs, beta, log_scale, dist):
    import pandas as pd

    def h_terms(z, ev):
        if dist in ("exponential", "weibull"):
            ez = np.exp(z)
            h = np.where(ev == 1, z - ez, -ez)
            h1 = np.where(ev == 1, 1 - ez, -ez)
            h2 = -ez
        elif dist == "loglogistic":
            big_f = 1.0 / (1.0 + np.exp(-z))
            log1pez = np.logaddexp(0.0, z)
            h = np.where(ev == 1, z - 2 * log1pez, -log1pez)
            h1 = np.where(ev == 1, 1 - 2 * big_f, -big_f)
            h2 = np.where(ev == 1, -2 * big_f * (1 - big_f), -big_f * (1 - big_f))
        else:
            log_tail, lam = normal_tail(z)
            h = np.where(ev == 1, -0.5 * z * z - 0.5 * math.log(2 * math.pi), log_tail)
            h1 = np.where(ev == 1, -z, -lam)
            h2 = np.where(ev == 1, -1.0, -lam * (lam - z))
        return h, h1, h2

    fixed_scale = dist == "exponential"

    def fn(batches):
        p = len(covs) + 1
        q = p + (0 if fixed_scale else 1)
        g = np.zeros(q)
        hm = np.zeros((q, q))
        ll = 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(dtype=float) for c in covs])
            y = np.log(pdf["time"].to_numpy(dtype=float))
            ev = pdf["status"].to_numpy(dtype=float)
            sigma = math.exp(log_scale)
            eta = x @ beta
            z = (y - eta) / sigma
            h, h1, h2 = h_terms(z, ev)
            ll += float(np.sum(h - ev * (log_scale + y)))
            d_eta = -h1 / sigma
            d_eta2 = h2 / sigma ** 2
            g[:p] += x.T @ d_eta
            hm[:p, :p] += (x * d_eta2[:, None]).T @ x
            if not fixed_scale:
                d_s = -z * h1 - ev
                d_es = (z * h2 + h1) / sigma
                d_s2 = z * h1 + z * z * h2
                g[p] += d_s.sum()
                hm[:p, p] += x.T @ d_es
                hm[p, :p] = hm[:p, p]
                hm[p, p] += d_s2.sum()
        vals = [ll] + list(g) + list(hm.ravel())
        yield pd.DataFrame({"k": np.arange(len(vals), dtype="int32"), "v": np.array(vals, dtype=float)})

    return fn


def _ascent_step(h: np.ndarray, g: np.ndarray) -> np.ndarray:
    """Newton step where the Hessian is negative definite, else an ascent step.

    The AFT log-likelihood in (beta, log scale) is not concave everywhere;
    far from the optimum the plain Newton direction can point downhill.
    Flipping the sign of (and flooring) the eigenvalues of -H keeps the step
    an ascent direction and leaves it unchanged near the optimum.
    """
    w, v = np.linalg.eigh(-(h + h.T) / 2)
    floor = 1e-10 * max(1.0, float(np.abs(w).max()))
    w = np.maximum(np.abs(w), floor)
    return v @ ((v.T @ g) / w)


def aft_fit(data: DataFrame, covs: Sequence[str], dist: str, max_iter: int = 100, tol: float = 1e-10) -> dict:
    """Maximum likelihood AFT fit by Newton steps (step halving); one Spark pass per step."""
    fixed_scale = dist == "exponential"
    p = len(covs) + 1
    q = p + (0 if fixed_scale else 1)
    start = data.agg(F.avg(F.log("time")).alias("m"), F.count(F.lit(1)).alias("n")).first()
    beta = np.zeros(p)
    beta[0] = start["m"] or 0.0
    log_scale = 0.0

    def evaluate(b, s):
        rows = (data.mapInPandas(_aft_fn(list(covs), b, s, dist), "k int, v double")
                .groupBy("k").agg(F.sum("v").alias("v")).collect())
        vec = np.zeros(1 + q + q * q)
        for r in rows:
            vec[r["k"]] = r["v"]
        return vec[0], vec[1:1 + q], vec[1 + q:].reshape(q, q)

    ll, g, h = evaluate(beta, log_scale)
    for _ in range(max_iter):
        step = _ascent_step(h, g)
        theta = np.concatenate([beta, [] if fixed_scale else [log_scale]])
        for _half in range(30):
            new = theta + step
            nb, ns = new[:p], (0.0 if fixed_scale else new[p])
            ll_new, g_new, h_new = evaluate(nb, ns)
            if math.isfinite(ll_new) and ll_new >= ll - 1e-12:
                break
            step = step / 2
        done = abs(ll_new - ll) <= tol * (abs(ll) + 1e-12)
        beta, log_scale, ll, g, h = nb, ns, ll_new, g_new, h_new
        if done:
            break
    cov = np.linalg.inv(-h)
    return {"beta": beta, "log_scale": log_scale, "cov": cov, "loglik": ll, "k": q, "dist": dist}


def aft_rows(fit: dict, covs: Sequence[str]):
    names = ["(Intercept)", *covs] + ([] if fit["dist"] == "exponential" else ["Log(scale)"])
    est = list(fit["beta"]) + ([] if fit["dist"] == "exponential" else [fit["log_scale"]])
    aic = -2 * fit["loglik"] + 2 * fit["k"]
    out = []
    for j, (nme, b) in enumerate(zip(names, est)):
        se = math.sqrt(fit["cov"][j, j]) if fit["cov"][j, j] > 0 else math.nan
        z = b / se if se and se > 0 else math.nan
        out.append((fit["dist"], nme, float(b), se, z, min(1.0, 2 * norm_sf(abs(z))) if not math.isnan(z) else None,
                    fit["loglik"], aic))
    return out


def aft_report(data: DataFrame, covs: Sequence[str], dists: Sequence[str] = AFT_DISTS) -> DataFrame:
    """One AFT fit per distribution; the input is materialised once for all Newton passes."""
    data = cut_lineage(data)
    rows = []
    for d in dists:
        rows += aft_rows(aft_fit(data, covs, d), covs)
    return _df(data.sparkSession, rows, "dist string, term string, estimate double, se double, z double, p double, "
               "loglik double, aic double")


def survival_aic(data: DataFrame, covs: Sequence[str]) -> DataFrame:
    """AIC of the AFT fits (full likelihood) and of the Cox fit (partial likelihood), ranked within each."""
    data = cut_lineage(data)
    rows = []
    for d in AFT_DISTS:
        f = aft_fit(data, covs, d)
        rows.append([d, "full", f["k"], -2 * f["loglik"] + 2 * f["k"]])
    c = cox_fit(data, covs)
    k = len(c["active"])
    rows.append(["cox", "partial", k, -2 * c["loglik"] + 2 * k if c["loglik"] is not None else None])
    for kind in ("full", "partial"):
        ranked = sorted([r for r in rows if r[1] == kind], key=lambda r: (math.inf if r[3] is None else r[3], r[0]))
        for i, r in enumerate(ranked):
            r.append(i + 1)
    return _df(data.sparkSession, [tuple(r) for r in rows], "model string, likelihood string, df int, aic double, "
               "rank int")
