"""Effect of a drug on survival: exposure that starts during follow-up, and several adjustments side by side."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators import survival as V
from cohortkit.session import cut_lineage

ESTIMATES = ("coef", "hr", "se", "z", "p", "hr_lo", "hr_hi")
# Share of a covariate's variance that the ones before it must leave unexplained.
LEAST_OWN_SHARE = 1e-9


def exposure_from(data: DataFrame, first: str, exposed: str = "exposed", sign: str = "sign") -> DataFrame:
    """Rows whose signed sum at each time has every patient unexposed up to day ``first`` and exposed after it.

    Risk sets are sums over all rows whose time is not yet reached.  A patient
    who switches counts as exposed in the last row; two more rows that end
    with the switch take that off and put an unexposed patient in.  A model
    that weighs rows by ``sign`` so needs no table of patients by death time.
    """
    on = F.col(first) < F.col("time")
    last = F.struct("time", "status", F.when(on, 1).otherwise(0).alias(exposed), F.lit(1.0).alias(sign))
    before = [F.struct(F.col(first).cast("double").alias("time"), F.lit(0).alias("status"), F.lit(x).alias(exposed),
                       F.lit(s).alias(sign)) for x, s in ((1, -1.0), (0, 1.0))]
    rows = F.when(on & (F.col(first) > 0), F.array(last, *before)).otherwise(F.array(last))
    others = [c for c in data.columns if c not in ("time", "status", first)]
    data = data.withColumn("time", F.col("time").cast("double")).withColumn("status", F.col("status").cast("int"))
    return data.select(*others, F.explode(rows).alias("r")).select(*others, "r.*")


def _settled(rows: Sequence[dict]) -> bool:
    """Whether every coefficient of a fit is a finite maximum with a curvature that gives an error."""
    values = [v for r in rows for v in (r["coef"], r.get("robust_se", r.get("se")))]
    return bool(rows) and all(v is not None and math.isfinite(v) for v in values)


def switch_cox_report(data: DataFrame, first: str, covs: Sequence[str]) -> DataFrame:
    """Cox model on exposure from day ``first`` on and ``covs``; no estimates without a unique finite maximum."""
    data = cut_lineage(data)
    terms = ("exposed", *covs)
    fit = V.cox_fit(cut_lineage(exposure_from(data, first)), terms, weight="sign")
    rows = [dict(zip(("term", *ESTIMATES), r)) for r in V.cox_rows(fit)]
    if not _settled(rows):
        rows = [{"term": t} for t in terms]
    n = data.count()
    return data.sparkSession.createDataFrame(
        [(r["term"], *[r.get(c) for c in ESTIMATES], n, fit["n_event"]) for r in rows],
        "term string, " + ", ".join(f"{c} double" for c in ESTIMATES) + ", n bigint, n_event bigint")


def independent(data: DataFrame, covs: Sequence[str]) -> list[str]:
    """``covs`` without those that are constant or linear combinations of earlier ones."""
    pairs = [(i, j) for i in range(len(covs)) for j in range(i + 1)]
    sums = data.agg(*[F.covar_pop(F.col(covs[i]).cast("double"), F.col(covs[j]).cast("double")) for i, j in pairs]).first()
    cov = np.zeros((len(covs), len(covs)))
    for (i, j), v in zip(pairs, sums):
        cov[i, j] = cov[j, i] = v or 0.0
    kept: list[int] = []
    for i in range(len(covs)):
        own = cov[i, i]
        if kept:
            own = own - cov[i, kept] @ np.linalg.solve(cov[np.ix_(kept, kept)], cov[kept, i])
        if own > LEAST_OWN_SHARE * cov[i, i]:
            kept.append(i)
    return [covs[i] for i in kept]


def hazard_ratio(data: DataFrame, treat: str, covs: Sequence[str], weight: str | None = None) -> dict:
    """Estimates for ``treat`` in a Cox model with ``covs``; weighted ones with robust errors.

    Empty if the treatment does not vary or the likelihood has no finite maximum.
    """
    kept = independent(data, (treat, *covs))
    if treat not in kept:
        return {}
    report = V.cox_robust_report(data, kept, weight) if weight else V.cox_report(data, kept)
    rows = [r.asDict() for r in report.collect()]
    if not _settled(rows):
        return {}
    found = next(r for r in rows if r["term"] == treat)
    return {**found, "se": found.get("robust_se", found.get("se"))}
