"""Propensity scores, inverse-probability weights and covariate balance.

The propensity model is the distributed IRLS logistic fit (one pass over
the rows per iteration); scores are then a column expression on every row.
Weights, effective sample sizes and weighted means are grouped sums per
treatment arm -- two groups, so the per-arm tables joined back are tiny.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.glm import INTERCEPT, ModelSpec, fit_many, linear_predictor, logistic
from cohortkit.operators.joins import checked_broadcast

SMD_FLAG = 0.2


def propensity_scores(df: DataFrame, treat: str, covs: Sequence[str], key: str = "patid") -> DataFrame:
    """key, treat and the fitted probability of treatment from a maximum-likelihood logistic model."""
    cols = [INTERCEPT, *covs]
    fit = fit_many(df, treat, [ModelSpec(cols)], "binomial")[0]
    ps = logistic(linear_predictor(cols, fit.beta))
    return df.select(F.col(key), F.col(treat).cast("int").alias("treat"), ps.alias("ps"))


def ipw_weights(ps: DataFrame) -> DataFrame:
    """Average-treatment-effect weights 1/ps (treated) and 1/(1 - ps) (untreated), with per-arm ESS."""
    w = F.when(F.col("treat") == 1, 1.0 / F.col("ps")).otherwise(1.0 / (1.0 - F.col("ps")))
    rows = ps.withColumn("w", w)
    ess = rows.groupBy("treat").agg((F.sum("w") ** 2 / F.sum(F.col("w") ** 2)).alias("ess"))
    return rows.join(checked_broadcast(ess), "treat", "left").select(*ps.columns, "w", "ess")


def covariate_balance(df: DataFrame, treat: str, weight: str, continuous: Sequence[str],
                      binary: Sequence[str], flag_at: float = SMD_FLAG) -> DataFrame:
    """Standardised mean differences, unadjusted and weighted, in one aggregation.

    Continuous covariates are scaled by the unweighted sample sd of the
    treated; binary ones report the plain difference of proportions.
    """
    t1 = F.col(treat) == 1
    aggs = []
    for c in (*continuous, *binary):
        x = F.col(c).cast("double")
        for arm, cond in (("1", t1), ("0", ~t1)):
            aggs += [F.avg(F.when(cond, x)).alias(f"u{arm}_{c}"),
                     (F.sum(F.when(cond & x.isNotNull(), x * F.col(weight)))
                      / F.sum(F.when(cond & x.isNotNull(), F.col(weight)))).alias(f"w{arm}_{c}")]
        aggs.append(F.stddev_samp(F.when(t1, x)).alias(f"s_{c}"))
    r = df.agg(*aggs).first()
    rows = []
    for c in (*continuous, *binary):
        for sample, pre in (("unadjusted", "u"), ("weighted", "w")):
            m1, m0 = r[f"{pre}1_{c}"], r[f"{pre}0_{c}"]
            if m1 is None or m0 is None:
                diff = None
            elif c in continuous:
                s1 = r[f"s_{c}"]
                diff = (m1 - m0) / s1 if s1 else None
            else:
                diff = m1 - m0
            rows.append((c, sample, m1, m0, diff, int(diff is not None and abs(diff) > flag_at)))
    return df.sparkSession.createDataFrame(
        rows, "covariate string, sample string, m1 double, m0 double, diff double, flag int")
