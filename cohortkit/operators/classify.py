"""Evaluation of binary predictions: confusion counts, ROC curve and cut-offs.

All counts are conditional sums in one aggregation.  The ROC curve needs,
per distinct score, the positives and negatives strictly below it and the
next smaller distinct score; both come from the bucketed rank primitives,
so no step orders the whole table in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.joins import checked_broadcast
from cohortkit.operators.ranks import cumulative_by_value, with_previous_value


def _ratio(num, den):
    return F.when(den > 0, num / den)


def confusion_metrics(scored: DataFrame, predicted: str = "predicted_class", actual: str = "actual") -> DataFrame:
    """tp, fp, fn, tn and sensitivity, specificity, predictive values, accuracy (null on a zero denominator)."""
    p, a = F.col(predicted), F.col(actual)

    def count(cond):
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")

    c = scored.agg(count((p == 1) & (a == 1)).alias("tp"), count((p == 1) & (a == 0)).alias("fp"),
                   count((p == 0) & (a == 1)).alias("fn"), count((p == 0) & (a == 0)).alias("tn"))
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    return c.select("tp", "fp", "fn", "tn", _ratio(tp, tp + fn).alias("sensitivity"),
                    _ratio(tn, tn + fp).alias("specificity"), _ratio(tp, tp + fp).alias("ppv"),
                    _ratio(tn, tn + fn).alias("npv"), _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"))


def roc_curve(scored: DataFrame, score: str = "predicted", label: str = "actual") -> DataFrame:
    """Sensitivity and specificity at -inf, every midpoint of consecutive distinct scores, and +inf.

    Direction: a row is positive when score >= threshold if the median score of
    label 1 is at least that of label 0, else when score <= threshold.
    """
    rows = scored.filter(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        F.col(score).cast("double").alias("s"), F.when(F.col(label) == 1, 1).otherwise(0).alias("pos"),
        F.when(F.col(label) == 0, 1).otherwise(0).alias("neg"))
    stats = rows.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                     F.percentile(F.when(F.col("pos") == 1, F.col("s")), F.lit(0.5)).alias("m1"),
                     F.percentile(F.when(F.col("neg") == 1, F.col("s")), F.lit(0.5)).alias("m0")).first()
    n_pos, n_neg = float(stats["P"] or 0), float(stats["N"] or 0)
    upward = stats["m1"] is None or stats["m0"] is None or stats["m1"] >= stats["m0"]
    cum = cumulative_by_value(rows, "s", weights=["pos", "neg"])
    prev = with_previous_value(cum.select("s"), "s")
    mids = (cum.join(checked_broadcast(prev), "s").filter(F.col("prev").isNotNull())
            .select(((F.col("prev") + F.col("s")) / 2).alias("threshold"), "pos_below", "neg_below"))
    pb, nb = F.col("pos_below").cast("double"), F.col("neg_below").cast("double")
    if upward:
        sens, spec = (F.lit(n_pos) - pb) / n_pos, nb / n_neg
        ends = [(-math.inf, 1.0, 0.0), (math.inf, 0.0, 1.0)]
    else:
        sens, spec = pb / n_pos, (F.lit(n_neg) - nb) / n_neg
        ends = [(-math.inf, 0.0, 1.0), (math.inf, 1.0, 0.0)]
    if not n_pos or not n_neg:
        sens = sens if n_pos else F.lit(None).cast("double")
        spec = spec if n_neg else F.lit(None).cast("double")
        ends = [(t, s if n_pos else None, c if n_neg else None) for t, s, c in ends]
    middle = mids.select("threshold", sens.alias("sensitivity"), spec.alias("specificity"))
    edge = scored.sparkSession.createDataFrame(ends, "threshold double, sensitivity double, specificity double")
    return edge.unionByName(middle)


# Criteria this close are tied; they differ by rounding only.
TIE = 1e-12


def optimal_cutoff(roc: DataFrame) -> DataFrame:
    """ROC rows minimising |sens - spec| ('balance') and distance to (0, 1) ('corner'); ties all kept."""
    crit = {"balance": F.abs(F.col("sensitivity") - F.col("specificity")),
            "corner": F.sqrt((1 - F.col("specificity")) ** 2 + (1 - F.col("sensitivity")) ** 2)}
    out = None
    for name, expr in crit.items():
        scored = roc.select("threshold", "sensitivity", "specificity", expr.alias("value"))
        best = scored.agg(F.min("value").alias("best"))
        part = (scored.join(F.broadcast(best), F.col("value") <= F.col("best") + TIE)
                .select(F.lit(name).alias("criterion"), "threshold", "value", "sensitivity", "specificity"))
        out = part if out is None else out.unionByName(part)
    return out


Z975 = 1.959964


def auc_delong(scored: DataFrame, score: str = "predicted", label: str = "actual") -> DataFrame:
    """AUC (ties count one half) with the DeLong variance from placement values.

    Placement values depend only on a row's score, so they are computed once
    per distinct score from the cumulative label counts and weighted by the
    number of rows at that score.
    """
    rows = scored.filter(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        F.col(score).cast("double").alias("s"), F.when(F.col(label) == 1, 1).otherwise(0).alias("pos"),
        F.when(F.col(label) == 0, 1).otherwise(0).alias("neg"))
    tot = rows.agg(F.sum("pos").alias("m"), F.sum("neg").alias("n")).first()
    m, n = int(tot["m"] or 0), int(tot["n"] or 0)
    schema = "m bigint, n bigint, auc double, se double, ci_lo double, ci_hi double"
    if not m or not n:
        return scored.sparkSession.createDataFrame([(m, n, None, None, None, None)], schema)
    cum = cumulative_by_value(rows, "s", weights=["pos", "neg"])
    v10 = (F.col("neg_below") + 0.5 * F.col("neg")) / float(n)
    v01 = (F.lit(float(m)) - F.col("pos_below") - 0.5 * F.col("pos")) / float(m)
    s = cum.agg(F.sum(F.col("pos") * v10).alias("a1"), F.sum(F.col("pos") * v10 * v10).alias("a2"),
                F.sum(F.col("neg") * v01).alias("b1"), F.sum(F.col("neg") * v01 * v01).alias("b2")).first()
    auc = s["a1"] / m
    var10 = (s["a2"] - m * auc * auc) / (m - 1) if m > 1 else math.nan
    mean01 = s["b1"] / n
    var01 = (s["b2"] - n * mean01 * mean01) / (n - 1) if n > 1 else math.nan
    var = var10 / m + var01 / n
    se = math.sqrt(max(var, 0.0)) if math.isfinite(var) else None
    lo = max(0.0, auc - Z975 * se) if se is not None else None
    hi = min(1.0, auc + Z975 * se) if se is not None else None
    return scored.sparkSession.createDataFrame([(m, n, auc, se, lo, hi)], schema)


def kfold_auc(design: DataFrame, response: str, predictors, key: str, k: int, seed: int) -> DataFrame:
    """k-fold cross-validated AUC of a logistic model: one row per fold and fold 0 for pooled scores.

    Folds deal the rows out in the order of a seeded hash of the key, so fold
    sizes differ by at most one and assignment is stable under any
    partitioning.  The design is materialised once; each fold's fit is
    the distributed IRLS over the other folds.
    """
    from cohortkit.operators.glm import INTERCEPT, ModelSpec, fit_many, linear_predictor, logistic
    from cohortkit.operators.sampling import balanced_folds
    from cohortkit.session import cut_lineage

    cols = [INTERCEPT, *predictors]
    rows = design.filter(F.col(response).isNotNull())
    for c in predictors:
        rows = rows.filter(F.col(c).isNotNull())
    rows = cut_lineage(balanced_folds(rows.select(key, response, *predictors), key, k, seed))
    scored = None
    for f in range(1, k + 1):
        fit = fit_many(rows.filter(F.col("fold") != f), response, [ModelSpec(cols)], "binomial")[0]
        part = rows.filter(F.col("fold") == f).select(
            "fold", F.col(response).cast("int").alias("actual"),
            logistic(linear_predictor(cols, fit.beta)).alias("predicted"))
        scored = part if scored is None else scored.unionByName(part)
    scored = cut_lineage(scored)
    out = []
    for f in range(0, k + 1):
        part = scored if f == 0 else scored.filter(F.col("fold") == f)
        r = auc_delong(part).first()
        out.append((f, r["m"] + r["n"], r["auc"]))
    return design.sparkSession.createDataFrame(out, "fold int, n_test bigint, auc double")
