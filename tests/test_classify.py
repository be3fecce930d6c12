"""Confusion counts, ROC curve and cut-offs against brute-force Python versions."""

from __future__ import annotations

import math

import pytest
from conftest import data_dir

from cohortkit.operators import classify as C
from cohortkit.plans import model_jobs as J


def median(v):
    v = sorted(v)
    return v[len(v) // 2] if len(v) % 2 else (v[len(v) // 2 - 1] + v[len(v) // 2]) / 2


def above(t):
    return lambda s: s >= t


def below(t):
    return lambda s: s <= t


def roc_brute(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    up = median(pos) >= median(neg)
    ds = sorted({s for s, _ in pairs})
    ths = [-math.inf] + [(a + b) / 2 for a, b in zip(ds, ds[1:])] + [math.inf]
    out = {}
    for t in ths:
        call = above(t) if up else below(t)
        out[t] = (sum(call(s) for s in pos) / len(pos), sum(not call(s) for s in neg) / len(neg))
    return out


@pytest.mark.parametrize("flip", [False, True])
def test_roc_matches_brute_force(spark, flip):
    # tied scores across both labels, and a lone extreme score
    pairs = [(0.1, 0), (0.2, 0), (0.2, 1), (0.35, 0), (0.35, 0), (0.5, 1), (0.5, 0), (0.7, 1), (0.9, 1), (0.05, 0)]
    if flip:
        pairs = [(1 - s, y) for s, y in pairs]
    df = spark.createDataFrame(pairs, "predicted double, actual int")
    got = {r.threshold: (r.sensitivity, r.specificity) for r in C.roc_curve(df).collect()}
    want = roc_brute(pairs)
    assert len(got) == len(want)
    for t, (se, sp) in want.items():
        g = got[min(got, key=lambda k: abs(k - t) if math.isfinite(k) and math.isfinite(t) else
                    (0 if k == t else math.inf))]
        assert g == pytest.approx((se, sp))


def test_confusion_and_cutoffs(spark):
    rows = [(1, 1), (1, 0), (0, 1), (0, 0), (0, 0), (1, 1)]
    df = spark.createDataFrame(rows, "predicted_class int, actual int")
    r = C.confusion_metrics(df).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (2, 1, 1, 2)
    assert r.sensitivity == pytest.approx(2 / 3) and r.ppv == pytest.approx(2 / 3) and r.accuracy == pytest.approx(4 / 6)
    none = C.confusion_metrics(df.filter("actual = 0")).first()
    assert none.sensitivity is None and none.tp == 0 and none.specificity == pytest.approx(2 / 3)
    # 0.3 and 0.6 are equally near the corner (0.447); 0.5 is the most balanced but farther (0.461)
    roc = spark.createDataFrame([(-math.inf, 1.0, 0.0), (0.3, 0.8, 0.6), (0.5, 0.65, 0.7), (0.6, 0.6, 0.8),
                                 (math.inf, 0.0, 1.0)], "threshold double, sensitivity double, specificity double")
    cut = {(r.criterion, r.threshold) for r in C.optimal_cutoff(roc).collect()}
    assert cut == {("balance", 0.5), ("corner", 0.3), ("corner", 0.6)}


def test_roc_job_on_the_mart(spark):
    scored = J.glm_scoring(spark, data_dir("sf0.1")).select("predicted", "actual").collect()
    pairs = [(r.predicted, r.actual) for r in scored]
    want = roc_brute(pairs)
    got = sorted((r.threshold, r.sensitivity, r.specificity) for r in J.roc_curve(spark, data_dir("sf0.1")).collect())
    assert len(got) == len(want)
    for (t, se, sp), tw in zip(got, sorted(want)):
        assert (se, sp) == pytest.approx(want[tw])
