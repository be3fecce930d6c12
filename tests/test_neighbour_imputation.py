"""Nearest-neighbour imputation against all pairs, and the comparison of methods on the mart."""

from __future__ import annotations

import random
from statistics import median

import pytest
from conftest import data_dir

from cohortkit.operators.neighbour_imputation import knn_impute
from cohortkit.plans import prep_jobs as J

NUMERIC, CATEGORICAL = ["age", "dur"], ["sex", "race"]


def by_all_pairs(rows, k):
    spans = [max(v) - min(v) for v in ([r[c] for r in rows if r[c] is not None] for c in (2, 3))]
    out = {}
    for r in rows:
        if r[1] is not None:
            out[r[0]] = (r[1], 0)
            continue
        near = []
        for d in rows:
            parts = [abs(r[c] - d[c]) / s for c, s in zip((2, 3), spans) if r[c] is not None and d[c] is not None]
            parts += [float(r[c] != d[c]) for c in (4, 5) if r[c] is not None and d[c] is not None]
            if d[1] is not None and parts:
                near.append((round(sum(parts) / len(parts), 12), d[0], d[1]))
        out[r[0]] = (median(x for *_, x in sorted(near)[:k]), 1) if near else (None, 0)
    return out


@pytest.mark.parametrize("seed,k", [(1, 5), (2, 1), (3, 40)])
def test_equals_all_pairs_with_ties_and_gaps(spark, seed, k):
    rng = random.Random(seed)

    def maybe(x):
        return None if rng.random() < 0.12 else x

    rows = [(n, None if rng.random() < 0.3 else round(rng.uniform(15, 40), 1), maybe(rng.randrange(20, 90)), maybe(rng.choice([0, 0, rng.randrange(900)])),
             maybe(rng.choice("FM")), maybe(rng.choice(["01", "03", "05"]))) for n in range(160)]
    rows += [(900, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "patid long, bmi double, age int, dur int, sex string, race string")
    got = {r["patid"]: (r["bmi_imputed"], r["imputed"]) for r in knn_impute(df, "bmi", "patid", NUMERIC, CATEGORICAL, k).collect()}
    want = by_all_pairs(rows, k)
    assert set(got) == set(want)
    for key, (x, flag) in want.items():
        assert got[key][1] == flag and (got[key][0] is None if x is None else got[key][0] == pytest.approx(x))


def test_without_donors_values_stay_null(spark):
    df = spark.createDataFrame([(1, None, 50, 0, "F", "05")], "patid long, bmi double, age int, dur int, sex string, race string")
    assert [tuple(r) for r in knn_impute(df, "bmi", "patid", NUMERIC, CATEGORICAL).collect()] == [(1, None, 0)]


def test_comparison_on_the_mart(spark):
    got = {r["method"]: r for r in J.imputation_comparison(spark, data_dir("sf0.1")).collect()}
    assert set(got) == {"observed", "median", "knn", "regression"}
    assert got["observed"]["n_imputed"] == 0
    for method in ("median", "knn"):
        assert got[method]["n"] - got[method]["n_imputed"] == got["observed"]["n"]
    assert got["median"]["median"] == pytest.approx(got["observed"]["median"])
    assert got["median"]["sd"] <= got["observed"]["sd"]
