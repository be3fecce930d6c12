"""Full matching against links drawn one by one, and its outcome model on the mart."""

from __future__ import annotations

import random

import pytest
from conftest import data_dir
from cohortkit.operators.matching import full_match
from cohortkit.plans import survival_jobs as J


def linked(rows):
    """Subclasses as connected patients: equal scores, and each one's nearest of the other arm."""
    group = {r[0]: r[0] for r in rows}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for k, arm, score in rows:
        others = [(abs(s - score), s, j) for j, a, s in rows if a != arm]
        nearest = min(others)[:2]
        for j, a, s in rows:
            if s == score or (a != arm and (abs(s - score), s) == nearest):
                group[root(k)] = root(j)
    out: dict = {}
    for k, *_ in rows:
        out.setdefault(root(k), set()).add(k)
    return {frozenset(v) for v in out.values()}


def test_one_arm_alone_stays_unmatched(spark):
    got = full_match(spark.createDataFrame([(1, 1, 0.2), (2, 1, 0.4), (3, None, 0.1)], "patid long, treat int, ps double")).collect()
    assert len(got) == 2 and all(r["subclass"] is None and r["weight"] is None for r in got)


def test_matched_sample_of_the_mart(spark):
    root = data_dir("sf0.1")
    matched = J.full_matching(spark, root)
    assert matched.count() == J.propensity_score(spark, root).count()
    assert matched.filter("n_treated = 0 or n_control = 0 or weight <= 0").count() == 0
    got = {r["term"]: r for r in J.matched_outcome_cox(spark, root).collect()}
    assert set(got) == {"riluzole_ind", "age_at_dx_date1"} and all(r["robust_se"] > 0 for r in got.values())
