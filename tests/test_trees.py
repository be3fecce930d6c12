"""Trees, forests and held-out comparisons on rows with a planted rule, and on the mart."""

from __future__ import annotations

import random

import pytest
from conftest import data_dir

from cohortkit.operators import trees as T
from cohortkit.operators.classify import auc_delong
from cohortkit.plans import tree_jobs as J

FEATURES = ["strong", "weak", "noise"]


@pytest.fixture(scope="module")
def planted(spark):
    """Label 1 mostly where strong > 50; a few rows lack a value."""
    rng = random.Random(7)
    rows = []
    for k in range(600):
        strong, weak = rng.uniform(0, 100), rng.uniform(0, 100)
        label = int(strong > 50) if rng.random() < 0.95 else int(weak > 50)
        rows.append((k, label, strong, weak, rng.random()))
    rows += [(600, 1, None, 1.0, 0.5), (601, None, 3.0, 1.0, 0.5)]
    return T.labelled_rows(spark.createDataFrame(rows, "patid long, dead int, strong double, weak double, noise double"), "dead", FEATURES).cache()


def test_tree_finds_the_planted_split_on_all_complete_rows(planted):
    nodes = T.tree_rules(T.fit_tree(planted, max_depth=2), FEATURES)
    node, depth, feature, threshold, gain, n, _ = nodes[0]
    assert (node, depth, feature, n) == (1, 0, "strong", 600)
    assert 45 < threshold < 55 and gain > 0.3
    leaves = [x for x in nodes if x[2] is None]
    assert sum(x[5] for x in leaves) == 600 and min(x[5] for x in leaves) >= 5


def test_forests_rank_the_strong_predictor_first(planted):
    for trees in (10, 50):
        model = T.fit_forest(planted, trees)
        shares = T.impurity_importance(model, FEATURES)
        assert model.getNumTrees == trees
        assert max(shares, key=shares.get) == "strong" and abs(sum(shares.values()) - 1) < 1e-9


def test_shuffled_columns_hold_the_same_values(planted):
    got = T.shuffled_values(planted, FEATURES, "patid", 3).select("repeat", "strong", "other.*").toDF("repeat", "own", *FEATURES).collect()
    for repeat in (1, 2, 3):
        part = [r for r in got if r["repeat"] == repeat]
        assert sorted(r["own"] for r in part) == sorted(r["strong"] for r in part)
        assert sum(r["own"] == r["strong"] for r in part) == 0


def test_permutation_importance_tells_strong_from_noise(planted):
    got = {r["feature"]: r for r in T.permutation_importance(T.fit_forest(planted, 20, max_depth=4), planted, FEATURES).collect()}
    assert got["strong"]["decrease"] > 0.3 and abs(got["noise"]["decrease"]) < 0.03
    assert all(r["n"] == 600 and abs(r["accuracy"] - r["permuted_accuracy"] - r["decrease"]) < 1e-9 for r in got.values())


def test_grouped_auc_equals_the_single_report(spark):
    rng = random.Random(3)
    rows = [(g, round(rng.random(), 2), rng.randint(0, 1)) for g in ("a", "b") for _ in range(300)] + [("one class", 0.5, 1), ("one class", 1.0, 1)]
    df = spark.createDataFrame(rows, "g string, predicted double, actual int")
    got = {r["g"]: r for r in T.grouped_auc(df, ["g"]).collect()}
    for g in ("a", "b"):
        assert abs(got[g]["auc"] - auc_delong(df.filter(df.g == g)).first()["auc"]) < 1e-12
    assert got["one class"]["n"] == 2 and got["one class"]["auc"] is None


def test_one_class_still_gives_two_probabilities(spark):
    rows = T.labelled_rows(spark.createDataFrame([(k, 0, float(k)) for k in range(12)], "patid long, dead int, x double"), "dead", ["x"])
    assert {r["predicted"] for r in T.with_probability(T.fit_tree(rows), rows).collect()} == {0.0}


def test_holdout_on_the_mart(spark):
    root = data_dir("sf0.1")
    got = {(r["model"], r["split"]): r for r in J.holdout_validation(spark, root).collect()}
    assert len(got) == 10
    rows = J._split_rows(spark, root, 42)
    for split in ("train", "test"):
        n = rows.filter(rows.split == split).count()
        assert {r["n"] for (_, s), r in got.items() if s == split} == {n}
    assert all(r["auc"] is None or 0 <= r["auc"] <= 1 for r in got.values())
    # The regression's row equals a fit on the training rows alone.
    import numpy as np
    data = np.array([[r["actual"], *[r[c] for c in J.FEATURES]] for r in rows.filter("split = 'train'").collect()], float)
    x, y = np.column_stack([np.ones(len(data)), (data[:, 1:] - data[:, 1:].mean(0)) / np.maximum(data[:, 1:].std(0), 1e-9)]), data[:, 0]
    beta = np.zeros(x.shape[1])
    for _ in range(40):
        mu = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.lstsq((x * (mu * (1 - mu))[:, None]).T @ x, x.T @ (y - mu), rcond=None)[0]
    s = x @ beta
    pairs = [(a > b) + (abs(a - b) < 1e-9) / 2 for a in s[y == 1] for b in s[y == 0]]
    assert abs(got["logistic", "train"]["auc"] - sum(pairs) / len(pairs)) < 0.01


def test_tree_and_forest_reports_on_the_mart(spark):
    root = data_dir("sf0.1")
    tree = J.decision_tree_classifier(spark, root).collect()
    assert tree and all(abs(r["p_alive"] + r["p_dead"] - 1) < 1e-12 for r in tree) and tree[0]["auc"] >= 0.5
    forest = J.random_forest_classifier(spark, root).collect()
    for trees in (10, 50, 200):
        part = [r for r in forest if r["trees"] == trees]
        assert sum(r["measure"] == "probability" for r in part) == len(tree)
        assert [r["value"] >= 0.5 for r in part if r["measure"] == "auc"] == [True]
