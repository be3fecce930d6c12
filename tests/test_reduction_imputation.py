"""PCA, regression imputation and the per-patient BMI abstraction against numpy and SQL."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import assert_same, data_dir, duck

from cohortkit.operators import cleaning_sql as Q
from cohortkit.operators import cohort_sql as CQ
from cohortkit.plans import prep_jobs as P

ROOT = "sf0.1"
PCA_COLS = ["age_at_dx_date1", "riluzole_dur", "bmi", "ht", "wt"]


@pytest.fixture(scope="module")
def augmented_pd():
    return duck(data_dir(ROOT)).execute(CQ.AUGMENTED_DATASET_SQL).fetchdf()


def test_pca_matches_numpy(spark, augmented_pd):
    d = augmented_pd[PCA_COLS].dropna().astype(float).to_numpy()
    vals, vecs = np.linalg.eigh(np.corrcoef(d, rowvar=False))
    order = np.argsort(vals)[::-1]
    got = {(r.component, r.variable): r for r in P.pca_reduction(spark, data_dir(ROOT)).collect()}
    assert len(got) == 25
    for k, idx in enumerate(order, start=1):
        v = vecs[:, idx]
        v = -v if v[np.argmax(np.abs(v))] < 0 else v
        for c, want in zip(PCA_COLS, v):
            r = got[(k, c)]
            assert r.loading == pytest.approx(want, abs=1e-8)
            assert r.eigenvalue == pytest.approx(vals[idx]) and r.explained == pytest.approx(vals[idx] / 5)


def test_regression_imputation_matches_lstsq(spark, augmented_pd):
    d = augmented_pd.copy()
    d["sex_f"] = (d.sex == "F").astype(float)
    fit_rows = d[d.bmi.notna() & d.age_at_dx_date1.notna()]
    x = np.column_stack([np.ones(len(fit_rows)), fit_rows.age_at_dx_date1.astype(float), fit_rows.sex_f,
                         fit_rows.riluzole_ind.astype(float)])
    beta = np.linalg.lstsq(x, fit_rows.bmi.astype(float).to_numpy(), rcond=None)[0]
    got = {r.patid: r for r in P.regression_imputation(spark, data_dir(ROOT)).collect()}
    assert len(got) == len(d)
    for row in d.itertuples():
        r = got[row.patid]
        if not np.isnan(row.bmi):
            assert r.bmi_imputed == pytest.approx(row.bmi) and r.imputed == 0
        elif not np.isnan(row.age_at_dx_date1):
            want = beta @ [1.0, row.age_at_dx_date1, row.sex_f, row.riluzole_ind]
            assert r.bmi_imputed == pytest.approx(want) and r.imputed == 1
        else:
            assert r.bmi_imputed is None and r.imputed == 0


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_patient_bmi_abstraction_matches_sql(spark, root):
    assert_same(P.patient_bmi_abstraction(spark, data_dir(root)), duck(data_dir(root)),
                Q.PATIENT_BMI_ABSTRACTION_SQL, digits=9)


def test_cooks_distance_matches_closed_form(spark, augmented_pd):
    d = augmented_pd[augmented_pd.bmi > 0]
    x = d.bmi.astype(float).to_numpy()
    n, mu = len(x), x.mean()
    r = (x - mu) / mu
    phi = (r * r).sum() / (n - 1)
    cd = r * r * (1 / n) / (phi * (1 - 1 / n) ** 2)
    got = {g.patid: g for g in P.cooks_distance_correction(spark, data_dir(ROOT)).collect()}
    assert len(got) == n
    for pid, xi, ci in zip(d.patid, x, cd):
        g = got[pid]
        assert g.cooksd == pytest.approx(ci, rel=1e-9)
        assert (g.bmi_corrected is None) == (ci >= 0.1)


def test_kfold_laws(spark, augmented_pd):
    from cohortkit.plans import model_jobs as M

    rows = {r.fold: r for r in M.kfold_cross_validation(spark, data_dir(ROOT)).collect()}
    assert set(rows) == {0, 1, 2, 3, 4, 5}
    n = rows[0].n_test
    assert sum(rows[f].n_test for f in range(1, 6)) == n
    sizes = [rows[f].n_test for f in range(1, 6)]
    assert max(sizes) - min(sizes) <= 1 + 3 * np.sqrt(n) / 5
    assert all(r.auc is None or 0.0 <= r.auc <= 1.0 for r in rows.values())
    again = {r.fold: r.n_test for r in M.kfold_cross_validation(spark, data_dir(ROOT)).collect()}
    assert again == {f: r.n_test for f, r in rows.items()}
