"""Cohort stages against their reference SQL on the small and the odd data marts."""

from __future__ import annotations

import pytest
from conftest import assert_same, data_dir, duck

from cohortkit.operators import cohort_sql as Q
from cohortkit.plans import cohort_jobs as J

CASES = [
    (J.als_inclusion_cohort, Q.INCLUSION_COHORT_SQL),
    (J.riluzole_exposure, Q.DRUG_EXPOSURE_SQL),
    (J.death_outcome_dedup, Q.DEATH_OUTCOME_SQL),
    (J.censor_date, Q.CENSOR_DATE_SQL),
    (J.outcome_final, Q.OUTCOME_FINAL_SQL),
    (J.als_analytic_dataset, Q.ANALYTIC_DATASET_SQL),
    (J.baseline_bmi, Q.BASELINE_BMI_SQL),
    (J.baseline_cci, Q.BASELINE_CCI_SQL),
    (J.baseline_functional_status, Q.FUNCTIONAL_STATUS_SQL),
    (J.functional_flags, Q.FUNCTIONAL_FLAGS_SQL),
    (J.baseline_symptom_endpoints, Q.SYMPTOM_ENDPOINTS_SQL),
    (J.analytic_set_features, Q.ANALYTIC_FEATURES_SQL),
    (J.als_riluzole_augmented, Q.AUGMENTED_DATASET_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stage_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_key_audit_all_ok(spark):
    rows = J.key_uniqueness_audit(spark, data_dir("odd")).collect()
    assert len(rows) == 11
    assert all(r.ok == 1 for r in rows)
    assert all(r.n_rows == r.n_patid == r.n_distinct for r in rows)


def test_rerun_gives_same_tables(spark):
    root = data_dir("sf0.001")
    a = J.als_riluzole_augmented(spark, root).collect()
    b = J.als_riluzole_augmented(spark, root).collect()
    assert sorted(a) == sorted(b)
