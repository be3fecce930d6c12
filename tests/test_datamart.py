"""Data-mart review reports against their reference SQL."""

from __future__ import annotations

import pytest
from conftest import assert_same, data_dir, duck, rows_of

from cohortkit.operators import cohort_sql as CQ
from cohortkit.operators import datamart_sql as Q
from cohortkit.plans import cohort_jobs as CJ
from cohortkit.plans import datamart_jobs as J

CASES = [
    (J.datamart_counts, Q.DATAMART_COUNTS_SQL),
    (J.condition_prevalence, Q.CONDITION_PREVALENCE_SQL),
    (J.latest_inpatient_admit, Q.LATEST_INPATIENT_ADMIT_SQL),
    (J.race_distribution, Q.RACE_DISTRIBUTION_SQL),
    (J.encounter_type_by_year, Q.ENCOUNTER_TYPE_BY_YEAR_SQL),
    (J.inpatient_los_ge2, Q.INPATIENT_LOS_GE2_SQL),
    (J.pediatric_hospitalizations, Q.PEDIATRIC_HOSPITALIZATIONS_SQL),
    (J.los_ge2_high_creatinine, Q.LOS_GE2_HIGH_CREATININE_SQL),
    (J.uncontrolled_bp_patients, Q.UNCONTROLLED_BP_SQL),
    (J.bmi_who_classes, Q.BMI_WHO_CLASSES_SQL),
    (J.race_regroup, Q.RACE_REGROUP_SQL),
    (J.oldest_patients, Q.OLDEST_PATIENTS_SQL),
    (J.duplicate_death_records, Q.DUPLICATE_DEATH_RECORDS_SQL),
    (J.value_set_code_usage, Q.VALUE_SET_CODE_USAGE_SQL),
    (J.cdm_data_quality_audit, Q.CDM_DATA_QUALITY_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_delimited_roundtrip_is_exact(spark):
    root = data_dir("odd")
    back = J.delimited_export_roundtrip(spark, root)
    want = duck(root)
    assert_same(back, want, CQ.ANALYTIC_DATASET_SQL)
    assert back.schema == CJ.als_analytic_dataset(spark, root).schema


def test_top_durations_order(spark):
    rows = CJ.top_exposure_durations(spark, data_dir("sf0.01")).collect()
    durs = [(-r.riluzole_dur, r.patid) for r in rows]
    assert durs == sorted(durs)
    assert len(rows) <= 5
    assert rows_of(CJ.top_exposure_durations(spark, data_dir("sf0.01"))) == rows_of(
        CJ.top_exposure_durations(spark, data_dir("sf0.01")))
