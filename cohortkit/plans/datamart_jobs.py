"""Data-mart review reports: one function per report, taking (spark, data-mart folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import audit as A
from cohortkit.operators import datamart as D
from cohortkit.plans.study import CohortStudy
from cohortkit.session import new_run_dir
from cohortkit.sources.cdm import DataMart
from cohortkit.sources.delimited import roundtrip


def datamart_counts(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    m = DataMart(spark, root)
    return D.datamart_counts(m.demographic, m.encounter, as_of)


def condition_prevalence(spark: SparkSession, root: str) -> DataFrame:
    return D.condition_prevalence(DataMart(spark, root).diagnosis)


def latest_inpatient_admit(spark: SparkSession, root: str) -> DataFrame:
    return D.latest_inpatient_admit(DataMart(spark, root).encounter)


def race_distribution(spark: SparkSession, root: str) -> DataFrame:
    return D.race_distribution(DataMart(spark, root).demographic)


def encounter_type_by_year(spark: SparkSession, root: str) -> DataFrame:
    return D.encounter_type_by_year(DataMart(spark, root).encounter)


def inpatient_los_ge2(spark: SparkSession, root: str) -> DataFrame:
    return D.inpatient_los_ge2(DataMart(spark, root).encounter)


def pediatric_hospitalizations(spark: SparkSession, root: str) -> DataFrame:
    m = DataMart(spark, root)
    return D.pediatric_hospitalizations(m.demographic, m.encounter)


def los_ge2_high_creatinine(spark: SparkSession, root: str) -> DataFrame:
    m = DataMart(spark, root)
    return D.los_ge2_high_creatinine(m.encounter, m.lab_result_cm)


def uncontrolled_bp_patients(spark: SparkSession, root: str) -> DataFrame:
    m = DataMart(spark, root)
    return D.uncontrolled_bp_patients(m.procedure_record, m.vital, m.diagnosis)


def bmi_who_classes(spark: SparkSession, root: str) -> DataFrame:
    return D.bmi_who_classes(DataMart(spark, root).vital)


def race_regroup(spark: SparkSession, root: str) -> DataFrame:
    return D.race_regroup(DataMart(spark, root).demographic)


def oldest_patients(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return D.oldest_patients(DataMart(spark, root).demographic, k)


def duplicate_death_records(spark: SparkSession, root: str) -> DataFrame:
    return D.duplicate_death_records(DataMart(spark, root).death)


def value_set_code_usage(spark: SparkSession, root: str) -> DataFrame:
    m = DataMart(spark, root)
    return D.value_set_code_usage(m.cci_ref, m.diagnosis)


def cdm_data_quality_audit(spark: SparkSession, root: str, out_folder: str | None = None) -> DataFrame:
    """Audit every raw table and write the audit table (returned as read back)."""
    audit = A.cdm_data_quality_audit(DataMart(spark, root))
    path = f"{out_folder or new_run_dir(spark, 'dq-audit')}/cdm_data_quality_audit"
    audit.coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def delimited_export_roundtrip(spark: SparkSession, root: str, out_folder: str | None = None) -> DataFrame:
    """Write the analytic table as CSV and pipe text; return the pipe copy read back."""
    analytic = CohortStudy(spark, root).analytic()
    return roundtrip(analytic, out_folder or new_run_dir(spark, "export"))
