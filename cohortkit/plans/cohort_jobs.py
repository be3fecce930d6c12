"""Cohort reports: one function per report, each taking (spark, data-mart folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.plans.study import STAGE_NAMES, CohortStudy
from cohortkit.plans.study import stage_folder as study_folder
from cohortkit.sources.stage_store import StageStore


def als_inclusion_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Index-disease cohort (written as a stage table and audited)."""
    return CohortStudy(spark, root).cohort()


def riluzole_exposure(spark: SparkSession, root: str) -> DataFrame:
    return CohortStudy(spark, root).exposure()


def death_outcome_dedup(spark: SparkSession, root: str) -> DataFrame:
    return CohortStudy(spark, root).death()


def censor_date(spark: SparkSession, root: str) -> DataFrame:
    return CohortStudy(spark, root).censor()


def outcome_final(spark: SparkSession, root: str) -> DataFrame:
    return CohortStudy(spark, root).outcome()


def als_analytic_dataset(spark: SparkSession, root: str) -> DataFrame:
    return CohortStudy(spark, root).analytic()


def baseline_bmi(spark: SparkSession, root: str) -> DataFrame:
    return CohortStudy(spark, root).bmi()


def baseline_cci(spark: SparkSession, root: str) -> DataFrame:
    return CohortStudy(spark, root).cci()


def baseline_functional_status(spark: SparkSession, root: str) -> DataFrame:
    return CohortStudy(spark, root).functional()


def functional_flags(spark: SparkSession, root: str) -> DataFrame:
    return CohortStudy(spark, root).flags()


def baseline_symptom_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return CohortStudy(spark, root).endpoints()


def analytic_set_features(spark: SparkSession, root: str) -> DataFrame:
    return CohortStudy(spark, root).features()


def als_riluzole_augmented(spark: SparkSession, root: str, stage_folder: str | None = None) -> DataFrame:
    """Whole cohort job: every stage written and audited, then the augmented table.

    Each stage replaces its earlier copy once it is whole and audited, in
    ``stage_folder`` or the data mart's own one; a run that stops part-way
    leaves the earlier copies valid.
    """
    store = StageStore(spark, stage_folder or study_folder(spark, root))
    return CohortStudy(spark, root, store=store, write_all=True).run_all()


def key_uniqueness_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, non-null and distinct patid of every stage table of the whole job."""
    store = StageStore(spark, label="key-audit", strict=False)
    CohortStudy(spark, root, store=store, write_all=True).run_all()
    rows = [(STAGE_NAMES[s], a["n_rows"], a["n_key"], a["n_distinct"], a["ok"])
            for s, a in store.audits.items()]
    schema = "stage string, n_rows bigint, n_patid bigint, n_distinct bigint, ok int"
    return spark.createDataFrame(rows, schema)


def top_exposure_durations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k longest exposure durations (ties by smaller patid)."""
    a = CohortStudy(spark, root).analytic()
    return (a.orderBy(F.col("riluzole_dur").desc_nulls_last(), F.col("patid").asc()).limit(k)
            .select("patid", "riluzole_dur", "age_at_dx_date1"))


