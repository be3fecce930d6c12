"""The index-disease / index-drug cohort study as a set of stage tables.

``CohortStudy`` builds each stage once from a data-mart folder and hands out
DataFrames.  Stages read by many later steps (the cohort, the analytic and
augmented tables) are written to the run's stage folder; with
``write_all=True`` every stage is written and audited, which is what the
whole-cohort job does.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import cohort as C
from cohortkit.session import work_root
from cohortkit.sources.cdm import DataMart
from cohortkit.sources.stage_store import StageStore

# Stage name -> output name used in audits and reports.
STAGE_NAMES = {
    "cohort": "als_inclusion_cohort",
    "exposure": "riluzole_exposure",
    "death": "death_outcome_dedup",
    "censor": "censor_date",
    "outcome": "outcome_final",
    "analytic": "als_analytic_dataset",
    "bmi": "baseline_bmi",
    "cci": "baseline_cci",
    "functional": "baseline_functional_status",
    "endpoints": "baseline_symptom_endpoints",
    "augmented": "als_riluzole_augmented",
}

# Stages that are always written: they fan out to many later steps.
FAN_OUT = ("cohort", "analytic", "augmented")


def stage_folder(spark: SparkSession, root: str) -> str:
    """Where the stage tables of the data mart at ``root`` are kept, run after run."""
    return f"{work_root(spark)}/cohort-study-{sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


class CohortStudy:
    def __init__(self, spark: SparkSession, root: str, store: StageStore | None = None,
                 write_all: bool = False, study_end: str = C.STUDY_END):
        self.spark = spark
        self.root = root
        self.mart = DataMart(spark, root)
        self.store = store
        self.write_all = write_all
        self.study_end = study_end
        self._stages: dict[str, DataFrame] = {}

    def _store(self) -> StageStore:
        if self.store is None:
            self.store = StageStore(self.spark, stage_folder(self.spark, self.root))
        return self.store

    def _stage(self, name: str, build) -> DataFrame:
        if name not in self._stages:
            df = build()
            if self.write_all or name in FAN_OUT:
                df = self._store().write(name, df)
            self._stages[name] = df
        return self._stages[name]

    # --- stages -------------------------------------------------------
    def cohort(self) -> DataFrame:
        m = self.mart
        return self._stage("cohort", lambda: C.inclusion_cohort(m.diagnosis, m.demographic))

    def exposure(self) -> DataFrame:
        m = self.mart
        return self._stage("exposure", lambda: C.drug_exposure(
            m.prescribing, C.drug_concepts(m.rxnconso), self.cohort()))

    def death(self) -> DataFrame:
        return self._stage("death", lambda: C.death_outcome_dedup(self.mart.death, self.cohort()))

    def censor(self) -> DataFrame:
        return self._stage("censor", lambda: C.censor_date(self.mart.encounter, self.cohort(), self.study_end))

    def outcome(self) -> DataFrame:
        return self._stage("outcome", lambda: C.outcome_final(self.cohort(), self.death(), self.censor()))

    def analytic(self) -> DataFrame:
        return self._stage("analytic", lambda: C.analytic_dataset(self.cohort(), self.exposure(), self.outcome()))

    def bmi(self) -> DataFrame:
        return self._stage("bmi", lambda: C.baseline_bmi(self.mart.vital, self.cohort()))

    def cci(self) -> DataFrame:
        m = self.mart
        return self._stage("cci", lambda: C.baseline_cci(m.diagnosis, m.cci_ref, self.cohort()))

    def functional(self) -> DataFrame:
        return self._stage("functional", lambda: C.baseline_functional_status(self.mart.obs_clin, self.cohort()))

    def endpoints(self) -> DataFrame:
        m = self.mart
        return self._stage("endpoints", lambda: C.baseline_symptom_endpoints(
            m.diagnosis, m.procedure_record, m.endpt_ref, self.cohort()))

    def augmented(self) -> DataFrame:
        return self._stage("augmented", lambda: C.augmented_dataset(self.analytic(), self.bmi(), self.endpoints()))

    def run_all(self) -> DataFrame:
        """Build every stage (written when ``write_all``) and return the augmented table."""
        for name in STAGE_NAMES:
            getattr(self, name)()
        return self.augmented()

    # --- derived inputs of the analyses ------------------------------
    def features(self) -> DataFrame:
        return C.analytic_features(self.analytic())

    def flags(self) -> DataFrame:
        return C.functional_flags(self.functional())
