"""The index drug's effect on survival: one function per job, taking (spark, data-mart folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import days_between, flag
from cohortkit.operators import effects as E
from cohortkit.operators import weighting as W
from cohortkit.operators.cohort import drug_concepts
from cohortkit.operators.joins import checked_broadcast
from cohortkit.operators.matching import full_match
from cohortkit.operators.survival import cox_robust_report
from cohortkit.plans.study import CohortStudy, stage_folder
from cohortkit.plans.survival_jobs import ADJUSTED_COVARIATES, complete, survival_rows
from cohortkit.sources.stage_store import StageStore

TREAT = "riluzole_ind"
PROPENSITY_COVARIATES = ("sex_f", "cci_tot", "rgs_weak", "speech_abn", "nutr_supp")


def exposure_switch_cox(spark: SparkSession, root: str) -> DataFrame:
    """Cox model of death in which patients count as exposed only from their first drug start on."""
    study = CohortStudy(spark, root)
    starts = (study.mart.prescribing.join(checked_broadcast(drug_concepts(study.mart.rxnconso)), "rxnorm_cui", "left_semi")
              .groupBy("patid").agg(F.min("rx_start_date").alias("first_start")))
    rows = complete(survival_rows(study.analytic()), ["age_at_dx_date1"]).join(starts, "patid", "left")
    rows = rows.select("patid", "time", "status", "age_at_dx_date1", days_between("dx_date1", "first_start").alias("first"))
    return E.switch_cox_report(rows, "first", ["age_at_dx_date1"])


def treatment_effect_study(spark: SparkSession, root: str) -> DataFrame:
    """Hazard ratio of the drug: crude, adjusted and weighted.

    Also written, below the job's stage folder: the data set with all
    confounders, the matched sample with subclass and weight, the Cox model of
    the matched sample, and the covariate balance of the raw, weighted and
    matched samples.
    """
    study, store = CohortStudy(spark, root), StageStore(spark, f"{stage_folder(spark, root)}/treatment-effect")
    joined = survival_rows(study.analytic()).withColumn("sex_f", flag(F.col("sex") == "F"))
    for part in (study.bmi(), study.cci(), study.flags(), study.endpoints()):
        joined = joined.join(part, "patid")
    data = store.write("confounders", complete(joined, ("age_at_dx_date1", "bmi")))

    scores = store.write("propensity", W.ipw_weights(W.propensity_scores(
        data, TREAT, E.independent(data, PROPENSITY_COVARIATES))))
    weighted = data.join(scores.select("patid", "w"), "patid")
    matched = store.write("matched", data.join(
        full_match(scores).filter("subclass is not null").select("patid", "subclass", "weight"), "patid"))
    aged = [TREAT, "age_at_dx_date1"]
    store.write("matched_cox", cox_robust_report(matched, aged, "weight", cluster="subclass"), key="term")
    numbers, flags = ("age_at_dx_date1", "bmi", "cci_tot"), ("sex_f", "rgs_weak", "speech_abn", "nutr_supp")
    after_matching = W.covariate_balance(matched, TREAT, "weight", numbers, flags).filter("sample = 'weighted'")
    store.write("balance", W.covariate_balance(weighted, TREAT, "w", numbers, flags)
                .unionByName(after_matching.withColumn("sample", F.lit("matched"))), key=None)

    counts = data.agg(F.count(F.lit(1)), F.coalesce(F.sum("status"), F.lit(0))).first()
    found = {"crude": E.hazard_ratio(data, TREAT, []),
             "adjusted": E.hazard_ratio(data, TREAT, [c for c in ADJUSTED_COVARIATES if c != TREAT]),
             "weighted": E.hazard_ratio(weighted, TREAT, ["age_at_dx_date1"], weight="w")}
    columns = ("coef", "hr", "se", "p", "hr_lo", "hr_hi")
    return spark.createDataFrame([(m, *counts, *[r.get(c) for c in columns]) for m, r in found.items()],
                                 "method string, n bigint, n_event bigint, " + ", ".join(f"{c} double" for c in columns))
