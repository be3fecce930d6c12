"""Survival reports from index diagnosis to death or censoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import flag
from cohortkit.operators import survival as V
from cohortkit.operators.matching import full_match
from cohortkit.operators import weighting as W
from cohortkit.plans.study import CohortStudy

COX_COVARIATES = ("age_at_dx_date1", "riluzole_ind", "riluzole_dur")
YEAR = 365.25


def survival_rows(analytic: DataFrame) -> DataFrame:
    """S: patients with positive follow-up; time in days (double), status 0/1."""
    return (analytic.filter(F.col("days_to_outcome") > 0)
            .withColumn("time", F.col("days_to_outcome").cast("double"))
            .withColumn("status", F.col("outcome_status").cast("int")))


def _s(spark, root) -> DataFrame:
    return survival_rows(CohortStudy(spark, root).analytic())


def complete(df: DataFrame, cols) -> DataFrame:
    for c in cols:
        df = df.filter(F.col(c).isNotNull())
    return df


def kaplan_meier(spark: SparkSession, root: str) -> DataFrame:
    s = _s(spark, root)
    return V.km_table(V.stratified(s, "riluzole_ind", ("0", "1")))


def life_table(spark: SparkSession, root: str) -> DataFrame:
    s = _s(spark, root)
    km_all = V.km_table(V.stratified(s, None))
    return V.life_table(s, km_all, [YEAR * k for k in range(1, 6)])


def median_survival(spark: SparkSession, root: str) -> DataFrame:
    s = _s(spark, root).withColumn("sex_f", flag(F.col("sex") == "F"))
    return V.median_survival(V.km_table(V.stratified(s, "sex_f", ("0", "1"))))


def risk_table(spark: SparkSession, root: str) -> DataFrame:
    return V.risk_table(_s(spark, root), "riluzole_ind")


def logrank_test(spark: SparkSession, root: str) -> DataFrame:
    return V.logrank(_s(spark, root), "riluzole_ind")


def _cox_data(spark, root, covs=COX_COVARIATES) -> DataFrame:
    return complete(_s(spark, root), covs).select("patid", "time", "status", *covs)


def cox_ph(spark: SparkSession, root: str) -> DataFrame:
    return V.cox_report(_cox_data(spark, root), COX_COVARIATES)


def cox_time_interaction(spark: SparkSession, root: str) -> DataFrame:
    d = _cox_data(spark, root).withColumn("riluzole_dur_time", F.col("riluzole_dur") * F.log("time"))
    return V.cox_report(d, (*COX_COVARIATES, "riluzole_dur_time"))


def ph_assumption_test(spark: SparkSession, root: str) -> DataFrame:
    s = _s(spark, root)
    km_all = V.km_table(V.stratified(s, None))
    return V.zph_test(_cox_data(spark, root), COX_COVARIATES, km_all)


def aft_models(spark: SparkSession, root: str) -> DataFrame:
    return V.aft_report(_cox_data(spark, root), COX_COVARIATES)


def survival_model_aic(spark: SparkSession, root: str) -> DataFrame:
    return V.survival_aic(_cox_data(spark, root), COX_COVARIATES)


def _propensity(analytic: DataFrame) -> DataFrame:
    s = survival_rows(analytic).filter(F.col("age_at_dx_date1").isNotNull()).withColumn("sex_f", flag(F.col("sex") == "F"))
    return W.propensity_scores(s.withColumn("riluzole_ind", F.col("riluzole_ind").cast("int")), "riluzole_ind",
                               ("age_at_dx_date1", "sex_f"))


def propensity_score(spark: SparkSession, root: str) -> DataFrame:
    """Probability of drug exposure given age at diagnosis and sex (logistic model)."""
    return _propensity(CohortStudy(spark, root).analytic())


def ipw_weights(spark: SparkSession, root: str) -> DataFrame:
    """Average-treatment-effect weights from the propensity score, with per-arm effective sizes."""
    return W.ipw_weights(propensity_score(spark, root))


def _weighted_rows(spark, root) -> DataFrame:
    analytic = CohortStudy(spark, root).analytic()
    s = survival_rows(analytic).withColumn("sex_f", flag(F.col("sex") == "F"))
    return s.join(W.ipw_weights(_propensity(analytic)).select("patid", "w"), "patid")


def covariate_balance(spark: SparkSession, root: str) -> DataFrame:
    """Standardised mean differences of age and sex before and after weighting."""
    return W.covariate_balance(_weighted_rows(spark, root), "riluzole_ind", "w", ("age_at_dx_date1",), ("sex_f",))


def weighted_cox_robust(spark: SparkSession, root: str) -> DataFrame:
    """Weighted Cox model of death on exposure and age with the sandwich variance."""
    covs = ("riluzole_ind", "age_at_dx_date1")
    d = complete(_weighted_rows(spark, root), covs).select("patid", "time", "status", "w", *covs)
    return V.cox_robust_report(d, covs, "w")


def full_matching(spark: SparkSession, root: str) -> DataFrame:
    """Subclasses of exposed and unexposed patients alike in propensity score, with matching weights."""
    return full_match(propensity_score(spark, root))


def matched_outcome_cox(spark: SparkSession, root: str) -> DataFrame:
    """Cox model of death on exposure and age in the matched sample; the variance allows for subclasses."""
    covs = ("riluzole_ind", "age_at_dx_date1")
    analytic = CohortStudy(spark, root).analytic()
    matched = full_match(_propensity(analytic)).filter("subclass is not null").select("patid", "subclass", "weight")
    d = complete(survival_rows(analytic), covs).select("patid", "time", "status", *covs).join(matched, "patid")
    return V.cox_robust_report(d, covs, "weight", cluster="subclass")


ADJUSTED_COVARIATES = ("riluzole_ind", "age_at_dx_date1", "bmi", "cci_tot", "rgs_weak", "speech_abn", "nutr_supp")


def adjusted_cox_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Cox model of death on exposure adjusted for baseline BMI, comorbidity, function and symptoms."""
    study = CohortStudy(spark, root)
    s = survival_rows(study.analytic())
    d = (s.join(study.bmi().select("patid", "bmi"), "patid")
         .join(study.cci().select("patid", "cci_tot"), "patid")
         .join(study.flags().select("patid", "rgs_weak", "speech_abn"), "patid")
         .join(study.endpoints().select("patid", "nutr_supp"), "patid"))
    d = complete(d, ADJUSTED_COVARIATES).select("patid", "time", "status", *ADJUSTED_COVARIATES)
    return V.cox_report(d, ADJUSTED_COVARIATES)
