"""Data-preparation reports: outlier flags, imputation, scaling and missing-data patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import flag
from cohortkit.operators import cleaning as C
from cohortkit.operators import multiple_imputation as M
from cohortkit.operators import neighbour_imputation as N
from cohortkit.operators import reduction as R
from cohortkit.plans.study import CohortStudy, stage_folder
from cohortkit.sources.cdm import DataMart
from cohortkit.sources.stage_store import StageStore

RACE_CODES = ("01", "02", "03", "04", "05", "06", "07", "OT", "UN")
VITAL_SERIES = ("vitalid", "patid", "measure_date", "wt")


def _augmented(spark: SparkSession, root: str) -> DataFrame:
    """The augmented analytic table; only the stages that it needs are built."""
    return CohortStudy(spark, root).augmented()


def tukey_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Vital weights outside the 1.5 IQR Tukey fences (every row, repeats included)."""
    return C.tukey_outliers(DataMart(spark, root).vital, "wt", "vitalid")


def zscore_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Vital weights at least three sample sds from the mean (every row, repeats included)."""
    return C.zscore_outliers(DataMart(spark, root).vital, "wt", "vitalid")


def feature_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Standardised and min-max scaled vital weight, one row per vital record."""
    v = DataMart(spark, root).vital.select("vitalid", "wt").dropDuplicates(["vitalid"])
    return C.feature_scaling(v, "wt", "vitalid")


def median_imputation(spark: SparkSession, root: str, by: str | None = None) -> DataFrame:
    """Patient BMI with nulls filled by the median, overall or within ``by`` (e.g. 'sex')."""
    aug = _augmented(spark, root)
    return C.median_impute(aug, "bmi", "patid", by=by)


def missing_pattern_table(spark: SparkSession, root: str) -> DataFrame:
    """Null-flag patterns of height, weight, recorded BMI and systolic pressure over all vital rows."""
    return C.missing_patterns(DataMart(spark, root).vital, ("ht", "wt", "original_bmi", "systolic"),
                              ("m_ht", "m_wt", "m_bmi", "m_sbp"))


def _series(spark: SparkSession, root: str) -> DataFrame:
    return DataMart(spark, root).vital.select(*VITAL_SERIES).dropDuplicates(["vitalid"])


def locf_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's last observed weight carried forward to later readings without one."""
    return C.locf_impute(_series(spark, root), "patid", "measure_date", "vitalid", "wt", "wt_locf")


def linear_interpolation(spark: SparkSession, root: str) -> DataFrame:
    """Missing weights interpolated linearly in time between a patient's neighbouring readings."""
    return C.linear_interpolate(_series(spark, root), "patid", "measure_date", "vitalid", "wt", "wt_interp")


def power_transforms(spark: SparkSession, root: str) -> DataFrame:
    """Log, square-root and cube-root transforms of recorded BMI, stacked by transform."""
    v = DataMart(spark, root).vital.select("vitalid", "original_bmi").dropDuplicates(["vitalid"])
    return C.power_transforms(v, "original_bmi", "vitalid")


def _by_regression(augmented: DataFrame) -> DataFrame:
    return C.regression_impute(augmented.withColumn("sex_f", flag(F.col("sex") == "F")), "bmi", "patid", ("age_at_dx_date1", "sex_f", "riluzole_ind"))


def regression_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Patient BMI with nulls filled by a least-squares prediction from age, sex and exposure."""
    return _by_regression(_augmented(spark, root))


def _by_neighbours(augmented: DataFrame) -> DataFrame:
    return N.knn_impute(augmented, "bmi", "patid", ("age_at_dx_date1", "riluzole_dur"), ("sex", "race"), k=5)


def knn_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Patient BMI with nulls filled by the median of the five patients most alike in age, exposure, sex and race."""
    return _by_neighbours(_augmented(spark, root))


def imputation_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Size, spread and centre of patient BMI as observed and as completed by median, neighbours and regression."""
    augmented = _augmented(spark, root)
    observed = augmented.filter("bmi is not null").select(F.col("bmi").alias("bmi_imputed"), F.lit(0).alias("imputed"))
    return N.imputation_summary({"observed": observed, "median": C.median_impute(augmented, "bmi", "patid"),
                                 "knn": _by_neighbours(augmented), "regression": _by_regression(augmented)}, "bmi_imputed")


def mice_pmm_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Five completed copies of the analytic patients: BMI and age filled by chained equations from sex and exposure."""
    augmented = _augmented(spark, root).withColumn("sex_f", flag(F.col("sex") == "F"))
    return M.chained_imputation(augmented, "patid", ("bmi", "age_at_dx_date1"), ("sex_f", "riluzole_ind", "riluzole_dur"))


def rubin_pooled_estimates(spark: SparkSession, root: str) -> DataFrame:
    """BMI regressed on age, sex and exposure in each completed copy, with the estimates pooled."""
    return M.pooled_regression(mice_pmm_imputation(spark, root), "bmi", ("age_at_dx_date1", "sex_f", "riluzole_ind"))


def patient_bmi_abstraction(spark: SparkSession, root: str) -> DataFrame:
    """Per patient: number of BMI readings, first and last reading and date, span and median."""
    v = DataMart(spark, root).vital.select("vitalid", "patid", "measure_date", "original_bmi")
    v = v.filter(F.col("original_bmi").isNotNull()).dropDuplicates(["vitalid"])
    return C.first_last_summary(v, "patid", "measure_date", "vitalid", "original_bmi", "bmi")


def pca_reduction(spark: SparkSession, root: str) -> DataFrame:
    """Principal components of standardised age, exposure duration, BMI, height and weight."""
    return R.principal_components(_augmented(spark, root),
                                  ("age_at_dx_date1", "riluzole_dur", "bmi", "ht", "wt"))


def cooks_distance_correction(spark: SparkSession, root: str) -> DataFrame:
    """Patient BMI with Cook's distance under an intercept-only Gamma model; influential values nulled."""
    return C.cooks_distance_gamma(_augmented(spark, root), "bmi", "patid")


def clean_bmi(patients: DataFrame, draws: int = 2) -> DataFrame:
    """Patients with an outlier-free, completed BMI and indicator columns for sex and race.

    ``patients`` has patid, age_at_dx_date1, sex, race and bmi_median.
    Readings of 0 or less drop the patient.  Influential values are taken
    back; every gap gets the mean of ``draws`` values of patients whose BMI is
    predicted alike from age.  An unknown age counts as the mean age.
    """
    kept = patients.filter("bmi_median is null or bmi_median > 0")
    facts = kept.agg(F.min("bmi_median") < F.max("bmi_median"), F.avg("age_at_dx_date1")).first()
    corrected = C.cooks_distance_gamma(kept, "bmi_median", "patid").select("patid", F.col("bmi_median_corrected").alias("bmi_corrected"))
    if not facts[0]:  # nothing to compare a single value or equal values with
        corrected = kept.select("patid", F.col("bmi_median").alias("bmi_corrected"))
    rows = kept.join(corrected, "patid", "left")
    known = rows.select("patid", "bmi_corrected", F.coalesce("age_at_dx_date1", F.lit(facts[1] or 0.0)).alias("age"))
    filled = (M.chained_imputation(known, "patid", ["bmi_corrected"], ["age"], sets=draws)
              .groupBy("patid").agg(F.avg("bmi_corrected").alias("drawn")))
    race = F.when(F.col("race").isNull() | (F.col("race") == "NI"), "UN").otherwise(F.col("race"))
    bmi = F.coalesce("bmi_corrected", "drawn")
    return rows.join(filled, "patid", "left").select(
        "patid", "age_at_dx_date1", "bmi_median", "bmi_corrected", bmi.alias("bmi"),
        flag(F.col("bmi_corrected").isNull() & bmi.isNotNull()).alias("bmi_imputed"), flag(F.col("sex") == "F").alias("sex_f"),
        *[flag(race == c).alias(f"race_{c.lower()}") for c in RACE_CODES])


def bmi_clean_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Write the cohort's cleaned BMI data set: readings abstracted, corrected, completed and encoded."""
    cohort = CohortStudy(spark, root).cohort().select("patid", "age_at_dx_date1", "sex", "race")
    patients = cohort.join(patient_bmi_abstraction(spark, root).select("patid", "bmi_median"), "patid", "left")
    return StageStore(spark, f"{stage_folder(spark, root)}/bmi-clean").write("bmi_clean_dataset", clean_bmi(patients))
