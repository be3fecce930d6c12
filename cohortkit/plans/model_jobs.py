"""Regression, model-selection and scoring reports over the cohort study tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import flag
from cohortkit.operators import classify as C
from cohortkit.operators import regression as R
from cohortkit.operators import sampling as S
from cohortkit.plans.study import CohortStudy

AGE, DUR = "age_at_dx_date1", "riluzole_dur"
LOGISTIC_PREDICTORS = (DUR, "riluzole_ind", AGE, "bmi")
SCREENING_CANDIDATES = (AGE, "sex_f", "riluzole_ind", DUR, "bmi", "nutr_supp", "resp_supp")
RACE_REFERENCE = "05"


def exposed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exposed patients with a known age: the rows of the duration-on-age model."""
    a = CohortStudy(spark, root).analytic()
    return a.filter((F.col(DUR) > 0) & F.col(AGE).isNotNull())


def with_sex_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("sex_f", flag(F.col("sex") == "F"))


def with_race_dummies(df: DataFrame, reference: str = RACE_REFERENCE,
                      present_where=None) -> tuple[DataFrame, list[str]]:
    """One 0/1 column per race level present (in rows meeting ``present_where``) other than ``reference``.

    NULL race counts as 'UN'.  The level list is a distinct over one column,
    bounded by the number of race codes.
    """
    race = F.coalesce(F.col("race"), F.lit("UN"))
    src = df if present_where is None else df.filter(present_where)
    levels = sorted(r[0] for r in src.select(race.alias("r")).distinct().collect() if r[0] != reference)
    cols = [f"race_{lv}" for lv in levels]
    out = df.select("*", *[flag(race == lv).alias(c) for lv, c in zip(levels, cols)])
    return out, cols


def linear_regression(spark: SparkSession, root: str) -> DataFrame:
    return R.linear_regression_report(exposed_rows(spark, root), DUR, [AGE])


def regression_residuals(spark: SparkSession, root: str) -> DataFrame:
    return R.fitted_rows(exposed_rows(spark, root), DUR, [AGE])


def qq_points(spark: SparkSession, root: str) -> DataFrame:
    return R.qq_points(R.fitted_rows(exposed_rows(spark, root), DUR, [AGE]))


def loo_cv_linear(spark: SparkSession, root: str) -> DataFrame:
    return R.loo_linear(exposed_rows(spark, root), DUR, [AGE])


def linear_trend_band(spark: SparkSession, root: str) -> DataFrame:
    return R.trend_band(exposed_rows(spark, root), DUR, AGE)


def loess_curve(spark: SparkSession, root: str) -> DataFrame:
    return R.loess_curve(CohortStudy(spark, root).analytic(), DUR, AGE)


def logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    return R.logistic_report(CohortStudy(spark, root).augmented(), "mort_1yr", LOGISTIC_PREDICTORS)


def profile_likelihood_ci(spark: SparkSession, root: str) -> DataFrame:
    return R.profile_ci(CohortStudy(spark, root).analytic(), "mort_1yr", [AGE])


def nested_model_lrt(spark: SparkSession, root: str) -> DataFrame:
    df = with_sex_flag(CohortStudy(spark, root).analytic())
    models = [("m1", [AGE]), ("m2", [AGE, "sex_f"]), ("m3", [AGE, "sex_f", "riluzole_ind"])]
    return R.nested_lrt(df, "mort_1yr", models, frozen=[AGE, "sex_f", "riluzole_ind"])


def univariate_screening(spark: SparkSession, root: str) -> DataFrame:
    df = with_sex_flag(CohortStudy(spark, root).augmented())
    return R.univariate_screening(df, "mort_1yr", SCREENING_CANDIDATES)


def _stepwise(spark: SparkSession, root: str, direction: str):
    base = with_sex_flag(CohortStudy(spark, root).augmented())
    complete = F.lit(True)
    for c in (AGE, "sex_f", "riluzole_ind", DUR, "bmi", "mort_1yr"):
        complete = complete & F.col(c).isNotNull()
    df, race_cols = with_race_dummies(base, present_where=complete)
    scope = [(AGE, [AGE]), ("sex_f", ["sex_f"]), ("riluzole_ind", ["riluzole_ind"]), (DUR, [DUR]),
             ("bmi", ["bmi"]), ("race", race_cols)]
    frozen = [AGE, "sex_f", "riluzole_ind", DUR, "bmi", *race_cols]
    return df, R.stepwise_aic(df, "mort_1yr", scope, direction, frozen)


def forward_stepwise_aic(spark: SparkSession, root: str) -> DataFrame:
    df, steps = _stepwise(spark, root, "forward")
    return spark.createDataFrame([(s, t, a) for s, t, _, a in steps], "step int, term string, aic double")


def backward_elimination_aic(spark: SparkSession, root: str) -> DataFrame:
    df, steps = _stepwise(spark, root, "backward")
    return spark.createDataFrame([(s, t, a) for s, t, _, a in steps], "step int, term string, aic double")


def bidirectional_stepwise_aic(spark: SparkSession, root: str) -> DataFrame:
    df, steps = _stepwise(spark, root, "both")
    return spark.createDataFrame(steps, "step int, term string, action string, aic double")


def glm_scoring(spark: SparkSession, root: str, threshold: float = 0.2) -> DataFrame:
    return R.score_logistic(CohortStudy(spark, root).analytic(), "mort_1yr", [AGE], threshold=threshold)


def confusion_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and rates of the one-year mortality scores at threshold 0.2."""
    return C.confusion_metrics(glm_scoring(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve of the one-year mortality scores."""
    return C.roc_curve(glm_scoring(spark, root))


def optimal_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Best ROC thresholds by sensitivity/specificity balance and by distance to the perfect corner."""
    return C.optimal_cutoff(roc_curve(spark, root))


def auc_delong_ci(spark: SparkSession, root: str) -> DataFrame:
    """AUC of the one-year mortality scores with its DeLong standard error and interval."""
    return C.auc_delong(glm_scoring(spark, root))


def train_test_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Seeded 70/30 split of the analytic patients, stable across partitionings."""
    return S.train_test_split(CohortStudy(spark, root).analytic(), "patid", seed)


def random_row_sample(spark: SparkSession, root: str, n: int = 5, seed: int = 42) -> DataFrame:
    """A reproducible sample of n analytic patients (same rows for a seed on any partitioning)."""
    a = CohortStudy(spark, root).analytic().select("patid", "dx_date1", "riluzole_dur", "outcome_status")
    return S.random_rows(a, "patid", n, seed)


def kfold_cross_validation(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """5-fold cross-validated AUC of one-year mortality on age and exposure, per fold and pooled."""
    a = CohortStudy(spark, root).analytic()
    return C.kfold_auc(a, "mort_1yr", (AGE, "riluzole_ind"), "patid", k, seed)
