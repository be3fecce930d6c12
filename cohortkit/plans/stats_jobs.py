"""Descriptive and hypothesis-test reports over the analytic table.

Each function takes (spark, data-mart folder), builds the cohort study's
analytic (or augmented) table and runs one operator with the report's
parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import describe as D
from cohortkit.operators import hypothesis as H
from cohortkit.plans.study import CohortStudy
from cohortkit.sources.cdm import DataMart

TABLE_ONE_CATEGORICAL = ("sex", "race", "ethnicity", "riluzole_ind", "outcome_status")
TABLE_ONE_NUMERIC = ("age_at_dx_date1", "riluzole_dur")


def _analytic(spark, root) -> DataFrame:
    return CohortStudy(spark, root).analytic()


def frequency_table(spark: SparkSession, root: str, column: str = "race") -> DataFrame:
    return D.frequency_table(_analytic(spark, root), column)


def contingency_table(spark: SparkSession, root: str) -> DataFrame:
    return D.contingency_table(_analytic(spark, root), "sex", "riluzole_ind")


def table_one_overall(spark: SparkSession, root: str) -> DataFrame:
    return D.table_one(_analytic(spark, root), TABLE_ONE_CATEGORICAL, TABLE_ONE_NUMERIC)


def table_one_stratified(spark: SparkSession, root: str) -> DataFrame:
    return D.table_one_stratified(_analytic(spark, root), TABLE_ONE_CATEGORICAL, TABLE_ONE_NUMERIC, "riluzole_ind")


def summary_statistics(spark: SparkSession, root: str, column: str = "age_at_dx_date1") -> DataFrame:
    return D.summary_statistics(_analytic(spark, root), column)


def race_agegroup_share(spark: SparkSession, root: str) -> DataFrame:
    return D.group_share(CohortStudy(spark, root).features(), "race_f", "agegrp")


def histogram_bins(spark: SparkSession, root: str, bins: int = 40) -> DataFrame:
    return D.histogram_bins(DataMart(spark, root).vital, "wt", bins)


def boxplot_stats(spark: SparkSession, root: str) -> DataFrame:
    return D.boxplot_stats(_analytic(spark, root), "age_at_dx_date1", "sex")


def kernel_density(spark: SparkSession, root: str) -> DataFrame:
    return D.kernel_density(_analytic(spark, root), "age_at_dx_date1", "riluzole_ind")


def pearson_correlation_test(spark: SparkSession, root: str) -> DataFrame:
    return H.pearson_test(_analytic(spark, root), "age_at_dx_date1", "riluzole_dur")


def spearman_correlation_test(spark: SparkSession, root: str) -> DataFrame:
    return H.spearman_test(_analytic(spark, root), "age_at_dx_date1", "riluzole_dur")


def welch_t_test(spark: SparkSession, root: str) -> DataFrame:
    return H.welch_test(_analytic(spark, root), "riluzole_dur", "sex", "F", "M")


def one_way_anova(spark: SparkSession, root: str) -> DataFrame:
    return H.one_way_anova(_analytic(spark, root), "riluzole_dur", "sex")


def kruskal_wallis_test(spark: SparkSession, root: str) -> DataFrame:
    return H.kruskal_wallis(_analytic(spark, root), "riluzole_dur", "sex")


def ks_two_sample_test(spark: SparkSession, root: str) -> DataFrame:
    return H.ks_two_sample(_analytic(spark, root), "age_at_dx_date1", "riluzole_dur")


def chisq_independence_test(spark: SparkSession, root: str) -> DataFrame:
    return H.chisq_test(_analytic(spark, root), "sex", "riluzole_ind")


def odds_ratio_exact(spark: SparkSession, root: str) -> DataFrame:
    return H.odds_ratio_test(_analytic(spark, root), "sex", "riluzole_ind")


def association_strength(spark: SparkSession, root: str) -> DataFrame:
    return H.association_strength(_analytic(spark, root), "sex", "riluzole_ind")


def kendall_tau_test(spark: SparkSession, root: str) -> DataFrame:
    return H.kendall_tau(_analytic(spark, root), "age_at_dx_date1", "riluzole_dur")

