"""Cohort stages: inclusion, exposure, outcome, censoring and baseline covariates.

Each stage is a function of DataFrames returning one row per cohort patient.
Events are pre-aggregated per patient before they meet the cohort, so a
patient owning a large share of a table is reduced map-side (partial
aggregation) instead of landing whole in one task; the cohort side of a join
is broadcast only after its row count was checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import (
    bin_by_thresholds,
    bmi_from,
    code_in,
    days_between,
    flag,
    strip_spaces_and_marks,
    year_boundary_diff,
)
from cohortkit.operators.joins import attach, checked_broadcast, restrict_to

# Index disease codes (ICD-9 335.20 and ICD-10 G12.21), compared exactly.
INDEX_DX_CODES = ("335.20", "G12.21")
STUDY_END = "2024-12-31"

# Comorbidity groups reported as flags, with the output column of each.
CCI_GROUPS = (
    ("mi", "cci_mi"), ("chf", "cci_chf"), ("pvd", "cci_pvd"), ("dementia", "cci_dementia"),
    ("cpd", "cci_cpd"), ("rheumd", "cci_rheum"), ("pud", "cci_pud"), ("mld", "cci_mld"),
    ("diab", "cci_diab"), ("diabwc", "cci_diabwc"), ("hp", "cci_hp"), ("rend", "cci_rend"),
    ("canc", "cci_canc"), ("msld", "cci_msld"), ("metacanc", "cci_metacanc"), ("cevd", "cci_cevd"),
    ("aids", "cci_aids"),
)

# Functional-status items: exact observation names and their defaults.
FUNCTIONAL_ITEMS = (
    ("LUE Grip Strength", "lgs", "Fair"),
    ("RUE Grip Strength", "rgs", "Fair"),
    ("Characteristics of Speech", "speech", "Normal"),
)


def inclusion_cohort(diagnosis: DataFrame, demographic: DataFrame, codes: Sequence[str] = INDEX_DX_CODES,
                     min_distinct_dates: int = 2) -> DataFrame:
    """Patients with an index code on at least ``min_distinct_dates`` dates.

    dx_date1 (earliest index date) is the index date; age at index is a
    calendar-year difference.  Exact repeats of diagnosis rows change nothing
    because only distinct dates are counted.
    """
    idx = (diagnosis.filter(code_in("dx", codes))
           .groupBy("patid")
           .agg(F.countDistinct("dx_date").alias("dx_cnt"), F.min("dx_date").alias("dx_date1"))
           .filter(F.col("dx_cnt") >= min_distinct_dates))
    demo = demographic.select("patid", "sex", "race", F.col("hispanic").alias("ethnicity"), "birth_date")
    return (idx.join(demo, "patid")
            .select("patid", "dx_cnt", "dx_date1", "sex", "race", "ethnicity",
                    year_boundary_diff("birth_date", "dx_date1").cast("int").alias("age_at_dx_date1")))


def drug_concepts(rxnconso: DataFrame, name_fragment: str = "riluzol", sab: str = "RXNORM") -> DataFrame:
    """Distinct concept ids whose lower-cased name contains ``name_fragment``."""
    return (rxnconso.filter(F.lower("str").contains(name_fragment) & (F.col("sab") == sab))
            .select(F.col("rxcui").alias("rxnorm_cui")).distinct())


def drug_exposure(prescribing: DataFrame, concepts: DataFrame, cohort: DataFrame) -> DataFrame:
    """Ever-use and duration (first to last start date, days) of a drug."""
    per_patient = (prescribing.join(checked_broadcast(concepts), "rxnorm_cui", "left_semi")
                   .groupBy("patid")
                   .agg(F.min("rx_start_date").alias("first_start"), F.max("rx_start_date").alias("last_start")))
    return (restrict_to(per_patient, cohort)
            .select("patid", days_between("first_start", "last_start").alias("riluzole_dur"),
                    F.lit(1).alias("riluzole_ind")))


def death_outcome_dedup(death: DataFrame, cohort: DataFrame) -> DataFrame:
    """Death date per cohort patient; patients with conflicting dates dropped."""
    per_patient = (death.select("patid", F.col("death_date").cast("date").alias("d"))
                   .groupBy("patid")
                   .agg(F.countDistinct("d").alias("n_dates"), F.min("d").alias("outcome_date"))
                   .filter(F.col("n_dates") == 1))
    return restrict_to(per_patient, cohort).select("patid", F.lit(1).alias("outcome_status"), "outcome_date")


def censor_date(encounter: DataFrame, cohort: DataFrame, study_end: str = STUDY_END) -> DataFrame:
    """Latest encounter admit date on or before the study end."""
    per_patient = (encounter.filter(F.col("admit_date") <= F.lit(study_end).cast("date"))
                   .groupBy("patid").agg(F.max("admit_date").alias("censor_date")))
    return restrict_to(per_patient, cohort)


def outcome_final(cohort: DataFrame, deaths: DataFrame, censors: DataFrame) -> DataFrame:
    """Death (status 1) or censoring (status 0) per cohort patient."""
    out = (cohort.select("patid")
           .join(deaths.select("patid", F.col("outcome_date").alias("death_day")), "patid", "left")
           .join(censors, "patid", "left"))
    return out.select("patid",
                      F.when(F.col("death_day").isNotNull(), 1).otherwise(0).cast("int").alias("outcome_status"),
                      F.coalesce("death_day", "censor_date").alias("outcome_date"))


def analytic_dataset(cohort: DataFrame, exposure: DataFrame, outcome: DataFrame) -> DataFrame:
    """The analytic table: cohort + exposure + outcome + mortality horizons."""
    out = (cohort.join(exposure, "patid", "left").join(outcome, "patid", "left"))
    days = days_between("dx_date1", "outcome_date")
    dead = F.col("outcome_status") == 1
    return out.select(
        "patid", "dx_cnt", "dx_date1", "sex", "race", "ethnicity", "age_at_dx_date1",
        F.coalesce("riluzole_ind", F.lit(0)).cast("int").alias("riluzole_ind"),
        F.coalesce("riluzole_dur", F.lit(0)).cast("int").alias("riluzole_dur"),
        "outcome_status", "outcome_date",
        days.alias("days_to_outcome"),
        flag(dead & (days <= 365)).alias("mort_1yr"),
        flag(dead & (days / F.lit(365.25) <= 3)).alias("mort_3yr"),
    )


def baseline_bmi(vital: DataFrame, cohort: DataFrame) -> DataFrame:
    """Median height, weight/recorded BMI nearest the index date, derived BMI.

    One aggregation per patient does all three lookups: the exact median is a
    mergeable aggregate, and the nearest row is ``min_by`` over the key
    (|days from index|, measure_date, vitalid), so the scan is shared and the
    partial aggregation runs map-side.
    """
    v = attach(vital.select("patid", "vitalid", "measure_date", "ht", "wt", "original_bmi"),
               cohort.select("patid", "dx_date1"))
    dist = F.abs(days_between("dx_date1", "measure_date"))
    per_patient = (v.groupBy("patid").agg(
        F.median("ht").alias("ht"),
        F.min_by(F.struct("wt", "original_bmi"), F.struct(dist, F.col("measure_date"), F.col("vitalid"))).alias("near")))
    out = cohort.select("patid").join(per_patient, "patid", "left")
    wt = F.col("near.wt")
    rec = F.col("near.original_bmi")
    return out.select("patid", F.col("ht").cast("double").alias("ht"), wt.alias("wt"),
                      F.coalesce(rec, bmi_from(wt, F.col("ht"))).alias("bmi"))


def baseline_cci(diagnosis: DataFrame, cci_ref: DataFrame, cohort: DataFrame) -> DataFrame:
    """Comorbidity score and group flags from diagnoses on or before the index."""
    ref = cci_ref.select(F.col("code").alias("dx"), F.col("code_type").alias("dx_type"), "code_grp", "score")
    coded = (diagnosis.select("patid", "dx", "dx_type", "dx_date", "admit_date")
             .join(checked_broadcast(ref), ["dx", "dx_type"]))
    dated = attach(coded, cohort.select("patid", "dx_date1"))
    groups = (dated.filter(F.coalesce("dx_date", "admit_date") <= F.col("dx_date1"))
              .groupBy("patid", "code_grp").agg(F.max("score").alias("score")))
    aggs = [F.sum("score").alias("cci_tot")]
    aggs += [F.max(F.when(F.col("code_grp") == g, 1).otherwise(0)).alias(c) for g, c in CCI_GROUPS]
    per_patient = groups.groupBy("patid").agg(*aggs)
    out = cohort.select("patid").join(per_patient, "patid", "left")
    return out.select("patid", F.coalesce("cci_tot", F.lit(0)).cast("bigint").alias("cci_tot"),
                      *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for _, c in CCI_GROUPS])


def baseline_functional_status(obs_clin: DataFrame, cohort: DataFrame, lookback_days: int = 60,
                               items=FUNCTIONAL_ITEMS) -> DataFrame:
    """Latest grip-strength and speech text per patient and item near the index.

    Rows with ``dx_date1 - obsclin_date <= lookback_days`` are eligible (no
    bound after the index); the latest date wins, ties by the greatest text.
    Texts are cleaned (blank trim, '###' removed); missing items default.
    """
    names = {name: key for name, key, _ in items}
    item = F.lit(None).cast("string")
    for name, key in names.items():
        item = F.when(F.col("raw_obsclin_name") == name, F.lit(key)).otherwise(item)
    obs = (obs_clin.filter(code_in("raw_obsclin_name", names))
           .select("patid", item.alias("item"), "obsclin_date", "obsclin_result_text"))
    dated = attach(obs, cohort.select("patid", "dx_date1"))
    eligible = dated.filter(days_between("obsclin_date", "dx_date1") <= lookback_days)
    latest = (eligible.groupBy("patid", "item")
              .agg(F.max(F.struct("obsclin_date", "obsclin_result_text")).alias("pick")))
    wide = latest.groupBy("patid").agg(
        *[F.max(F.when(F.col("item") == key, F.col("pick.obsclin_result_text"))).alias(key) for _, key, _ in items])
    out = cohort.select("patid").join(wide, "patid", "left")
    return out.select("patid", *[
        F.coalesce(strip_spaces_and_marks(key), F.lit(default)).alias(key) for _, key, default in items])


def functional_flags(status: DataFrame) -> DataFrame:
    """Abnormality flags: grip not exactly 'Fair'/'Strong', speech not 'Normal'."""
    def abnormal(c, normal):
        return F.when(F.trim(F.col(c)).isin(list(normal)), 0).otherwise(1).cast("int")
    return status.select("patid", abnormal("lgs", ("Fair", "Strong")).alias("lgs_weak"),
                         abnormal("rgs", ("Fair", "Strong")).alias("rgs_weak"),
                         abnormal("speech", ("Normal",)).alias("speech_abn"))


def baseline_symptom_endpoints(diagnosis: DataFrame, procedure_record: DataFrame, endpt_ref: DataFrame,
                               cohort: DataFrame, lookback_days: int = 60) -> DataFrame:
    """Nutrition- and respiratory-support flags from coded events near the index."""
    ref = checked_broadcast(endpt_ref.select(F.col("cd").alias("code"), F.col("cd_type").alias("code_type"),
                                             "endpt"))
    dx = diagnosis.select("patid", F.col("dx").alias("code"), F.col("dx_type").alias("code_type"),
                          F.coalesce("dx_date", "admit_date").alias("event_date"))
    px = procedure_record.select("patid", F.col("px").alias("code"), F.col("px_type").alias("code_type"),
                                 F.coalesce("px_date", "admit_date").alias("event_date"))
    coded = dx.join(ref, ["code", "code_type"]).unionByName(px.join(ref, ["code", "code_type"]))
    dated = attach(coded, cohort.select("patid", "dx_date1"))
    per_patient = (dated.filter(days_between("event_date", "dx_date1") <= lookback_days)
                   .groupBy("patid").agg(
                       F.max(flag(F.col("endpt") == "nutrition-support")).alias("nutr_supp"),
                       F.max(flag(F.col("endpt") == "respiratory-support")).alias("resp_supp")))
    out = cohort.select("patid").join(per_patient, "patid", "left")
    return out.select("patid", F.coalesce("nutr_supp", F.lit(0)).cast("int").alias("nutr_supp"),
                      F.coalesce("resp_supp", F.lit(0)).cast("int").alias("resp_supp"))


def augmented_dataset(analytic: DataFrame, bmi: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Analytic table plus baseline ht/wt/bmi and symptom endpoints."""
    return (analytic.join(bmi.select("patid", "ht", "wt", "bmi"), "patid", "left")
            .join(endpoints.select("patid", "nutr_supp", "resp_supp"), "patid", "left"))


def age_group(age) -> Column:
    """Five age groups: under 65, then steps of five years, then 80 and over."""
    return bin_by_thresholds(age, (65, 70, 75, 80), [f"agegrp{i}" for i in range(1, 6)])


def analytic_features(analytic: DataFrame) -> DataFrame:
    """Model-ready features: age group, follow-up, sex/race dummies, filled codes."""
    race_f = F.coalesce("race", F.lit("UN"))
    return analytic.select(
        "patid", age_group("age_at_dx_date1").alias("agegrp"),
        F.col("days_to_outcome").cast("double").alias("time"),
        F.col("outcome_status").alias("status"),
        race_f.alias("race_f"), F.coalesce("ethnicity", F.lit("UN")).alias("ethnicity_f"),
        flag(F.col("sex") == "F").alias("sex_f"),
        flag(race_f == "05").alias("race_white"), flag(race_f == "03").alias("race_black"),
        flag(race_f == "OT").alias("race_ot"), flag(race_f == "UN").alias("race_un"),
        flag(F.col("days_to_outcome") > 0).alias("keep"),
    )
