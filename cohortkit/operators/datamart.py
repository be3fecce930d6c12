"""Data-mart review queries: counts, prevalence, inpatient stays, phenotypes, audits.

All are single-pass DataFrame plans.  Distinct-patient counts are computed
by first reducing to one row per patient (``groupBy(patid)`` with flag
maxima, which combines map-side) and then summing flags, instead of several
``countDistinct`` aggregates that would multiply every row through an Expand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import age_years, code_family, code_in, days_between, flag, year_boundary_diff
from cohortkit.operators.joins import checked_broadcast

INPATIENT = ("IP", "EI")
# Hypertension code families (ICD-10 I10-I13, I15, I16; ICD-9 401-405).
HYPERTENSION_PREFIXES = ("I10", "I11", "I12", "I13", "I15", "I16", "401", "402", "403", "404", "405")
# Index disease: exact codes and the motor-neuron-disease families.
ALS_CODES = ("335.20", "G12.21")
MOTOR_NEURON_PREFIXES = ("335.2", "G12.2")
# Serum creatinine LOINC codes.
CREATININE_LOINC = ("2160-0", "38483-4")
# Office visit procedure codes: new (99201-99205) and established (99211-99215) patients.
OFFICE_VISIT_CODES = tuple(str(c) for c in list(range(99201, 99206)) + list(range(99211, 99216)))


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two one-row aggregates side by side (a 1 x 1 join on a constant key)."""
    k = "__one"
    return left.withColumn(k, F.lit(1)).join(right.withColumn(k, F.lit(1)), k).drop(k)


def datamart_counts(demographic: DataFrame, encounter: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    asof = F.lit(as_of).cast("date")
    per_patient = (demographic.filter(F.col("patid").isNotNull()).groupBy("patid").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(flag((F.col("sex") == "F") & (F.col("race") == "02"))).alias("af"),
        F.max(flag(F.col("race").isin("02", "03"))).alias("ab"),
        F.max(flag(year_boundary_diff("birth_date", asof) > 65)).alias("oy"),
        F.max(flag(age_years("birth_date", asof) > 65)).alias("od"),
    ))
    demo = per_patient.agg(
        F.sum("n").cast("bigint").alias("n_patid_rows"), F.count(F.lit(1)).alias("n_patients"),
        F.sum("af").cast("bigint").alias("n_asian_female"), F.sum("ab").cast("bigint").alias("n_asian_or_black"),
        F.sum("oy").cast("bigint").alias("n_over65_years"), F.sum("od").cast("bigint").alias("n_over65_days"))
    enc = encounter.agg(F.countDistinct("encounterid").alias("n_encounters"))
    out = _one_row_join(demo, enc)
    return out.select("n_patid_rows", "n_patients", "n_encounters", "n_asian_female", "n_asian_or_black",
                      "n_over65_years", "n_over65_days").fillna(0)


def condition_prevalence(diagnosis: DataFrame) -> DataFrame:
    conditions = [("als_exact", code_in("dx", ALS_CODES)),
                  ("motor_neuron", code_family("dx", MOTOR_NEURON_PREFIXES)),
                  ("hypertension", code_family("dx", HYPERTENSION_PREFIXES))]
    any_match = F.lit(False)
    for _, c in conditions:
        any_match = any_match | c
    per_patient = (diagnosis.filter(any_match).groupBy("patid")
                   .agg(*[F.max(flag(c)).alias(n) for n, c in conditions]))
    totals = per_patient.agg(*[F.sum(n).alias(n) for n, _ in conditions])
    stack = ", ".join(f"'{n}', {n}" for n, _ in conditions)
    out = totals.selectExpr(f"stack({len(conditions)}, {stack}) AS (condition, pat_cnt)")
    # An empty table still lists every condition with 0.
    return out.select("condition", F.coalesce(F.col("pat_cnt"), F.lit(0)).cast("bigint").alias("pat_cnt"))


def latest_inpatient_admit(encounter: DataFrame, cutoff: str = "2022-08-01",
                           study_end: str = "2024-12-31") -> DataFrame:
    ip = encounter.filter(code_in("enc_type", INPATIENT))
    return ip.agg(
        F.max(F.when(F.col("admit_date") < F.lit(cutoff).cast("date"), F.col("admit_date"))).alias("latest_admit"),
        F.max("admit_date").alias("max_admit"),
        F.countDistinct(F.when(F.col("admit_date") > F.lit(study_end).cast("date"), F.col("encounterid")))
        .alias("n_future"))


def race_distribution(demographic: DataFrame) -> DataFrame:
    return (demographic.groupBy("race").agg(F.countDistinct("patid").alias("pat_cnt"))
            .orderBy(F.col("pat_cnt").desc(), F.col("race").asc_nulls_last()))


def encounter_type_by_year(encounter: DataFrame, years: Sequence[int] = (2017, 2020)) -> DataFrame:
    in_years = F.lit(False)
    for y in years:
        in_years = in_years | F.col("admit_date").between(F.lit(f"{y}-01-01").cast("date"),
                                                          F.lit(f"{y}-12-31").cast("date"))
    return (encounter.filter(in_years)
            .groupBy(F.year("admit_date").alias("year"), "enc_type")
            .agg(F.countDistinct("encounterid").alias("enc_cnt")))


def _inpatient_stays(encounter: DataFrame, min_days: int = 2) -> DataFrame:
    los = days_between("admit_date", "discharge_date")
    return (encounter.filter(code_in("enc_type", INPATIENT) & (los >= min_days))
            .withColumn("los_days", los))


def inpatient_los_ge2(encounter: DataFrame) -> DataFrame:
    return _inpatient_stays(encounter).select("encounterid", "patid", "admit_date", "discharge_date",
                                              "enc_type", "facilityid", "los_days")


def pediatric_hospitalizations(demographic: DataFrame, encounter: DataFrame, max_age: float = 18.0) -> DataFrame:
    ip = encounter.filter(code_in("enc_type", INPATIENT)).select("patid", "encounterid", "admit_date",
                                                                   "discharge_date")
    demo = demographic.filter(F.col("birth_date").isNotNull()).select("patid", "birth_date")
    age = age_years("birth_date", "admit_date")
    return (ip.join(demo, "patid").filter(age < max_age)
            .select("patid", "encounterid", "birth_date", "admit_date", "discharge_date",
                    age.alias("age_at_admit")))


def los_ge2_high_creatinine(encounter: DataFrame, lab_result_cm: DataFrame, threshold: float = 4.0) -> DataFrame:
    stays = _inpatient_stays(encounter).select("patid", "encounterid")
    high = (lab_result_cm.filter(code_in("lab_loinc", CREATININE_LOINC) & (F.col("result_num") > threshold))
            .select("patid", "encounterid").distinct())
    return high.join(stays, ["patid", "encounterid"], "left_semi").agg(F.countDistinct("patid").alias("pat_cnt"))


def uncontrolled_bp_patients(procedure_record: DataFrame, vital: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Three uncontrolled-blood-pressure rules, one row per patient meeting any."""
    office = procedure_record.filter(code_in("px", OFFICE_VISIT_CODES)).select("patid", "encounterid").distinct()
    high = vital.filter(F.col("systolic") >= 140).select("patid", "encounterid", "systolic")
    at_office = (high.join(office, ["patid", "encounterid"], "left_semi").groupBy("patid")
                 .agg(F.max(flag(F.col("systolic") >= 160)).alias("a"), F.lit(1).alias("o"), F.lit(0).alias("c")))
    repeated = (high.filter(F.col("encounterid").isNotNull()).groupBy("patid")
                .agg(F.countDistinct("encounterid").alias("n_enc"))
                .filter(F.col("n_enc") >= 2)
                .select("patid", F.lit(0).alias("a"), F.lit(0).alias("o"), F.lit(1).alias("c")))
    rules = at_office.unionByName(repeated).groupBy("patid").agg(
        F.max("a").alias("a"), F.max("o").alias("o"), F.max("c").alias("c"))
    htn = (diagnosis.filter(code_family("dx", HYPERTENSION_PREFIXES)).select("patid").distinct()
           .withColumn("htn", F.lit(1)))
    out = rules.join(htn, "patid", "left")
    return out.select("patid", F.col("a").cast("int").alias("rule_a"),
                      flag((F.col("o") == 1) & (F.col("htn") == 1)).alias("rule_b"),
                      F.col("c").cast("int").alias("rule_c"))


def bmi_who_classes(vital: DataFrame) -> DataFrame:
    eligible = vital.filter((F.col("ht") > 0) & (F.col("original_bmi").isNotNull()
                                                 | (F.col("wt").isNotNull() & F.col("ht").isNotNull())))
    combined = F.coalesce(F.col("original_bmi"),
                          F.round(F.try_divide(F.col("wt"), F.col("ht") * F.col("ht")) * 703.0, 0))
    cls = (F.when(combined < 18.5, "underweight").when(combined < 25, "normal")
           .when(combined < 30, "overweight").otherwise("obese"))
    return (eligible.select("patid", cls.alias("bmi_category")).groupBy("bmi_category")
            .agg(F.countDistinct("patid").alias("pat_cnt")))


def race_regroup(demographic: DataFrame) -> DataFrame:
    race = F.col("race")
    return demographic.select("patid", "race",
                              F.when(race.isin("NI", "UN"), F.lit("NI")).otherwise(race).alias("race_group"))


def oldest_patients(demographic: DataFrame, k: int = 10) -> DataFrame:
    return (demographic.filter(F.col("birth_date").isNotNull())
            .orderBy(F.col("birth_date").asc(), F.col("patid").asc()).limit(k)
            .select("patid", "birth_date", "sex", "race"))


def duplicate_death_records(death: DataFrame) -> DataFrame:
    per_patient = (death.groupBy("patid").agg(F.count(F.lit(1)).alias("n_records"),
                                              F.countDistinct(F.col("death_date").cast("date")).alias("n_dates"))
                   .filter(F.col("n_records") >= 2))
    return (death.join(per_patient, "patid")
            .select("patid", "death_date", "death_source", "n_records", "n_dates"))


def value_set_code_usage(cci_ref: DataFrame, diagnosis: DataFrame) -> DataFrame:
    ref = cci_ref.select("code", "code_type", "code_grp").distinct()
    listed = ref.groupBy("code_grp").agg(F.countDistinct("code", "code_type").alias("n_codes"))
    matched = (diagnosis.select("patid", F.col("dx").alias("code"), F.col("dx_type").alias("code_type"))
               .join(checked_broadcast(ref), ["code", "code_type"])
               .select("code_grp", "code", "code_type", "patid").distinct())
    seen = matched.groupBy("code_grp").agg(F.countDistinct("code", "code_type").alias("n_seen"),
                                           F.countDistinct("patid").alias("n_patients"))
    return (listed.join(seen, "code_grp", "left")
            .select("code_grp", "n_codes", F.coalesce("n_seen", F.lit(0)).alias("n_seen"),
                    F.coalesce("n_patients", F.lit(0)).alias("n_patients")))
