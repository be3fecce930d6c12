"""Reference SQL (DuckDB dialect) for the cohort stages.

Each constant states one stage in plain SQL over the data-mart tables
registered as views under their own names.  The tests run the same stage
with Spark and compare the rows; the SQL is a second, independent statement
of what each stage returns.
"""

from __future__ import annotations

from cohortkit.operators.cohort import CCI_GROUPS

COHORT_CTE = """
cohort AS (
  SELECT d.patid, d.dx_cnt, d.dx_date1, g.sex, g.race, g.hispanic AS ethnicity,
         CAST(year(d.dx_date1) - year(g.birth_date) AS INTEGER) AS age_at_dx_date1
  FROM (SELECT patid, count(DISTINCT dx_date) AS dx_cnt, min(dx_date) AS dx_date1
        FROM diagnosis WHERE dx IN ('335.20', 'G12.21')
        GROUP BY patid HAVING count(DISTINCT dx_date) >= 2) d
  JOIN demographic g ON g.patid = d.patid)"""

EXPOSURE_CTE = """
exposure AS (
  SELECT p.patid,
         CAST(datediff('day', min(p.rx_start_date), max(p.rx_start_date)) AS INTEGER) AS riluzole_dur,
         1 AS riluzole_ind
  FROM prescribing p
  WHERE p.patid IN (SELECT patid FROM cohort)
    AND p.rxnorm_cui IN (SELECT rxcui FROM rxnconso WHERE lower(str) LIKE '%riluzol%' AND sab = 'RXNORM')
  GROUP BY p.patid)"""

DEATH_CTE = """
death_dedup AS (
  SELECT patid, 1 AS outcome_status, min(CAST(death_date AS DATE)) AS outcome_date
  FROM death WHERE patid IN (SELECT patid FROM cohort)
  GROUP BY patid HAVING count(DISTINCT CAST(death_date AS DATE)) = 1)"""

CENSOR_CTE = """
censor AS (
  SELECT patid, max(admit_date) AS censor_date FROM encounter
  WHERE admit_date <= DATE '2024-12-31' AND patid IN (SELECT patid FROM cohort)
  GROUP BY patid)"""

OUTCOME_CTE = """
outcome AS (
  SELECT c.patid, CASE WHEN d.patid IS NOT NULL THEN 1 ELSE 0 END AS outcome_status,
         coalesce(d.outcome_date, s.censor_date) AS outcome_date
  FROM cohort c LEFT JOIN death_dedup d ON d.patid = c.patid LEFT JOIN censor s ON s.patid = c.patid)"""

ANALYTIC_CTE = """
analytic AS (
  SELECT c.patid, c.dx_cnt, c.dx_date1, c.sex, c.race, c.ethnicity, c.age_at_dx_date1,
         CASE WHEN e.patid IS NULL THEN 0 ELSE 1 END AS riluzole_ind,
         CAST(coalesce(e.riluzole_dur, 0) AS INTEGER) AS riluzole_dur,
         o.outcome_status, o.outcome_date,
         CAST(datediff('day', c.dx_date1, o.outcome_date) AS INTEGER) AS days_to_outcome,
         CASE WHEN o.outcome_status = 1 AND datediff('day', c.dx_date1, o.outcome_date) <= 365
              THEN 1 ELSE 0 END AS mort_1yr,
         CASE WHEN o.outcome_status = 1 AND datediff('day', c.dx_date1, o.outcome_date) / 365.25 <= 3
              THEN 1 ELSE 0 END AS mort_3yr
  FROM cohort c LEFT JOIN exposure e ON e.patid = c.patid LEFT JOIN outcome o ON o.patid = c.patid)"""

BMI_CTE = """
bmi_near AS (
  SELECT patid, wt, original_bmi FROM (
    SELECT v.patid, v.wt, v.original_bmi,
           row_number() OVER (PARTITION BY v.patid
                              ORDER BY abs(datediff('day', c.dx_date1, v.measure_date)), v.measure_date, v.vitalid) AS rn
    FROM vital v JOIN cohort c ON c.patid = v.patid) WHERE rn = 1),
bmi_ht AS (
  SELECT patid, median(ht) AS ht FROM vital WHERE patid IN (SELECT patid FROM cohort) GROUP BY patid),
bmi AS (
  SELECT c.patid, CAST(h.ht AS DOUBLE) AS ht, n.wt,
         coalesce(n.original_bmi, CASE WHEN h.ht <> 0 THEN n.wt / (h.ht * h.ht) * 703 END) AS bmi
  FROM cohort c LEFT JOIN bmi_ht h ON h.patid = c.patid LEFT JOIN bmi_near n ON n.patid = c.patid)"""

_CCI_FLAGS = ",\n         ".join(
    f"CAST(coalesce(max(CASE WHEN g.code_grp = '{grp}' THEN 1 ELSE 0 END), 0) AS INTEGER) AS {name}"
    for grp, name in CCI_GROUPS)

CCI_CTE = f"""
cci_groups AS (
  SELECT d.patid, r.code_grp, max(r.score) AS score
  FROM diagnosis d JOIN cci_ref r ON d.dx = r.code AND d.dx_type = r.code_type
  JOIN cohort c ON c.patid = d.patid
  WHERE coalesce(d.dx_date, d.admit_date) <= c.dx_date1
  GROUP BY d.patid, r.code_grp),
cci AS (
  SELECT c.patid, CAST(coalesce(sum(g.score), 0) AS BIGINT) AS cci_tot,
         {_CCI_FLAGS}
  FROM cohort c LEFT JOIN cci_groups g ON g.patid = c.patid GROUP BY c.patid)"""

FUNCTIONAL_CTE = """
fs_pick AS (
  SELECT patid, item, txt FROM (
    SELECT o.patid,
           CASE o.raw_obsclin_name WHEN 'LUE Grip Strength' THEN 'lgs' WHEN 'RUE Grip Strength' THEN 'rgs'
                ELSE 'speech' END AS item,
           o.obsclin_result_text AS txt,
           row_number() OVER (PARTITION BY o.patid, o.raw_obsclin_name
                              ORDER BY o.obsclin_date DESC, o.obsclin_result_text DESC NULLS LAST) AS rn
    FROM obs_clin o JOIN cohort c ON c.patid = o.patid
    WHERE o.raw_obsclin_name IN ('LUE Grip Strength', 'RUE Grip Strength', 'Characteristics of Speech')
      AND datediff('day', o.obsclin_date, c.dx_date1) <= 60) WHERE rn = 1),
functional AS (
  SELECT c.patid,
         coalesce(replace(trim(max(CASE WHEN p.item = 'lgs' THEN p.txt END), ' '), '###', ''), 'Fair') AS lgs,
         coalesce(replace(trim(max(CASE WHEN p.item = 'rgs' THEN p.txt END), ' '), '###', ''), 'Fair') AS rgs,
         coalesce(replace(trim(max(CASE WHEN p.item = 'speech' THEN p.txt END), ' '), '###', ''), 'Normal') AS speech
  FROM cohort c LEFT JOIN fs_pick p ON p.patid = c.patid GROUP BY c.patid)"""

FLAGS_CTE = """
fflags AS (
  SELECT patid,
         CASE WHEN trim(lgs) IN ('Fair', 'Strong') THEN 0 ELSE 1 END AS lgs_weak,
         CASE WHEN trim(rgs) IN ('Fair', 'Strong') THEN 0 ELSE 1 END AS rgs_weak,
         CASE WHEN trim(speech) = 'Normal' THEN 0 ELSE 1 END AS speech_abn
  FROM functional)"""

ENDPOINTS_CTE = """
endpt_events AS (
  SELECT d.patid, r.endpt, coalesce(d.dx_date, d.admit_date) AS ev
  FROM diagnosis d JOIN endpt_ref r ON d.dx = r.cd AND d.dx_type = r.cd_type
  UNION ALL
  SELECT p.patid, r.endpt, coalesce(p.px_date, p.admit_date) AS ev
  FROM procedure_record p JOIN endpt_ref r ON p.px = r.cd AND p.px_type = r.cd_type),
endpoints AS (
  SELECT c.patid,
         CAST(coalesce(max(CASE WHEN e.endpt = 'nutrition-support' THEN 1 ELSE 0 END), 0) AS INTEGER) AS nutr_supp,
         CAST(coalesce(max(CASE WHEN e.endpt = 'respiratory-support' THEN 1 ELSE 0 END), 0) AS INTEGER) AS resp_supp
  FROM cohort c LEFT JOIN endpt_events e ON e.patid = c.patid AND datediff('day', e.ev, c.dx_date1) <= 60
  GROUP BY c.patid)"""

AUGMENTED_CTE = """
augmented AS (
  SELECT a.*, b.ht, b.wt, b.bmi, e.nutr_supp, e.resp_supp
  FROM analytic a LEFT JOIN bmi b ON b.patid = a.patid LEFT JOIN endpoints e ON e.patid = a.patid)"""

FEATURES_CTE = """
features AS (
  SELECT patid,
         CASE WHEN age_at_dx_date1 < 65 THEN 'agegrp1' WHEN age_at_dx_date1 < 70 THEN 'agegrp2'
              WHEN age_at_dx_date1 < 75 THEN 'agegrp3' WHEN age_at_dx_date1 < 80 THEN 'agegrp4'
              WHEN age_at_dx_date1 IS NOT NULL THEN 'agegrp5' END AS agegrp,
         CAST(days_to_outcome AS DOUBLE) AS time, outcome_status AS status,
         coalesce(race, 'UN') AS race_f, coalesce(ethnicity, 'UN') AS ethnicity_f,
         CASE WHEN sex = 'F' THEN 1 ELSE 0 END AS sex_f,
         CASE WHEN coalesce(race, 'UN') = '05' THEN 1 ELSE 0 END AS race_white,
         CASE WHEN coalesce(race, 'UN') = '03' THEN 1 ELSE 0 END AS race_black,
         CASE WHEN coalesce(race, 'UN') = 'OT' THEN 1 ELSE 0 END AS race_ot,
         CASE WHEN coalesce(race, 'UN') = 'UN' THEN 1 ELSE 0 END AS race_un,
         CASE WHEN days_to_outcome > 0 THEN 1 ELSE 0 END AS keep
  FROM analytic)"""

_ANALYTIC_CHAIN = ",".join([COHORT_CTE, EXPOSURE_CTE, DEATH_CTE, CENSOR_CTE, OUTCOME_CTE, ANALYTIC_CTE])
ANALYTIC_WITH = "WITH " + _ANALYTIC_CHAIN
AUGMENTED_WITH = "WITH " + ",".join([_ANALYTIC_CHAIN, BMI_CTE, ENDPOINTS_CTE, AUGMENTED_CTE])

INCLUSION_COHORT_SQL = f"WITH {COHORT_CTE} SELECT * FROM cohort"
DRUG_EXPOSURE_SQL = f"WITH {COHORT_CTE},{EXPOSURE_CTE} SELECT patid, riluzole_dur, riluzole_ind FROM exposure"
DEATH_OUTCOME_SQL = f"WITH {COHORT_CTE},{DEATH_CTE} SELECT * FROM death_dedup"
CENSOR_DATE_SQL = f"WITH {COHORT_CTE},{CENSOR_CTE} SELECT * FROM censor"
OUTCOME_FINAL_SQL = f"WITH {COHORT_CTE},{DEATH_CTE},{CENSOR_CTE},{OUTCOME_CTE} SELECT * FROM outcome"
ANALYTIC_DATASET_SQL = f"{ANALYTIC_WITH} SELECT * FROM analytic"
BASELINE_BMI_SQL = f"WITH {COHORT_CTE},{BMI_CTE} SELECT * FROM bmi"
BASELINE_CCI_SQL = f"WITH {COHORT_CTE},{CCI_CTE} SELECT * FROM cci"
FUNCTIONAL_STATUS_SQL = f"WITH {COHORT_CTE},{FUNCTIONAL_CTE} SELECT * FROM functional"
FUNCTIONAL_FLAGS_SQL = f"WITH {COHORT_CTE},{FUNCTIONAL_CTE},{FLAGS_CTE} SELECT * FROM fflags"
SYMPTOM_ENDPOINTS_SQL = f"WITH {COHORT_CTE},{ENDPOINTS_CTE} SELECT * FROM endpoints"
AUGMENTED_DATASET_SQL = f"{AUGMENTED_WITH} SELECT * FROM augmented"
ANALYTIC_FEATURES_SQL = f"{ANALYTIC_WITH},{FEATURES_CTE} SELECT * FROM features"
