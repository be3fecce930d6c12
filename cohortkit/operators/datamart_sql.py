"""Reference SQL (DuckDB dialect) for the data-mart review queries."""

from __future__ import annotations

from cohortkit.operators.datamart import HYPERTENSION_PREFIXES

_HTN = " OR ".join(f"dx LIKE '{p}%'" for p in HYPERTENSION_PREFIXES)

DATAMART_COUNTS_SQL = """
SELECT (SELECT count(patid) FROM demographic) AS n_patid_rows,
       (SELECT count(DISTINCT patid) FROM demographic) AS n_patients,
       (SELECT count(DISTINCT encounterid) FROM encounter) AS n_encounters,
       (SELECT count(DISTINCT patid) FROM demographic WHERE sex = 'F' AND race = '02') AS n_asian_female,
       (SELECT count(DISTINCT patid) FROM demographic WHERE race IN ('02', '03')) AS n_asian_or_black,
       (SELECT count(DISTINCT patid) FROM demographic
         WHERE year(DATE '2025-01-01') - year(birth_date) > 65) AS n_over65_years,
       (SELECT count(DISTINCT patid) FROM demographic
         WHERE datediff('day', birth_date, DATE '2025-01-01') / 365.25 > 65) AS n_over65_days"""

CONDITION_PREVALENCE_SQL = f"""
SELECT 'als_exact' AS condition, count(DISTINCT patid) AS pat_cnt FROM diagnosis WHERE dx IN ('335.20', 'G12.21')
UNION ALL
SELECT 'motor_neuron', count(DISTINCT patid) FROM diagnosis WHERE dx LIKE '335.2%' OR dx LIKE 'G12.2%'
UNION ALL
SELECT 'hypertension', count(DISTINCT patid) FROM diagnosis WHERE {_HTN}"""

LATEST_INPATIENT_ADMIT_SQL = """
SELECT max(CASE WHEN admit_date < DATE '2022-08-01' THEN admit_date END) AS latest_admit,
       max(admit_date) AS max_admit,
       count(DISTINCT CASE WHEN admit_date > DATE '2024-12-31' THEN encounterid END) AS n_future
FROM encounter WHERE enc_type IN ('IP', 'EI')"""

RACE_DISTRIBUTION_SQL = "SELECT race, count(DISTINCT patid) AS pat_cnt FROM demographic GROUP BY race"

ENCOUNTER_TYPE_BY_YEAR_SQL = """
SELECT CAST(year(admit_date) AS INTEGER) AS year, enc_type, count(DISTINCT encounterid) AS enc_cnt
FROM encounter WHERE year(admit_date) IN (2017, 2020) GROUP BY 1, 2"""

INPATIENT_LOS_GE2_SQL = """
SELECT encounterid, patid, admit_date, discharge_date, enc_type, facilityid,
       CAST(datediff('day', admit_date, discharge_date) AS INTEGER) AS los_days
FROM encounter WHERE enc_type IN ('IP', 'EI') AND datediff('day', admit_date, discharge_date) >= 2"""

PEDIATRIC_HOSPITALIZATIONS_SQL = """
SELECT e.patid, e.encounterid, d.birth_date, e.admit_date, e.discharge_date,
       datediff('day', d.birth_date, e.admit_date) / 365.25 AS age_at_admit
FROM encounter e JOIN demographic d ON d.patid = e.patid
WHERE e.enc_type IN ('IP', 'EI') AND datediff('day', d.birth_date, e.admit_date) / 365.25 < 18"""

LOS_GE2_HIGH_CREATININE_SQL = """
SELECT count(DISTINCT l.patid) AS pat_cnt
FROM lab_result_cm l JOIN encounter e ON e.patid = l.patid AND e.encounterid = l.encounterid
WHERE e.enc_type IN ('IP', 'EI') AND datediff('day', e.admit_date, e.discharge_date) >= 2
  AND l.lab_loinc IN ('2160-0', '38483-4') AND l.result_num > 4"""

UNCONTROLLED_BP_SQL = f"""
WITH office AS (
  SELECT DISTINCT patid, encounterid FROM procedure_record
  WHERE px IN ('99201','99202','99203','99204','99205','99211','99212','99213','99214','99215')),
high AS (SELECT patid, encounterid, systolic FROM vital WHERE systolic >= 140),
ra AS (SELECT DISTINCT h.patid FROM high h JOIN office o ON o.patid = h.patid AND o.encounterid = h.encounterid
       WHERE h.systolic >= 160),
htn AS (SELECT DISTINCT patid FROM diagnosis WHERE {_HTN}),
rb AS (SELECT DISTINCT h.patid FROM high h JOIN office o ON o.patid = h.patid AND o.encounterid = h.encounterid
       WHERE h.patid IN (SELECT patid FROM htn)),
rc AS (SELECT patid FROM high WHERE encounterid IS NOT NULL GROUP BY patid HAVING count(DISTINCT encounterid) >= 2),
pts AS (SELECT patid FROM ra UNION SELECT patid FROM rb UNION SELECT patid FROM rc)
SELECT p.patid,
       CASE WHEN p.patid IN (SELECT patid FROM ra) THEN 1 ELSE 0 END AS rule_a,
       CASE WHEN p.patid IN (SELECT patid FROM rb) THEN 1 ELSE 0 END AS rule_b,
       CASE WHEN p.patid IN (SELECT patid FROM rc) THEN 1 ELSE 0 END AS rule_c
FROM pts p"""

BMI_WHO_CLASSES_SQL = """
WITH v AS (
  SELECT patid, coalesce(original_bmi, round(wt / (ht * ht) * 703)) AS combined FROM vital
  WHERE ht > 0 AND (original_bmi IS NOT NULL OR (wt IS NOT NULL AND ht IS NOT NULL)))
SELECT CASE WHEN combined < 18.5 THEN 'underweight' WHEN combined < 25 THEN 'normal'
            WHEN combined < 30 THEN 'overweight' ELSE 'obese' END AS bmi_category,
       count(DISTINCT patid) AS pat_cnt
FROM v GROUP BY 1"""

RACE_REGROUP_SQL = """
SELECT patid, race, CASE WHEN race IN ('NI', 'UN') THEN 'NI' ELSE race END AS race_group FROM demographic"""

OLDEST_PATIENTS_SQL = """
SELECT patid, birth_date, sex, race FROM demographic WHERE birth_date IS NOT NULL
ORDER BY birth_date, patid LIMIT 10"""

DUPLICATE_DEATH_RECORDS_SQL = """
SELECT d.patid, d.death_date, d.death_source, c.n_records, c.n_dates
FROM death d JOIN (SELECT patid, count(*) AS n_records, count(DISTINCT CAST(death_date AS DATE)) AS n_dates
                   FROM death GROUP BY patid HAVING count(*) >= 2) c ON c.patid = d.patid"""

VALUE_SET_CODE_USAGE_SQL = """
WITH ref AS (SELECT DISTINCT code, code_type, code_grp FROM cci_ref),
m AS (SELECT r.code_grp, r.code, r.code_type, d.patid FROM diagnosis d
      JOIN ref r ON d.dx = r.code AND d.dx_type = r.code_type)
SELECT r.code_grp, count(DISTINCT (r.code, r.code_type)) AS n_codes,
       (SELECT count(DISTINCT (code, code_type)) FROM m WHERE m.code_grp = r.code_grp) AS n_seen,
       (SELECT count(DISTINCT patid) FROM m WHERE m.code_grp = r.code_grp) AS n_patients
FROM ref r GROUP BY r.code_grp"""

_AUDIT_PARTS = []
for _t, _date, _enc in [("demographic", "birth_date", False), ("encounter", "admit_date", True),
                        ("diagnosis", "dx_date", True), ("procedure_record", "px_date", True),
                        ("vital", "measure_date", True), ("lab_result_cm", "result_date", True),
                        ("prescribing", "rx_order_date", True), ("obs_clin", "obsclin_date", True),
                        ("death", "death_date", False)]:
    _first = {"demographic": "patid", "encounter": "encounterid", "diagnosis": "diagnosisid",
              "procedure_record": "proceduresid", "vital": "vitalid", "lab_result_cm": "lab_result_cm_id",
              "prescribing": "prescribingid", "obs_clin": "obsclinid", "death": "patid"}[_t]
    _orphan_enc = (f"(SELECT count(*) FROM {_t} x WHERE x.encounterid IS NOT NULL AND x.encounterid NOT IN "
                   f"(SELECT encounterid FROM encounter WHERE encounterid IS NOT NULL))" if _enc
                   else "CAST(NULL AS BIGINT)")
    _AUDIT_PARTS.append(f"""
SELECT '{_t}' AS table_name, (SELECT count(*) FROM {_t}) AS rows,
       (SELECT count(DISTINCT {_first}) FROM {_t}) AS distinct_ids,
       (SELECT count(*) FROM {_t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {_t})) AS repeated_rows,
       (SELECT count(*) FROM {_t} WHERE patid IS NULL) AS null_patid,
       (SELECT count(*) FROM {_t} x WHERE x.patid IS NOT NULL AND x.patid NOT IN
          (SELECT patid FROM demographic WHERE patid IS NOT NULL)) AS orphan_patid,
       {_orphan_enc} AS orphan_encounter,
       (SELECT count(*) FROM {_t} WHERE CAST({_date} AS DATE) > DATE '2024-12-31') AS future_dates""")
CDM_DATA_QUALITY_AUDIT_SQL = "\nUNION ALL".join(_AUDIT_PARTS)
