"""Reference SQL (DuckDB dialect) for the jobs over patient histories."""

from __future__ import annotations


def _runs(source: str, keys: str, gap: int) -> str:
    """Ranges of ``source`` (keys, s, e) numbered by run: one starts ``gap`` days after all before it ended."""
    return f"""
    (SELECT *, sum(CASE WHEN reach IS NULL OR s - reach > {gap} THEN 1 ELSE 0 END)
                 OVER (PARTITION BY {keys} ORDER BY s, e, id ROWS UNBOUNDED PRECEDING) AS run
     FROM (SELECT *, max(e) OVER (PARTITION BY {keys} ORDER BY s, e, id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM {source}))"""


DRUG_EXPOSURE_ERAS_SQL = f"""
WITH rx AS (
  SELECT DISTINCT prescribingid AS id, patid, rxnorm_cui, coalesce(rx_start_date, rx_order_date) AS s,
         greatest(coalesce(rx_start_date, rx_order_date),
                  coalesce(rx_end_date, coalesce(rx_start_date, rx_order_date) + rx_days_supply,
                           rx_start_date, rx_order_date)) AS e
  FROM prescribing WHERE rxnorm_cui IS NOT NULL)
SELECT patid, rxnorm_cui, min(s) AS era_start, max(e) AS era_end, count(*) AS n_rx,
       CAST(max(e) - min(s) AS INTEGER) AS days
FROM {_runs("rx", "patid, rxnorm_cui", 30)} GROUP BY patid, rxnorm_cui, run"""

INPATIENT_READMISSIONS_SQL = f"""
WITH ip AS (
  SELECT encounterid AS id, patid, admit_date AS s, discharge_date AS e FROM encounter
  WHERE enc_type IN ('IP', 'EI') AND admit_date <= DATE '2024-12-31' AND discharge_date >= admit_date),
stays AS (SELECT patid, min(s) AS admit_date, max(e) AS discharge_date, count(*) AS n_encounters
          FROM {_runs("ip", "patid", 0)} GROUP BY patid, run),
nexts AS (SELECT *, CAST(lead(admit_date) OVER (PARTITION BY patid ORDER BY admit_date) - discharge_date AS INTEGER)
                      AS days_to_next FROM stays)
SELECT *, CASE WHEN days_to_next <= 30 THEN 1 ELSE 0 END AS readmit_30d FROM nexts"""

DIAGNOSIS_TRAJECTORIES_SQL = """
WITH seen AS (
  SELECT patid, dx_type || ':' || upper(substr(trim(dx, ' '), 1, 3)) AS cat, min(coalesce(dx_date, admit_date)) AS d
  FROM diagnosis
  WHERE trim(dx, ' ') <> '' AND dx_type IS NOT NULL AND coalesce(dx_date, admit_date) <= DATE '2024-12-31'
  GROUP BY ALL),
sizes AS (SELECT cat, count(*) AS n FROM seen GROUP BY cat),
pairs AS (
  SELECT a.cat AS first_cat, b.cat AS next_cat, count(*) FILTER (a.d < b.d) AS n_before,
         count(*) FILTER (a.d > b.d) AS n_after, count(*) FILTER (a.d = b.d) AS n_same
  FROM seen a JOIN seen b ON a.patid = b.patid AND a.cat <> b.cat GROUP BY ALL)
SELECT first_cat, next_cat, n_before, n_after, n_same,
       (n_before + n_after + n_same)::DOUBLE * (SELECT count(DISTINCT patid) FROM seen) / (f.n * g.n) AS lift,
       (n_before - n_after) / sqrt(n_before + n_after) AS z
FROM pairs JOIN sizes f ON f.cat = first_cat JOIN sizes g ON g.cat = next_cat WHERE n_before > 0"""

CONDITION_OUTCOMES_SQL = """
WITH patients AS (
  SELECT code_grp, patid, min(dx_date) AS index_date
  FROM diagnosis JOIN (SELECT DISTINCT code, code_type, code_grp FROM cci_ref) ON dx = code AND dx_type = code_type
  WHERE patid IN (SELECT patid FROM demographic)
  GROUP BY code_grp, patid HAVING count(DISTINCT dx_date) >= 2),
died AS (SELECT patid, CAST(min(death_date) AS DATE) AS day FROM death
         GROUP BY patid HAVING count(DISTINCT CAST(death_date AS DATE)) = 1),
seen AS (SELECT patid, max(admit_date) AS day FROM encounter WHERE admit_date <= DATE '2024-12-31' GROUP BY patid),
followed AS (SELECT code_grp, died.day IS NOT NULL AS dead, coalesce(died.day, seen.day) - index_date AS days
             FROM patients LEFT JOIN died USING (patid) LEFT JOIN seen USING (patid)),
report AS (SELECT g.code_grp, count(dead) AS n_patients, count(*) FILTER (days > 0) AS n_followed,
                  count(*) FILTER (days > 0 AND dead) AS n_deaths,
                  coalesce(sum(days) FILTER (days > 0), 0) / 365.25 AS person_years
           FROM (SELECT DISTINCT code_grp FROM cci_ref) g LEFT JOIN followed USING (code_grp) GROUP BY g.code_grp)
SELECT *, CASE WHEN person_years > 0 THEN 1000 * n_deaths / person_years END AS deaths_per_1000 FROM report"""

CONDITION_INCIDENCE_RATES_SQL = """
WITH onsets AS (
  SELECT code_grp, patid, min(coalesce(dx_date, admit_date)) AS onset
  FROM diagnosis JOIN cci_ref ON dx = code AND dx_type = code_type GROUP BY ALL),
seen AS (SELECT patid, min(admit_date) + 365 AS risk_from, max(admit_date) AS risk_to
         FROM encounter WHERE admit_date <= DATE '2024-12-31' GROUP BY patid),
risk AS (
  SELECT g.code_grp, p.birth_date, CASE WHEN p.sex = 'F' THEN 1 ELSE 0 END AS sex_f, risk_from, onset,
         least(risk_to, coalesce(onset, risk_to)) AS until
  FROM (SELECT DISTINCT patid, birth_date, sex FROM demographic WHERE birth_date IS NOT NULL) p
  JOIN seen USING (patid) CROSS JOIN (SELECT DISTINCT code_grp FROM cci_ref) g
  LEFT JOIN onsets o ON o.patid = p.patid AND o.code_grp = g.code_grp),
years AS (
  SELECT *, unnest(range(year(risk_from), year(until) + 1)) AS year FROM risk WHERE risk_from <= until),
spent AS (
  SELECT code_grp, CAST(year AS INTEGER) AS year, year - year(birth_date) AS age, sex_f, year(onset) = year AND onset = until AS is_new,
         least(until, make_date(year, 12, 31)) - greatest(risk_from, make_date(year, 1, 1)) + 1 AS days FROM years)
SELECT code_grp, year, CASE WHEN age < 65 THEN 'agegrp1' WHEN age < 70 THEN 'agegrp2' WHEN age < 75 THEN 'agegrp3'
                            WHEN age < 80 THEN 'agegrp4' ELSE 'agegrp5' END AS agegrp, sex_f,
       count(*) AS n_at_risk, count(*) FILTER (is_new) AS n_new, sum(days) / 365.25 AS person_years,
       1000 * count(*) FILTER (is_new) / (sum(days) / 365.25) AS rate_per_1000
FROM spent GROUP BY ALL"""

CASE_CONTROL_RISK_FACTORS_SQL = """
WITH ill AS (SELECT patid, min(dx_date) AS d, count(DISTINCT dx_date) AS n FROM diagnosis
             WHERE dx IN ('335.20', 'G12.21') GROUP BY patid),
people AS (
  SELECT DISTINCT p.patid, sex, year(birth_date) AS born, care_from, care_to, ill.d AS ill_from, ill.n AS n_ill
  FROM demographic p
  JOIN (SELECT patid, min(admit_date) + 365 AS care_from, max(admit_date) AS care_to FROM encounter
        WHERE admit_date <= DATE '2024-12-31' GROUP BY patid) e USING (patid) LEFT JOIN ill USING (patid)),
cases AS (SELECT * FROM people WHERE n_ill >= 2 AND ill_from BETWEEN care_from AND care_to),
members AS (
  SELECT patid AS stratum, patid, ill_from AS d, 1 AS is_case FROM cases
  UNION ALL
  SELECT c.patid, p.patid, c.ill_from, 0 FROM cases c JOIN people p
    ON p.sex = c.sex AND abs(p.born - c.born) <= 2 AND c.ill_from BETWEEN p.care_from AND p.care_to
   AND (p.ill_from IS NULL OR p.ill_from > c.ill_from)),
events AS (SELECT DISTINCT patid, code_grp, coalesce(dx_date, admit_date) AS day
           FROM diagnosis JOIN cci_ref ON dx = code AND dx_type = code_type),
exposed AS (SELECT DISTINCT stratum, m.patid, code_grp FROM members m JOIN events e
            ON e.patid = m.patid AND d - day BETWEEN 1 AND 365),
cells AS (
  SELECT g.code_grp, m.stratum, sum(is_case * x) AS a, sum(is_case * (1 - x)) AS b,
         sum((1 - is_case) * x) AS c, sum((1 - is_case) * (1 - x)) AS d, count(*)::DOUBLE AS n
  FROM (SELECT m.*, g.code_grp, CASE WHEN e.patid IS NULL THEN 0 ELSE 1 END AS x
        FROM members m CROSS JOIN (SELECT DISTINCT code_grp FROM cci_ref) g
        LEFT JOIN exposed e ON e.stratum = m.stratum AND e.patid = m.patid AND e.code_grp = g.code_grp) m
  JOIN (SELECT DISTINCT code_grp FROM cci_ref) g USING (code_grp)
  GROUP BY ALL HAVING count(*) > 1),
sums AS (
  SELECT code_grp, count(*) AS n_cases, sum(a) AS cases_exposed, sum(c + d) AS n_controls, sum(c) AS controls_exposed,
         sum(a * d / n) AS r, sum(b * c / n) AS s, sum((a + d) / n * a * d / n) AS pr,
         sum((a + d) / n * b * c / n + (b + c) / n * a * d / n) AS psqr, sum((b + c) / n * b * c / n) AS qs
  FROM cells GROUP BY code_grp),
rates AS (SELECT *, CASE WHEN s > 0 THEN r / s END AS ratio,
                 CASE WHEN r > 0 AND s > 0 THEN sqrt(pr / (2 * r * r) + psqr / (2 * r * s) + qs / (2 * s * s)) END AS se
          FROM sums)
SELECT code_grp, coalesce(n_cases, 0)::BIGINT AS n_cases, coalesce(cases_exposed, 0)::BIGINT AS cases_exposed,
       coalesce(n_controls, 0)::BIGINT AS n_controls, coalesce(controls_exposed, 0)::BIGINT AS controls_exposed,
       ratio AS odds_ratio, ratio * exp(-1.959964 * se) AS or_lo, ratio * exp(1.959964 * se) AS or_hi
FROM (SELECT DISTINCT code_grp FROM cci_ref) g LEFT JOIN rates USING (code_grp)"""


def _curated(table: str, date: str, reversed_stay: str = "FALSE", key: str | None = None) -> str:
    rows = f"SELECT DISTINCT * FROM {table}" if key is None else f"SELECT DISTINCT ON ({key}) * FROM {table}"
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_in,
       (SELECT count(*) FROM {table}) - count(*) AS repeated, count(*) FILTER (v = 1) AS unknown_patient,
       count(*) FILTER (v = 2) AS future_date, count(*) FILTER (v = 3) AS reversed_stay,
       count(*) FILTER (v = 0) AS rows_clean
FROM (SELECT CASE WHEN patid IS NULL OR patid NOT IN (SELECT patid FROM demographic WHERE patid IS NOT NULL) THEN 1
                  WHEN CAST({date} AS DATE) > DATE '2024-12-31' THEN 2 WHEN {reversed_stay} THEN 3 ELSE 0 END AS v
      FROM ({rows}))"""


CURATED_LOAD_SQL = " UNION ALL ".join([
    _curated("encounter", "admit_date", "discharge_date < admit_date", "encounterid"),
    _curated("diagnosis", "dx_date", key="diagnosisid"),
    _curated("procedure_record", "px_date", key="proceduresid"),
    _curated("vital", "measure_date", key="vitalid"),
    _curated("lab_result_cm", "result_date", key="lab_result_cm_id"),
    _curated("prescribing", "rx_order_date", key="prescribingid"),
    _curated("obs_clin", "obsclin_date", key="obsclinid"),
    _curated("death", "death_date")])

KIDNEY_INJURY_ALERTS_SQL = """
WITH days AS (
  SELECT patid, result_date, max(v) AS value, min(v) AS low
  FROM (SELECT *, CASE result_unit WHEN 'mg/dL' THEN result_num WHEN 'umol/L' THEN result_num / 88.4 END AS v
        FROM lab_result_cm WHERE lab_loinc IN ('2160-0', '38483-4') AND result_date IS NOT NULL
         AND result_num > 0 AND isfinite(result_num))
  WHERE v IS NOT NULL GROUP BY ALL),
bases AS (SELECT a.patid, a.result_date, a.value, min(b.low) AS base,
                 min(b.low) FILTER (a.result_date - b.result_date <= 2) AS base_2d
          FROM days a LEFT JOIN days b ON a.patid = b.patid AND a.result_date - b.result_date BETWEEN 1 AND 7
          GROUP BY ALL)
SELECT *, CASE WHEN value >= 3 * base - 1e-9 OR value >= 4 - 1e-9 THEN 3 WHEN value >= 2 * base - 1e-9 THEN 2 ELSE 1 END
            AS stage
FROM bases WHERE value >= 1.5 * base - 1e-9 OR value >= base_2d + 0.3 - 1e-9"""
