"""Reference SQL (DuckDB dialect) for the data-preparation reports, used as test oracles."""

TUKEY_OUTLIERS_SQL = """
WITH f AS (SELECT quantile_cont(wt, 0.25) AS q1, quantile_cont(wt, 0.75) AS q3 FROM vital WHERE wt IS NOT NULL)
SELECT vitalid, wt, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi,
       CASE WHEN wt < q1 - 1.5 * (q3 - q1) OR wt > q3 + 1.5 * (q3 - q1) THEN 1 ELSE 0 END AS outlier
FROM vital, f WHERE wt IS NOT NULL
"""

ZSCORE_OUTLIERS_SQL = """
WITH s AS (SELECT avg(wt) AS m, stddev_samp(wt) AS sd FROM vital WHERE wt IS NOT NULL)
SELECT vitalid, wt, CASE WHEN sd > 0 THEN (wt - m) / sd END AS z,
       CASE WHEN sd > 0 AND abs((wt - m) / sd) >= 3 THEN 1 ELSE 0 END AS outlier
FROM vital, s WHERE wt IS NOT NULL
"""

FEATURE_SCALING_SQL = """
WITH v AS (SELECT DISTINCT vitalid, wt FROM vital WHERE wt IS NOT NULL),
s AS (SELECT avg(wt) AS m, stddev_samp(wt) AS sd, min(wt) AS lo, max(wt) AS hi FROM v)
SELECT vitalid, wt, CASE WHEN sd > 0 THEN (wt - m) / sd END AS z,
       CASE WHEN hi > lo THEN (wt - lo) / (hi - lo) END AS mm
FROM v, s
"""

MISSING_PATTERN_SQL = """
WITH f AS (SELECT (ht IS NULL)::INT AS m_ht, (wt IS NULL)::INT AS m_wt, (original_bmi IS NULL)::INT AS m_bmi,
                  (systolic IS NULL)::INT AS m_sbp FROM vital)
SELECT 'pattern' AS kind, NULL::VARCHAR AS col, m_ht, m_wt, m_bmi, m_sbp, count(*) AS n_rows,
       (m_ht + m_wt + m_bmi + m_sbp)::BIGINT AS n_missing
FROM f GROUP BY m_ht, m_wt, m_bmi, m_sbp
UNION ALL SELECT 'column', 'ht', NULL, NULL, NULL, NULL, count(*), sum(m_ht) FROM f
UNION ALL SELECT 'column', 'wt', NULL, NULL, NULL, NULL, count(*), sum(m_wt) FROM f
UNION ALL SELECT 'column', 'original_bmi', NULL, NULL, NULL, NULL, count(*), sum(m_bmi) FROM f
UNION ALL SELECT 'column', 'systolic', NULL, NULL, NULL, NULL, count(*), sum(m_sbp) FROM f
"""

LOCF_SQL = """
WITH v AS (SELECT DISTINCT vitalid, patid, measure_date, wt FROM vital)
SELECT vitalid, patid, measure_date, wt,
       coalesce(wt, last_value(wt IGNORE NULLS) OVER (PARTITION BY patid ORDER BY measure_date, vitalid
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS wt_locf
FROM v
"""

LINEAR_INTERPOLATION_SQL = """
WITH v AS (SELECT DISTINCT vitalid, patid, measure_date, wt FROM vital),
n AS (
  SELECT *,
    last_value(wt IGNORE NULLS) OVER w_before AS wp,
    last_value(CASE WHEN wt IS NOT NULL THEN measure_date END IGNORE NULLS) OVER w_before AS dp,
    first_value(wt IGNORE NULLS) OVER w_after AS wq,
    first_value(CASE WHEN wt IS NOT NULL THEN measure_date END IGNORE NULLS) OVER w_after AS dq
  FROM v
  WINDOW w_before AS (PARTITION BY patid ORDER BY measure_date, vitalid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         w_after AS (PARTITION BY patid ORDER BY measure_date, vitalid ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT vitalid, patid, measure_date, wt,
       CASE WHEN wt IS NOT NULL THEN wt
            WHEN wp IS NULL OR wq IS NULL THEN NULL
            WHEN dq = dp THEN (wp + wq) / 2
            ELSE wp + (wq - wp) * date_diff('day', dp, measure_date) / date_diff('day', dp, dq) END AS wt_interp
FROM n
"""

POWER_TRANSFORMS_SQL = """
WITH v AS (SELECT DISTINCT vitalid, original_bmi AS x FROM vital WHERE original_bmi > 0)
SELECT vitalid, 'none' AS transform, x AS value FROM v
UNION ALL SELECT vitalid, 'log', ln(x) FROM v
UNION ALL SELECT vitalid, 'sqrt', sqrt(x) FROM v
UNION ALL SELECT vitalid, 'cbrt', cbrt(x) FROM v
"""

PATIENT_BMI_ABSTRACTION_SQL = """
WITH v AS (SELECT DISTINCT vitalid, patid, measure_date, original_bmi AS x FROM vital WHERE original_bmi IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY patid ORDER BY measure_date, vitalid) AS rf,
             row_number() OVER (PARTITION BY patid ORDER BY measure_date DESC, vitalid) AS rl FROM v)
SELECT patid, count(*) AS n_readings, min(measure_date) AS first_date, max(measure_date) AS last_date,
       date_diff('day', min(measure_date), max(measure_date)) AS span_days,
       max(CASE WHEN rf = 1 THEN x END) AS bmi_first, max(CASE WHEN rl = 1 THEN x END) AS bmi_last,
       quantile_cont(x, 0.5) AS bmi_median
FROM r GROUP BY patid
"""
