"""Reference SQL (DuckDB dialect) for the descriptive reports over the analytic table."""

from __future__ import annotations

from cohortkit.operators.cohort_sql import ANALYTIC_WITH, FEATURES_CTE

FREQUENCY_TABLE_SQL = f"""{ANALYTIC_WITH}
SELECT CAST(race AS VARCHAR) AS level, count(*) AS n, round(count(*) / sum(count(*)) OVER (), 4) AS freq
FROM analytic GROUP BY 1"""

CONTINGENCY_TABLE_SQL = f"""{ANALYTIC_WITH},
b AS (SELECT sex AS r, CAST(riluzole_ind AS VARCHAR) AS c FROM analytic
      WHERE sex IS NOT NULL AND riluzole_ind IS NOT NULL),
cells AS (SELECT r, c, count(*) AS n FROM b GROUP BY 1, 2),
g AS (SELECT rl.r, cl.c, coalesce(cells.n, 0) AS n
      FROM (SELECT DISTINCT r FROM b) rl CROSS JOIN (SELECT DISTINCT c FROM b) cl
      LEFT JOIN cells ON cells.r = rl.r AND cells.c = cl.c)
SELECT r AS row_level, c AS col_level, n,
       n / sum(n) OVER () AS p_joint, n / sum(n) OVER (PARTITION BY r) AS p_row,
       n / sum(n) OVER (PARTITION BY c) AS p_col
FROM g"""

_NUM = ("age_at_dx_date1", "riluzole_dur")
_NUM_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{c}', NULL, count({c}), NULL, avg({c}), stddev_samp({c}) FROM analytic" for c in _NUM)

TABLE_ONE_OVERALL_SQL = f"""{ANALYTIC_WITH},
cat AS (SELECT CAST(sex AS VARCHAR) AS sex, CAST(race AS VARCHAR) AS race, CAST(ethnicity AS VARCHAR) AS ethnicity,
               CAST(riluzole_ind AS VARCHAR) AS riluzole_ind, CAST(outcome_status AS VARCHAR) AS outcome_status
        FROM analytic),
lng AS (UNPIVOT cat ON sex, race, ethnicity, riluzole_ind, outcome_status INTO NAME variable VALUE level)
SELECT 'n' AS variable, CAST(NULL AS VARCHAR) AS level, count(*) AS n, CAST(NULL AS DOUBLE) AS pct,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS sd FROM analytic
UNION ALL
SELECT variable, level, count(*), 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY variable), NULL, NULL
FROM lng WHERE level IS NOT NULL GROUP BY variable, level
UNION ALL
{_NUM_ROWS}"""

SUMMARY_STATISTICS_SQL = f"""{ANALYTIC_WITH},
v AS (SELECT CAST(age_at_dx_date1 AS DOUBLE) AS x FROM analytic WHERE age_at_dx_date1 IS NOT NULL),
m AS (SELECT avg(x) AS mu FROM v),
c AS (SELECT avg(power(x - mu, 2)) AS m2, avg(power(x - mu, 3)) AS m3, avg(power(x - mu, 4)) AS m4 FROM v, m)
SELECT (SELECT count(*) FROM v) AS n,
       (SELECT count(*) FROM analytic WHERE age_at_dx_date1 IS NULL) AS n_missing,
       avg(x) AS mean, var_samp(x) AS var, stddev_samp(x) AS sd, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max,
       quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr, max(x) - min(x) AS range,
       (SELECT m3 / power(m2, 1.5) FROM c) AS skewness, (SELECT m4 / power(m2, 2) FROM c) AS kurtosis,
       (SELECT x FROM v GROUP BY x ORDER BY count(*) DESC, x LIMIT 1) AS mode
FROM v"""

RACE_AGEGROUP_SHARE_SQL = f"""{ANALYTIC_WITH},{FEATURES_CTE}
SELECT f.race_f, f.agegrp, count(DISTINCT f.patid) AS n_pat, t.race_total,
       count(DISTINCT f.patid) / t.race_total AS share
FROM features f JOIN (SELECT race_f, count(DISTINCT patid) AS race_total FROM features GROUP BY race_f) t
  ON t.race_f = f.race_f
GROUP BY f.race_f, f.agegrp, t.race_total"""

HISTOGRAM_BINS_SQL = """
WITH v AS (SELECT wt AS v FROM vital WHERE wt IS NOT NULL),
p AS (SELECT min(v) AS lo0, max(v) AS hi0, count(*) AS total, (max(v) - min(v)) / 40.0 AS w FROM v),
b AS (SELECT CASE WHEN p.w > 0 THEN CAST(least(floor((v.v - p.lo0) / p.w), 39) AS INTEGER) ELSE 0 END AS bin,
             count(*) AS n
      FROM v, p GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin, p.* FROM range(40), p WHERE p.total > 0)
SELECT g.bin, g.lo0 + g.bin * g.w AS lo, g.lo0 + (g.bin + 1) * g.w AS hi, coalesce(b.n, 0) AS n,
       CASE WHEN g.w > 0 THEN coalesce(b.n, 0) / (g.total * g.w) END AS density
FROM g LEFT JOIN b ON b.bin = g.bin"""

BOXPLOT_STATS_SQL = f"""{ANALYTIC_WITH},
v AS (SELECT CAST(sex AS VARCHAR) AS grp, CAST(age_at_dx_date1 AS DOUBLE) AS v FROM analytic
      WHERE age_at_dx_date1 IS NOT NULL),
q AS (SELECT grp, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY grp),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
SELECT f.grp, f.n, f.q1, f.median, f.q3,
       min(CASE WHEN v.v >= f.lo_f AND v.v <= f.hi_f THEN v.v END) AS lower_whisker,
       max(CASE WHEN v.v >= f.lo_f AND v.v <= f.hi_f THEN v.v END) AS upper_whisker,
       sum(CASE WHEN v.v >= f.lo_f AND v.v <= f.hi_f THEN 0 ELSE 1 END) AS n_out
FROM f JOIN v ON v.grp IS NOT DISTINCT FROM f.grp
GROUP BY f.grp, f.n, f.q1, f.median, f.q3"""
