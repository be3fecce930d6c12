"""Reference SQL (DuckDB dialect) for the closed-form parts of the linear model reports."""

from __future__ import annotations

from cohortkit.operators.cohort_sql import ANALYTIC_WITH

_EXPOSED = f"""{ANALYTIC_WITH},
ex AS (SELECT patid, CAST(age_at_dx_date1 AS DOUBLE) AS x, CAST(riluzole_dur AS DOUBLE) AS y FROM analytic
       WHERE riluzole_dur > 0 AND age_at_dx_date1 IS NOT NULL),
fit AS (SELECT regr_intercept(y, x) AS b0, regr_slope(y, x) AS b1 FROM ex)"""

REGRESSION_RESIDUALS_SQL = f"""{_EXPOSED}
SELECT ex.patid, ex.y AS actual, fit.b0 + fit.b1 * ex.x AS predicted, ex.y - (fit.b0 + fit.b1 * ex.x) AS residual
FROM ex, fit"""
