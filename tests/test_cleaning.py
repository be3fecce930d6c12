"""Data-preparation reports against DuckDB SQL and against small built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from conftest import assert_same, data_dir, duck
from cohortkit.operators import cleaning_sql as Q
from cohortkit.plans import prep_jobs as J

CASES = [
    (J.tukey_outliers, Q.TUKEY_OUTLIERS_SQL),
    (J.zscore_outliers, Q.ZSCORE_OUTLIERS_SQL),
    (J.feature_scaling, Q.FEATURE_SCALING_SQL),
    (J.missing_pattern_table, Q.MISSING_PATTERN_SQL),
    (J.locf_imputation, Q.LOCF_SQL),
    (J.linear_interpolation, Q.LINEAR_INTERPOLATION_SQL),
]


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_prep_job_matches_sql(spark, root, job, sql):
    path = data_dir(root)
    assert_same(job(spark, path), duck(path), sql, digits=6)


def odd_series(spark):
    """Made-up readings: repeated ids, null patients, days and weights, and patients of very different size."""
    rng = random.Random(4)
    rows = [(k, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, *[dt.date(2020, 1, d) for d in range(1, 20)]]),
             rng.choice([None, None, float(rng.randrange(50, 90))])) for k in range(300)]
    rows += [(900, 7, dt.date(2020, 1, 1), 20.0), (900, 7, dt.date(2020, 1, 1), 10.0), (901, 7, dt.date(2020, 1, 3), None),
             (902, 7, dt.date(2020, 1, 5), 40.0), (902, 7, dt.date(2020, 1, 5), 30.0)]
    return spark.createDataFrame(rows, "vitalid long, patid long, measure_date date, wt double")
