"""The BMI cleaning job: outliers taken back, gaps drawn from other patients, codes as indicators."""

from __future__ import annotations

import pytest
from conftest import data_dir, rows_of

from cohortkit.plans import prep_jobs as J

SCHEMA = "patid long, age_at_dx_date1 int, sex string, race string, bmi_median double"


def test_outliers_gaps_and_codes(spark):
    rows = [(k, 40 + k, "F" if k % 2 else "M", "05", 20.0 + k % 5) for k in range(30)]
    rows += [(30, 50, "F", None, 400.0), (31, None, "M", "NI", None), (32, 60, None, "5", None), (33, 60, "M", "OT", 0.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["patid"]: r for r in J.clean_bmi(df).collect()}
    assert set(got) == set(range(33))
    assert got[30]["bmi_median"] == 400.0 and got[30]["bmi_corrected"] is None
    assert all(got[k]["bmi_imputed"] == 1 and 20 <= got[k]["bmi"] <= 24 and got[k]["bmi"] * 2 % 1 == 0 for k in (30, 31, 32))
    assert all(got[k]["bmi"] == got[k]["bmi_corrected"] == 20.0 + k % 5 and got[k]["bmi_imputed"] == 0 for k in range(30))
    assert (got[1]["sex_f"], got[1]["race_05"], got[30]["race_un"], got[31]["race_un"]) == (1, 1, 1, 1)
    assert sum(got[32][c] for c in got[32].asDict() if c.startswith("race_")) == 0
    assert rows_of(J.clean_bmi(df.repartition(5).orderBy("bmi_median"))) == rows_of(J.clean_bmi(df))


@pytest.mark.parametrize("values,want", [([25.0, None], [25.0, 25.0]), ([25.0, 25.0], [25.0, 25.0]), ([None, None], [None, None])])
def test_few_or_equal_values_stay(spark, values, want):
    df = spark.createDataFrame([(k, 50, "F", "05", v) for k, v in enumerate(values)], SCHEMA)
    assert [r["bmi"] for r in J.clean_bmi(df).orderBy("patid").collect()] == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_has_one_row_for_each_patient(spark, folder):
    got = J.bmi_clean_dataset(spark, data_dir(folder))
    assert got.count() == got.select("patid").distinct().count() > 0
    assert got.filter("bmi is null or bmi <= 0").isEmpty()
