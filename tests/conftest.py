"""Shared fixtures: one local Spark session, data folders, a DuckDB oracle."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ("demographic", "encounter", "diagnosis", "procedure_record", "vital", "lab_result_cm",
          "prescribing", "death", "obs_clin", "rxnconso", "cci_ref", "endpt_ref")


def data_dir(name: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    ckpt = tempfile.mkdtemp(prefix="cohortkit-test-")
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", ckpt)
         .config("spark.driver.memory", "8g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(ckpt)
    yield s


def duck(root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(df, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql, digits=6, tol=None):
    got = rows_of(df, digits)
    want = sql_rows(con, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if tol is None:
        assert got == want
    else:
        for g, w in zip(got, want):
            for a, b in zip(g, w):
                if isinstance(a, float) and isinstance(b, float):
                    assert abs(a - b) <= tol * max(1.0, abs(b)), (g, w)
                else:
                    assert a == b, (g, w)
