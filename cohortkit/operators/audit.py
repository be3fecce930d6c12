"""Data-quality audit of raw data-mart tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.sources.cdm import MAIN_DATE, SCHEMAS, DataMart

AUDITED_TABLES = ("demographic", "encounter", "diagnosis", "procedure_record", "vital", "lab_result_cm",
                  "prescribing", "obs_clin", "death")


def table_audit(name: str, df: DataFrame, patients: DataFrame, encounters: DataFrame,
                study_end: str = "2024-12-31") -> DataFrame:
    """One audit row for one table.

    rows / distinct first column / repeated rows / null patid / patid without
    a demographic row / encounterid without an encounter row / main date
    after the study end.  Orphan checks are anti joins against the distinct
    key sets (shuffle joins, so neither side has to fit in memory).
    """
    first = df.columns[0]
    date_col = MAIN_DATE[name]
    after = F.col(date_col).cast("date") > F.lit(study_end).cast("date")
    base = df.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(first).alias("distinct_ids"),
                  F.sum(F.when(F.col("patid").isNull(), 1).otherwise(0)).alias("null_patid"),
                  F.sum(F.when(after, 1).otherwise(0)).alias("future_dates"))
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    orphan_pat = (df.filter(F.col("patid").isNotNull()).select("patid")
                  .join(patients, "patid", "left_anti").agg(F.count(F.lit(1)).alias("orphan_patid")))
    parts = [base, distinct_rows, orphan_pat]
    if "encounterid" in df.columns:
        orphan_enc = (df.filter(F.col("encounterid").isNotNull()).select("encounterid")
                      .join(encounters, "encounterid", "left_anti")
                      .agg(F.count(F.lit(1)).alias("orphan_encounter")))
        parts.append(orphan_enc)
    k = "__one"
    out = parts[0].withColumn(k, F.lit(1))
    for p in parts[1:]:
        out = out.join(p.withColumn(k, F.lit(1)), k)
    if "encounterid" not in df.columns:
        out = out.withColumn("orphan_encounter", F.lit(None).cast("bigint"))
    return out.select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint"),
                      F.col("distinct_ids").cast("bigint"),
                      (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
                      F.coalesce("null_patid", F.lit(0)).cast("bigint").alias("null_patid"),
                      F.col("orphan_patid").cast("bigint"), F.col("orphan_encounter").cast("bigint"),
                      F.coalesce("future_dates", F.lit(0)).cast("bigint").alias("future_dates"))


def cdm_data_quality_audit(mart: DataMart, tables: Sequence[str] = AUDITED_TABLES,
                           study_end: str = "2024-12-31") -> DataFrame:
    """Audit rows of every named table (each read with its declared schema)."""
    for t in tables:
        if t not in SCHEMAS:
            raise KeyError(f"no declared schema for {t}")
    patients = mart.demographic.select("patid").filter(F.col("patid").isNotNull()).distinct()
    encounters = mart.encounter.select("encounterid").filter(F.col("encounterid").isNotNull()).distinct()
    out = None
    for t in tables:
        part = table_audit(t, mart.table(t), patients, encounters, study_end)
        out = part if out is None else out.unionByName(part)
    return out
