"""Clean copies of event tables: one row per record, unusable records set apart with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.cohort import STUDY_END
from cohortkit.sources.cdm import MAIN_DATE, DataMart
from cohortkit.sources.stage_store import StageStore

EVENT_TABLES = tuple(t for t in MAIN_DATE if t != "demographic")
CLEAN = "clean"
# In the order in which they are looked for.
REASONS = ("unknown_patient", "future_date", "reversed_stay")


def one_per_record(events: DataFrame, key: str | None) -> DataFrame:
    """One row for each value of ``key`` (the least, should they differ); distinct rows without a key."""
    if key is None:
        return events.distinct()
    rest = [c for c in events.columns if c != key]
    return events.groupBy(key).agg(F.min(F.struct(*rest)).alias("r")).select(key, "r.*")


def judged(events: DataFrame, patients: DataFrame, main_date: str, study_end: str = STUDY_END) -> DataFrame:
    """Add ``verdict``: 'clean', or the first reason that holds for the record."""
    known = patients.select("patid").distinct().withColumn("known", F.lit(True))
    verdict = (F.when(F.col("known").isNull(), "unknown_patient")
               .when(F.col(main_date).cast("date") > F.lit(study_end).cast("date"), "future_date"))
    if "discharge_date" in events.columns:
        verdict = verdict.when(F.col("discharge_date") < F.col("admit_date"), "reversed_stay")
    return (events.join(known, "patid", "left")
            .select(*events.columns, verdict.otherwise(CLEAN).alias("verdict")))


def load_curated(mart: DataMart, store: StageStore) -> DataFrame:
    """Write every event table without repeats and faulty records; one row of counts per table.

    A table is written once, split by verdict: ``store.part(table, verdict="clean")``
    reads the clean copy with its columns as they came.  The records set apart
    are also gathered in the stage ``set_apart`` with table, reason and record.
    """
    apart, counts = None, []
    for table in EVENT_TABLES:
        raw = mart.table(table)
        key = None if table == "death" else raw.columns[0]
        checked = store.write(table, judged(one_per_record(raw, key), mart.demographic, MAIN_DATE[table]), key=None,
                              split_by="verdict")
        found = {r["verdict"]: r["count"] for r in checked.groupBy("verdict").count().collect()}
        n, kept = raw.count(), sum(found.values())
        counts.append((table, n, n - kept, *[found.get(r, 0) for r in REASONS], found.get(CLEAN, 0)))
        faulty = checked.filter(F.col("verdict") != CLEAN).select(
            F.lit(table).alias("table_name"), F.col("verdict").alias("reason"),
            F.to_json(F.struct(*raw.columns)).alias("record"))
        apart = faulty if apart is None else apart.unionByName(faulty)
    store.write("set_apart", apart, key=None)
    columns = ["rows_in", "repeated", *REASONS, "rows_clean"]
    return mart.spark.createDataFrame(counts, "table_name string, " + ", ".join(f"{c} bigint" for c in columns))
