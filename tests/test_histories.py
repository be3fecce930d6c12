"""Jobs over patient histories against their reference SQL, and cases built by hand."""

from __future__ import annotations

from datetime import date

import pytest
from conftest import assert_same, data_dir, duck
from cohortkit.operators import histories_sql as Q
from cohortkit.operators.curation import EVENT_TABLES, load_curated
from cohortkit.sources.cdm import DataMart
from cohortkit.sources.stage_store import StageStore
from cohortkit.streaming.kidney_alerts import KidneyAlerts


def _ranges(spark, rows):
    return spark.createDataFrame([(k, date(2020, 1, a), date(2020, 1, b), 1) for k, a, b in rows],
                                 "k string, start date, end date, n int")


def test_curated_copy_keeps_columns_and_a_second_load_replaces_the_first(spark, tmp_path):
    mart = DataMart(spark, data_dir("odd"))
    for _ in range(2):
        store = StageStore(spark, str(tmp_path / "curated"))
        counts = {r["table_name"]: r for r in load_curated(mart, store).collect()}
    for table in EVENT_TABLES:
        clean = store.part(table, verdict="clean")
        assert clean.schema == mart.table(table).schema
        assert clean.count() == counts[table]["rows_clean"] == store.current(table).filter("verdict = 'clean'").count()
        assert clean.exceptAll(mart.table(table)).isEmpty()
    apart = store.read("set_apart")
    assert apart.count() == sum(r["unknown_patient"] + r["future_date"] + r["reversed_stay"] for r in counts.values())


def test_alerts_do_not_depend_on_order_or_repeats_of_batches(spark, tmp_path):
    labs = DataMart(spark, data_dir("sf0.01")).lab_result_cm
    parts = [labs.filter(f"pmod(lab_result_cm_id, 3) = {i}") for i in range(3)]
    alerts = KidneyAlerts(spark, str(tmp_path / "alerts"))
    assert alerts.table().isEmpty()
    for i in (2, 0, 0, 1):
        alerts.add(parts[i])
    assert_same(alerts.table(), duck(data_dir("sf0.01")), Q.KIDNEY_INJURY_ALERTS_SQL)


def test_a_restarted_stream_reads_only_new_files(spark, tmp_path):
    labs = DataMart(spark, data_dir("sf0.01")).lab_result_cm
    arriving, folder = str(tmp_path / "arriving"), str(tmp_path / "alerts")
    for i in range(2):
        labs.filter(f"pmod(patid + lab_result_cm_id, 2) = {i}").coalesce(1).write.mode("append").parquet(arriving)
        query = KidneyAlerts(spark, folder).follow(spark.readStream.schema(labs.schema).parquet(arriving))
        query.awaitTermination()
        assert query.lastProgress["sources"][0]["numInputRows"] < labs.count()
    assert_same(KidneyAlerts(spark, folder).table(), duck(data_dir("sf0.01")), Q.KIDNEY_INJURY_ALERTS_SQL)
