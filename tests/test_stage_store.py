"""Stage tables that replace earlier copies, also after a run that stopped part-way."""

from __future__ import annotations

import pytest

from cohortkit.sources.stage_store import StageAuditError, StageStore


def test_a_stopped_run_leaves_the_last_valid_copy(spark, tmp_path):
    folder = f"file://{tmp_path}/stages"

    def ids(store):
        return sorted(r["patid"] for r in store.current("cohort").collect())

    assert StageStore(spark, folder).current("cohort") is None
    StageStore(spark, folder).write("cohort", spark.range(3).toDF("patid"))
    second = StageStore(spark, folder)
    assert ids(second) == [0, 1, 2]
    # A run that stops while it writes leaves a table without its marker.
    spark.range(9).toDF("patid").write.parquet(f"{folder}/cohort/99999999999999999999-stopped")
    assert ids(second) == [0, 1, 2]
    with pytest.raises(StageAuditError):
        second.write("cohort", spark.createDataFrame([(7,), (7,)], "patid long"))
    assert second.audits["cohort"]["ok"] == 0 and ids(second) == [0, 1, 2]
    second.write("cohort", spark.range(5, 7).toDF("patid"))
    assert ids(StageStore(spark, folder)) == [5, 6]
