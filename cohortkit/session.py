"""Spark session defaults and the shared work folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI-safe arithmetic is handled in the
# expressions themselves; dates are compared as dates, so a fixed session
# time zone keeps timestamp -> date casts reproducible across machines.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.caseSensitive": "false",
    "spark.ui.enabled": "false",
}


def get_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cohortkit") -> SparkSession:
    """Build (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for stage tables and lineage cuts.

    The cluster names it in ``spark.checkpoint.dir``; the library reads the
    setting from the session.  Only a local-mode session without the setting
    (tests, a laptop) gets a fresh private folder, which is then also set as
    the checkpoint directory so ``DataFrame.checkpoint()`` works.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        conf_dir = jsc_dir.get() if jsc_dir.isDefined() else None
    if conf_dir:
        return conf_dir.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stage tables")
    local_dir = tempfile.mkdtemp(prefix="cohortkit-")
    spark.conf.set("spark.checkpoint.dir", local_dir)
    spark.sparkContext.setCheckpointDir(os.path.join(local_dir, "rdd"))
    return local_dir


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder (reliable, not local)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
