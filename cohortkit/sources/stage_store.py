"""Written stage tables of a multi-stage job.

A stage is written as Parquet and read back, which cuts the lineage at the
fan-out points of the job and gives the joins that follow exact sizes.  Each
write of a stage is a new version of its table.  A version counts from the
moment it is whole and has passed its key audit, when it gets a marker file;
``current`` reads the newest such version.  So a new copy replaces the earlier
one at once, and a job that stops part-way leaves the last valid copy in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.joins import key_audit
from cohortkit.session import new_run_dir

# Spark skips files with this first letter when it reads a table.
VALID = "_VALID"


class StageAuditError(ValueError):
    """A stage table is not unique on its key."""


class StageStore:
    """Stage tables below ``folder``, or below a new one; a table that fails its key audit raises unless ``strict`` is off."""

    def __init__(self, spark: SparkSession, folder: str | None = None, label: str = "stages",
                 strict: bool = True):
        self.spark, self.strict = spark, strict
        self.folder = (folder or new_run_dir(spark, label)).rstrip("/")
        self.audits: dict[str, dict] = {}
        self.paths: dict[str, str] = {}

    def _path(self, *parts: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join((self.folder, *parts)))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def write(self, name: str, df: DataFrame, key: str | None = "patid", split_by: str | None = None) -> DataFrame:
        """Write ``df`` as the new version of stage ``name``, audit it, mark it valid and read it back.

        ``split_by`` names a column whose values get a folder each; ``part`` reads one of them.
        """
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.folder}/{name}/{version}"
        df.write.parquet(path, partitionBy=split_by)
        self.paths[name] = path
        out = self.spark.read.schema(df.schema).parquet(path)
        if key is not None:
            audit = key_audit(out, key)
            self.audits[name] = audit
            if self.strict and not audit["ok"]:
                raise StageAuditError(f"stage {name}: {audit}")
        marker, files = self._path(name, version, VALID)
        files.create(marker).close()
        return out

    def read(self, name: str) -> DataFrame:
        """The version that this store wrote."""
        return self.spark.read.parquet(self.paths[name])

    def part(self, name: str, **value: str) -> DataFrame:
        """The rows of a split stage with one value of its column, without that column."""
        (column, wanted), = value.items()
        return self.read(name).filter(F.col(column) == wanted).drop(column)

    def current(self, name: str) -> DataFrame | None:
        """The newest valid version, whichever run wrote it; None if there is none."""
        folder, files = self._path(name)
        versions = sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []
        for version in reversed(versions):
            if files.exists(self._path(name, version, VALID)[0]):
                return self.spark.read.parquet(f"{self.folder}/{name}/{version}")
        return None
