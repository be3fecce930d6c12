"""Alerts for acute kidney injury, kept current while creatinine results arrive.

Two written tables carry the state: the highest and lowest value of each
patient and day, and the alerts.  Both only ever grow, and are read through
maxima and minima.  So results may come late, twice or in any order, and a
batch that runs again after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.columns import code_in
from cohortkit.operators.datamart import CREATININE_LOINC

UMOL_PER_MG = 88.4
LOOKBACK_DAYS = 7
# A limit missed by less than this counts as reached.
SLACK = 1e-9

_KEY = [T.StructField("patid", T.LongType()), T.StructField("result_date", T.DateType())]
DAY_SCHEMA = T.StructType([*_KEY, T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
                           T.StructField("year", T.IntegerType())])
ALERT_SCHEMA = T.StructType([*_KEY, *[T.StructField(c, T.DoubleType()) for c in ("value", "base", "base_2d")],
                             T.StructField("stage", T.IntegerType())])


def _extremes(days: DataFrame) -> DataFrame:
    return days.groupBy("patid", "result_date").agg(F.max("high").alias("high"), F.min("low").alias("low"))


def creatinine_days(results: DataFrame) -> DataFrame:
    """Highest and lowest creatinine in mg/dL of each patient and day."""
    num, unit = F.col("result_num"), F.col("result_unit")
    value = F.when(unit == "mg/dL", num).when(unit == "umol/L", num / UMOL_PER_MG)
    usable = (code_in("lab_loinc", CREATININE_LOINC) & F.col("result_date").isNotNull() & (num > 0)
              & (num < float("inf")) & value.isNotNull())
    return _extremes(results.filter(usable).select("patid", "result_date", value.alias("high"), value.alias("low")))


def injury_alerts(days: DataFrame) -> DataFrame:
    """Days on which a patient's creatinine is well above that of the days before, with the stage."""
    by_day = Window.partitionBy("patid").orderBy(F.unix_date("result_date"))
    value, base, base_2d = F.col("value"), F.col("base"), F.col("base_2d")

    def reached(limit: Column) -> Column:
        return F.coalesce(value >= limit - SLACK, F.lit(False))

    stage = F.when(reached(3 * base) | reached(F.lit(4.0)), 3).when(reached(2 * base), 2).otherwise(1)
    return (days.select("patid", "result_date", F.col("high").alias("value"),
                        F.min("low").over(by_day.rangeBetween(-LOOKBACK_DAYS, -1)).alias("base"),
                        F.min("low").over(by_day.rangeBetween(-2, -1)).alias("base_2d"))
            .filter(reached(1.5 * base) | reached(base_2d + 0.3)).withColumn("stage", stage))


class KidneyAlerts:
    """The alert table below ``folder``; ``follow`` keeps it current from a stream of lab results."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def add(self, results: DataFrame, batch: int | None = None) -> None:
        """Take in new results and judge again the days that they can change."""
        fresh = creatinine_days(results).persist()
        span = fresh.agg(F.min("result_date").alias("first"), F.max("result_date").alias("last")).first()
        if span["first"] is not None:
            (fresh.withColumn("year", F.year("result_date"))
             .write.mode("append").partitionBy("year").parquet(f"{self.folder}/days"))
            first = F.date_sub(F.lit(span["first"]), LOOKBACK_DAYS)
            last = F.date_add(F.lit(span["last"]), LOOKBACK_DAYS)
            near = self._read("days", DAY_SCHEMA).filter(
                F.col("year").between(F.year(first), F.year(last)) & F.col("result_date").between(first, last))
            known = _extremes(near.join(fresh.select("patid").distinct(), "patid", "left_semi"))
            touched = fresh.select("patid", F.explode(F.sequence(
                "result_date", F.date_add("result_date", LOOKBACK_DAYS))).alias("result_date")).distinct()
            (injury_alerts(known).join(touched, ["patid", "result_date"], "left_semi")
             .write.mode("append").parquet(f"{self.folder}/alerts"))
        fresh.unpersist()

    def follow(self, results: DataFrame, **trigger):
        """Start the streaming query; ``trigger`` as for ``DataStreamWriter.trigger``."""
        return (results.writeStream.foreachBatch(self.add).trigger(**(trigger or {"availableNow": True}))
                .option("checkpointLocation", f"{self.folder}/progress").start())

    def table(self) -> DataFrame:
        """Current alerts.  More results can only raise a value or a stage and lower a base."""
        return (self._read("alerts", ALERT_SCHEMA).groupBy("patid", "result_date")
                .agg(F.max("value").alias("value"), F.min("base").alias("base"), F.min("base_2d").alias("base_2d"),
                     F.max("stage").alias("stage")))
