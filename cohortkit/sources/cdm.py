"""Declared schemas of the clinical data-mart tables and their readers.

Codes (diagnosis, procedure, race, LOINC, RxCUI ...) are text: they keep dots,
spaces and leading zeros, so no reader ever infers them as numbers.  Ids are
64-bit integers.  ``death_date`` is a timestamp without zone; every other date
is a DATE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _F, _I = T.LongType(), T.StringType(), T.DateType(), T.DoubleType(), T.IntegerType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "demographic": _schema(("patid", _L), ("birth_date", _D), ("sex", _S), ("hispanic", _S), ("race", _S)),
    "encounter": _schema(("encounterid", _L), ("patid", _L), ("admit_date", _D), ("discharge_date", _D),
                         ("enc_type", _S), ("facilityid", _S)),
    "diagnosis": _schema(("diagnosisid", _L), ("patid", _L), ("encounterid", _L), ("enc_type", _S),
                         ("admit_date", _D), ("dx", _S), ("dx_type", _S), ("dx_date", _D),
                         ("dx_source", _S), ("pdx", _S)),
    "procedure_record": _schema(("proceduresid", _L), ("patid", _L), ("encounterid", _L), ("enc_type", _S),
                                ("admit_date", _D), ("px", _S), ("px_type", _S), ("px_date", _D)),
    "vital": _schema(("vitalid", _L), ("patid", _L), ("encounterid", _L), ("measure_date", _D), ("ht", _F),
                     ("wt", _F), ("original_bmi", _F), ("systolic", _F), ("diastolic", _F)),
    "lab_result_cm": _schema(("lab_result_cm_id", _L), ("patid", _L), ("encounterid", _L), ("lab_loinc", _S),
                             ("result_num", _F), ("result_unit", _S), ("result_modifier", _S),
                             ("result_date", _D)),
    "prescribing": _schema(("prescribingid", _L), ("patid", _L), ("encounterid", _L), ("rxnorm_cui", _S),
                           ("raw_rx_med_name", _S), ("rx_order_date", _D), ("rx_start_date", _D),
                           ("rx_end_date", _D), ("rx_days_supply", _I)),
    "death": _schema(("patid", _L), ("death_date", T.TimestampNTZType()), ("death_source", _S)),
    "obs_clin": _schema(("obsclinid", _L), ("patid", _L), ("encounterid", _L), ("obsclin_date", _D),
                        ("obsclin_code", _S), ("raw_obsclin_name", _S), ("obsclin_result_text", _S),
                        ("obsclin_result_num", _F)),
    "rxnconso": _schema(("rxcui", _S), ("str", _S), ("sab", _S), ("tty", _S)),
    "cci_ref": _schema(("code", _S), ("code_type", _S), ("code_grp", _S), ("score", _I)),
    "endpt_ref": _schema(("cd", _S), ("cd_type", _S), ("endpt_grp", _S), ("endpt", _S)),
}

# Event tables and the column that dates each row (used by the audits).
MAIN_DATE = {
    "demographic": "birth_date",
    "encounter": "admit_date",
    "diagnosis": "dx_date",
    "procedure_record": "px_date",
    "vital": "measure_date",
    "lab_result_cm": "result_date",
    "prescribing": "rx_order_date",
    "obs_clin": "obsclin_date",
    "death": "death_date",
}

# Fixed-size reference tables: they do not grow with the data mart, so a
# broadcast of them is bounded by construction.
REFERENCE_TABLES = ("rxnconso", "cci_ref", "endpt_ref")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one data-mart table from ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class DataMart:
    """Lazy accessor for the tables of one data-mart folder.

    ``mart.diagnosis`` returns the DataFrame (read once per accessor, then
    reused so that self-joins share one scan in the plan).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        return self.table(name)
