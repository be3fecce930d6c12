"""Delimited text export and import with declared schemas.

Files carry a header line and no row-number column; dates are written as
yyyy-MM-dd and NULLs as empty fields.  Reading always uses a declared schema,
so codes such as race '02' keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DATE_FORMAT = "yyyy-MM-dd"
# Missing fields are null as they are; naming no text for null keeps quoted empty strings apart from them.
NEVER = "\u0001"


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> str:
    (df.write.mode("errorifexists")
     .option("header", True).option("sep", sep).option("dateFormat", DATE_FORMAT)
     .option("nullValue", "").option("emptyValue", '""').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    return (spark.read.schema(schema)
            .option("header", True).option("sep", sep).option("dateFormat", DATE_FORMAT)
            .option("nullValue", NEVER).option("emptyValue", "").option("escape", '"').option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def roundtrip(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` comma- and pipe-separated under ``folder``; read the pipe copy back."""
    spark = df.sparkSession
    schema = df.schema
    write_delimited(df, f"{folder}/comma", ",")
    write_delimited(df, f"{folder}/pipe", "|")
    return read_delimited(spark, f"{folder}/pipe", schema, "|")
