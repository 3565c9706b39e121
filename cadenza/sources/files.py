"""File exchange formats: the headed manifest CSV, headerless bulk TSV and report CSV.

All writers produce folders of part files written in parallel by Spark, and all
readers use explicit schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.schemas import SOURCE_SCHEMAS

MANIFEST_COLUMNS = ["ruta_s3", "ruta_letra", "cognito_id", "fila"]
MANIFEST_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True)
                                for c in MANIFEST_COLUMNS[:3]]
                               + [T.StructField("fila", T.LongType(), True)])
_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "encoding": "UTF-8"}


def append_manifest_csv(rows: DataFrame, path: str) -> None:
    """Append manifest rows to a headed CSV folder, creating it when absent.

    Every part file carries its own header line, which the reader skips, so an
    append never adds a header row to the data. Empty strings are written as null.
    """
    out = rows.select(*[F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)).alias(c)
                        if c != "fila" else F.col(c) for c in MANIFEST_COLUMNS])
    out.write.mode("append").options(**_CSV_OPTIONS).csv(path)


def read_manifest_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).options(**_CSV_OPTIONS).csv(path)


def write_report_csv(df: DataFrame, path: str) -> None:
    """A report as CSV with one header line and no index column."""
    df.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**_CSV_OPTIONS).csv(path)


# ---------------------------------------------------------------- bulk TSV
# Text format of bulk loaders: one line per row, fields separated by one tab, null as
# \N, booleans as t/f; a backslash, newline or carriage return inside a value is
# escaped with a backslash, and a tab inside a value becomes one space.

NULL_MARK = "\\N"


def _encode(c: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("t")).otherwise(F.lit("f"))
    else:
        text = c.cast("string")
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        text = F.replace(text, F.lit("\n"), F.lit("\\n"))
        text = F.replace(text, F.lit("\r"), F.lit("\\r"))
        text = F.replace(text, F.lit("\t"), F.lit(" "))
    return F.when(c.isNull(), F.lit(NULL_MARK)).otherwise(text)


def _decode(field: F.Column, dtype: T.DataType) -> F.Column:
    parts = F.split(field, r"\\\\", -1)
    unescaped = F.array_join(F.transform(parts, lambda p: F.replace(
        F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))), "\\")
    if isinstance(dtype, T.BooleanType):
        value = F.when(field == "t", F.lit(True)).when(field == "f", F.lit(False))
    elif isinstance(dtype, T.StringType):
        value = unescaped
    else:
        value = unescaped.cast(dtype)
    return F.when(field == NULL_MARK, F.lit(None).cast(dtype)).otherwise(value)


def write_bulk_tsv(df: DataFrame, path: str) -> None:
    fields = [_encode(F.col(f.name), f.dataType) for f in df.schema.fields]
    df.select(F.concat_ws("\t", *fields).alias("value")).write.mode("errorifexists").text(path)


def read_bulk_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", -1)
    return lines.select(*[_decode(F.get(parts, i), f.dataType).alias(f.name)
                          for i, f in enumerate(schema.fields)])


EVENT_SCHEMA = SOURCE_SCHEMAS["interacciones"]
