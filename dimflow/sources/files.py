"""Flat-file readers with a declared schema and a quarantine of bad lines.

Schemas are never inferred. Lines that do not parse against the schema (a
wrong number of fields, a value of the wrong type, a broken quote or a line
that is not JSON) are kept whole in ``_corrupt_record`` and returned as the
quarantine, so a bad line never silently becomes a row of NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
# The parser turns an unquoted empty field into this token and a quoted empty
# field into "", so only the former reads as NULL.
NULL_TOKEN = "\u0000"


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def _split(df: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Good rows, and quarantined lines with whatever fields did parse.

    Both sides read every schema column, so every line is fully parsed and
    checked (the readers only parse the columns a query needs).
    """
    names = [f.name for f in schema.fields]
    good = df.where(F.col(CORRUPT).isNull()).select(*names)
    bad = df.where(F.col(CORRUPT).isNotNull()).select(*names, F.col(CORRUPT).alias("line"))
    return good, bad


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
             sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` of headered CSV files under ``path``.

    Text is double-quoted with doubled quotes inside; an empty unquoted field
    is NULL and a quoted empty field is the empty string. White space is kept.
    """
    df = (spark.read.schema(_with_corrupt(schema)).option("header", header).option("sep", sep)
               .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
               .option("nullValue", NULL_TOKEN).option("emptyValue", "")
               .option("columnNameOfCorruptRecord", CORRUPT).option("enforceSchema", True)
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .csv(path))
    return _split(df, schema)


def read_json(spark: SparkSession, path: str, schema: T.StructType,
              timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]") -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` of JSON-lines files under ``path``."""
    df = (spark.read.schema(_with_corrupt(schema)).option("mode", "PERMISSIVE")
               .option("columnNameOfCorruptRecord", CORRUPT)
               .option("timestampNTZFormat", timestamp_format).json(path))
    return _split(df, schema)
