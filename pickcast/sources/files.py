"""Flat files: CSV with a header, read with a declared schema.

The header is checked against the declared column names and order, missing
markers become NULL, and a value that does not parse as the declared type
fails the read (FAILFAST) instead of silently turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pickcast.schemas import FILE_PREDICTORS

SAMPLE_COLUMNS = FILE_PREDICTORS + ["boxes"]
# Text that marks a missing value in the flat files.
MISSING_MARKER = "NA"


def numeric_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.DoubleType()) for c in columns])


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             missing: str = MISSING_MARKER) -> DataFrame:
    """Read CSV files with a header, checking the header and every value against ``schema``."""
    return (spark.read.schema(schema)
            .option("header", True).option("enforceSchema", False)
            .option("nullValue", missing).option("mode", "FAILFAST")
            .csv(path))


def read_samples_csv(spark: SparkSession, path: str, columns: list[str] = SAMPLE_COLUMNS) -> DataFrame:
    """The flat training file: ten predictors then boxes, every value a double."""
    return read_csv(spark, path, numeric_schema(columns))


def write_csv(df: DataFrame, path: str, missing: str = MISSING_MARKER) -> None:
    """Write a table as CSV files with a header, NULL written as the missing marker."""
    df.write.option("header", True).option("nullValue", missing).csv(path)
