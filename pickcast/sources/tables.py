"""Reading the warehouse tables from a folder of Parquet files.

Every table is read with its declared schema checked against the file's, so a
changed extract fails at the boundary rather than deep inside a job. Reads stay
lazy: filters and projections written later are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pickcast.schemas import TABLES


class SchemaMismatch(ValueError):
    """A table's stored columns or types differ from its declared schema."""


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Check names and types (nullability ignored); return ``df`` in declared order."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name}: expected {field.dataType.simpleString()}, "
                            f"found {actual[field.name].simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named table from ``base_dir`` and check its declared schema."""
    df = spark.read.parquet(table_path(base_dir, name))
    expected = TABLES.get(name)
    return check_schema(df, expected, name) if expected is not None else df


class Tables:
    """Lazy accessors for the tables in one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
