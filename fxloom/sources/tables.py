"""Table scans with declared schemas.

``read_table`` is the scan of a declared source: a parquet table named after the
source, read with its declared schema (nothing is inferred), so that filters and
column choices downstream reach the scan as pushed filters and a pruned
``ReadSchema``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxloom.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a table this library stored earlier (parquet folder)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
