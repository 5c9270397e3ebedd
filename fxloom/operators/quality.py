"""Data-quality checks: uniqueness, non-nullness and freshness.

Each check is one aggregation pass over the table. Uniqueness groups
``(column, value)`` pairs together, so checking several columns costs one
shuffle, combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxloom.functions.scalar import ntz


def _as_text(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    if isinstance(dtype, T.DateType):
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def repeated_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column and non-NULL value held by more than one row: ``(column_name, value, n)``.

    Values are compared as text (ids as decimal digits, dates as ``yyyy-MM-dd``).
    """
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")) for c in columns]
    )
    return (
        df.select(F.inline(entries))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``(column_name, null_rows)``, 0 included. NaN is not NULL.

    Each row is unpivoted to ``(column_name, is_null)`` pairs and counted per
    column; the partial aggregate leaves one row per column and partition, so
    the shuffle is tiny however many rows the table has. (A single aggregate with
    one counter per column is equivalent but compiles far more slowly for wide
    tables.)
    """
    cols = list(columns) if columns is not None else df.columns
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("is_null")) for c in cols])
    counts = df.select(F.inline(pairs)).groupBy("column_name").agg(F.count_if("is_null").alias("n"))
    # Every column gets a row, also when the table is empty.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(counts, "column_name", "left").select(
        "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("null_rows")
    )


def freshness(
    df: DataFrame,
    ts_column: str,
    as_of: datetime,
    warn_after: timedelta = timedelta(days=3),
    error_after: timedelta = timedelta(days=7),
    table_name: str = "",
) -> DataFrame:
    """Grade freshness from the age of the newest ``ts_column`` value at ``as_of``.

    'pass' when age <= warn_after, 'warn' up to and including error_after, 'error'
    beyond it or when there is no value. ``age_seconds`` is truncated to whole seconds.
    """
    graded = df.agg(F.max(ts_column).alias("latest")).withColumn(
        "as_of", ntz(as_of)
    )
    # Both sides are zone-less, so the difference does not depend on the session zone.
    age_micros = F.expr("timestampdiff(MICROSECOND, latest, as_of)")
    warn_us = int(warn_after / timedelta(microseconds=1))
    error_us = int(error_after / timedelta(microseconds=1))
    return graded.select(
        F.lit(table_name).alias("table_name"),
        "latest",
        # Whole seconds, truncated toward zero.
        F.expr("timestampdiff(MICROSECOND, latest, as_of) div 1000000").alias("age_seconds"),
        F.when(F.col("latest").isNull(), F.lit("error"))
        .when(age_micros <= warn_us, F.lit("pass"))
        .when(age_micros <= error_us, F.lit("warn"))
        .otherwise(F.lit("error"))
        .alias("status"),
    )


def column_tests(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """The declared ``unique`` and ``not_null`` tests on ``columns`` of one model.

    One row per test: ``(model, column_name, test, failures, status)``. For
    ``unique``, failures count the distinct non-NULL values held by more than one
    row; for ``not_null``, the NULL rows.
    """
    cols = list(columns)
    repeated = (
        repeated_values(df, cols)
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("repeated"))
    )
    nulls = null_counts(df, cols)
    by_column = nulls.join(repeated, "column_name", "left")
    tests = by_column.select(
        "column_name",
        F.inline(
            F.array(
                F.struct(F.lit("unique").alias("test"), F.coalesce("repeated", F.lit(0)).cast("bigint").alias("failures")),
                F.struct(F.lit("not_null").alias("test"), F.col("null_rows").alias("failures")),
            )
        ),
    )
    return tests.select(
        F.lit(model).alias("model"),
        "column_name",
        "test",
        "failures",
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )
