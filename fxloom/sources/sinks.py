"""Sinks and merges: views, stored tables, keyed merges, additive schema change.

Parquet folders cannot be updated in place, and overwriting a folder that the
plan is still reading destroys it. Stored tables are therefore written as new
versions (``<table>/v<N>``) and the newest complete version is the table.
A version is complete once Spark has written its ``_SUCCESS`` marker, so an
interrupted write is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model without storing it."""
    df.createOrReplaceTempView(name)
    return df


def merge_by_key(target: DataFrame, delta: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace target rows whose key is in ``delta``, insert new keys, keep the rest.

    The target is a keyed table (one row per key). Columns new in ``delta`` are
    added to the target, older rows getting NULL; columns only in the target are
    NULL on the new rows. One full outer join on the key, so ``delta`` is computed
    once; both sides are shuffled, as Spark never broadcasts a side of a full outer join.
    """
    keys = list(key)
    marked = delta.withColumn("_from_delta", F.lit(True))
    joined = target.alias("t").join(marked.alias("d"), keys, "full_outer")
    from_delta = F.col("d._from_delta").isNotNull()
    columns = []
    for c in target.columns + [c for c in delta.columns if c not in target.columns]:
        if c in keys:
            columns.append(F.col(c))
        elif c in target.columns and c in delta.columns:
            columns.append(F.when(from_delta, F.col(f"d.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in delta.columns:
            columns.append(F.col(f"d.{c}").alias(c))
        else:
            columns.append(F.when(~from_delta, F.col(f"t.{c}")).alias(c))
    return joined.select(*columns)


def _complete_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Complete versions under ``path``, on any Hadoop file system: number and folder.

    A write that stopped leaves a folder without ``_SUCCESS``, which is passed over.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    out = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        number = name.removeprefix("v").partition("-")[0]
        if status.isDirectory() and name.startswith("v") and number.isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out[int(number)] = f"{path}/{name}"
    return out


class VersionedTable:
    """A stored table kept as numbered parquet versions under one folder.

    ``write`` adds version N+1 (never touching the one being read) and returns it
    read back, which also cuts the lineage of iterative jobs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest version, or the newest below ``before``; None if there is none.

        A batch that runs again after a stop must read what it read the first time, so it
        names its own version here.
        """
        versions = _complete_versions(self.spark, self.path)
        numbers = [n for n in versions if before is None or n < before]
        return self.spark.read.parquet(versions[max(numbers)]) if numbers else None

    def exists(self) -> bool:
        return bool(_complete_versions(self.spark, self.path))

    def write(self, df: DataFrame, partition_by: Sequence[str] = (), version: int | None = None) -> DataFrame:
        """Store ``df`` as the next version, or as ``version`` when given. A given
        version that is already complete is not written again (an idempotent replay,
        such as a streaming batch re-run after a restart). Each write has a folder of its own,
        so what a stopped write left behind is never in the way."""
        versions = _complete_versions(self.spark, self.path)
        if version in versions:
            return self.spark.read.parquet(versions[version])
        number = version if version is not None else max(versions, default=0) + 1
        folder = f"{self.path}/v{number}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        return self.spark.read.parquet(folder)


def materialize_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Rebuild and store a model, replacing earlier contents; returns the stored rows."""
    return VersionedTable(spark, path).write(df)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a parquet table without rewriting its existing files."""
    df.write.mode("append").parquet(path)
