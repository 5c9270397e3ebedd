"""Places of rows in a sorted table, without gathering any group or table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxloom.llm.storage import stored

# A row's generated id holds its partition in the upper bits and its place there in these.
_PLACE_BITS = 33


def numbered(df: DataFrame, order: list[str | Column], place: str) -> DataFrame:
    """``df`` sorted by ``order`` and stored, with each row's place in the whole table (from 0) as column ``place``.

    The sort is a range partitioning, so a value that many rows share is split over tasks as
    long as ``order`` ends in something that tells its rows apart. Only the partitions' sizes are
    added up in one place: one number for each.
    """
    ids = F.monotonically_increasing_id()
    rows = stored(df.orderBy(*order).withColumn("__id", ids), "corpus-order")
    partition = F.shiftright("__id", _PLACE_BITS)
    earlier = Window.orderBy("__partition").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(partition.alias("__partition")).agg(F.count("*").alias("__rows"))
    first = sizes.select("__partition", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__first"))
    at = F.col("__first") + F.col("__id").bitwiseAND((1 << _PLACE_BITS) - 1)
    joined = rows.withColumn("__partition", partition).join(F.broadcast(first), "__partition")
    return joined.withColumn(place, at).drop("__id", "__partition", "__first")
