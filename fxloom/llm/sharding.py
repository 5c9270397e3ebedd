"""Shards that all hold the same mixture of sources, by proportional stratified interleaving.

Within each source the rows are shuffled and ranked. A row's rank as a fraction of its
source's size tells how far into the source it lies; sorted by that fraction, every stretch
of the table holds each source in its overall proportion, and equal cuts give the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.llm.ordering import numbered
from fxloom.llm.storage import stored


def interleaved(docs: DataFrame, shards: int, source: str = "source", key: tuple[str, ...] = ("doc_id", "text"), seed: int = 1) -> DataFrame:
    """``docs`` with columns ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0).

    Shards differ by at most one row. For each source, a shard's share differs from
    the overall one by no more than about half as many rows as there are sources. The shuffle depends on ``seed`` and
    the ``key`` columns only, so equal tables give equal shards.

    Every row gets a place: rows without a source form a source of their own, repeated rows
    each get their own slot, and an empty table gives none. Columns of ``docs`` that are already named
    ``shard`` or ``slot`` give way to the new ones. Texts are stored once and
    shuffled once, when they join their places; both sorts see only keys.
    """
    keys = {"__row": F.monotonically_increasing_id(), "__draw": F.xxhash64(F.lit(seed), *key)}
    rows = stored(docs.drop("shard", "slot").withColumns(keys), "corpus-rows")
    strata = rows.select("__row", "__draw", F.col(source).alias("__source"))
    shuffled = numbered(strata, ["__source", "__draw", "__row"], "__place")
    sizes = shuffled.groupBy(F.col("__source").alias("__of")).agg(F.min("__place").alias("__first"), F.count("*").alias("__size"))
    rank = F.col("__place") - F.col("__first")
    ranked = shuffled.join(sizes, F.col("__source").eqNullSafe(F.col("__of"))).select("__row", "__source", ((2 * rank + 1) / (2 * F.col("__size"))).alias("__fraction"))
    mixed = numbered(ranked, ["__fraction", "__source", "__row"], "__place")
    total = rows.count()
    cut = mixed.withColumn("shard", F.expr(f"__place * {shards} div {total}") if total else F.lit(0).cast("long"))
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    places = cut.select("__row", F.col("shard").cast("int").alias("shard"), (F.col("__place") - first).alias("slot"))
    return rows.join(places, "__row").drop("__row", "__draw")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a folder ``shard=N`` of its own, its rows in the order of their slots.

    A large shard is split into several files, whose names follow the order too.
    """
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
