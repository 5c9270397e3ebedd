"""Intermediate tables, kept in the shared checkpoint folder so that lost executors cost no rework."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder and read it back."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_rows(rows: DataFrame, dropped: DataFrame, row: str) -> DataFrame:
    """``rows`` but those whose number is in ``dropped``; both have the numbers as column ``row``.

    The numbers must have been given by ``monotonically_increasing_id`` and stored, so that they lie close together. They are sent
    to all tasks as one bit for each row, 64 in a word, and the rows stay where they are, however wide.
    """
    word, bit = F.shiftright(row, 6).alias("__word"), F.col(row).bitwiseAND(63)
    marks = dropped.select(word, bit.cast("int").alias("__bit")).groupBy("__word").agg(F.expr("bit_or(shiftleft(1L, __bit))").alias("__marks"))
    joined = rows.withColumn("__word", word).join(F.broadcast(stored(marks, "corpus-marks")), "__word", "left")
    return joined.where(F.coalesce(F.getbit("__marks", bit), F.lit(0)) == 0).select(rows.columns)
