"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that its predecessor kept, and the folder of
tables. Every result is stored before the next stage reads it, so a lost executor costs no more than one
stage. All stages but the last return documents with their columns as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.decontamination import without_benchmark
from fxloom.llm.jobs import judged_documents
from fxloom.llm.near_dedup import near_duplicates
from fxloom.llm.packing import pack, word_vocabulary
from fxloom.llm.storage import stored, without_rows
from fxloom.llm.substring_dedup import without_repeats


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier holds to be poor or toxic."""
    return judged_documents(spark, docs, tables_dir, "__quality").where("__quality >= 0.5").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep exactly one row of each group of equal or similar texts, that of the smallest id; rows without text stay.

    Rows are told apart by a key of their own, since ids may repeat or be missing.
    """
    keys = {"__row": F.monotonically_increasing_id(), "__text": F.xxhash64("text")}
    rows = stored(docs.withColumns(keys), "corpus-rows")  # so that each row has the same key whenever it is read
    groups = stored(near_duplicates(rows, "__row").select(F.col("doc_id").alias("__row"), "component_id"), "corpus-groups")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__text", "__row")
    chosen = groups.join(rows.select("doc_id", "__text", "__row"), "__row").groupBy("component_id").agg(F.min(order)["__row"].alias("__row"))
    # A group is named after its first row, so only rows that another one replaces need a look.
    replaced = stored(chosen.where("__row != component_id"), "corpus-replaced")
    copies = groups.where("__row != component_id").select("__row").join(replaced.select("__row"), "__row", "left_anti")
    copies = copies.unionByName(replaced.select(F.col("component_id").alias("__row")))
    return without_rows(rows, copies, "__row").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that repeat; ``n_chars`` follows the text."""
    cut = without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack(docs, word_vocabulary())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark copies", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
