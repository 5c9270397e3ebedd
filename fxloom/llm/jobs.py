"""Jobs over a folder of tables: each reads its whole table and returns the operator's result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.decontamination import benchmark_copies
from fxloom.llm.filter_audit import filter_audit, text_failures
from fxloom.llm.html_text import page_texts
from fxloom.llm.licences import licence_notices
from fxloom.llm.near_dedup import near_duplicates
from fxloom.llm.nearest import nearest
from fxloom.llm.packing import pack, word_vocabulary
from fxloom.llm.quality import fit, scored
from fxloom.llm.sharding import interleaved
from fxloom.llm.substring_dedup import repeated_passages
from fxloom.llm.url_filter import judge_urls

#: Verdict, host and path of the rules for URLs.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]
#: Words in the text of a page, outside its tags, that mark its URL as a training example of those to reject.
UNWANTED = ">[^<>]*(casino|pills|bets|spam|porn|viagra|jackpot)"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of a document that copies a benchmark item."""
    return benchmark_copies(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates and whether it stays."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 2,048 tokens."""
    return pack(_table(spark, tables_dir, "documents"), word_vocabulary())


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    embeddings = _table(spark, tables_dir, "embeddings")
    return nearest(embeddings, embeddings.where("vec_id % 100 = 0"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size and digest once passages that repeat anywhere are cut."""
    return repeated_passages(_table(spark, tables_dir, "documents"))[0]


def judged_documents(spark: SparkSession, documents: DataFrame, tables_dir: str, score: str = "quality_score") -> DataFrame:
    """``documents`` with their quality as column ``score``, learned from the labels: good ones are of quality and not toxic."""
    labels = _table(spark, tables_dir, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good"))
    return scored(documents, fit(documents, labels), score=score)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and whether it is kept."""
    judged = judged_documents(spark, _table(spark, tables_dir, "documents"), tables_dir)
    return judged.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def visible_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return page_texts(_table(spark, tables_dir, "pages"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licence_notices(_table(spark, tables_dir, "documents"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, rule and verdict. URLs of pages whose text holds unwanted words teach the model what to reject."""
    pages = _table(spark, tables_dir, "pages")
    return judge_urls(pages, pages.select("url", (~F.lower("html").rlike(UNWANTED)).cast("int").alias("accepted")), URL_RULES)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts and like mixture, with size and checksum of their texts."""
    text = F.coalesce("text", F.lit(""))
    return interleaved(_table(spark, tables_dir, "documents"), 24).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source in every order, with the good and toxic documents among it."""
    labels = _table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failures = text_failures(_table(spark, tables_dir, "documents")).join(labels, "doc_id", "left")
    return filter_audit(failures.withColumn("part", F.coalesce("source", F.lit(""))), "ABCDE", "part", ("good", "toxic"))
