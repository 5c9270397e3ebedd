"""Repeated passages: per-shard FM-indexes find word windows that occur more than once.

Each window of 35 words has an anchor, the 12-word sequence in it whose hash is smallest. Equal
windows have equal anchors, so windows are dealt to shards by anchor, and no document has to be
streamed past every shard. Runs of neighbouring windows with one anchor travel as one passage.
Passages whose anchor occurs once in the whole corpus can't repeat and are never sent.

A shard holds a bounded number of words. Equal passages count once there. Anchors with very
many passages would not fit one shard: their windows are compared by counting window hashes,
which Spark combines before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.llm.fm_index import repeated_starts
from fxloom.llm.storage import stored
from fxloom.llm.text import PLACE, Words, mix, row_steps, words_of

ROW = "row struct<id: long, text: long>"
#: Words of an anchor.
ANCHOR = 12
#: Passages sent to one shard on average, and passages of one anchor from which on windows are counted
#: instead. A task needs some 300 MB for 50,000 different passages.
SHARD_PASSAGES, HOT_PASSAGES = 20_000, 50_000
#: Upper bound for the number of anchors that are joined by broadcast.
FREQUENT = 10_000


def _sequence_hash(h: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on; the last places have none."""
    n = max(len(h) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out += h[j : j + n] * PLACE[j]
    return mix(out)


def _runs(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first window, number of windows and anchor of each run of windows."""
    anchors = _sequence_hash(words.hash, ANCHOR)
    span = width - ANCHOR + 1
    if len(anchors) < span:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    # The smallest hash of each span, and the leftmost place that has it, by doubling.
    value, place, size = anchors, np.arange(len(anchors)), 1
    while size < span:
        step = min(size, span - size)
        left, right = value[:-step], value[step:]
        take = right < left
        value, place = np.where(take, right, left), np.where(take, place[step:], place[:-step])
        size += step
    text = np.repeat(np.arange(len(words.counts)), words.counts)[: len(value)]
    good = np.flatnonzero(np.arange(len(value)) + width <= words.first[1:][text])
    text, place = text[good], place[good]
    new = np.ones(len(good), bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at], good[at], np.diff(np.r_[at, len(good)]), anchors[place[at]]


def _scan(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_steps(batch.column(1)):
                texts = batch.column(1).slice(a, b - a)
                words = words_of(texts)
                text, first, windows, anchor = _runs(words, width)
                offsets = np.searchsorted(text, np.arange(b - a + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(offsets, x) for x in (anchor.view(np.int64), (first - words.first[text]).astype(np.int32), windows.astype(np.int32))]
                whole = [hashlib.sha256(b" ".join((t.as_py() or b"").split())).hexdigest() for t in texts]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(words.counts), pa.array(whole), *lists], ["row", "n_words", "whole_sha256", "anchor", "first", "windows"])

    return run


def _passages(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_steps(batch.column(1)):
                part = batch.slice(a, b - a)
                words = words_of(part.column(1))
                runs = part.column(2)
                text = np.repeat(np.arange(b - a), np.asarray(runs.value_lengths()))
                runs = runs.flatten()
                first, windows = np.asarray(runs.field("first")), np.asarray(runs.field("windows"))
                at = words.first[text] + first
                begin, end = words.begin[at], words.end[at + windows + width - 2]
                held = memoryview(np.ascontiguousarray(words.data))
                passages = pa.array([bytes(held[x:y]) for x, y in zip(begin.tolist(), end.tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([runs.field("anchor"), runs.field("hot"), part.column(0).take(pa.array(text)), pa.array(first), passages], ["anchor", "hot", "row", "first", "passage"])

    return run


def _search_shard(width: int):
    def run(table: pa.Table) -> pa.Table:
        words = words_of(table["passage"])
        counts = words.counts
        whole = np.zeros(len(counts), np.uint64)
        place = np.arange(len(words.hash)) - np.repeat(words.first[:-1], counts)
        np.add.at(whole, np.repeat(np.arange(len(counts)), counts), mix(words.hash + place.astype(np.uint64) * PLACE[0]))
        _, one, same, copies = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
        # The text: each different passage once, with a symbol of its own kind between them.
        sizes = counts[one]
        begin = np.cumsum(sizes + 1) - sizes - 1
        source = np.repeat(words.first[one] - begin, sizes + 1) + np.arange((sizes + 1).sum())
        border = np.zeros(len(source), bool)
        border[begin + sizes] = True
        symbols = np.unique(np.where(border, np.uint64(0), words.hash[np.minimum(source, len(words.hash) - 1)]), return_inverse=True)[1]
        marked = repeated_starts(symbols, begin[copies == 1], (sizes - width + 1)[copies == 1], width)
        many = np.flatnonzero(copies > 1)
        edge = np.zeros(len(marked) + 1, np.int64)
        edge[begin[many]] += 1
        edge[begin[many] + sizes[many] - width + 1] -= 1
        marked = np.r_[False, marked | (np.cumsum(edge[:-1]) > 0), False]
        starts, ends = np.flatnonzero(marked[1:] & ~marked[:-1]), np.flatnonzero(~marked[1:] & marked[:-1])
        owner = np.searchsorted(begin, starts, side="right") - 1
        # From different passages back to every row that holds them.
        span = np.searchsorted(owner, np.arange(len(one) + 1))
        n = (span[1:] - span[:-1])[same]
        row = np.repeat(np.arange(len(same)), n)
        found = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(span[:-1][same], n)
        first = np.asarray(table["first"])[row] - begin[same[row]]
        return pa.table({"row": table["row"].take(pa.array(row)), "start": (first + starts[found]).astype(np.int32), "end": (first + ends[found] + width - 1).astype(np.int32)})

    return run


def _windows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_steps(batch.column(2)):
                part = batch.slice(a, b - a)
                words = words_of(part.column(2))
                text = np.repeat(np.arange(b - a), words.counts)[: max(len(words.hash) - width + 1, 0)]
                good = np.flatnonzero(np.arange(len(text)) + width <= words.first[1:][text])
                text = text[good]
                start = np.asarray(part.column(1))[text] + good - words.first[text]
                yield pa.RecordBatch.from_arrays([pa.array(_sequence_hash(words.hash, width)[good].view(np.int64)), part.column(0).take(pa.array(text)), pa.array(start.astype(np.int32))], ["window", "row", "start"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, digests, texts = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            words = (text.as_py() or b"").split()
            gone = np.zeros(len(words) + 1, np.int64)
            np.add.at(gone, np.asarray(spans.values.field("start")), 1)
            np.add.at(gone, np.asarray(spans.values.field("end")), -1)
            gone = np.cumsum(gone[:-1]) > 0
            kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g])
            removed.append(int(gone.sum()))
            digests.append(hashlib.sha256(kept).hexdigest())
            texts.append(kept)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.binary()).cast(pa.string())], ["row", "n_removed", "kept_sha256", "kept_text"])


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart even where they repeat an id; nulls in it equal each other."""
    return F.struct(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 35, hot: int = HOT_PASSAGES) -> tuple[DataFrame, DataFrame]:
    """Find words covered by a ``width``-word window that starts anywhere else too, and cut them.

    Returns two tables. The first has a row per document: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_sha256``, the digest of the kept words joined by single spaces. The second has
    ``row`` and ``kept_text`` for the documents that lose words. Windows are judged on the
    texts as given, so every copy of a passage goes. Null texts have no words; shorter texts have
    no windows. Rows may repeat an id or lack it; a row that is there twice repeats its windows.
    """
    texts = docs.select(_row_key(id_col, text_col).alias("row"), F.col(text_col).cast("binary").alias("text"))
    scanned = stored(texts.mapInArrow(_scan(width), f"{ROW}, n_words long, whole_sha256 string, anchor array<long>, first array<int>, windows array<int>"), "passage-runs")
    runs = scanned.select("row", F.explode(F.arrays_zip("anchor", "first", "windows")).alias("r")).select("row", "r.*")
    repeated = stored(runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "passage-anchors")
    # Anchors that make up a large part of all runs would each fill one task of the join. There are at most
    # FREQUENT of them, so they are sent to all tasks instead.
    often = F.col("n") * FREQUENT > repeated.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    flag = (F.col("n") >= hot).alias("hot")
    frequent = F.broadcast(repeated.where(often).select("anchor", flag))
    rare = runs.join(frequent, "anchor", "left_anti").join(repeated.where(~often).select("anchor", flag), "anchor")
    wanted = runs.join(frequent, "anchor").unionByName(rare).groupBy("row").agg(F.collect_set(F.struct("anchor", "first", "windows", "hot")).alias("runs"))
    partly = stored(texts.join(wanted, "row"), "passage-texts")
    passages = stored(partly.mapInArrow(_passages(width), f"anchor long, hot boolean, {ROW}, first int, passage binary"), "passages")
    shards = passages.where("not hot").count() // SHARD_PASSAGES + 1
    by_search = (
        passages.where("not hot").select(F.pmod("anchor", F.lit(shards)).alias("shard"), "row", "first", "passage")
        .groupBy("shard").applyInArrow(_search_shard(width), f"{ROW}, start int, end int")
    )
    windows = passages.where("hot").select("row", "first", "passage").mapInArrow(_windows(width), f"window long, {ROW}, start int")
    twice = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    by_count = windows.join(twice, "window").select("row", "start", (F.col("start") + width).alias("end"))
    spans = by_search.unionByName(by_count).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = stored(partly.select("row", "text").dropDuplicates(["row"]).join(spans, "row").mapInArrow(_cut, f"{ROW}, n_removed long, kept_sha256 string, kept_text string"), "passage-cuts")
    result = scanned.select("row", "n_words", "whole_sha256").join(cut.drop("kept_text"), "row", "left").select(
        F.col("row.id").alias("doc_id"), "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256")
    )
    return result, cut.select("row", "kept_text")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 35) -> DataFrame:
    """All rows and columns, with the repeated passages cut from the texts; others stay as they are."""
    cut = repeated_passages(docs, id_col, text_col, width)[1].select(F.col("row").alias("__row"), F.col("kept_text").alias("__kept"))
    joined = docs.withColumn("__row", _row_key(id_col, text_col)).join(cut, "__row", "left")
    return joined.withColumn(text_col, F.coalesce("__kept", text_col)).select(docs.columns)
