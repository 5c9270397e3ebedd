"""Near-duplicate documents: a multi-index Hamming join over MinHash signatures.

A signature holds 32 MinHash values. It is split into 8 chunks of 4 values. Two signatures
that differ in at most 15 values must have a chunk with at most one difference, because
8 chunks with two or more each would make 16. So each chunk is indexed four times, leaving
out one value each time, and every pair within that distance meets under some key. At a set
similarity of 0.75, signatures differ in 8 values on average; a pair of that similarity is
missed with a probability of about 2 in 100,000, a closer pair less often. A document with more
than 20 values that no other has is farther than that from all, and needs no comparison.

Groups of copies stay linear. Documents with the same shingles form one class. In each
bucket, classes are first compared with one central member only. Pairs that remain between
unconnected classes are compared if their parity sketches allow the similarity. A sketch flips
one of 1,024 bits for each shingle, so two sketches never differ in more bits than the sets
differ in shingles: the test drops no true link. It is sharp for sets of up to about a thousand
shingles. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.llm.components import components
from fxloom.llm.storage import stored
from fxloom.llm.text import mix, random_numbers, row_steps, shingle_sets, words_of

VALUES, CHUNK = 32, 4
_FLIP, _FACTOR = random_numbers(VALUES, 11), random_numbers(VALUES, 12) | np.uint64(1)
#: Signatures of a similarity of 0.75 differ in more values than this about once in a million pairs.
FARTHEST = 20
#: 64-bit words of a parity sketch, each in a column of its own. The JVM leaves the comparison of
#: much longer ones uncompiled, which costs more than their sharper test saves.
SKETCH = 16
PARITIES = [f"parity_{i}" for i in range(SKETCH)]


def _signatures(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_steps(batch.column(1)):
                h, first = shingle_sets(words_of(batch.column(1).slice(a, b - a), lower=True), k)
                sizes = np.diff(first)
                at = first[:-1][sizes > 0]
                sig = np.zeros((b - a, VALUES), np.int32)
                sums = np.zeros((2, b - a), np.uint64)
                if len(at):
                    for j in range(VALUES):
                        sig[sizes > 0, j] = (np.minimum.reduceat((h ^ _FLIP[j]) * _FACTOR[j], at) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    sums[0, sizes > 0] = np.add.reduceat(h, at)
                    sums[1, sizes > 0] = np.add.reduceat(mix(h), at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), pa.ListArray.from_arrays(np.arange(0, sig.size + 1, VALUES, dtype=np.int32), sig.ravel())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
                )

    return run


def _sets(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_steps(batch.column(1)):
                h, first = shingle_sets(words_of(batch.column(1).slice(a, b - a), lower=True), k)
                sets = pa.Array.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer(first * 8), pa.py_buffer(h)])
                row = np.repeat(np.arange(b - a), np.diff(first))
                flips = np.bincount(row * 64 * SKETCH + (h % np.uint64(64 * SKETCH)).astype(np.int64), minlength=(b - a) * 64 * SKETCH)
                sketch = np.packbits((flips & 1).astype(np.uint8)).view(np.int64)
                sketch = np.ascontiguousarray(sketch.reshape(-1, SKETCH).T)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), sets.cast(pa.binary()), pa.array(np.diff(first)), *map(pa.array, sketch)], ["class", "shingles", "n", *PARITIES])

    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if len(a) > len(b):
                    a, b = b, a
                at = np.searchsorted(b, a)
                common = int((b[np.minimum(at, len(b) - 1)] == a).sum())
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _bucket_keys(signature: str) -> Column:
    keys = []
    for chunk in range(0, VALUES, CHUNK):
        for out in range(CHUNK):
            held = [F.col(signature)[i] for i in range(chunk, chunk + CHUNK) if i != chunk + out]
            keys.append(F.xxhash64(F.lit(chunk + out), *held))
    return F.array(*keys)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id reachable over links) and ``kept`` (true for the row of
    that id). Words ignore the case of A-Z. A text with fewer words is one shingle. A null or
    empty text links with nothing and is kept. Rows without an id can't be linked: they are
    kept, with no component. Rows that repeat an id count as one document. Other columns are
    not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    all_docs = stored(texts.mapInArrow(_signatures(words), "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>"), "near-signatures")
    same = ["set_a", "set_b", "n_shingles"]
    classes = all_docs.where("n_shingles > 0 and doc_id is not null").groupBy(same).agg(F.min("doc_id").alias("class"))
    keyed = (
        all_docs.join(classes.withColumnRenamed("class", "doc_id"), [*same, "doc_id"], "left_semi")
        .select(F.col("doc_id").alias("class"), F.explode(_bucket_keys("signature")).alias("key"))
    )
    shared_keys = keyed.groupBy("key").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a < b").select("key")
    buckets = stored(keyed.join(shared_keys, "key"), "near-buckets")
    alone = (
        all_docs.withColumnRenamed("doc_id", "class").join(buckets.select("class").distinct(), "class", "left_semi")
        .select("class", F.posexplode("signature").alias("place", "value"))
        .groupBy("place", "value").agg(F.min("class").alias("class"), F.count("*").alias("n")).where("n = 1")
        .groupBy("class").count().where(F.col("count") > FARTHEST)
    )
    buckets = stored(buckets.join(alone, "class", "left_anti"), "near-buckets")
    candidates = buckets.select("class").distinct()
    sets = stored(
        texts.withColumnRenamed("doc_id", "class").join(candidates, "class", "left_semi").select("class", "text")
        .mapInArrow(_sets(words), f"class long, shingles binary, n long, {' long, '.join(PARITIES)} long"),
        "near-sets",
    )
    sketches = sets.select("class", "n", *PARITIES)
    differ = " + ".join(f"bit_count(x.{c} ^ y.{c})" for c in PARITIES)
    possible = F.expr(f"({differ}) * {100 + percent} <= (x.n + y.n) * {100 - percent}")

    sizes = buckets.groupBy("key").agg(F.count("*").alias("size"))
    met = buckets.join(sizes, "key").groupBy("class").agg(F.sum("size").alias("met"))
    central = buckets.join(met, "class").groupBy("key").agg(F.max(F.struct("met", (-F.col("class")).alias("last"))).alias("c")).select("key", (-F.col("c.last")).alias("middle"))
    near_middle = buckets.join(central, "key").where("class != middle").select(F.least("class", "middle").alias("a"), F.greatest("class", "middle").alias("b")).distinct()
    stars = (
        near_middle.join(sketches.withColumnRenamed("class", "a").alias("x"), "a").join(sketches.withColumnRenamed("class", "b").alias("y"), "b")
        .where(possible).select("a", "b")
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        joined = pairs.join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("y")), "b").join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("x")), "a")
        return stored(joined.select("a", "b", "x", "y").mapInArrow(_confirm(percent), "a long, b long"), "near-links")

    links = confirmed(stars)
    found = components(links, "a", "b")
    labels = candidates.join(found.withColumnRenamed("node", "class"), "class", "left").select("class", F.coalesce("component", "class").alias("label"))
    labelled = buckets.join(labels, "class")
    open_keys = labelled.groupBy("key").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x < y").select("key")
    middles = central.join(open_keys, "key").join(labels.select(F.col("class").alias("middle"), F.col("label").alias("middle_label")), "middle").select("key", "middle_label")
    labelled = stored(labelled.join(middles, "key").join(sketches, "class"), "near-unconnected")
    rest = (
        labelled.where("label != middle_label").alias("x").join(labelled.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.label") != F.col("y.label")) & possible)
        .select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")).distinct()
    )
    more = confirmed(rest)
    if not more.isEmpty():
        found = components(links.unionByName(more), "a", "b")
    result = classes.join(found.withColumnRenamed("node", "class"), "class", "left").select(*same, F.coalesce("component", "class").alias("component_id"))
    return (
        all_docs.select("doc_id", *same).join(result, same, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
