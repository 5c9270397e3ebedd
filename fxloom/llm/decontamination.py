"""Benchmark decontamination: SimHash fingerprints of item-sized windows.

For each benchmark item, every window of as many words is a possible copy. The fingerprints of
windows and items are compared through a multi-index: 64 bits are cut into 8 blocks, and an
item is filed under every block value with at most two wrong bits. Fingerprints that differ in
at most 23 bits must have such a block, so none within that radius is missed. Candidates are
then verified by the exact similarity of their shingles, weighted by how often each occurs. A
document shorter than the item is compared as a whole.

A window can only reach the similarity if most of its shingles occur in the benchmark at all.
Others, nearly all of a corpus, need no fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.llm.text import PLACE, mix, row_steps, words_of

RADIUS, BLOCKS = 23, 8
#: Bytes of benchmark text that are sent to the tasks at once.
BLOCK_BYTES = 8_000_000
_NEAR = np.array([0, *(1 << i for i in range(8)), *(1 << i | 1 << j for i, j in combinations(range(8), 2))], np.uint8)


def _shingles(h: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` words from each place on."""
    n = max(len(h) - k + 1, 0)
    out = np.full(n, np.uint64(k))
    for j in range(k):
        out += h[j : j + n] * PLACE[j]
    return mix(out)


def _fingerprints(shingles: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingles; repeated ones weigh more."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(*shingles.shape, 8), axis=-1).sum(1, dtype=np.int32)
    return np.packbits(2 * bits > shingles.shape[1], axis=-1)


class _Items:
    """Benchmark items of one length, filed by fingerprint block."""

    def __init__(self, ids: list, shingles: np.ndarray):
        self.ids, self.shingles = ids, np.sort(shingles, axis=1)
        self.prints = _fingerprints(shingles)
        self.files = np.zeros((BLOCKS, 256, len(ids)), bool)
        for block in range(BLOCKS):
            for item, value in enumerate(self.prints[:, block]):
                self.files[block, value ^ _NEAR, item] = True

    def candidates(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = _fingerprints(windows)
        filed = np.zeros((len(windows), len(self.ids)), bool)
        for block in range(BLOCKS):
            filed |= self.files[block, prints[:, block]]
        window, item = np.nonzero(filed)
        near = np.bitwise_count(prints[window] ^ self.prints[item]).sum(1) <= RADIUS
        return window[near], item[near]


class _Benchmark:
    def __init__(self, table: pa.Table, k: int):
        words = words_of(table["text"], lower=True)
        by_size: dict[int, list[int]] = {}
        for row, size in enumerate(words.counts.tolist()):
            if size:
                by_size.setdefault(size, []).append(row)
        ids = table["item_id"].to_pylist()
        self.items: dict[int, _Items] = {}
        known = []
        for size, rows in by_size.items():
            shingles = np.stack([_shingles(words.hash[words.first[r] : words.first[r + 1]], min(k, size)) for r in rows])
            self.items[size] = _Items([ids[r] for r in rows], shingles)
            known.append(shingles.ravel())
        known = np.unique(np.concatenate(known)) if known else np.empty(0, np.uint64)
        self.bits = max(16, int(16 * len(known)).bit_length())
        self.known = np.zeros(1 << self.bits, bool)
        self.known[known >> np.uint64(64 - self.bits)] = True
        self.k = k

    def matches(self, texts: pa.Array, percent: int) -> list[tuple[int, object, int, int, float]]:
        """Text, item, first word, words and similarity of each copy; the best of neighbouring windows."""
        words = words_of(texts, lower=True)
        text = np.repeat(np.arange(len(words.counts)), words.counts)
        found = []
        seeds: dict[int, tuple[np.ndarray, ...]] = {}
        for size, items in self.items.items():
            k = min(self.k, size)
            if k not in seeds:
                shingles = _shingles(words.hash, k)
                count = np.concatenate([[0], np.cumsum(self.known[shingles >> np.uint64(64 - self.bits)])])
                whole = np.maximum(words.counts - k + 1, 0)
                first = np.minimum(words.first[:-1], len(shingles))
                seeds[k] = shingles, count, whole, count[first + whole] - count[first]
            shingles, count, whole, known = seeds[k]
            n = size - k + 1
            if not count[-1]:
                continue
            start = np.flatnonzero((100 + percent) * (count[n:] - count[:-n]) >= 2 * percent * n)
            spans = [(start[text[start] == text[start + size - 1]], size)]
            short = np.flatnonzero((whole > 0) & (whole < n) & ((100 + percent) * known >= percent * (whole + n)))
            spans += [(words.first[short[words.counts[short] == length]], length) for length in np.unique(words.counts[short]).tolist()]
            for start, length in spans:
                held = length - k + 1
                for a in range(0, len(start), 4096):
                    at = start[a : a + 4096]
                    windows = shingles[at[:, None] + np.arange(held)]
                    for w, i in zip(*(x.tolist() for x in items.candidates(windows))):
                        same = _common(np.sort(windows[w]), items.shingles[i])
                        if 100 * same >= percent * (held + n - same):
                            row = int(text[at[w]])
                            found.append((row, items.ids[i], int(at[w] - words.first[row]), length, same / (held + n - same)))
        found.sort(key=lambda x: (x[0], str(x[1]), x[2]))
        best: list[tuple] = []
        for x in found:
            if best and best[-1][:2] == x[:2] and x[2] < best[-1][2] + best[-1][3]:
                if x[4] > best[-1][4]:
                    best[-1] = x
            else:
                best.append(x)
        return best


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted arrays, repeated values counted as often as in both."""
    both, counts = np.unique(a, return_counts=True)
    at = np.searchsorted(b, both)
    return int(np.minimum(counts, np.searchsorted(b, both, side="right") - at).sum())


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, k: int) -> Iterator[_Benchmark]:
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    for block in range(n):
        yield _Benchmark(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).toArrow(), k)


def benchmark_copies(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """Find windows of documents that copy a benchmark item.

    Returns ``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``similarity``; of overlapping
    windows for one item only the best. A document shorter than an item is one window. The case of A-Z is ignored. Items of fewer than ``words`` words
    must be copied whole. Null or empty texts and items match nothing. Large benchmarks are
    sent to the tasks in blocks, each compared with all documents.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kinds = f"doc_id {docs.schema[id_col].dataType.simpleString()}, item_id {benchmark.schema[item_col].dataType.simpleString()}"
    result = None
    for block in _blocks(benchmark, item_col, item_text_col, words):

        def run(batches: Iterator[pa.RecordBatch], block: _Benchmark = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for a, b in row_steps(batch.column(1)):
                    found = block.matches(batch.column(1).slice(a, b - a), percent)
                    if found:
                        row, item, first, size, part = zip(*found)
                        yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a).take(pa.array(row)), pa.array(item), pa.array(first, pa.int64()), pa.array(size, pa.int64()), pa.array(part)], ["doc_id", "item_id", "first_word", "n_words", "similarity"])

        found = rows.mapInArrow(run, f"{kinds}, first_word long, n_words long, similarity double")
        result = found if result is None else result.unionByName(found)
    return result


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """Drop documents that copy a benchmark item; the others keep all their columns."""
    place = docs.columns.index(text_col)
    for block in _blocks(benchmark, item_col, item_text_col, words):

        def run(batches: Iterator[pa.RecordBatch], block: _Benchmark = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for a, b in row_steps(batch.column(place)):
                    part = batch.slice(a, b - a)
                    clean = np.ones(b - a, bool)
                    clean[[x[0] for x in block.matches(part.column(place), percent)]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
