"""Words and word hashes of whole Arrow text columns, without a Python loop per word.

A word is a longest run of characters other than space and the five ASCII control
characters U+0009 to U+000D. All of these are single bytes in UTF-8, so texts are cut
as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; keeps the work arrays of one step small.
STEP_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


#: As above, with ASCII punctuation between words too.
PUNCTUATION = _SPACE.copy()
PUNCTUATION[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_numbers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers, the same in every process."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * np.uint64(0x9E3779B97F4A7C15))


_BYTE = random_numbers(256, 1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BASE = random_numbers(1, 2)[0] | np.uint64(1)
#: Factors of the words of a sequence, by place.
PLACE = random_numbers(64, 3) | np.uint64(1)


@dataclass
class Words:
    """The words of some texts, one after the other."""

    data: np.ndarray  # all texts' bytes
    begin: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    hash: np.ndarray  # 64-bit hash of each word
    first: np.ndarray  # index of each text's first word, and the number of words at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def row_steps(texts: pa.Array, limit: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into ranges of about ``limit`` bytes of text, at least one row each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def words_of(texts: pa.Array, lower: bool = False, between: np.ndarray = _SPACE) -> Words:
    """Find the words of every text; null counts as empty. ``lower`` ignores the case of A-Z.

    ``between`` tells for each byte whether it separates words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~between[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    cut[0] = cut[-1] = True
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    begin = np.flatnonzero(inside & (cut[:-1] | ~before))
    after = np.empty_like(inside)
    after[-1:], after[:-1] = False, inside[1:]
    end = np.flatnonzero(inside & (cut[1:] | ~after)) + 1
    if not len(begin):
        return Words(data, begin, end, np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    sizes = end - begin
    start = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(start, sizes)
    powers = np.full(int(sizes.max()), _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    values = (_BYTE_LOWER if lower else _BYTE)[data[inside]] * powers[place]
    return Words(data, begin, end, mix(np.add.reduceat(values, start)), np.searchsorted(begin, offsets))


def shingle_sets(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``k``-word shingles as sorted 64-bit hashes, and where each text's begin.

    A text of fewer than ``k`` words has its whole word sequence as its one shingle; one
    without words has none.
    """
    n, counts = len(words.hash), words.counts
    h = np.zeros(n, np.uint64)
    for j in range(k):
        h[: max(n - j, 0)] += words.hash[j:] * PLACE[j]
    room = np.repeat(words.first[1:], counts) - np.arange(n)
    short = (counts > 0) & (counts < k)
    at, size = words.first[:-1][short], counts[short]
    h[at] = sum((np.where(j < size, words.hash[np.minimum(at + j, n - 1)] * PLACE[j], np.uint64(0)) for j in range(k - 1)), np.zeros(len(at), np.uint64))
    keep = room >= k
    keep[at] = True
    h = mix(h[keep])
    sizes = np.where(short, 1, np.maximum(counts - k + 1, 0))
    first = np.concatenate([[0], np.cumsum(sizes)])
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        h[a:b].sort()
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1]
    new[first[:-1][sizes > 0]] = True
    return h[new], np.concatenate([[0], np.cumsum(new)])[first]
