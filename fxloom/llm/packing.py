"""Harmonic packing of tokenized documents into training sequences.

Piece lengths fall into reciprocal-capacity classes: class k holds pieces of which k fill one
sequence. Documents are cut so that almost every piece has a length of exactly
``capacity / k``, and each class fills its sequences with a fixed number of pieces, with no
regard to the other classes. Every task packs its own documents; only the few sequences that a
task can't fill at its end hold padding. No shuffle is needed, and a task that runs again gives
the same sequences.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct words whose ids a worker remembers, and the longest of them in bytes.
REMEMBERED, LONGEST = 700_000, 64
#: Punctuation that ends a word; the apostrophe is left out, as it can begin a token with letters.
_MARKS = b'!"#$%&()*+,-./:;<=>?@[]^_`{|}~'
#: Sequences that one task can number.
_TASK_SEQUENCES = 1 << 36

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordIds(dict):
    """Token ids by word, as little-endian 32-bit bytes; each distinct word is tokenized once.

    The vocabulary must ignore case, drop white space, split punctuation from letters and digits,
    and never join characters across these borders.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._special = [t.content.lower().encode() for t in self._tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: bytes) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        lower = text.lower()
        if any(mark in lower for mark in self._special):  # special tokens, such as an end-of-text mark, heed case
            return b"".join(self._whole(word) if any(mark in word.lower() for mark in self._special) else self[word.lower()] for word in text.split())
        return b"".join(map(self.__getitem__, lower.split()))

    def _whole(self, word: bytes) -> bytes:
        return array("I", self._tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()

    @staticmethod
    def _ends_in_letter_or_digit(stem: bytes) -> bool:
        """Whether it still does in lower case, where a few letters gain a mark that joins the punctuation after them."""
        last = stem.decode()[-1]
        return last.isalnum() and len(last.lower()) == 1

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_MARKS)
        if word.isalpha():  # ASCII letters only: nothing to normalize or split
            ids = array("I", [t.id for t in self._model.tokenize(word.decode())]).tobytes()
        elif stem and stem != word and self._ends_in_letter_or_digit(stem):
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = self._whole(word)
        if len(word) <= LONGEST:
            self[word] = ids
        return ids


@lru_cache(1)
def _encoder(path: str) -> WordIds:
    """One per Python worker, so that tasks share what was tokenized before."""
    return WordIds(path)


def piece_lengths(tokens: int, capacity: int, smallest: int) -> list[int]:
    """Cut a document: whole sequences, then the largest halves, quarters and so on that fit.

    What is left below ``smallest`` stays one piece, so documents don't end in crumbs.
    """
    pieces = [capacity] * (tokens // capacity)
    rest, part = tokens % capacity, capacity // 2
    while rest >= smallest and part >= smallest:
        if rest >= part:
            pieces.append(part)
            rest -= part
        part //= 2
    return pieces + [rest] * (rest > 0)


def _pack(path: str, capacity: int, smallest: int, end_id: int):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        context = TaskContext.get()
        sequence = (context.partitionId() if context else 0) * _TASK_SEQUENCES
        open_bins: dict[int, list[int]] = {}  # by class: sequence, pieces to come, offset
        ends: list[tuple] = []  # pieces shorter than ``smallest``, packed together
        held = 0
        rows: list[tuple] = []

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            names = [x.split()[0] for x in SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)

        def close_ends() -> None:
            nonlocal sequence, ends, held
            offset = 0
            for piece in ends:
                rows.append((*piece, sequence, offset))
                offset += piece[2]
            sequence, ends, held = sequence + bool(ends), [], 0

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or b"") + end
                tokens, start = len(ids) // 4, 0
                for length in piece_lengths(tokens, capacity, smallest):
                    piece = (doc_id, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), tokens)
                    start += length
                    if capacity % length or length < smallest:
                        if held + length > capacity:
                            close_ends()
                        ends.append(piece)
                        held += length
                        continue
                    if length not in open_bins:
                        open_bins[length] = [sequence, capacity // length, 0]
                        sequence += 1
                    place = open_bins[length]
                    rows.append((*piece, place[0], place[2]))
                    place[1], place[2] = place[1] - 1, place[2] + length
                    if not place[1]:
                        del open_bins[length]
                if len(rows) >= 20_000:
                    yield batch_of(rows)
                    rows.clear()
        close_ends()
        if rows:
            yield batch_of(rows)

    return run


def pack(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, smallest: int = 64, end_id: int = 1) -> DataFrame:
    """Tokenize every document, end it with ``end_id`` and pack it; one row per piece.

    ``vocabulary`` is the path of a tokenizer file that every executor can open; ``capacity`` must
    be a power of two. Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32`` (of its ids as unsigned little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence). Each id lies in
    exactly one piece. A null or empty text is a document of ``end_id`` alone; rows without or with repeated
    ids are packed like any other. Other columns are not read.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(_pack(vocabulary, capacity, smallest, end_id), SCHEMA)


def word_vocabulary(folder: str | None = None) -> str:
    """Path of the word vocabulary in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
