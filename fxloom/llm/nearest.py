"""Exact nearest neighbours by a block matrix join with 8-bit tiles.

Queries are stored in blocks and all rows in tiles; Spark joins every block with the tiles of equally long
vectors. For each such pair a matrix product of vectors rounded to 8 bits gives all distances with a known error bound. A
row whose lowest possible distance exceeds the highest possible distance of the k best can't
be among them. The remaining rows are computed again from the original vectors, and each task
keeps a heap of k rows per query; only those heaps are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxloom.llm.storage import stored

#: Most queries in a block, rows in a tile, and bytes of vectors in either.
QUERY_BLOCK, TILE, BLOCK_BYTES = 4096, 1024, 1 << 23
#: Queries whose heaps a task holds at once. Beyond that it hands on the oldest, to be merged with later ones.
HELD_QUERIES = 1 << 16
#: Most bytes of query vectors that are broadcast, and bytes of tiles that one task reads beyond that.
BROADCAST_BYTES, PART_BYTES = 1 << 24, 1 << 27

_BLOCK = "dimensions int, ids binary, vectors binary"


def _vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per dimension: row numbers and vectors. Null, zero and non-finite ones are left out."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.asarray(pc.fill_null(pc.list_value_length(column), 0))
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        flat = column.take(pa.array(rows)).flatten().cast(pa.float64())
        x = np.asarray(pc.fill_null(flat, float("nan"))).reshape(-1, size)
        good = np.isfinite(x).all(1) & (x != 0).any(1)
        if good.any():
            yield rows[good], x[good]


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit whole numbers, each vector's scale, and the length of what rounding took away."""
    scale = np.abs(x).max(1) / 127
    scale[scale == 0] = 1
    q = np.rint(x / scale[:, None])
    return q.astype(np.int8), scale, np.sqrt(((x - q * scale[:, None]) ** 2).sum(1)) * (1 + 1e-9)


def _blocks(most: int):
    """Vectors of one length side by side, in 4 bytes a number where that loses nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for rows, x in _vectors(batch.column(1)):
                size = x.shape[1]
                step = max(1, min(most, BLOCK_BYTES // (8 * size)))
                for a in range(0, len(rows), step):
                    part = x[a : a + step]
                    narrow = part.astype(np.float32)
                    kept = narrow if (narrow == part).all() else part
                    block = [pa.array([size], pa.int32()), pa.array([ids[rows[a : a + step]].tobytes()]), pa.array([kept.tobytes()])]
                    yield pa.RecordBatch.from_arrays(block, ["dimensions", "ids", "vectors"])

    return run


class _Vectors:
    """A block or tile, and its vectors rounded to 8 bits."""

    def __init__(self, size: int, ids: bytes, vectors: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self.x = np.frombuffer(vectors, f"f{len(vectors) // (size * len(self.ids))}").reshape(-1, size).astype(np.float64)
        rounded, self.scale, self.lost = _rounded(self.x)
        self.q = rounded.astype(np.float32)
        self.norm = (self.q.astype(np.float64) ** 2).sum(1) * self.scale**2


class _Heaps(_Vectors):
    """A block of queries with the ``k`` nearest rows met so far."""

    def __init__(self, size: int, ids: bytes, vectors: bytes, k: int):
        super().__init__(size, ids, vectors)
        self.top = np.full((len(self.ids), k), np.inf)
        self.top_ids = np.full((len(self.ids), k), np.iinfo(np.int64).max)

    def meet(self, tile: _Vectors) -> None:
        k = self.top.shape[1]
        for a in range(0, len(self.ids), 512):
            part = slice(a, a + 512)
            # In float32 a sum of 1,024 products of 8-bit numbers is still exact.
            product = sum((self.q[part, c : c + 1024] @ tile.q[:, c : c + 1024].T).astype(np.float64) for c in range(0, self.q.shape[1], 1024))
            near = self.norm[part, None] + tile.norm - 2 * product * self.scale[part, None] * tile.scale
            near = np.sqrt(np.maximum(near, 0))
            slack = self.lost[part, None] + tile.lost + 1e-6 * (1 + near)
            own = self.ids[part, None] == tile.ids
            limit = self.top[part, -1].copy()
            if len(tile.ids) > k:
                limit = np.minimum(limit, np.partition(np.where(own, np.inf, near + slack), k - 1, axis=1)[:, k - 1])
            rows, cols = np.nonzero((near - slack <= limit[:, None]) & ~own)
            for r, found in zip(np.unique(rows), np.split(cols, np.flatnonzero(np.diff(rows)) + 1)):
                exact = np.sqrt(((tile.x[found] - self.x[a + r]) ** 2).sum(1))
                d, i = np.concatenate([self.top[a + r], exact]), np.concatenate([self.top_ids[a + r], tile.ids[found]])
                order = np.lexsort((i, d))[:k]
                self.top[a + r], self.top_ids[a + r] = d[order], i[order]

    def rows(self) -> pa.RecordBatch:
        rows, cols = np.nonzero(np.isfinite(self.top))
        return pa.RecordBatch.from_arrays([pa.array(self.ids[rows]), pa.array(self.top_ids[rows, cols]), pa.array(self.top[rows, cols])], ["query_id", "vec_id", "score"])


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[tuple[int, bytes], _Heaps] = {}
        held, tile, tile_key = 0, None, None
        for batch in batches:
            for row in range(batch.num_rows):
                size, ids, vectors, *rest = (column[row].as_py() for column in batch.columns)
                if (size, ids) not in heaps:
                    heaps[size, ids] = _Heaps(size, ids, vectors, k)
                    held += len(ids) // 8
                    while held > HELD_QUERIES and len(heaps) > 1:
                        oldest = heaps.pop(next(iter(heaps)))
                        held -= len(oldest.ids)
                        yield oldest.rows()
                if tile_key != rest:
                    tile, tile_key = _Vectors(size, *rest), rest
                heaps[size, ids].meet(tile)
        for block in heaps.values():
            yield block.rows()

    return run


def _size(blocks: DataFrame) -> tuple[int, int]:
    """Number of vectors, and their bytes at 8 a number."""
    count, numbers = blocks.agg(F.sum(F.length("ids")), F.sum(F.length("ids").cast("long") * F.col("dimensions"))).first()
    return (count or 0) // 8, numbers or 0


def nearest(
    candidates: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", query_block: int = QUERY_BLOCK, tile: int = TILE, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Each query's ``k`` rows of smallest Euclidean distance, other than the row of its own id.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the distance, in double
    precision from the original vectors); ties go to the smaller id. A query with fewer
    candidates gets all of them. Vectors that are null, empty, zero or hold a null or
    non-finite component take no part, nor do rows without id; vectors of different lengths
    are not compared. Repeated rows are repeated candidates. ``query_block`` and ``tile`` bound the
    queries and rows that meet in one matrix product, and queries of more than ``broadcast_bytes`` are shuffled to
    the tiles instead of broadcast; none of these changes the result.
    """
    pick = lambda df: df.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding"))
    blocks = stored(pick(queries).dropDuplicates(["vec_id"]).mapInArrow(_blocks(query_block), _BLOCK), "query-blocks")
    tiles = stored(pick(candidates).mapInArrow(_blocks(tile), _BLOCK), "vector-tiles").toDF("dimensions", "tile_ids", "tile_vectors")
    n_queries, query_bytes = _size(blocks)
    if n_queries <= HELD_QUERIES and query_bytes <= broadcast_bytes:
        pairs = tiles.join(F.broadcast(blocks), "dimensions")
    else:
        # Tiles are dealt to parts of bounded size, and every part gets all queries.
        tile_bytes = _size(tiles.withColumnRenamed("tile_ids", "ids"))[1]
        parts = max(candidates.sparkSession.sparkContext.defaultParallelism, tile_bytes // PART_BYTES)
        dealt = tiles.withColumn("part", F.pmod(F.xxhash64("tile_ids"), F.lit(parts)).cast("int"))
        pairs = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).hint("merge").join(dealt, ["dimensions", "part"])
    pairs = pairs.select("dimensions", "ids", "vectors", "tile_ids", "tile_vectors")
    heaps = pairs.mapInArrow(_search(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
