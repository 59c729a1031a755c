"""Exact top-k search by inner product: columnar branch and bound.

Components become integers, floor(scale * x), so scores are exact. Candidates
lie in blocks in vertical layout, one row for each dimension. A batch of queries
adds up a block's products a few dimensions at a time. After each step, what the
remaining dimensions can still add is bounded by the product of the remaining
lengths (Cauchy-Schwarz); candidates that can't reach any query's k-th best score
are dropped and the survivors moved together.

Every block meets every query, and keeps k rows for each. Blocks hold at most
``block_rows`` candidates on average, so a task's memory is bounded at any size,
and the queries stream past it.

A query's own id is never its result. Ties go to the smaller id. Vectors that are
null or hold null or non-finite components take no part, nor do rows without an
id or with a component beyond 2**25 after scaling, whose products might not fit
64 bits. A shorter vector counts as filled up with zeros. Rows that share an id
are separate candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxspark.llm.textarrays import ragged
from vaxspark.llm.work import stored

LARGEST = 1 << 25
CANDIDATES_A_ROW, QUERIES_A_ROW, TILE = 2048, 256, 16_384
LEAST_BLOCKS = 16
STEPS = 4
_PACKED = "n int, width int, ids binary, components binary"


def usable(vector: Column, scale: int) -> Column:
    """Whether all components are finite numbers of a size that can be scaled."""
    most = LARGEST / scale
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < most)), F.lit(False))


def scaled(column: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * x) of all vectors of a list column, one row for each, filled
    up with zeros to the longest."""
    lengths = np.diff(column.offsets.to_numpy())
    values = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(float)).astype(np.int32)
    out = np.zeros((len(column), lengths.max(initial=0)), np.int32)
    out[np.repeat(np.arange(len(column)), lengths), ragged(np.zeros(len(column), np.int64), lengths)] = values
    return out


def _packed(scale: int, most: int):
    """Rows of up to ``most`` vectors each, in vertical layout."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, most):
                part = batch.slice(k, most)
                matrix = scaled(part.column("vector"), scale)
                ids = part.column("id").to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "n": pa.array([len(ids)], pa.int32()), "width": pa.array([matrix.shape[1]], pa.int32()),
                    "ids": [ids.tobytes()], "components": [np.ascontiguousarray(matrix.T).tobytes()],
                })

    return run


class VerticalBlock:
    """Candidates as columns of a matrix with one row for each dimension."""

    def __init__(self, ids: np.ndarray, components: np.ndarray, largest: int):
        exact = components.shape[0] * largest * largest
        # Sums of whole numbers are exact in floating point up to these limits.
        self.type = np.float32 if exact < 1 << 23 else np.float64 if exact < 1 << 52 else np.int64
        self.lowest = np.iinfo(np.int64).min if self.type is np.int64 else -np.inf
        squares = np.square(components, dtype=float)
        # Heavy dimensions first leave little to add; long candidates first
        # give high scores to beat.
        self.dims = np.argsort(-squares.sum(axis=1), kind="stable")
        order = np.argsort(-squares.sum(axis=0), kind="stable")
        self.ids = ids[order]
        self.components = components[self.dims][:, order].astype(self.type)
        step = max(1, -(-len(self.dims) // STEPS))
        self.steps = [slice(k, k + step) for k in range(0, len(self.dims), step)]
        self.left = self._left(self.components)

    def _left(self, components: np.ndarray) -> list[np.ndarray]:
        """The length of what each column has after each step, rounded up."""
        return [np.sqrt(np.square(components[s.stop :], dtype=float).sum(axis=0)) * 1.0001 for s in self.steps]

    def search(self, asked: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query number, id, score) of the k best candidates of each query."""
        queries = queries[self.dims].astype(self.type)
        room = self._left(queries)
        floor = np.full(len(asked), self.lowest, self.type)
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for first in range(0, len(self.ids), TILE):
            alive = np.arange(first, min(first + TILE, len(self.ids)))
            scores = np.zeros((len(asked), len(alive)), self.type)
            for s, q_left, c_left in zip(self.steps, room, self.left, strict=True):
                scores += queries[s].T @ self.components[s, alive[0] : alive[-1] + 1][:, alive - alive[0]]
                if s.stop < len(self.dims) and self.type is not np.int64 and (floor > self.lowest).all():
                    possible = (scores + np.outer(q_left, c_left[alive]).astype(np.float32) >= (floor - 2)[:, None]).any(axis=0)
                    if 4 * possible.sum() < 3 * len(possible):
                        alive, scores = alive[possible], np.ascontiguousarray(scores[:, possible])
                        if not len(alive):
                            break
            if not len(alive):
                continue
            least = floor
            if len(alive) > k + 1:
                # One more than k, as a query may meet itself.
                least = np.maximum(floor, np.partition(scores, -(k + 1), axis=1)[:, -(k + 1)])
            row, column = np.nonzero(scores >= least[:, None])
            other = self.ids[alive[column]] != asked[row]
            row, column = row[other], column[other]
            found = row, self.ids[alive[column]], scores[row, column].astype(np.int64)
            row, ids, score = (np.concatenate(x) for x in zip(best, found, strict=True))
            order = np.lexsort((ids, -score, row))
            place = np.arange(len(row)) - np.searchsorted(row[order], row[order])
            order = order[place < k]
            best = row[order], ids[order], score[order]
            full = order[place[place < k] == k - 1]
            floor = np.full(len(asked), self.lowest, self.type)
            floor[row[full]] = score[full]
        return best


def _matrix(rows: list[tuple[int, int, bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vertical matrix of several packed rows."""
    ids = np.concatenate([np.frombuffer(r[2], np.int64) for r in rows])
    out = np.zeros((max(r[1] for r in rows), len(ids)), np.int32)
    at = 0
    for n, width, _, components in rows:
        out[:width, at : at + n] = np.frombuffer(components, np.int32).reshape(width, n)
        at += n
    return ids, out


def _search(k: int, largest: int):
    """Rows arrive by block, its candidates before the queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, at, block, width = [], None, None, 0
        for batch in batches:
            for number, asks, *row in zip(*(batch.column(c).to_pylist() for c in ("block", "asks", "n", "width", "ids", "components")), strict=True):
                if number != at:
                    held, at, block = [], number, None
                if not asks:
                    held.append(row)
                    continue
                if block is None and held:
                    block, held = VerticalBlock(*_matrix(held), largest), []
                    width = len(block.dims)
                if block is None:
                    continue
                asked, queries = _matrix([row])
                # What only one side has adds nothing.
                shared = np.zeros((width, len(asked)), np.int32)
                shared[: len(queries)] = queries[:width]
                query, ids, score = block.search(asked, shared, k)
                yield pa.RecordBatch.from_arrays([pa.array(asked[query]), pa.array(ids), pa.array(score)], ["query", "id", "score"])

    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, block_rows: int = 1 << 19) -> DataFrame:
    """The ``k`` rows of ``vectors`` (id, vector) with the largest integer inner
    product for each row of ``queries`` (id, vector), ids being distinct there:
    query, rank, id, score."""

    def packed(rows: DataFrame, most: int) -> DataFrame:
        vector = F.col("vector").cast("array<double>")
        rows = rows.where(F.col("id").isNotNull() & usable(vector, scale)).select(F.col("id").cast("long").alias("id"), vector.alias("vector"))
        return rows.mapInArrow(_packed(scale, most), _PACKED)

    candidates = stored(packed(vectors, CANDIDATES_A_ROW), "candidates")
    largest = vectors.select(F.max(F.when(usable(F.col("vector").cast("array<double>"), scale), F.array_max(F.transform("vector", lambda x: F.abs(x)))))).first()[0]
    total = candidates.agg(F.sum("n")).first()[0] or 0
    blocks = max(LEAST_BLOCKS, -(-total // block_rows))
    sides = [
        candidates.select(F.pmod(F.xxhash64("ids"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "*"),
        packed(queries, QUERIES_A_ROW).select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "*"),
    ]
    dealt = sides[0].union(sides[1]).repartition(blocks, "block").sortWithinPartitions("block", "asks")
    found = dealt.mapInArrow(_search(k, int(scale * (largest or 0)) + 1), "query long, id long, score long")
    place = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select("query", "rank", "id", "score")
