"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves the vectors again and again: a level has one random direction,
a node the median of its vectors on it. The medians come from a bounded sample;
every vector is put into its leaf of every tree. A query keeps one priority
queue for all trees and always follows the node with the smallest sum of squared
distances to the borders crossed so far, until it has visited ``share`` of all
leaves, and ``least_leaves`` at least: in a small forest the share alone would
be a few leaves that overlap. Vectors that form clear clusters need a smaller
share than vectors without any. Vectors found there are ranked by their exact inner product in double precision.

A leaf only reports vectors that can still be among the nearest. What they must
reach comes from a first search of one tree, which visits four times as many
leaves at each step, so the vectors reported for a query hardly grow with the table.

Equal vectors are one entry with its smallest ids, so copies neither fill a
leaf nor cost a comparison each. Vectors that are null, empty, zero, or hold
null or non-finite components take no part, nor do those whose length differs
from the most frequent one. Ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxspark.llm.work import stored


@dataclass
class Forest:
    """Directions by tree and level, and the medians of every tree's nodes."""

    directions: np.ndarray
    medians: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int = 7) -> Forest:
        random = np.random.default_rng(seed)
        # Differences of vectors point where the data spread.
        a, b = random.integers(0, len(sample), (2, trees, max(depth, 1)))
        directions = sample[a] - sample[b] + 1e-3 * random.standard_normal((trees, max(depth, 1), sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        medians = np.zeros((trees, (1 << depth) - 1))
        for t in range(trees):
            node = np.zeros(len(sample), np.int64)
            for level in range(depth):
                along = sample @ directions[t, level]
                order = np.argsort(node, kind="stable")
                ends = np.searchsorted(node[order], np.arange((1 << level) + 1))
                for k in range(1 << level):
                    inside = along[order[ends[k] : ends[k + 1]]]
                    medians[t, (1 << level) - 1 + k] = np.median(inside if len(inside) else along)
                node = 2 * node + (along > medians[t, (1 << level) - 1 + node])
        return cls(directions, medians)

    def first_tree(self) -> Forest:
        return Forest(self.directions[:1], self.medians[:1])

    @property
    def depth(self) -> int:
        return (self.medians.shape[1] + 1).bit_length() - 1

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree (trees x vectors)."""
        out = np.zeros((len(self.directions), len(vectors)), np.int64)
        for t in range(len(self.directions)):
            for level in range(self.depth):
                out[t] = 2 * out[t] + (vectors @ self.directions[t, level] > self.medians[t, (1 << level) - 1 + out[t]])
        return out

    def search(self, vector: np.ndarray, leaves: int) -> list[tuple[int, int]]:
        """(tree, leaf) of the most promising leaves, nearest border first."""
        along, depth, found = self.directions @ vector, self.depth, []
        queue = [(0.0, t, 0, 0) for t in range(len(along))]
        while queue and len(found) < leaves:
            crossed, t, level, node = heapq.heappop(queue)
            while level < depth:
                margin = along[t, level] - self.medians[t, (1 << level) - 1 + node]
                heapq.heappush(queue, (crossed + margin * margin, t, level + 1, 2 * node + (margin <= 0)))
                level, node = level + 1, 2 * node + (margin > 0)
            found.append((t, int(node)))
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _postings(forest: Forest, leaves: int | None):
    """Rows (tree, leaf, entry, vector): of the index, or of the queries, which also
    have the score that an entry must reach (least)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                vectors = _matrix(part.column("vector"))
                if leaves is None:
                    leaf = forest.leaves_of(vectors)
                    tree, row = np.indices(leaf.shape).reshape(2, -1)
                    leaf = leaf.ravel()
                else:
                    visits = [forest.search(v, leaves) for v in vectors]
                    row = np.repeat(np.arange(len(vectors)), [len(v) for v in visits])
                    tree, leaf = np.array([x for v in visits for x in v], np.int64).reshape(-1, 2).T
                taken = part.take(pa.array(row))
                names = [n for n in ("entry", "vector", "least") if n in batch.schema.names]
                yield pa.RecordBatch.from_arrays([pa.array(tree.astype(np.int32)), pa.array(leaf), *[taken.column(n) for n in names]], ["tree", "leaf", *names])

    return run


def _rank(most: int):
    """The best entries of one leaf for each query that visits it, without those
    below the query's least score."""

    def run(queries: pa.Table, members: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and members.num_rows:
            q, m = (_matrix(t["vector"].combine_chunks()).astype(float) for t in (queries, members))
            ids = members["entry"].to_numpy()
            order = np.argsort(ids)
            m, ids, asked = m[order], ids[order], queries["entry"].to_numpy()
            # The same product may be rounded differently in another leaf.
            least = queries["least"].to_numpy() - 1e-12 * np.linalg.norm(q, axis=1) * np.linalg.norm(m, axis=1).max()
            for k in range(0, len(q), 512):
                scores = q[k : k + 512] @ m.T
                best = np.argsort(-scores, axis=1, kind="stable")[:, :most]
                scores = np.take_along_axis(scores, best, 1)
                row, place = np.nonzero(scores >= least[k : k + 512, None])
                found.append(pa.table({"query": asked[k + row], "entry": ids[best[row, place]], "score": scores[row, place]}))
        schema = pa.schema([("query", pa.int64()), ("entry", pa.int64()), ("score", pa.float64())])
        return pa.concat_tables(found).cast(schema) if found else schema.empty_table()

    return run


def _search(entries: DataFrame, searched: DataFrame, forest: Forest, leaves: int, most: int, best: DataFrame | None) -> DataFrame:
    """The ``most`` best entries (query, entry, score, place) for each searched
    vector, among ``best`` and those in the most promising ``leaves`` of a forest."""
    least = F.lit(float("-inf"))
    if best is not None:
        reached = best.where(F.col("place") == most).select(F.col("query").alias("entry"), F.col("score").alias("reached"))
        searched, least = searched.join(reached, "entry", "left"), F.coalesce("reached", least)
    posting = "tree int, leaf long, entry long, vector array<double>"
    members = entries.select("entry", "vector").mapInArrow(_postings(forest, None), posting)
    visits = searched.select("entry", "vector", least.alias("least")).mapInArrow(_postings(forest, leaves), f"{posting}, least double")
    found = visits.groupBy("tree", "leaf").cogroup(members.groupBy("tree", "leaf")).applyInArrow(_rank(most), "query long, entry long, score double")
    if best is not None:
        found = found.unionByName(best.drop("place"))
    found = found.groupBy("query", "entry").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "entry")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 8, leaf_size: int = 1024, share: float = 0.12, least_leaves: int = 12, max_sample: int = 50_000, max_depth: int = 18) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (id, vector) for each id of
    ``queries`` (id), itself excepted: query, rank, id, score.

    The forest is fitted on about ``max_sample`` vectors at most.
    """
    vector = F.col("vector").cast("array<double>")
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    # Adding 0.0 makes the two zeros equal.
    rows = stored(vectors.where(F.col("id").isNotNull() & good).select(F.col("id").cast("long").alias("id"), F.transform(vector, lambda x: x + F.lit(0.0)).alias("vector")).distinct(), "vectors")
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query long, rank int, id long, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == length["n"]).withColumns({"key": F.xxhash64("vector"), "key2": F.xxhash64(F.lit(1), "vector")})
    place = Window.partitionBy("key", "key2").orderBy("id")
    first = rows.withColumn("_place", F.row_number().over(place)).where(F.col("_place") <= k + 1)
    entries = stored(first.groupBy("key", "key2").agg(F.min("id").alias("entry"), F.array_sort(F.collect_list("id")).alias("ids"), F.first("vector").alias("vector")), "entries")

    total = entries.count()
    sample = entries if total <= max_sample else entries.where(F.pmod(F.col("key2"), F.lit(1_000_000)) < 1_000_000 * max_sample // total)
    fitted = np.array(sample.select("vector").toPandas()["vector"].tolist())
    forest = Forest.fit(fitted, trees, min(max_depth, max(0, (total // leaf_size).bit_length())))

    leaves = max(least_leaves, int(np.ceil(share * trees * (forest.medians.shape[1] + 1))))
    wanted = queries.select(F.col("id").cast("long").alias("query")).distinct()
    asked = stored(rows.join(wanted.withColumnRenamed("query", "id"), "id").select(F.col("id").alias("query"), "key", "key2").join(entries.select("key", "key2", "entry"), ["key", "key2"]).select("query", "entry"), "queries")
    searched = entries.select("entry", "vector").join(asked.select("entry").distinct(), "entry")
    best = None
    tree, visited = forest.first_tree(), 4
    while 4 * visited <= forest.medians.shape[1] + 1:
        best = stored(_search(entries, searched, tree, visited, k + 1, best), "nearest so far")
        visited *= 4
    best = _search(entries, searched, forest, leaves, k + 1, best).drop("place")
    best = best.join(entries.select("entry", "ids"), "entry").select(F.col("query").alias("entry"), "score", F.explode("ids").alias("id"))
    inner = Window.partitionBy("entry").orderBy(F.desc("score"), "id")
    best = best.withColumn("_place", F.row_number().over(inner)).where(F.col("_place") <= k + 1).drop("_place")
    # At most k + 1 rows for each distinct query vector, then one list for each query.
    lists = best.groupBy("entry").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "id"))).alias("near"))
    own = asked.join(lists, "entry").select("query", F.slice(F.filter("near", lambda x: x["id"] != F.col("query")), 1, k).alias("near"))
    return own.select("query", F.posexplode("near").alias("at", "x")).select("query", (F.col("at") + 1).alias("rank"), F.col("x.id").alias("id"), (-F.col("x.far")).alias("score"))
