"""Lines that repeat across documents, from levelled sorted runs of hashes.

``LineRuns`` keeps which line occurs in which document as runs: tables sorted
by line hash. Each new batch is anti-joined with the runs, so documents that
are delivered again add nothing, and what is left becomes a run of its own.
When a level has collected ``fanout`` runs they are merged into one run of the
next level, so a line is looked up in few runs and rewritten seldom.

``drop_repeated_lines`` removes the lines found in at least ``min_documents``
documents everywhere but in the document with the largest doc_id.

A line's key ignores white space at its ends and the case of A-Z; keys under
``min_chars`` code points never count. Null and empty texts are one empty line.
Rows without a doc_id are neither counted nor changed. Rows that share a doc_id
count as one document and are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vaxspark.llm.textarrays import LOWER, SPACE, Texts, slices, span_hashes
from vaxspark.llm.work import stored

KEY = ["hash", "hash2"]


def _lines(texts: Texts, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every line: its text's number, its key's span, and whether the key is
    long enough; then the lower-cased bytes."""
    data, at = texts.data, texts.offsets
    breaks = np.flatnonzero(data == 0x0A)
    owner = np.concatenate([np.arange(len(at) - 1), np.searchsorted(at, breaks, "right") - 1])
    start = np.concatenate([at[:-1], breaks + 1])
    order = np.lexsort((start, owner))
    owner, start = owner[order], start[order]
    end = at[1:][owner]
    follows = owner[1:] == owner[:-1]
    end[:-1][follows] = start[1:][follows] - 1
    solid = np.append(np.flatnonzero(~SPACE[data]), len(data))
    first = solid[np.searchsorted(solid, start)]
    last = np.concatenate([[-1], solid[:-1]])[np.searchsorted(solid[:-1], end)] + 1
    last = np.maximum(last, first := np.minimum(first, end))
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return owner, first, last, chars[last] - chars[first] >= min_chars, LOWER[data]


def _postings(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for texts in slices(batch.column("text"), lower=False):
                owner, first, last, long, data = _lines(texts, min_chars)
                owner, first, last = owner[long], first[long], last[long]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(span_hashes(data, first, last, seed).view(np.int64)) for seed in (0, 1)] + [pa.array(ids[texts.first + owner])],
                    [*KEY, "doc_id"],
                )

    return run


def line_postings(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """(hash, hash2, doc_id) for every long enough line of every document."""
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_postings(min_chars), "hash long, hash2 long, doc_id long")


class LineRuns:
    """Levels of sorted runs of (hash, hash2, doc_id), each written once."""

    def __init__(self, fanout: int = 3):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def postings(self) -> DataFrame | None:
        """Everything added so far."""
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.union, runs) if runs else None

    def add(self, batch: DataFrame) -> None:
        """Add the postings that no run holds yet."""
        seen = self.postings()
        fresh = batch.distinct()
        if seen is not None:
            fresh = fresh.join(seen, [*KEY, "doc_id"], "left_anti")
        self._push(fresh, 0)

    def _push(self, rows: DataFrame, level: int) -> None:
        run = stored(rows.sortWithinPartitions(*KEY), f"lines-level{level}")
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged = reduce(DataFrame.union, self.levels[level]).repartition(*KEY)
            self.levels[level] = []
            self._push(merged, level + 1)

    def frequent(self, min_documents: int) -> DataFrame:
        """Lines found in at least so many documents, with the largest doc_id."""
        counts = self.postings().groupBy(*KEY).agg(F.count("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
        return counts.where(F.col("documents") >= min_documents)


def _without(min_chars: int, names: list[str]):
    """Leave out the lines whose hashes stand in a row's ``_drop``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drop = batch.column("_drop")
            listed = np.diff(drop.offsets.to_numpy()) if len(drop) else np.zeros(0, np.int64)
            listed = np.where(drop.is_null().to_numpy(zero_copy_only=False), 0, listed)
            drop_owner = np.repeat(np.arange(len(drop)), listed)
            drop_hash = drop.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            kept, n_lines, n_dropped = batch.column("text").fill_null("").to_pylist() if len(drop_hash) else None, [], []
            for texts in slices(batch.column("text"), lower=False):
                rows = texts.last - texts.first
                owner, first, last, long, data = _lines(texts, min_chars)
                n_lines.append(np.bincount(owner, minlength=rows))
                gone = np.zeros(len(owner), bool)
                here = slice(*np.searchsorted(drop_owner, [texts.first, texts.last]))
                if len(drop_hash[here]):
                    # Told apart by text: a line may stay in one and go in another.
                    spread = lambda h, o: h ^ (o.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                    hashes = span_hashes(data, first[long], last[long])
                    gone[long] = np.isin(spread(hashes, owner[long]), spread(drop_hash[here], drop_owner[here] - texts.first))
                n_dropped.append(np.bincount(owner[gone], minlength=rows))
                begin = np.searchsorted(owner, np.arange(rows + 1))
                for k in np.flatnonzero(n_dropped[-1]):
                    lines = kept[texts.first + k].split("\n")
                    kept[texts.first + k] = "\n".join(x for x, out in zip(lines, gone[begin[k] : begin[k + 1]], strict=True) if not out)
            if n_lines:
                text = batch.column("text").fill_null("") if kept is None else pa.array(kept, pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_row"), text, pa.array(np.concatenate(n_lines)), pa.array(np.concatenate(n_dropped))], names
                )

    return run


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5, batches: int = 4) -> DataFrame:
    """``docs`` with its texts' repeated lines removed, plus n_lines (before)
    and n_dropped; input columns of those two names are replaced.

    The table is indexed in ``batches`` deliveries by doc_id, as a growing
    corpus would be; their number doesn't change the result.
    """
    postings = stored(line_postings(docs, min_chars).withColumn("_batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))), "line-postings")
    runs = LineRuns()
    for k in range(batches):
        runs.add(postings.where(F.col("_batch") == k).drop("_batch"))
    # A line held by very many documents is a skewed join key, which adaptive
    # execution splits; what remains is grouped by document.
    extra = runs.postings().join(runs.frequent(min_documents), KEY).where("doc_id <> keeper")
    drops = extra.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("hash").alias("_drop"))
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    rows = docs.select(F.struct(*others).alias("_row"), F.col("text").cast("string").alias("text"), F.col("doc_id").cast("long").alias("_id"))
    schema = StructType([rows.schema["_row"], StructField("text", StringType()), StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    done = rows.join(drops, "_id", "left").select("_row", "text", "_drop").mapInArrow(_without(min_chars, schema.names), schema)
    return done.select("_row.*", "text", "n_lines", "n_dropped")
