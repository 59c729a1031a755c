"""Collocations: phrases whose words occur together more often than apart.

Two kinds of passes over all texts find every phrase with at least
``min_count`` occurrences and count it exactly:

1. The n-grams of all texts are hashed and dealt to partitions, each of which
   keeps a Misra-Gries summary. A summary never gives up more than it can afford:
   its capacity exceeds its mass divided by the threshold, so every frequent
   n-gram survives. First words and pairs are summarised, then longer n-grams all
   of whose pairs survived.
2. The survivors are counted exactly, by their words. To find them, tasks hold a
   bit table of a fixed size. If a very large corpus fills it, more rare n-grams
   are counted and dropped; the result stays the same.

Words are runs without space and tab inside pieces, which end at
``.,;:!?`` and line breaks. A-Z is lower-cased. Everything is counted by
language; a null language is ``und``. Null and empty texts have no words.
Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxspark.llm.packed import bucket_of, pack, unpack
from vaxspark.llm.textarrays import Texts, mix, slices, span_hashes
from vaxspark.llm.work import stored

BREAK = np.zeros(256, bool)
BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
WORD = ~BREAK
WORD[list(b" \t")] = False
_random = np.random.default_rng(314159)
_PLACES = _random.integers(1, 1 << 63, (9, 8), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HELD_KEYS, _HELD_PHRASES, _LEAST_CAPACITY = 1 << 21, 1 << 19, 1 << 16


class MisraGries:
    """Counts of the heavy keys of a stream, mergeable with others.

    A count is at most ``error`` too low, and keys left out have at most
    ``error`` occurrences. To shrink to ``capacity`` keys takes away more than
    ``capacity`` times the error it adds, so with a capacity above the mass
    divided by the threshold the error stays below ``threshold``. A capacity that
    proves too small is doubled.
    """

    def __init__(self, threshold: int, capacity: int):
        self.threshold, self.capacity, self.error = threshold, capacity, 0
        self.keys, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, self.counts = summed(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        while len(self.keys) > self.capacity:
            excess = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            if self.error + excess < self.threshold:
                self.error += excess
                heavy = self.counts > excess
                self.keys, self.counts = self.keys[heavy], self.counts[heavy] - excess
            else:
                self.capacity *= 2

    def merge(self, other: MisraGries) -> None:
        """Take in another summary. The errors add up, and so do the thresholds:
        the result has every key that reaches the sum of both."""
        self.error += other.error
        self.threshold += other.threshold
        self.add(other.keys, other.counts)

    def survivors(self, least: int) -> np.ndarray:
        """All keys that may have ``least`` occurrences, the threshold or more."""
        return self.keys[self.counts + self.error >= least]


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class KeyBits:
    """A bit table of 64-bit keys: those put in are always found."""

    def __init__(self, keys: DataFrame, bits: int = 26):
        self.shift = np.uint64(64 - bits)
        bit = F.shiftrightunsigned("key", 64 - bits)
        words = keys.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - bits}) & 63 as int))")).alias("word"))
        # One row for each used word of the table, at most 2 ** (bits - 6).
        found = words.toPandas()
        self.words = np.zeros(1 << (bits - 6), np.uint64)
        self.words[found["at"].to_numpy(np.int64)] = found["word"].to_numpy(np.int64).view(np.uint64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        bit = keys >> self.shift
        return (self.words[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


class Grams:
    """The n-grams of a slice of texts, as positions of their first words."""

    def __init__(self, texts: Texts, languages: np.ndarray):
        self.starts, self.ends, self.at = texts.words(WORD)
        self.doc = np.repeat(np.arange(len(self.at) - 1), np.diff(self.at))
        self.language = languages[texts.first : texts.last].view(np.uint64)[self.doc]
        self.hashes = span_hashes(texts.data, self.starts, self.ends)
        breaks = np.concatenate([[0], np.cumsum(BREAK[texts.data])])
        # Whether a word is followed by another one of its piece.
        self.goes_on = (breaks[self.starts[1:]] == breaks[self.ends[:-1]]) & (self.doc[1:] == self.doc[:-1])

    def keys(self, n: int, first: np.ndarray) -> np.ndarray:
        total = self.language[first] + np.uint64(n)
        for k in range(n):
            total = total + self.hashes[first + k] * _PLACES[n - 1, k]
        return mix(total)

    def of(self, longest: int, pairs: KeyBits | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(n, positions, keys) for n up to ``longest``; beyond 2, only n-grams
        all of whose pairs are in ``pairs``."""
        first = np.arange(len(self.hashes))
        yield 1, first, self.keys(1, first)
        linked = self.goes_on
        first = np.flatnonzero(linked)
        keys = self.keys(2, first)
        yield 2, first, keys
        if pairs is not None:
            linked = np.zeros(len(linked), bool)
            linked[first[pairs.holds(keys)]] = True
        for n in range(3, longest + 1):
            first = np.flatnonzero(linked)
            first = first[first + n - 2 < len(linked)]
            for k in range(1, n - 1):
                first = first[linked[first + k]]
            yield n, first, self.keys(n, first)


def _dealt(orders: range, pairs, buckets: int):
    """Hashed n-grams with their counts in a stretch of text, packed by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def combined() -> pa.RecordBatch:
            keys = np.concatenate(held)
            keys, counts = summed(keys.view(np.int64), np.ones(len(keys), np.int32))
            return pack(keys, counts.astype(np.int32), buckets)

        for batch in batches:
            languages = batch.column("language").to_numpy()
            for texts in slices(batch.column("text")):
                for n, _, keys in Grams(texts, languages).of(orders[-1], pairs and pairs.value):
                    if n in orders:
                        held.append(keys)
                        size += len(keys)
                if size >= _HELD_KEYS:
                    yield combined()
                    held, size = [], 0
        if size:
            yield combined()

    return run


def _survivors(threshold: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, held, size = MisraGries(threshold, capacity), [], 0

        def take() -> None:
            if held:
                summary.add(*(np.concatenate(x) for x in zip(*held, strict=True)))

        for batch in batches:
            for k in range(0, batch.num_rows, 64):
                held.append(unpack([batch.slice(k, 64)], np.int64, np.int32))
                size += len(held[-1][0])
                if size >= max(capacity, 1 << 18):
                    take()
                    held, size = [], 0
        take()
        yield pa.RecordBatch.from_arrays([pa.array(summary.survivors(threshold))], ["key"])

    return run


_COUNTED = "bucket int, lang array<string>, phrase array<string>, n array<long>"


def _counted(longest: int, pairs, survivors, buckets: int):
    """The surviving n-grams of a stretch of text with their counts, one row for
    each bucket, and the number of all words as the count of the empty phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, phrases, keys, counts = Counter(), {}, [], []

        def rows() -> pa.RecordBatch:
            key, n = summed(np.concatenate([np.zeros(0, np.int64), *keys]), np.concatenate([np.zeros(0, np.int64), *counts]))
            lang, phrase = zip(*map(phrases.get, key.tolist()), *((name, "") for name in words), strict=True)
            bucket = np.concatenate([bucket_of(key, buckets), np.zeros(len(words), np.int64)])
            order = np.argsort(bucket, kind="stable")
            first = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            ends = pa.array(np.append(first, len(bucket)).astype(np.int32))
            columns = pa.array(lang, pa.string()), pa.array(phrase, pa.string()), pa.array(np.concatenate([n, [*words.values()]]).astype(np.int64))
            lists = [pa.ListArray.from_arrays(ends, c.take(pa.array(order))) for c in columns]
            return pa.RecordBatch.from_arrays([pa.array(bucket[order[first]].astype(np.int32)), *lists], ["bucket", "lang", "phrase", "n"])

        for batch in batches:
            languages, names = batch.column("language").to_numpy(), batch.column("lang")
            for texts in slices(batch.column("text")):
                grams = Grams(texts, languages)
                per_text = np.diff(grams.at)
                for k in np.unique(languages[texts.first : texts.last], return_index=True)[1].tolist():
                    same = languages[texts.first : texts.last] == languages[texts.first + k]
                    words[names[texts.first + k].as_py()] += int(per_text[same].sum())
                raw = texts.data.tobytes()
                for n, first, hashed in grams.of(longest, pairs.value):
                    some = survivors.value.holds(hashed)
                    key, at, count = np.unique(hashed[some].view(np.int64), return_index=True, return_counts=True)
                    keys.append(key)
                    counts.append(count)
                    for k, i in zip(key.tolist(), first[some][at].tolist(), strict=True):
                        if k not in phrases:
                            spans = zip(grams.starts[i : i + n].tolist(), grams.ends[i : i + n].tolist(), strict=True)
                            phrases[k] = names[texts.first + int(grams.doc[i])].as_py(), b" ".join(raw[a:b] for a, b in spans).decode()
                if len(phrases) >= _HELD_PHRASES:
                    yield rows()
                    words, phrases, keys, counts = Counter(), {}, [], []
        if words:
            yield rows()

    return run


def _added(least: int):
    """(lang, phrase, n) of a partition's buckets, summed by the phrases' words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, held, size = None, [], 0

        def combined() -> pa.Table:
            table = pa.concat_tables([*([whole] if whole else []), *held])
            return table.group_by(["lang", "phrase"]).aggregate([("n", "sum")]).rename_columns(["lang", "phrase", "n"])

        for batch in batches:
            held.append(pa.table({name: batch.column(name).flatten() for name in ("lang", "phrase", "n")}))
            size += len(held[-1])
            if size >= _HELD_KEYS:
                whole, held, size = combined(), [], 0
        if whole or held:
            found = combined()
            enough = pc.or_(pc.greater_equal(found["n"], least), pc.equal(found["phrase"], ""))
            yield from found.filter(enough).to_batches()

    return run


def frequent_phrases(docs: DataFrame, min_count: int = 100, longest: int = 5, capacity: int | None = None, table_bits: int = 26) -> DataFrame:
    """Every phrase of up to ``longest`` words with at least ``min_count``
    occurrences in its language: lang, phrase, n. The empty phrase has the number
    of all words. ``capacity`` is that of each partition's summary, by default
    twice what its share of the n-grams needs."""
    spark = docs.sparkSession
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    rows = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), F.col("text").cast("string").alias("text"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    if capacity is None:
        # A text has at most one word for every two bytes.
        words = (rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) // 2
        capacity = max(_LEAST_CAPACITY, 2 * longest * words // (min_count * buckets))

    def summarised(orders: range, pairs) -> DataFrame:
        packed = rows.select("language", "text").mapInArrow(_dealt(orders, pairs, buckets), "bucket int, keys binary, refs binary")
        return stored(packed.repartitionById(buckets, F.col("bucket")).mapInArrow(_survivors(min_count, capacity), "key long"), "phrase-keys")

    short = summarised(range(1, 3), None)
    pairs = spark.sparkContext.broadcast(KeyBits(short, table_bits))
    long = summarised(range(3, longest + 1), pairs)
    survivors = spark.sparkContext.broadcast(KeyBits(short.union(long), table_bits))
    found = rows.mapInArrow(_counted(longest, pairs, survivors, buckets), _COUNTED)
    return found.repartitionById(buckets, F.col("bucket")).mapInArrow(_added(min_count), "lang string, phrase string, n long")


def ranked_collocations(counts: DataFrame, absorbed_percent: int = 100, most: int = 2000) -> DataFrame:
    """Score and rank the phrases of ``frequent_phrases``."""
    words = F.split("phrase", " ")
    phrases = counts.where("phrase like '% %'").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size"))

    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.withColumns({"first": F.array_join(F.slice("words", F.lit(1), F.col("k")), " "), "rest": F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ")})
    parts = [counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)) for side, name in (("first", "l"), ("rest", "r"))]
    totals = counts.where("phrase = ''").select("lang", "n")
    cut = cut.join(parts[0], ["lang", "first"]).join(parts[1], ["lang", "rest"]).join(totals, "lang")
    # Products of three counts pass 64 bits.
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    cut = cut.withColumns({"over": wide["a"] * wide["n"] * F.lit(1000).cast("decimal(4,0)"), "under": wide["l"] * wide["r"]}).withColumn("score", F.expr("over div under"))
    lowest = cut.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))

    start = F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1))
    inner = phrases.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1))).withColumn("start", start)
    inner = inner.select("lang", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase"), "a")
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = lowest.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < absorbed_percent * F.col("cut.a"), F.lit(True)))
    place = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, absorbed_percent: int = 100, most: int = 2000, **how: int) -> DataFrame:
    """The ``most`` best collocations of every language of ``docs`` (lang, text).

    A phrase's score is floor(1000 * a * n / (l * r)) for its a occurrences among
    n words, cut into two parts of l and r occurrences where that is lowest (the
    first such cut). Phrases inside a longer one with at least
    ``absorbed_percent`` percent of their occurrences are left out. Returns lang,
    rank, phrase, a, l, r, n, score, ties by a, then by phrase.
    """
    counts = stored(frequent_phrases(docs, min_count, longest, **how), "phrase-counts")
    return ranked_collocations(counts, absorbed_percent, most)
