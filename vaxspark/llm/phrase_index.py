"""Benchmark passages in a corpus, from a distributed positional index.

``PhraseIndex`` stores postings (term, document, positions) of the terms that
the benchmark's phrases are looked up by. For every window of consecutive
benchmark words these are the two words that are rarest in the corpus. Their
position lists, shifted by the words' places in the item, are intersected as
joins, rarest term first. What is left says where an item may lie in a
document, and is compared word for word.

Words are runs of ASCII letters and digits and of characters beyond ASCII,
with A-Z lower-cased. An item of fewer words than a window is one window; one
without words never matches. Null texts have no words. Items without an
item_id count as hits but are not listed. Repeated rows are handled one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from vaxspark.llm.textarrays import ALNUM, slices, span_hashes
from vaxspark.llm.work import stored

# Terms sent to the tasks at once (16 MB); more are looked up in several passes.
TERMS_AT_ONCE = 2_000_000
# Tasks that the postings of one term are spread over.
TERM_PARTS = 64


def _words(texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the number of words before each text."""
    starts, ends, at = texts.words(ALNUM)
    return span_hashes(texts.data, starts, ends).view(np.int64), at


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(values))


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text")):
            words, at = _words(texts)
            rows = slice(texts.first, texts.last)
            yield pa.RecordBatch.from_arrays([batch.column("item")[rows], batch.column("item_id")[rows], _lists(words, np.diff(at))], ["item", "item_id", "words"])


def _found(terms: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that are terms, and which terms they are."""
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    places = np.flatnonzero(terms[at] == words)
    return places, at[places]


def _counts(terms: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for texts in slices(batch.column("text")):
                total += np.bincount(_found(terms, _words(texts)[0])[1], minlength=len(terms))
        seen = total > 0
        yield pa.RecordBatch.from_arrays([pa.array(terms[seen]), pa.array(total[seen])], ["term", "occurrences"])

    return run


def _postings(terms: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc").to_numpy(zero_copy_only=False)
            for texts in slices(batch.column("text")):
                words, at = _words(texts)
                places, term = _found(terms, words)
                if not len(places):
                    continue
                doc = np.searchsorted(at, places, "right") - 1
                order = np.lexsort((places, term, doc))
                places, term, doc = places[order], term[order], doc[order]
                first = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms[term[first]]), pa.array(keys[texts.first + doc[first]]),
                     _lists((places - at[doc]).astype(np.int32), np.diff(np.append(first, len(places))))],
                    ["term", "doc", "positions"],
                )

    return run


def _for_terms(docs: DataFrame, terms: DataFrame, make: Callable, schema: str) -> DataFrame:
    """Run a pass over ``docs`` with the sorted terms in each task, in as many
    passes as the number of terms asks for."""
    passes = -(-terms.count() // TERMS_AT_ONCE) or 1
    results = []
    for k in range(passes):
        some = terms.where(F.pmod("term", F.lit(passes)) == k) if passes > 1 else terms
        held = np.sort(some.toPandas()["term"].to_numpy(np.int64))
        results.append(docs.mapInArrow(make(held), schema) if len(held) else docs.sparkSession.createDataFrame([], schema))
    return reduce(DataFrame.union, results)


class PhraseIndex:
    """Postings of the terms by which the windows of ``items`` are found."""

    def __init__(self, docs: DataFrame, items: DataFrame, window: int):
        words = items.select("item", F.posexplode("words").alias("place", "term"))
        corpus = stored(_for_terms(docs.select("text"), words.select("term").distinct(), _counts, "term long, occurrences long").groupBy("term").agg(F.sum("occurrences").alias("n")), "term-counts")
        ranked = words.join(corpus, "term", "left").select("item", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "place").alias("word"), "place")
        ordered = ranked.groupBy("item").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]).alias("words"))

        def rarest(start: Column) -> Column:
            return F.slice(F.array_sort(F.slice("words", start + 1, window)), 1, 2)

        starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
        pairs = ordered.select("item", F.explode(F.array_distinct(F.transform(starts, rarest))).alias("w")).where(F.col("w")[0]["n"] > 0)
        second = F.coalesce(F.try_element_at("w", F.lit(2)), F.col("w")[0])
        #: For each window its rarest term and the next one, with their places.
        self.probes = stored(
            pairs.select("item", F.col("w")[0]["term"].alias("term"), F.col("w")[0]["place"].alias("place"), second["term"].alias("term2"), second["place"].alias("place2")).distinct(),
            "probes",
        )
        terms = self.probes.select("term").union(self.probes.select("term2")).distinct()
        self.postings = stored(_for_terms(docs.select("doc", "text"), terms, _postings, "term long, doc long, positions array<int>").repartition("term", F.pmod("doc", F.lit(TERM_PARTS))).sortWithinPartitions("term", "doc"), "postings")

    def matches(self, slop: int = 0) -> DataFrame:
        """(doc, item, start): where an item's first word would be if both terms
        of one of its windows lie as far apart as in the item. ``start`` is null
        if they only come within ``slop`` words of that distance.

        The shifted lists are intersected as sets, so a word that a text repeats
        a hundred thousand times costs no more than as many different words."""
        follow = self.postings.select(F.col("term").alias("term2"), "doc", F.col("positions").alias("positions2"))
        shifted = lambda positions, by: F.transform(positions, lambda p: p - by)
        both = self.probes.join(self.postings, "term").join(follow, ["term2", "doc"]).select(
            "doc", "item", shifted("positions", F.col("place")).alias("first"), shifted("positions2", F.col("place2")).alias("second"),
        )
        nearby = F.flatten(F.array(*(shifted("second", F.lit(d)) for d in range(-slop, slop + 1))))
        return both.where(F.arrays_overlap("first", nearby)).select("doc", "item", F.explode_outer(F.array_intersect("first", "second")).alias("start"))


def _runs(equal: np.ndarray, least: int) -> np.ndarray:
    """Mark the members of runs of at least ``least`` true values."""
    edges = np.diff(np.concatenate([[0], equal.astype(np.int8), [0]]))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    long = ends - starts >= least
    marks = np.zeros(len(equal) + 1, np.int8)
    marks[starts[long]] += 1
    marks[ends[long]] -= 1
    return np.cumsum(marks[:-1]) > 0


def _verified(window: int, names: list[str]):
    """Compare every placed item with its document, word for word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            placed = batch.column("_placed")
            some = np.flatnonzero(placed.is_valid().to_numpy(zero_copy_only=False))
            n_words, n_hit, items = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64), [[] for _ in range(batch.num_rows)]
            for texts in slices(batch.column("text")):
                words, at = _words(texts)
                n_words[texts.first : texts.last] = np.diff(at)
                for row in some[(some >= texts.first) & (some < texts.last)]:
                    own = words[at[row - texts.first] : at[row - texts.first + 1]]
                    hit, found = np.zeros(len(own), bool), set()
                    for x in placed[int(row)]:
                        item = x["words"].values.to_numpy()
                        for start in x["starts"].values.to_numpy():
                            first, last = max(0, -start), min(len(item), len(own) - start)
                            if last <= first:
                                continue
                            marks = _runs(own[start + first : start + last] == item[first:last], min(window, len(item)))
                            if marks.any():
                                hit[start + first : start + last] |= marks
                                found.add(x["item_id"].as_py())
                    n_hit[row], items[row] = hit.sum(), sorted(found - {None})
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), pa.array(n_words), pa.array(n_hit), pa.array(items, pa.list_(pa.int64())), batch.column("_near")], names
            )

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2) -> DataFrame:
    """``docs`` with n_words, n_hit (words inside an occurrence of a window),
    items (item_ids with occurring windows) and near_items (those whose rarest
    terms lie close together, exact or not); input columns of these names are
    replaced."""
    items = stored(
        benchmark.select(F.xxhash64("item_id", "text").alias("item"), F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
        .distinct().mapInArrow(_item_words, "item long, item_id long, words array<long>").where("size(words) > 0"),
        "items",
    )
    text = F.col("text").cast("string")
    index = PhraseIndex(docs.select(F.xxhash64("doc_id", "text").alias("doc"), text.alias("text")), items, window)
    places = index.matches(slop).groupBy("doc", "item").agg(F.collect_set("start").alias("starts")).join(items, "item")
    placed = places.groupBy(F.col("doc").alias("_doc")).agg(
        F.collect_list(F.when(F.size("starts") > 0, F.struct("item_id", "starts", "words"))).alias("_placed"),
        F.array_sort(F.collect_set("item_id")).alias("_near"),
    )
    new = ["n_words", "n_hit", "items", "near_items"]
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in new]).alias("_row"), text.alias("text"), F.xxhash64("doc_id", "text").alias("_doc"))
    kinds = [LongType(), LongType(), ArrayType(LongType()), ArrayType(LongType())]
    schema = StructType([rows.schema["_row"], *(StructField(n, k) for n, k in zip(new, kinds, strict=True))])
    joined = rows.join(placed, "_doc", "left").select("_row", "text", F.when(F.size("_placed") > 0, F.col("_placed")).alias("_placed"), F.coalesce("_near", F.array().cast("array<bigint>")).alias("_near"))
    return joined.mapInArrow(_verified(window, schema.names), schema).select("_row.*", *new)
