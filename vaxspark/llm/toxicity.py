"""Toxic documents, from two Kneser-Ney word models that share a backoff.

As Kneser-Ney smoothing does for its lower orders, the models count in how
many different contexts (preceding words) a word occurs in toxic and in
ordinary texts, so a passage that is copied a thousand times counts once. Each
class estimates its own discount (below 1) from its rare words. The mass that
it frees goes to the word distribution of all documents, labelled or not.

Every word of a text is weighed by the ratio of its two likelihoods, and the
evidence is the logarithm of their power mean over the length of the text. The
plain mean of the logarithms, a power mean with exponent 0, lets a long text
hide a few insults. The threshold is the cut that best fits labelled texts
which the models haven't seen.

Null texts and texts without words score lowest. A doc_id that is labelled
twice is toxic if one label says so; null labels and ids teach nothing. Without
labelled texts of both kinds, or if nothing tells them apart, all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vaxspark.llm.packed import pack, unpack
from vaxspark.llm.textarrays import ALNUM, slices, span_hashes
from vaxspark.llm.work import stored

_FLUSH = 1 << 21
STEEPNESS = 8.0


def _contexts(buckets: int):
    """Packed (word, context) pairs, each once for every few million words. The
    lowest two bits of a context are the class: 0 ordinary, 1 toxic, 2 neither."""

    def packed(words: list[np.ndarray], contexts: list[np.ndarray]) -> pa.RecordBatch:
        word, context = np.concatenate(words), np.concatenate(contexts)
        order = np.lexsort((context, word))
        word, context = word[order], context[order]
        new = np.concatenate([[True], (word[1:] != word[:-1]) | (context[1:] != context[:-1])])
        return pack(word[new], context[new], buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, contexts, held = [], [], 0
        for batch in batches:
            kind = batch.column("kind").to_numpy(zero_copy_only=False).astype(np.uint32)
            for texts in slices(batch.column("text")):
                starts, ends, at = texts.words(ALNUM)
                word = span_hashes(texts.data, starts, ends)
                before = np.concatenate([np.zeros(min(1, len(word)), np.uint64), word[:-1]])
                before[at[:-1][at[:-1] < len(word)]] = 0
                context = (before >> np.uint64(34)).astype(np.uint32) << np.uint32(2)
                words.append(word)
                contexts.append(context | np.repeat(kind[texts.first : texts.last], np.diff(at)))
                held += len(word)
            if held >= _FLUSH:
                yield packed(words, contexts)
                words, contexts, held = [], [], 0
        if held:
            yield packed(words, contexts)

    return run


_COUNTS = ["toxic", "ordinary", "every"]
_TOTALS = [f"{kind}_{what}" for kind in ("toxic", "ordinary") for what in ("types", "once", "twice")]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Context counts of the words in labelled texts, and one row of totals (word
    null) for each partition."""
    words, contexts = unpack(batches, np.uint64, np.uint32)
    if not len(words):
        return
    order = np.lexsort((contexts, words))
    words, contexts = words[order], contexts[order]
    new_word = np.concatenate([[True], words[1:] != words[:-1]])
    new_context = new_word | np.concatenate([[True], contexts[1:] >> 2 != contexts[:-1] >> 2])
    new_pair = new_context | np.concatenate([[True], contexts[1:] != contexts[:-1]])
    first, kind = np.flatnonzero(new_word), contexts & 3
    t, o, every = (np.add.reduceat(x.astype(np.int64), first) for x in (new_pair & (kind == 1), new_pair & (kind == 0), new_context))
    totals = [x.sum() for x in (t, o, every)] + [x.sum() for c in (t, o) for x in (c > 0, c == 1, c == 2)]
    names = ["word", *_COUNTS, *_TOTALS]
    yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), *(pa.array([int(x)], pa.int64()) for x in totals)], names)
    seen = t + o > 0
    nothing = pa.nulls(int(seen.sum()), pa.int64())
    yield pa.RecordBatch.from_arrays([pa.array(x[seen].view(np.int64)) for x in (words[first], t, o, every)] + [nothing] * len(_TOTALS), names)


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of the words in labelled texts, sorted by word hash,
    that of all other words, and the cut between ordinary and toxic texts."""

    words: np.ndarray
    ratios: np.ndarray
    other: float
    power: float
    cut: float = np.inf

    def evidence(self, column: pa.Array) -> np.ndarray:
        """Logarithm of the power mean of each text's likelihood ratios; minus
        infinity without words."""
        out = np.full(len(column), -np.inf)
        if not len(self.words):
            return out
        for texts in slices(column):
            starts, ends, at = texts.words(ALNUM)
            word = span_hashes(texts.data, starts, ends).view(np.int64)
            place = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
            ratio = np.where(self.words[place] == word, self.ratios[place], self.other)
            n = np.diff(at)
            total = np.bincount(np.repeat(np.arange(len(n)), n), np.exp(self.power * ratio), len(n))
            some = np.flatnonzero(n)
            out[texts.first + some] = np.log(total[some] / n[some]) / self.power
        return out

    def fit_cut(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """The middle of the widest gap among the cuts with fewest errors. Texts
        that all have the same evidence leave the cut at infinity."""
        evidence, toxic = evidence[np.isfinite(evidence)], toxic[np.isfinite(evidence)]
        order = np.argsort(evidence)
        x, y = evidence[order], toxic[order]
        errors = np.concatenate([[0], np.cumsum(y)])[1:-1] + (len(y) - y.sum() - np.cumsum(1 - y))[:-1]
        gap = x[1:] - x[:-1]
        apart = np.flatnonzero(gap > 1e-9)
        if len(apart):
            best = apart[errors[apart] == errors[apart].min()]
            k = best[np.argmax(gap[best])]
            self.cut = (x[k] + x[k + 1]) / 2

    def scores(self, evidence: np.ndarray) -> np.ndarray:
        if not np.isfinite(self.cut):
            return np.zeros(len(evidence))
        return 1 / (1 + np.exp(np.minimum(STEEPNESS * (self.cut - evidence), 700)))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, power: float = 2.0, max_labels: int = 100_000, max_fit: int = 20_000) -> ToxicityModel:
    """Learn from the labelled documents (labels: doc_id, toxic).

    The word distribution that both models share is counted over all of ``docs``.
    About ``max_labels`` labelled documents at most are drawn by a hash of doc_id,
    which bounds the size of the model. Four fifths of them are counted, and
    at most ``max_fit`` of the others give the cut.
    """
    spark = docs.sparkSession
    known = labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max((F.col("toxic") > 0).cast("int")).alias("toxic"))
    known = stored(known, "labels")
    total = known.count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    drawn = known.where(draw < int(1_000_000 * min(1.0, max_labels / max(total, 1)))).withColumn("unseen", F.pmod(F.xxhash64("doc_id", F.lit("cut")), F.lit(5)) == 0)

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = F.broadcast(drawn.where("not unseen").select("doc_id", F.col("toxic").alias("kind")))
    texts = _texts(docs).join(counted, "doc_id", "left").select("text", F.coalesce("kind", F.lit(2)).alias("kind"))
    pairs = texts.mapInArrow(_contexts(buckets), "bucket int, keys binary, refs binary").repartitionById(buckets, F.col("bucket"))
    counts = stored(pairs.mapInArrow(_counts, ", ".join(f"{c} long" for c in ["word", *_COUNTS, *_TOTALS])), "word-contexts")
    sums = counts.where("word is null").agg(*(F.sum(c).alias(c) for c in counts.columns[1:])).first()
    if not sums["toxic"] or not sums["ordinary"]:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0, power)

    def smoothed(kind: str) -> tuple[Column, float]:
        """Likelihood of a word in a class, and the weight of its backoff."""
        n, once, twice = sums[kind], sums[f"{kind}_once"], sums[f"{kind}_twice"]
        discount = once / (once + 2 * twice) if once and twice else 0.75
        backoff = discount * sums[f"{kind}_types"] / n
        return F.greatest(F.col(kind) - discount, F.lit(0.0)) / n + backoff * F.col("every") / sums["every"], backoff

    (toxic, toxic_backoff), (ordinary, ordinary_backoff) = smoothed("toxic"), smoothed("ordinary")
    ratios = counts.where("word is not null").select("word", F.log(toxic / ordinary).cast("float").alias("ratio")).toArrow()
    words = ratios["word"].to_numpy()
    order = np.argsort(words)
    model = ToxicityModel(words[order], ratios["ratio"].to_numpy()[order], float(np.log(toxic_backoff / ordinary_backoff)), power)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.evidence(batch.column("text"))), batch.column("toxic")], ["evidence", "toxic"])

    share = 1_000_000 * min(1.0, max_fit / max(total, 1) * 5)
    unseen = drawn.where(F.col("unseen") & (draw < int(share)))
    seen = _texts(docs).join(F.broadcast(unseen), "doc_id").select("text", "toxic").mapInArrow(measure, "evidence double, toxic int").toPandas()
    model.fit_cut(seen["evidence"].to_numpy(), seen["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column toxicity between 0 and 1 (replaced if there)."""
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "toxicity"]).alias("_row"), F.col("text").cast("string").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.scores(model.evidence(batch.column("_text")))
            yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(score)], ["_row", "toxicity"])

    return rows.mapInArrow(run, StructType([rows.schema["_row"], StructField("toxicity", DoubleType())])).select("_row.*", "toxicity")
