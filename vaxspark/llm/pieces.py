"""SentencePiece encoding and decoding in numpy, many words at a time.

Texts are cut where no piece of the vocabulary reaches across. A task encodes
each distinct word once and remembers its tokens, up to a bounded number. New
words advance together through a Viterbi search, byte by byte, those of equal
length finishing together: hashes of the substrings that end at a position are
looked up among the hashes of the pieces, and the best predecessor of every
position is kept.

For unigram models the best path has the highest sum of scores. For BPE models
it is the one path on which merging would have kept every neighbouring pair of
pieces apart; this gives exactly the pieces that merging gives.

Null texts have no tokens. A character without a piece becomes byte tokens.
As in the format itself, U+2581 and a space are the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from vaxspark.llm.textarrays import SLICE_BYTES, chunks, ragged, slices, span_hasher, span_hashes

NORMAL, UNKNOWN, BYTE = 1, 2, 6
_UNIGRAM = 1
# A task that knows words with more tokens than this forgets them all.
KNOWN_TOKENS = 1 << 21
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class HashIndex:
    """Positions of 64-bit hashes in a sorted array. The high bits of a hash
    tell where to begin, so that a few comparisons do for a binary search."""

    def __init__(self, hashes: np.ndarray):
        bits = len(hashes).bit_length() + 2
        self.shift = np.uint64(64 - bits)
        counts = np.bincount((hashes >> self.shift).astype(np.int64), minlength=1 << bits)
        self.first, self.most = (np.cumsum(counts) - counts).astype(np.int32), int(counts.max())
        self.hashes = np.append(hashes, np.uint64(2**64 - 1))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash would be, and whether it is there."""
        at = self.first[hashes >> self.shift]
        for _ in range(self.most):
            at += self.hashes[at] < hashes
        return at, self.hashes[at] == hashes


class KnownWords:
    """Words by their sorted hashes, and the tokens of each."""

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.tokens = np.zeros(0, np.int32)

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the hashes belong to no known word."""
        if not len(self.hashes):
            return np.ones(len(hashes), bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] != hashes

    def add(self, hashes: np.ndarray, tokens: np.ndarray, counts: np.ndarray) -> None:
        """Add new words, whose tokens follow each other."""
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.starts = np.insert(self.starts, at, (len(self.tokens) + np.cumsum(counts) - counts)[order])
        self.counts = np.insert(self.counts, at, counts[order])
        self.tokens = np.concatenate([self.tokens, tokens])


class PieceModel:
    """The vocabulary of a model file as arrays, read on the driver and sent
    to the tasks (its size is that of the vocabulary, not of the data)."""

    def __init__(self, path: str):
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that keep their text as it is are supported")
        self.unigram = proto.trainer_spec.model_type == _UNIGRAM
        self.prefix = proto.normalizer_spec.add_dummy_prefix
        kinds = np.array([p.type for p in proto.pieces])
        scores = np.array([p.score for p in proto.pieces])
        text = [p.piece.replace("▁", " ") if k == NORMAL else "" for p, k in zip(proto.pieces, kinds, strict=True)]
        self.size = len(text)
        self.unknown = int(np.flatnonzero(kinds == UNKNOWN)[0])
        self.byte_ids = np.full(256, self.unknown, np.int32)
        written = [t.encode() for t in text]
        for i in np.flatnonzero(kinds == BYTE):
            self.byte_ids[int(proto.pieces[i].piece[1:-1], 16)] = i
            written[i] = bytes([int(proto.pieces[i].piece[1:-1], 16)])
        #: What each id stands for in a decoded text.
        self.bytes = np.frombuffer(b"".join(written), np.uint8)
        self.ends = np.cumsum([len(w) for w in written])

        usable = np.flatnonzero(kinds == NORMAL)
        data = [text[i].encode() for i in usable]
        length = np.array([len(d) for d in data])
        end = np.cumsum(length)
        joined = np.frombuffer(b"".join(data), np.uint8)
        hashes = span_hashes(joined, end - length, end)
        order = np.argsort(hashes)
        self.pieces, self.ids = HashIndex(hashes[order]), usable[order].astype(np.int32)
        self.lengths = np.unique(length)
        inner = np.flatnonzero(~np.isin(np.arange(1, len(joined)), end))
        self.joins = np.zeros((256, 256), bool)
        self.joins[joined[inner], joined[inner + 1]] = True
        # One more id stands for characters without a piece.
        self.scores = np.append(scores, scores[usable].min() - 10)
        if not self.unigram:
            self._merges(text, scores, usable)

    def _merges(self, text: list[str], scores: np.ndarray, usable: np.ndarray) -> None:
        """Each piece's rank among the merges (-1: a character), its last
        merge, and the rank of every pair of pieces that can merge."""
        known = {text[i]: int(i) for i in usable}
        rank = np.full(self.size + 1, -1)
        longer = [i for i in usable if len(text[i]) > 1]
        rank[sorted(longer, key=lambda i: (-scores[i], i))] = np.arange(len(longer))
        left, right, pairs = np.arange(self.size + 1), np.arange(self.size + 1), {}
        for i in longer:
            parts, last = [known.get(c, self.size) for c in text[i]], None
            word = list(text[i])
            while len(word) > 1:
                ranks = [rank[known[a + b]] if a + b in known else self.size for a, b in zip(word, word[1:], strict=False)]
                k = int(np.argmin(ranks))
                if ranks[k] == self.size:
                    break
                last = parts[k], parts[k + 1]
                word[k : k + 2] = [word[k] + word[k + 1]]
                parts[k : k + 2] = [known[word[k]]]
            if len(word) == 1:
                left[i], right[i] = last
            for k in range(1, len(text[i])):
                a, b = known.get(text[i][:k]), known.get(text[i][k:])
                if a is not None and b is not None:
                    pairs[a * (self.size + 1) + b] = rank[i]
        self.rank, self.left, self.right = rank, left, right
        keys = np.array(list(pairs), np.uint64) * _SPREAD
        order = np.argsort(keys)
        self.pairs = HashIndex(keys[order])
        # One more rank for keys beyond the last.
        self.pair_ranks = np.append(np.array(list(pairs.values()), np.int64)[order], 0)

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the pieces a and b next to each other. Their
        merges are undone from the last one; a pair over the border that would
        have merged earlier rules the neighbours out."""
        fine = np.ones(len(a), bool)
        limit = np.full(len(a), self.size + 1)
        todo = np.arange(len(a))
        a, b = a.astype(np.int64), b.astype(np.int64)
        while len(todo):
            at, merged = self.pairs.find((a * (self.size + 1) + b).view(np.uint64) * _SPREAD)
            merged &= self.pair_ranks[at] < limit
            fine[todo[merged]] = False
            ra, rb = self.rank[a], self.rank[b]
            more = ~merged & ((ra >= 0) | (rb >= 0))
            undo_a = ra > rb
            limit = np.where(undo_a, ra, rb + 1)[more]
            a, b = np.where(undo_a, self.right[a], a)[more], np.where(undo_a, b, self.left[b])[more]
            todo = todo[more]
        return fine

    def encode_words(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the words ``data[starts:starts + lengths]`` and how many
        each word has. The words must be sorted by falling length."""
        slot = np.cumsum(lengths + 1) - (lengths + 1)
        total = int(slot[-1] + lengths[-1] + 1)
        token, step = np.full(total, -1, np.int32), np.zeros(total, np.int32)
        value = np.full(total, -np.inf)
        value[slot] = 0.0
        hasher = span_hasher(data)
        starts_char = np.append((data & 0xC0) != 0x80, True)
        falling = -lengths
        for end in range(1, int(lengths[0]) + 1):
            active = int(np.searchsorted(falling, -end, "right"))
            stop, here = starts[:active] + end, slot[:active] + end
            whole = np.flatnonzero(starts_char[stop] | (lengths[:active] == end))
            for size in self.lengths[self.lengths <= end]:
                if not self.unigram:
                    # Only one path leads to a position.
                    whole = whole[value[here[whole]] == -np.inf]
                some = whole[value[here[whole] - size] > -np.inf]
                if not len(some):
                    continue
                at, hit = self.pieces.find(hasher(stop[some] - size, stop[some]))
                self._advance(some[hit], self.ids[at[hit]], size, here, end, token, step, value)
            # A character that no piece of its own covers.
            bare = whole[value[here[whole]] == -np.inf] if not self.unigram else whole
            for size in range(1, min(4, end) + 1):
                some = bare[starts_char[stop[bare] - size] & (value[here[bare] - size] > -np.inf)]
                if size > 1 and len(some):
                    some = some[~np.logical_or.reduce([starts_char[stop[some] - k] for k in range(1, size)])]
                if len(some):
                    some = some[~self.pieces.find(hasher(stop[some] - size, stop[some]))[1]]
                    self._advance(some, np.full(len(some), self.size, np.int32), size, here, end, token, step, value)
        return self._trace(data, starts, lengths, slot, token, step)

    def _advance(self, words, ids, size, here, end, token, step, value) -> None:
        """Take the pieces ``ids`` as last ones where that is the best so far."""
        to = here[words]
        if self.unigram:
            new = value[to - size] + self.scores[ids]
        else:
            new = np.zeros(len(words))
            if end > size:
                new[~self._apart(token[to - size], ids)] = -np.inf
        better = new > value[to]
        to = to[better]
        value[to], token[to], step[to] = new[better], ids[better], size

    def _trace(self, data, starts, lengths, slot, token, step) -> tuple[np.ndarray, np.ndarray]:
        """Follow the backpointers of all words at once, last token first."""
        at, words = lengths.copy(), np.arange(len(lengths))
        found, owners = [], []
        while len(words):
            place = slot[words] + at[words]
            ids, size = token[place], step[place]
            bare = ids == self.size
            if bare.any():
                # Byte tokens, the last byte first.
                for back in range(1, int(size[bare].max()) + 1):
                    some = bare & (size >= back)
                    found.append(self.byte_ids[data[starts[words[some]] + at[words[some]] - back]])
                    owners.append(words[some])
            found.append(ids[~bare])
            owners.append(words[~bare])
            at[words] -= size
            words = words[at[words] > 0]
        ids, owner = np.concatenate(found)[::-1], np.concatenate(owners)[::-1]
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(lengths))

    def encode(self, column: pa.Array, known: KnownWords) -> pa.ListArray:
        """Tokens of every text of a column whose texts begin with the prefix.
        ``known`` takes up the words that are new to it."""
        if len(known.tokens) > KNOWN_TOKENS:
            known.forget()
        hashes, which, counts, new = [], [], [np.zeros(1, np.int64)], []
        for texts in slices(column, lower=False):
            data, at = texts.data, texts.offsets
            if not len(data):
                counts.append(np.zeros(texts.last - texts.first, np.int64))
                continue
            cut = np.concatenate([[True], ~self.joins[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80)])
            cut[at[:-1][at[:-1] < len(data)]] = True
            start = np.flatnonzero(cut)
            length = np.diff(np.append(start, len(data)))
            distinct, first, again = np.unique(span_hashes(data, start, start + length), return_index=True, return_inverse=True)
            hashes.append(distinct)
            which.append(again)
            counts.append(np.diff(np.searchsorted(start, at)))
            unknown = known.missing(distinct)
            first = first[unknown]
            new.append((data[ragged(start[first], length[first])], length[first], distinct[unknown]))
        if hashes:
            self._learn(known, *(np.concatenate(part) for part in zip(*new, strict=True)))
            words = np.concatenate([np.searchsorted(known.hashes, h)[w] for h, w in zip(hashes, which, strict=True)])
        else:
            words = np.zeros(0, np.int64)
        tokens = known.tokens[ragged(known.starts[words], known.counts[words])]
        ends = np.concatenate([[0], np.cumsum(known.counts[words])])[np.cumsum(np.concatenate(counts))]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(tokens))

    def _learn(self, known: KnownWords, data: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> None:
        """Encode words that follow each other in ``data``, repeated ones once."""
        hashes, first = np.unique(hashes, return_index=True)
        if len(first):
            order = np.argsort(-lengths[first], kind="stable")
            first = first[order]
            packed = data[ragged((np.cumsum(lengths) - lengths)[first], lengths[first])]
            known.add(hashes[order], *self.encode_words(packed, np.cumsum(lengths[first]) - lengths[first], lengths[first]))

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The texts that token lists stand for."""
        at = np.concatenate([[0], np.cumsum(np.diff(tokens.offsets.to_numpy()))])
        ids = tokens.flatten().to_numpy(zero_copy_only=False)
        length = np.diff(np.concatenate([[0], self.ends]))[ids]
        data = self.bytes[ragged((self.ends - np.diff(np.concatenate([[0], self.ends])))[ids], length)].tobytes()
        ends = np.concatenate([[0], np.cumsum(length)])[at]
        texts = [data[a:b].decode(errors="replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pa.array([t[1:] if self.prefix and t[:1] == " " else t for t in texts], pa.string())


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with a column tokens (array<int>; replaced if there)."""
    text = F.replace(F.col("text").cast("string"), F.lit("▁"), F.lit(" "))
    if model.prefix:
        text = F.when(text != "", F.concat(F.lit(" "), text))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "tokens"]).alias("_row"), text.alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownWords()
        for batch in batches:
            for part in chunks(batch, ["_text"], SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([part.column("_row"), model.encode(part.column("_text"), known)], ["_row", "tokens"])

    return rows.mapInArrow(run, StructType([rows.schema["_row"], StructField("tokens", ArrayType(IntegerType()))])).select("_row.*", "tokens")


def decode_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with a column decoded (replaced if there) from its tokens."""
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "decoded"]).alias("_row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.column("_row").slice(k, 500)
                yield pa.RecordBatch.from_arrays([part, model.decode(part.field("tokens"))], ["_row", "decoded"])

    return rows.mapInArrow(run, StructType([rows.schema["_row"], StructField("decoded", StringType())])).select("_row.*", "decoded")
