"""Exact n-gram Jaccard join: signature trees over blocks of alike documents.

Two documents link when their sets of word shingles have a Jaccard similarity
of at least ``percent`` / 100. The join loses no link and never compares all
documents of a frequent group with each other:

1. Equal sets share one reference number, so copies count once.
2. Every set is cut into so many hashed parts that two similar sets must agree
   on a whole part (they differ in fewer shingles than there are parts).
   Documents with an equal part meet in a block.
3. In each block all documents are held against the block's first one. In
   groups of near copies this already connects nearly everything.
4. Whatever stays apart though it shares a block is joined by signature trees:
   nodes hold the OR of their documents' token bitmaps and the range of their
   sizes, and a dual traversal drops node pairs whose largest possible overlap
   is too small, or whose documents are already connected. Surviving pairs are
   checked exactly.

Null and empty texts have no shingles and link with nothing. A text of fewer
words than a shingle is one shingle. Repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxspark.llm.packed import pack, unpack
from vaxspark.llm.textarrays import SPACE, chunks, mix, shingle_sets, slices
from vaxspark.llm.work import components, stored

# A bitmap has at least two bits for each shingle, within these limits. Many bits
# a shingle keep nearly alike texts below the threshold out of the exact check.
LEAST_BITS, MOST_BITS = 4096, 32_768
# A tree's bitmaps travel with every block, so those of short texts are coarser.
LEAST_TREE_BITS = 2048
LEAF = 8
# Bytes of bitmaps that a traversal gathers at once for either side of its pairs.
GATHERED = 8 << 20
# So many of its blocks a document remembers, to report a pair in one block only.
REMEMBERED = 16
_FLUSH = 1 << 21
_GRAPH = ~SPACE


class Parts:
    """How many parts a set has, by its size class.

    Sets of sizes a and b at the threshold differ in at most
    (a + b) * (100 - percent) / (100 + percent) shingles. A class covers sizes
    up to its limit; a set also takes part in the next class if a partner of
    it can be that large.
    """

    def __init__(self, percent: int):
        self.percent = percent
        limits = [1]
        while limits[-1] < 1 << 40:
            limits.append(max(limits[-1] + 1, 3 * limits[-1] // 2, 100 * limits[-1] // percent))
        self.limits = np.array(limits, np.int64)
        self.differences = (2 * self.limits * (100 - percent)) // (100 + percent)
        self.counts = self.differences + 2 + self.differences // 12

    def classes(self, at: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The asked sets of each kind of class, and their class numbers."""
        sizes = np.diff(at)
        own = np.searchsorted(self.limits, sizes)
        reach = np.searchsorted(self.limits, 100 * sizes // self.percent)
        for klass, who in ((own, sizes > 0), (own + 1, (sizes > 0) & (reach > own))):
            # Sets too small to differ at all are linked by their reference.
            docs = np.flatnonzero(who & asked & (self.differences[klass] > 0))
            if len(docs):
                yield docs, klass[docs]

    def keys(self, sets: np.ndarray, at: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(key, text number) of every part of the asked sets. The last bit of a
        key is that of its class, which tells a set's two classes apart."""
        keys, owners = [], []
        for docs, klass in self.classes(at, asked):
            k, o = self._class_keys(sets, at, docs, klass)
            keys.append(k)
            owners.append(o)
        if not keys:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        return np.concatenate(keys), np.concatenate(owners)

    def spares(self, sets: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How many shared blocks every set can leave out in its even and its odd
        class. Two similar sets agree on more parts than one. If each leaves out
        so many of its largest blocks, by one order for all, they still meet in
        the smallest one that they share."""
        out = np.zeros((len(at) - 1, 2), np.int64)
        for docs, klass in self.classes(at, np.ones(len(at) - 1, bool)):
            _, _, _, _, filled = self._parts(sets, at, docs, klass)
            agreed = self.counts[klass] - self.differences[klass]
            empty = self.counts[klass] - filled
            # They may agree on parts that are empty in both, which have no block.
            out[docs, klass & 1] = np.where(empty >= agreed, 0, agreed - empty - 1)
        return out

    def _parts(self, sets, at, docs, klass):
        sizes = at[docs + 1] - at[docs]
        ends = np.cumsum(sizes)
        token = sets[np.arange(ends[-1]) + np.repeat(at[docs] - (ends - sizes), sizes)]
        doc = np.repeat(np.arange(len(docs)), sizes)
        count = self.counts[klass].astype(np.uint64)
        # A set is sorted, so each part is a run: the high bits give its number.
        part = ((token >> np.uint64(32)) * count[doc]) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (doc[1:] != doc[:-1])]))
        return token, doc, part, first, np.bincount(doc[first], minlength=len(docs))

    def _class_keys(self, sets, at, docs, klass):
        token, doc, part, first, filled = self._parts(sets, at, docs, klass)
        salt = mix(part[first] * np.uint64(0x9E3779B97F4A7C15) + klass[doc[first]].astype(np.uint64))
        keys, owners = mix(np.add.reduceat(token, first) ^ salt), docs[doc[first]]
        # All parts on which two sets agree could be empty in both. Sets with
        # so many empty parts meet in the blocks of those parts as well.
        for d in np.flatnonzero(self.counts[klass] - filled >= self.counts[klass] - self.differences[klass]):
            all_parts = np.arange(self.counts[klass[d]], dtype=np.uint64)
            empty = np.setdiff1d(all_parts, part[first][doc[first] == d])
            salt = mix(empty * np.uint64(0x9E3779B97F4A7C15) + np.uint64(klass[d]))
            keys = np.concatenate([keys, mix(salt)])
            owners = np.concatenate([owners, np.full(len(empty), docs[d])])
        of = np.zeros(len(at) - 1, np.uint64)
        of[docs] = klass & 1
        return keys & ~np.uint64(1) | of[owners], owners


def _references(sets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One number for each distinct set (0 for the empty one)."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets + np.uint64(0x632BE59BD9B4E019)), dtype=np.uint64)])
    refs = mix(sums[at[1:]] - sums[at[:-1]]).view(np.int64)
    return np.where(np.diff(at) > 0, refs, 0)


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, refs = [], []
            for texts in slices(batch.column("text")):
                sets, at = shingle_sets(texts, _GRAPH, width)
                sizes.append(np.diff(at))
                refs.append(_references(sets, at))
            if sizes:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row_key"), batch.column("doc_id"), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(refs))],
                    ["row_key", "doc_id", "n_shingles", "ref"],
                )

    return run


def _packed_parts(width: int, parts: Parts, buckets: int):
    """Rows (bucket, keys, refs) that hold many parts each: a shuffle of a few
    long rows costs far less than one of a row for each part. A task sends the
    parts of equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, refs, held, sent = [], [], 0, set()
        for batch in batches:
            for texts in slices(batch.column("text")):
                sets, at = shingle_sets(texts, _GRAPH, width)
                own = _references(sets, at)
                new = np.zeros(len(own), bool)
                for i, ref in enumerate(own.tolist()):
                    if ref not in sent:
                        sent.add(ref)
                        new[i] = True
                k, owner = parts.keys(sets, at, new)
                if len(k):
                    keys.append(k)
                    refs.append(own[owner])
                    held += len(k)
                if held >= _FLUSH:
                    yield pack(np.concatenate(keys), np.concatenate(refs), buckets)
                    keys, refs, held = [], [], 0
        if held:
            yield pack(np.concatenate(keys), np.concatenate(refs), buckets)

    return run


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In every block, an edge from its smallest reference to each other."""
    keys, refs = unpack(batches, np.int64, np.int64)
    if not len(keys):
        return
    order = np.argsort(keys)
    keys, refs = keys[order], refs[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    smallest = np.repeat(np.minimum.reduceat(refs, first), np.diff(np.append(first, len(keys))))
    apart = smallest != refs
    a, b = smallest[apart], refs[apart]
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[: len(a)]
    yield pa.RecordBatch.from_arrays([pa.array(a[new]), pa.array(b[new])], ["a", "b"])


def _similar(width: int, percent: int):
    """Keep the pairs whose texts have a large enough exact similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in chunks(whole, ["text_a", "text_b"])):
            keep = np.zeros(batch.num_rows, bool)
            sides = []
            for name in ("text_a", "text_b"):
                tokens, owners, sizes = [], [], []
                for texts in slices(batch.column(name)):
                    sets, at = shingle_sets(texts, _GRAPH, width)
                    tokens.append(sets)
                    sizes.append(np.diff(at))
                    owners.append(np.repeat(np.arange(texts.first, texts.last), sizes[-1]))
                if tokens:
                    sides.append((np.concatenate(tokens), np.concatenate(owners), np.concatenate(sizes)))
            if not sides:
                continue
            token = np.concatenate([sides[0][0], sides[1][0]])
            owner = np.concatenate([sides[0][1], sides[1][1]])
            order = np.lexsort((token, owner))
            token, owner = token[order], owner[order]
            twice = (token[1:] == token[:-1]) & (owner[1:] == owner[:-1])
            shared = np.bincount(owner[1:][twice], minlength=batch.num_rows)
            union = sides[0][2] + sides[1][2] - shared
            keep = (union > 0) & (100 * shared >= percent * union)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b")], ["a", "b"]
            ).filter(pa.array(keep))

    return run


def _links(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Exact check of candidate pairs. A text with many partners is a skewed
    join key, which adaptive execution splits."""
    a = texts.select(F.col("ref").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("ref").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b").mapInArrow(_similar(width, percent), "a long, b long")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, ref) for the blocks of at least two references."""
    keys, refs = unpack(batches, np.int64, np.int64)
    if not len(keys):
        return
    order = np.lexsort((refs, keys))
    keys, refs = keys[order], refs[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (refs[1:] != refs[:-1])])
    keys, refs = keys[new], refs[new]
    same = keys[1:] == keys[:-1]
    several = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    yield pa.RecordBatch.from_arrays([pa.array(keys[several]), pa.array(refs[several])], ["key", "ref"])


def _bitmaps(width: int, parts: Parts):
    """(ref, size, bitmap, tree_bitmap) of every text, and the blocks that it can leave out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                sets, at = shingle_sets(texts, _GRAPH, width)
                rows, coarse = [], []
                for a, b in zip(at[:-1], at[1:], strict=True):
                    wanted = 2 << int(b - a).bit_length()
                    bits = np.zeros(min(MOST_BITS, max(LEAST_BITS, wanted)), bool)
                    bits[(sets[a:b] % np.uint64(len(bits))).astype(np.int64)] = True
                    rows.append(np.packbits(bits).tobytes())
                    folded = bits.reshape(-1, min(MOST_BITS, max(LEAST_TREE_BITS, wanted))).any(axis=0)
                    coarse.append(np.packbits(folded).tobytes())
                spare = parts.spares(sets, at)
                columns = [batch.column("ref")[texts.first : texts.last], pa.array(np.diff(at)), pa.array(rows, pa.binary()), pa.array(coarse, pa.binary()), *(pa.array(spare[:, k].copy()) for k in (0, 1))]
                yield pa.RecordBatch.from_arrays(columns, ["ref", "size", "bitmap", "tree_bitmap", "spare", "spare_odd"])

    return run


def _folded(bitmaps: np.ndarray, length: int) -> np.ndarray:
    """Bitmaps of different lengths as a matrix of ``length`` bytes a row. As a
    shingle's bit is its hash modulo the length, halves are combined by OR."""
    out = np.empty((len(bitmaps), length // 8), np.uint64)
    lengths = np.array([len(b) for b in bitmaps])
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        whole = np.frombuffer(b"".join(bitmaps[rows]), np.uint64).reshape(len(rows), n // length, length // 8)
        out[rows] = np.bitwise_or.reduce(whole, axis=1)
    return out


def _possible(percent: int):
    """Keep the pairs whose bitmaps allow a large enough overlap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [batch.column(f"bitmap_{x}").to_numpy(zero_copy_only=False) for x in "ab"]
            size_a, size_b = batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy()
            shorter = np.array([min(len(x), len(y)) for x, y in zip(*sides, strict=True)])
            fits = np.zeros(len(shorter), bool)
            for length in np.unique(shorter):
                rows = np.flatnonzero(shorter == length)
                for k in range(0, len(rows), 1000):
                    some = rows[k : k + 1000]
                    a, b = (_folded(side[some], length) for side in sides)
                    # Shingles of one text whose bits the other lacks are not shared.
                    apart = [np.bitwise_count(x & ~y).sum(axis=1, dtype=np.int64) for x, y in ((a, b), (b, a))]
                    overlap = np.minimum(size_a[some] - apart[0], size_b[some] - apart[1])
                    fits[some] = (100 + percent) * overlap >= percent * (size_a[some] + size_b[some])
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(fits))

    return run


class SignatureTree:
    """Levels of nodes over documents ordered by size. A node holds the OR of
    the bitmaps below it, the smallest and largest size, the largest number of
    shingles that fell on a bit already set, and the component if there is but
    one (else -1)."""

    def __init__(self, sizes: np.ndarray, bitmaps: np.ndarray, component: np.ndarray):
        self.order = np.lexsort((component, sizes))
        sizes, bitmaps, component = sizes[self.order], bitmaps[self.order], component[self.order]
        component = np.unique(component, return_inverse=True)[1]
        slack = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, slack, component)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, slack, comp = self.levels[-1]
            first = np.arange(0, len(bits), LEAF)
            least, most = np.minimum.reduceat(comp, first), np.maximum.reduceat(comp, first)
            self.levels.append((
                np.bitwise_or.reduceat(bits, first, axis=0), np.minimum.reduceat(low, first), np.maximum.reduceat(high, first),
                np.maximum.reduceat(slack, first), np.where((least == most) & (least >= 0), least, -1),
            ))

    def pairs(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Dual traversal: pairs of documents whose overlap can be large enough."""
        stack = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        step = max(1, GATHERED // (LEAF * LEAF * self.levels[0][0][0].nbytes))
        while stack:
            level, i, j = stack.pop()
            bits, low, high, slack, comp = self.levels[level]
            overlap = np.bitwise_count(bits[i] & bits[j]).sum(axis=1, dtype=np.int64) + np.minimum(slack[i], slack[j])
            fits = (100 + percent) * overlap >= percent * (low[i] + low[j])
            fits &= (100 * high[i] >= percent * low[j]) & (100 * high[j] >= percent * low[i])
            fits &= (comp[i] != comp[j]) | (comp[i] < 0)
            i, j = i[fits], j[fits]
            if level == 0:
                yield self.order[i], self.order[j]
                continue
            below = len(self.levels[level - 1][0])
            for k in range(0, len(i), step):
                child = np.arange(LEAF)
                x = (i[k : k + step, None, None] * LEAF + child[:, None] + 0 * child).ravel()
                y = (j[k : k + step, None, None] * LEAF + 0 * child[:, None] + child).ravel()
                inside = (x < below) & (y < below) & ((x < y) | ((x == y) & (level > 1)))
                if inside.any():
                    stack.append((level - 1, x[inside], y[inside]))


def _met_before(key: int, blocks_i: np.ndarray, blocks_j: np.ndarray) -> np.ndarray:
    """Whether pairs of documents, given by their smallest block numbers, share
    a block before ``key``. Pairs that do are reported there."""
    met = np.zeros(len(blocks_i), bool)
    for k in range(REMEMBERED):
        one = blocks_i[:, k]
        met |= (one < key) & (blocks_j == one[:, None]).any(axis=1)
    return met


def _tree_pairs(percent: int):
    """Candidate pairs of every block; rows arrive sorted by block."""

    def blocks(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        key, ref, component, size, bitmap, earlier = columns
        known = np.full((len(key), REMEMBERED), np.iinfo(np.int64).max)
        lengths = np.array([len(e) for e in earlier])
        known[np.arange(REMEMBERED) < lengths[:, None]] = np.concatenate(earlier)
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        found = [(ref[:0], ref[:0])]
        for a, b in zip(first, np.append(first[1:], len(key)), strict=True):
            for i, j in SignatureTree(size[a:b], _folded(bitmap[a:b], min(map(len, bitmap[a:b]))), component[a:b]).pairs(percent):
                new = ~_met_before(key[a], known[a + i], known[a + j])
                found.append((ref[a + i[new]], ref[a + j[new]]))
        i, j = (np.concatenate(side) for side in zip(*found, strict=True))
        # Beyond the remembered blocks, a pair can still appear again.
        pairs = np.unique(np.stack([np.minimum(i, j), np.maximum(i, j)], axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(c).to_numpy() for c in ("key", "ref", "component", "size")]
            columns += [batch.column(c).to_numpy(zero_copy_only=False) for c in ("bitmap", "blocks")]
            # The last block may go on in the next batch.
            last = int(np.searchsorted(columns[0], columns[0][-1]))
            if last or (held and held[0][0][0] != columns[0][0]):
                held.append([c[:last] for c in columns])
                yield from blocks([np.concatenate(c) for c in zip(*held, strict=True)])
                held = []
            held.append([c[last:] for c in columns])
        if held:
            yield from blocks([np.concatenate(c) for c in zip(*held, strict=True)])

    return run


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) by similarity links.

    Returns one row for each row of ``docs``: doc_id, n_shingles (the size of
    its set), component_id, the smallest doc_id that links reach, row_key, a hash
    of doc_id and text, and ``linked``, a number for each component (null for
    texts without shingles).
    """
    spark = docs.sparkSession
    parts = Parts(percent)
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(rows.mapInArrow(_sketches(width), "row_key long, doc_id long, n_shingles long, ref long"), "sketches")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = rows.select("text").mapInArrow(_packed_parts(width, parts, buckets), "bucket int, keys binary, refs binary")
    stars = stored(packed.repartitionById(buckets, F.col("bucket")).mapInArrow(_stars, "a long, b long").distinct(), "stars")

    involved = stars.select(F.col("a").alias("ref")).union(stars.select("b")).distinct()
    source = sketches.where("ref <> 0").groupBy("ref").agg(F.min("row_key").alias("row_key")).join(involved, "ref")
    texts = stored(rows.select("row_key", "text").join(source, "row_key").select("ref", "text"), "texts")
    signed = stored(texts.mapInArrow(_bitmaps(width, parts), "ref long, size long, bitmap binary, tree_bitmap binary, spare long, spare_odd long"), "bitmaps")
    ends = [signed.select(F.col("ref").alias(x), F.col("size").alias(f"size_{x}"), F.col("bitmap").alias(f"bitmap_{x}")) for x in "ab"]

    def checked(pairs: DataFrame) -> DataFrame:
        possible = pairs.join(ends[1], "b").join(ends[0], "a").mapInArrow(_possible(percent), "a long, b long")
        return _links(possible, texts, width, percent)

    links = stored(checked(stars), "links")

    # A block is open while its members are in several components. Its first
    # document then has a partner in another one, and all members go to the trees.
    joined = components(links).withColumnRenamed("node", "ref")
    label = stored(involved.join(joined, "ref", "left").withColumn("component", F.coalesce("component", "ref")), "labels")
    sides = [label.select(F.col("ref").alias(x), F.col("component").alias(f"component_{x}")) for x in "ab"]
    apart = stars.join(sides[0], "a").join(sides[1], "b").where("component_a <> component_b").select("a").distinct()
    around = stars.join(apart, "a")
    unsettled = label.join(around.select(F.col("a").alias("ref")).union(around.select("b")).distinct(), "ref")
    again = texts.join(unsettled, "ref").select("text").mapInArrow(_packed_parts(width, parts, buckets), "bucket int, keys binary, refs binary")
    shared = stored(again.repartitionById(buckets, F.col("bucket")).mapInArrow(_shared, "key long, ref long").join(unsettled, "ref"), "shared")
    # Similar documents share many blocks: each leaves out its largest ones.
    held = shared.join(shared.groupBy("key").agg(F.count("*").alias("n")), "key").join(signed.select("ref", "spare", "spare_odd"), "ref")
    odd = F.col("key").bitwiseAND(1)
    place = F.row_number().over(Window.partitionBy("ref", odd).orderBy(F.desc("n"), "key"))
    held = stored(held.withColumn("place", place).where(F.col("place") > F.when(odd == 1, F.col("spare_odd")).otherwise(F.col("spare"))).select("key", "ref", "component", "n"), "held")
    # The only pair of a block of two has been checked, and blocks with the same
    # members need one tree.
    blocks = held.where("n > 2").groupBy("key").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("ref")).alias("who")
    )
    mixed = blocks.where("least <> most").groupBy("n", "who").agg(F.min("key").alias("key")).select("key")
    members = stored(held.drop("n").join(mixed, "key"), "members")
    seen = members.groupBy("ref").agg(F.slice(F.array_sort(F.collect_list("key")), 1, REMEMBERED).alias("blocks"))
    candidates = (
        members.join(signed.select("ref", "size", F.col("tree_bitmap").alias("bitmap")).join(seen, "ref"), "ref").repartition("key").sortWithinPartitions("key")
        .mapInArrow(_tree_pairs(percent), "a long, b long").distinct().join(stars, ["a", "b"], "left_anti")
    )
    more = checked(stored(candidates, "candidates"))
    bridges = more.join(sides[0], "a").join(sides[1], "b").select(F.col("component_a").alias("a"), F.col("component_b").alias("b"))
    merged = components(bridges).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    joined = label.join(merged, "component", "left").select("ref", F.coalesce("whole", "component").alias("component"))

    members = sketches.join(joined, "ref", "left").withColumn("component", F.when(F.col("ref") != 0, F.coalesce("component", "ref")))
    smallest = members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return members.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"), "row_key", F.col("component").alias("linked")
    )
