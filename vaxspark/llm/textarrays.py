"""Words, lines and their hashes for whole batches of texts at once.

The texts of an Arrow string column lie back to back in one buffer, so a few
numpy passes over that buffer find and hash every word of thousands of
documents. A batch is cut into slices of about ``SLICE_BYTES`` (one text more
at most), which bounds memory by the longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Letters, digits and everything beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[0x30:0x3A] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit sums over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _power_table(seed: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the seed's base and of its inverse modulo 2**64."""
    if seed not in _powers or len(_powers[seed][0]) < n:
        size = max(n, 2 * SLICE_BYTES)
        tables = []
        for base in (_BASES[seed], pow(_BASES[seed], -1, 1 << 64)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            tables.append(np.multiply.accumulate(factors))
        if n > 2 * SLICE_BYTES:
            return tables[0], tables[1]
        _powers[seed] = tables[0], tables[1]
    return _powers[seed]


def span_hasher(data: np.ndarray, seed: int = 0) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and ends of byte spans of ``data`` to 64-bit hashes."""
    power, inverse = _power_table(seed, len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[seed][data] * power[: len(data)], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[starts:ends]``."""
    return span_hasher(data, seed)(starts, ends)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices starts[0], starts[0] + 1, ... of runs of the given lengths."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


@dataclass
class Texts:
    """A slice of a string column: rows ``first`` to ``last`` of its batch,
    their bytes, and where each text begins (one more offset at the end)."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def words(self, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of ``kind`` bytes in the
        lower-cased texts, and the number of words before each text."""
        inside = np.zeros(len(self.data) + 2, np.int8)
        inside[1:-1] = kind[self.data]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        # A word that runs over the border of two texts is two words.
        cuts = self.offsets[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(self.data))])
        cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
        if len(cuts):
            starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        return starts, ends, np.searchsorted(starts, self.offsets)


def slices(column: pa.Array, lower: bool = True) -> Iterator[Texts]:
    """Cut a string column into slices; a null text is empty."""
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(column))
        part = data[offsets[first] : offsets[last]]
        yield Texts(first, last, LOWER[part] if lower else part, offsets[first : last + 1] - offsets[first])
        first = last


def chunks(batch: pa.RecordBatch, columns: list[str], most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose ``columns`` hold about ``most`` bytes (one row
    more at most), for steps that need many times the bytes of their texts."""
    total = np.zeros(batch.num_rows + 1, np.int64)
    for name in columns:
        total[1:] += np.cumsum(pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        last = min(max(first + 1, int(np.searchsorted(total, total[first] + most, "right")) - 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


_SHINGLE_FACTORS = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: Texts, kind: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed ``width``-word shingles of every text, sorted, and
    the offset of each text's set. A shorter text that has words is a single
    shingle."""
    starts, ends, at = texts.words(kind)
    hashes = span_hashes(texts.data, starts, ends)
    counts = np.diff(at)
    n = len(hashes)
    sums = np.zeros(max(0, n - width + 1), np.uint64)
    for k in range(width):
        sums += hashes[k : k + len(sums)] * _SHINGLE_FACTORS[k]
    doc = np.repeat(np.arange(len(counts)), counts)
    whole = np.arange(len(sums)) + width <= at[1:][doc[: len(sums)]] if len(sums) else np.zeros(0, bool)
    sets, owners = mix(sums[whole]), doc[: len(sums)][whole]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        extra = np.zeros(len(short), np.uint64)
        for k in range(width):
            has = counts[short] > k
            extra[has] += hashes[at[short[has]] + k] * _SHINGLE_FACTORS[k + width]
        sets, owners = np.concatenate([sets, mix(extra)]), np.concatenate([owners, short])
    order = np.lexsort((sets, owners))
    sets, owners = sets[order], owners[order]
    if len(sets):
        new = np.concatenate([[True], (sets[1:] != sets[:-1]) | (owners[1:] != owners[:-1])])
        sets, owners = sets[new], owners[new]
    return sets, np.searchsorted(owners, np.arange(len(counts) + 1))
