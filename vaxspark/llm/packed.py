"""Pairs of numbers shuffled as a few long binary rows.

A row for every word or shingle of a corpus costs many times its own bytes in
Spark's row format. ``pack`` puts the pairs of one bucket into one row;
``repartitionById`` on the bucket brings equal keys together, and ``unpack``
returns a partition's pairs as arrays.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def _runs(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer((cuts * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The high bits of a 64-bit key give its bucket."""
    return (((keys.view(np.uint64) >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)


def pack(keys: np.ndarray, refs: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Rows (bucket, keys, refs)."""
    bucket = bucket_of(keys, buckets)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else np.zeros(0, np.int64)
    cuts = np.append(first, len(bucket))
    return pa.RecordBatch.from_arrays([pa.array(bucket[first].astype(np.int32)), _runs(keys[order], cuts), _runs(refs[order], cuts)], ["bucket", "keys", "refs"])


def unpack(batches: Iterable[pa.RecordBatch], key_type: type, ref_type: type) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a partition."""
    found: dict[str, list[np.ndarray]] = {"keys": [np.zeros(0, key_type)], "refs": [np.zeros(0, ref_type)]}
    types = {"keys": key_type, "refs": ref_type}
    for batch in batches:
        for name, into in found.items():
            column = batch.column(name)
            ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
            if len(column) and ends[-1] > ends[0]:
                into.append(np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]].copy().view(types[name]))
    return np.concatenate(found["keys"]), np.concatenate(found["refs"])
