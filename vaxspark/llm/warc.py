"""WARC archives: writing pages as records, and reassembling segments.

``write_archive`` stores each page as an HTTP response in chunked transfer
framing. Blocks longer than ``segment_bytes`` are cut into a first record and
continuation records. A page whose content another record already holds is a
revisit record without content.

``read_archive`` parses records in parallel, ``reassemble`` groups continuation
records by the record they continue, orders them by segment number, verifies
their total length and undoes the chunked framing.

The files are gzip-compressed and written and read by Spark's text source with
the version line as separator. The writer ends a chunk inside any copy of that
line in a page, so it never occurs in the written content. A foreign record
that does contain it is put together again from its Content-Length.

Null html is empty; null urls and ids leave their header out. Repeated rows are
records of their own.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1\r\n"
CHUNK = 4096
RECORD = "record string, kind string, origin string, segment int, total_length long, page_id long, refers_to long, digest string, block binary, complete boolean"


def originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """For each content of at least ``min_bytes`` that several records share
    (digest), the largest page_id; its record keeps the content."""
    shared = pages.where(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("copies"))
    return shared.where("copies > 1").select("digest", "keeper")


def _chunked(payload: bytes) -> bytes:
    """Chunked transfer framing; no chunk holds a whole version line."""
    cuts = {0, len(payload), *range(0, len(payload), CHUNK), *(m.start() + 4 for m in re.finditer(re.escape(VERSION), payload))}
    ends = sorted(cuts)
    parts = [b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        size = body[at:line].split(b";")[0].strip() if line >= 0 else b""
        if not re.fullmatch(rb"[0-9a-fA-F]+", size):
            return None
        size, at = int(size, 16), line + 2
        if size == 0:
            return b"".join(parts)
        if body[at + size : at + size + 2] != b"\r\n":
            return None
        parts.append(body[at : at + size])
        at += size + 2


def _record(kind: str, block: bytes, headers: dict[str, object]) -> bytes:
    lines = {"WARC-Type": kind, "WARC-Date": "1970-01-01T00:00:00Z", **headers, "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None)
    return VERSION + head.encode() + b"\r\n" + block


def _write(segment_bytes: int):
    def records(row: dict) -> Iterator[bytes]:
        name = f"<urn:uuid:{uuid.uuid4()}>"
        url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"]) if row["url"] else None
        common = {"WARC-Record-ID": name, "WARC-Target-URI": url, "Page-ID": row["page_id"], "WARC-Payload-Digest": f"sha1:{row['digest']}"}
        if row["revisits"] is not None:
            block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % row["bytes"]
            profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            yield _record("revisit", block, {**common, "WARC-Profile": profile, "Refers-To-Page-ID": row["revisits"], "Content-Type": "application/http; msgtype=response"})
            return
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + _chunked(row["payload"])
        segments = [block[k : k + segment_bytes] for k in range(0, len(block), segment_bytes)]
        split = len(segments) > 1
        yield _record("response", segments[0], {**common, "WARC-Segment-Number": 1 if split else None, "Content-Type": "application/http; msgtype=response"})
        for number, segment in enumerate(segments[1:], 2):
            total = len(block) if number == len(segments) else None
            own = {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}
            yield _record("continuation", segment, own)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                written = [r for row in batch.slice(k, 500).to_pylist() for r in records(row)]
                # The text source writes the bytes of a string as they are.
                values = pa.array(written, pa.binary())
                yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.string(), len(values), values.buffers())], ["value"])

    return run


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 1000, segment_bytes: int = 32_768) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files below ``path``."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "bytes": F.octet_length("payload")})
    # Contents with very many copies are skewed keys; adaptive execution splits them.
    rows = rows.join(originals(rows.select("page_id", "digest", "bytes"), min_revisit_bytes), "digest", "left")
    rows = rows.withColumn("revisits", F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))).drop("keeper")
    rows = rows.withColumn("payload", F.when(F.col("revisits").isNull(), F.col("payload")))
    rows.mapInArrow(_write(segment_bytes), "value string").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _parsed(raw: bytes) -> dict:
    """The fields of RECORD from what follows a version line."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = {}
    for line in head.split(b"\r\n"):
        name, _, value = line.partition(b":")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")

    def number(name: str) -> int | None:
        return int(fields[name]) if re.fullmatch(r"-?\d+", fields.get(name, "")) else None

    length = number("content-length") or 0
    return {
        "record": fields.get("warc-record-id"), "kind": fields.get("warc-type"), "origin": fields.get("warc-segment-origin-id"),
        "segment": number("warc-segment-number"), "total_length": number("warc-segment-total-length"), "page_id": number("page-id"),
        "refers_to": number("refers-to-page-id"), "digest": fields.get("warc-payload-digest"), "block": rest[:length], "complete": len(rest) >= length,
    }


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("record", pa.string()), ("kind", pa.string()), ("origin", pa.string()), ("segment", pa.int32()), ("total_length", pa.int64()),
        ("page_id", pa.int64()), ("refers_to", pa.int64()), ("digest", pa.string()), ("block", pa.binary()), ("complete", pa.bool_()),
    ])
    held, size, raw = [], 0, b""
    for batch in batches:
        for value in batch.column("value"):
            piece = value.as_py()
            if not piece:
                continue  # before the first record of a file
            if held and not held[-1]["complete"]:
                held.pop()
                piece = raw + VERSION + piece
            raw = piece
            held.append(_parsed(raw))
            size += len(raw)
            if size > 4 << 20:
                last = held.pop()
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [last], len(raw)
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``, one row each (see RECORD)."""
    text = spark.read.option("lineSep", VERSION.decode()).text(path)
    return text.select(F.col("value").cast("binary").alias("value")).mapInArrow(_parse, RECORD)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = []
        for block in batch.column("block").to_pylist():
            head, _, body = (block or b"").partition(b"\r\n\r\n")
            framed = re.search(rb"^transfer-encoding:.*\bchunked\b", head, re.I | re.M)
            payloads.append((unchunked(body) if framed else body) if block is not None else None)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "refers_to", "kind", "digest", "block")), pa.array(payloads, pa.binary())], ["page_id", "refers_to", "kind", "digest", "block", "payload"])


def reassemble(records: DataFrame) -> DataFrame:
    """Whole records (page_id, refers_to, kind, digest, block, payload).

    The payload is null if a segment is missing or repeated, or the length or
    the framing is wrong.
    """
    own = ["page_id", "refers_to", "kind", "digest"]
    single = records.where("segment is null and origin is null").select(*own, F.when(F.col("complete"), F.col("block")).alias("block"))
    parts = records.where("segment is not null or origin is not null").select(
        F.coalesce("origin", "record").alias("origin"), F.when(F.col("origin").isNull(), F.struct(*own)).alias("first"), "total_length", F.struct("segment", "complete", "block").alias("part")
    )
    groups = parts.groupBy("origin").agg(F.max("first").alias("first"), F.max("total_length").alias("total_length"), F.array_sort(F.collect_list("part")).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["block"]))
    numbers = F.transform("parts", lambda p: p["segment"])
    whole = F.forall("parts", lambda p: p["complete"]) & (numbers == F.sequence(F.lit(1), F.size("parts"))) & (F.octet_length(joined) == F.col("total_length"))
    assembled = groups.where("first is not null").select("first.*", F.when(whole, joined).alias("block"))
    return single.union(assembled).mapInArrow(_payloads, "page_id long, refers_to long, kind string, digest string, block binary, payload binary")
