"""Web archives: records read from WARC files, segments put together, payloads decoded.

A long record may be split over several: the first has segment number 1, the others are
continuations that name it as their origin and may lie in any file. Segments are grouped by
origin and ordered by number, their total length is checked against what the last one states, and
the chunked transfer framing of the HTTP message is taken off. Records in one piece are decoded
where they are read; only segments are shuffled.

A record that can't be decoded whole keeps a null payload and says why in ``problem``: one that is cut off, states no
length, or lacks a segment or chunk. Where an archive itself is damaged, one record without an id says so, and
reading goes on at the next record that can be found. Repeated segments with equal numbers count once. A folder
without archives is an error of Spark's reader; an empty archive has no records.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FIELDS = [
    ("record_id", "WARC-Record-ID"), ("record_type", "WARC-Type"), ("target_uri", "WARC-Target-URI"),
    ("refers_to", "WARC-Refers-To"), ("payload_digest", "WARC-Payload-Digest"),
]
_RECORD = pa.schema([
    *[(name, pa.string()) for name, _ in _FIELDS], ("origin_id", pa.string()), ("segment", pa.int32()),
    ("total_length", pa.int64()), ("block", pa.binary())])
_RECORD_DDL = ", ".join(f"{name} string" for name, _ in _FIELDS) + \
    ", origin_id string, segment int, total_length bigint, block binary"
_DECODED = pa.schema([*[(name, pa.string()) for name, _ in _FIELDS], ("payload", pa.binary()), ("problem", pa.string())])
_DECODED_DDL = ", ".join(f"{name} string" for name, _ in _FIELDS) + ", payload binary, problem string"

#: Bytes of blocks that leave a task's Python side at once.
_BATCH_BYTES = 8 << 20


class Undecodable(ValueError):
    """A record whose payload isn't whole."""


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Headers (names in lower case) and block of each record of an archive, plain or gzipped, and what is wrong with it.

    Damage between records gives an entry without headers.
    """
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    lost = False  # looking for the start of a record after damage
    try:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                if line.strip() and not lost:
                    lost = True
                    yield {}, b"", "bytes outside of records"
                continue
            lost = False
            headers: dict[str, str] = {}
            while (line := stream.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.strip().lower()] = value.strip()
            length = _number(headers, "content-length")
            if length is None:
                lost = True
                yield headers, b"", "no length stated"
                continue
            block = stream.read(length)
            yield headers, block, None if len(block) == length else f"cut off: {len(block)} of {length} bytes"
    except (EOFError, OSError, zlib.error) as damage:
        yield {}, b"", f"damaged compression: {damage}"


def _number(headers: dict[str, str], name: str) -> int | None:
    value = headers.get(name, "")
    return int(value) if value.isascii() and value.isdigit() else None


def join_segments(segments: list[tuple[int, bytes]], total_length: int | None) -> bytes:
    """The block of a split record from its numbered segments."""
    by_number = dict(segments)
    if sorted(by_number) != list(range(1, len(by_number) + 1)) or total_length is None:
        raise Undecodable("segment missing")
    block = b"".join(by_number[k] for k in sorted(by_number))
    if len(block) != total_length:
        raise Undecodable(f"{len(block)} bytes in segments, {total_length} stated")
    return block


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP message without chunked transfer framing; a block of another protocol is all payload."""
    if not block.startswith(b"HTTP/"):
        return block
    head, end, body = block.partition(b"\r\n\r\n")
    if not end:
        raise Undecodable("no end of HTTP headers")
    if not re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head):
        return body
    chunks, at = [], 0
    while True:
        line_end = body.find(b"\r\n", at)
        try:
            size = int(body[at:line_end].split(b";")[0], 16) if line_end >= 0 else -1
        except ValueError:
            size = -1
        start = line_end + 2
        if size < 0 or size and body[start + size:start + size + 2] != b"\r\n":
            raise Undecodable("broken chunk")
        if not size:
            return b"".join(chunks)
        chunks.append(body[start:start + size])
        at = start + size + 2


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += 200 + sum(len(v) for v in row if isinstance(v, (bytes, str)))
        if size > _BATCH_BYTES:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _decoded(record_type: str | None, facts: tuple, block) -> tuple:
    """``block`` gives the whole block; of records other than responses it is the payload."""
    try:
        whole = block()
        return (*facts, http_payload(whole) if record_type in ("response", "revisit") else whole, None)
    except Undecodable as problem:
        return (*facts, None, str(problem))


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for content in batch.column(0):
                for headers, block, problem in parse_records(content.as_py()):
                    if _number(headers, "warc-segment-number") is None:
                        facts = tuple(headers.get(h.lower()) for _, h in _FIELDS)
                        yield (*facts, None, problem) if problem else _decoded(facts[1], facts, lambda b=block: b)
    return _batches(rows(), _DECODED)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for content in batch.column(0):
                # A segment that is cut off shows in the total length.
                for headers, block, _ in parse_records(content.as_py()):
                    number = _number(headers, "warc-segment-number")
                    if number is not None:
                        facts = tuple(headers.get(h.lower()) for _, h in _FIELDS)
                        yield (*facts, headers.get("warc-segment-origin-id") or facts[0], number,
                               _number(headers, "warc-segment-total-length"), block)
    return _batches(rows(), _RECORD)


def _reassembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for k in range(batch.num_rows):  # one record at a time: blocks may be long
                row = batch.slice(k, 1).to_pylist()[0]
                facts = tuple((row["first"] or {}).get(name) for name, _ in _FIELDS)
                parts = [(s["segment"], s["block"]) for s in row["segments"]]
                yield _decoded(facts[1], facts, lambda: join_segments(parts, row["total_length"]))
    return _batches(rows(), _DECODED)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files under ``path``: its main headers, ``payload`` and ``problem``.

    Payloads of responses and revisits are HTTP bodies. Continuations don't show as records.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    segments = files.mapInArrow(_segments, _RECORD_DDL)
    head = F.struct(*[name for name, _ in _FIELDS])
    split = segments.groupBy("origin_id").agg(
        F.max(F.when(F.col("segment") == 1, head)).alias("first"), F.max("total_length").alias("total_length"),
        F.collect_list(F.struct("segment", "block")).alias("segments"))
    return files.mapInArrow(_whole, _DECODED_DDL).unionByName(
        split.drop("origin_id").mapInArrow(_reassembled, _DECODED_DDL))


def payload_facts(records: DataFrame) -> DataFrame:
    """``record_id``, ``record_type``, ``refers_to``, and length and SHA-1 of each record's own payload."""
    return records.select("record_id", "record_type", "refers_to",
                          F.octet_length("payload").cast("bigint").alias("bytes"), F.sha1("payload").alias("sha1"))


def resolve_revisits(facts: DataFrame) -> DataFrame:
    """``payload_facts`` with revisits given the length and digest of the record they refer to.

    They get nulls if that record isn't there.
    """
    revisits = facts.where(F.col("record_type") == "revisit").drop("bytes", "sha1")
    originals = facts.where(F.col("record_type") != "revisit").select(F.col("record_id").alias("refers_to"), "bytes", "sha1")
    return facts.where(F.col("record_type") != "revisit").unionByName(revisits.join(originals, "refers_to", "left"))
