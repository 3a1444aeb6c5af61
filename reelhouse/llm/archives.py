"""Web archives written from tables of pages: one record per page, long ones in segments, repeated payloads once.

Null payloads are empty. Pages may share an id only if no two of them have equal long payloads; a page without an id
gets a record whose id names none. An empty table gives archives without records.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import warc
from reelhouse.llm.scratch import stored
from reelhouse.session import scratch_path

MIN_REVISIT_BYTES = 1000
CHUNK_BYTES = 5_000
SEGMENT_BYTES = 24_000
RECORDS_PER_FILE = 4_000


def _record(record_id: str, kind: str, headers: list[str], block: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}", "WARC-Date: 2026-01-01T00:00:00Z",
             "Content-Type: application/http;msgtype=response", *headers, f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def _page_records(page_id: int, url: str | None, payload: bytes, original: int | None) -> Iterator[bytes]:
    """The records of one page: a revisit, a response, or a response and its continuations."""
    head = [f"WARC-Target-URI: {url}"] if url and url.isprintable() else []
    if original is not None:
        yield _record(f"<urn:page:{page_id}>", "revisit", [*head, f"WARC-Refers-To: <urn:page:{original}>"], b"HTTP/1.1 200 OK\r\n\r\n")
        return
    chunks = [payload[k:k + CHUNK_BYTES] for k in range(0, len(payload), CHUNK_BYTES)]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\n\r\n" + b"".join(
        b"%x\r\n%s\r\n" % (len(c), c) for c in [*chunks, b""])
    if len(block) <= SEGMENT_BYTES:
        yield _record(f"<urn:page:{page_id}>", "response", head, block)
        return
    segments = [block[k:k + SEGMENT_BYTES] for k in range(0, len(block), SEGMENT_BYTES)]
    yield _record(f"<urn:page:{page_id}>", "response", [*head, "WARC-Segment-Number: 1"], segments[0])
    for k, segment in enumerate(segments[1:], 2):
        last = [f"WARC-Segment-Total-Length: {len(block)}"] * (k == len(segments))
        yield _record(f"<urn:page:{page_id}:{k}>", "continuation", [
            *head, f"WARC-Segment-Origin-ID: <urn:page:{page_id}>", f"WARC-Segment-Number: {k}", *last], segment)


def _written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            rows = batch.slice(at, 200).to_pylist()
            records = [r for row in rows for r in _page_records(row["page_id"], row["url"], row["payload"], row["original"])]
            yield pa.record_batch([pa.array(records, pa.binary())], names=["record"])


def write_archives(pages: DataFrame) -> str:
    """Write one record per page, long ones in segments, and return the folder of the archives.

    Of pages with equal payloads of at least 1000 bytes, the one with the largest id holds the payload.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    long = pages.where(F.octet_length(payload) >= MIN_REVISIT_BYTES).select("page_id", F.sha1(payload).alias("digest"))
    groups = long.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = long.join(groups, "digest").where("page_id < original").select("page_id", "original")
    rows = pages.select("page_id", "url", payload.alias("payload")).join(repeated, "page_id", "left")
    path = scratch_path(spark, "archives")
    # Records are bytes; as text they are written as they are, with the gap between records as line end.
    (rows.select("page_id", "url", "payload", "original").mapInArrow(_written, "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))
    return path


def page_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Length, digest and kind of record of every page, read back from archives of all pages."""
    path = write_archives(spark.read.parquet(f"{folder}/pages.parquet"))
    facts = stored(warc.payload_facts(warc.read_archives(spark, path)), "archive-payloads")
    page = lambda name: F.regexp_extract(name, r"page:(-?\d+)>", 1).cast("bigint")
    return warc.resolve_revisits(facts).select(
        page("record_id").alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("sha1").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
