"""Round trips: archives, chats and tokens; URL verdicts."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelhouse.llm import archives, chat, packing, token_counts, urls, warc


def _record(**headers):
    block = headers.pop("block")
    lines = [f"WARC-{k.replace('_', '-')}: {v}" for k, v in headers.items()]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_segments_are_reassembled_from_any_file(spark, scratch):
    """Made-up archives: a record in three segments over two files, a plain one, a cut one and a broken chunk."""
    body = b"WARC/1.1\r\n\r\n\xff\x00" + b"x" * 50
    message = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: gzip, Chunked\r\n\r\n" + b"%x;e=1\r\n%s\r\n5\r\nhello\r\n0\r\nT: 1\r\n\r\n" % (len(body), body)
    parts = [message[:20], message[20:70], message[70:]]
    first = _record(Type="response", Record_ID="<a>", Segment_Number=1, block=parts[0])
    second = _record(Type="continuation", Record_ID="<a2>", Segment_Origin_ID="<a>", Segment_Number=2, block=parts[1])
    third = _record(Type="continuation", Record_ID="<a3>", Segment_Origin_ID="<a>", Segment_Number=3,
                    Segment_Total_Length=len(message), block=parts[2])
    plain = _record(Type="response", Record_ID="<b>", block=b"HTTP/1.1 200 OK\r\n\r\nplain")
    cut = _record(Type="response", Record_ID="<c>", Segment_Number=1, block=b"HTTP/1.1 200 OK\r\n\r\n")
    broken = _record(Type="response", Record_ID="<d>", block=b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nzz\r\n")
    with open(os.path.join(scratch, "1.warc"), "wb") as file:
        file.write(third + plain + first + cut + first)
    with open(os.path.join(scratch, "2.warc.gz"), "wb") as file:
        file.write(gzip.compress(second) + gzip.compress(broken))
    open(os.path.join(scratch, "3.warc"), "wb").close()
    found = {r["record_id"]: r for r in warc.read_archives(spark, scratch).collect()}
    assert {k: r["payload"] and bytes(r["payload"]) for k, r in found.items()} == {
        "<a>": body + b"hello", "<b>": b"plain", "<c>": None, "<d>": None}
    assert found["<c>"]["problem"] == "segment missing" and found["<d>"]["problem"] == "broken chunk"


def test_damaged_archives_are_reported_and_the_rest_is_read(spark, scratch):
    """Made-up damage: a cut record, one without a length, stray bytes, a cut gzip file; and a record that isn't HTTP."""
    good = _record(Type="response", Record_ID="<good>", block=b"HTTP/1.1 200 OK\r\n\r\nbody")
    dns = _record(Type="response", Record_ID="<dns>", block=b"20260101 a.example. 300 IN A 10.0.0.1")
    unsized = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <unsized>\r\n\r\nHTTP/1.1 200 OK\r\n\r\n"
    cut = _record(Type="response", Record_ID="<cut>", block=b"HTTP/1.1 200 OK\r\n\r\n" + b"x" * 100)[:-60]
    noise = random.Random(2).randbytes(5000)
    files = {"1.warc": unsized + b"stray\nbytes\n" + dns + cut, "2.warc": b"stray\r\n" + good,
             "3.warc.gz": gzip.compress(_record(Type="resource", Record_ID="<zipped>", block=noise))[:2000]}
    for name, content in files.items():
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(content)
    found = {(r["record_id"], r["payload"] and bytes(r["payload"]), (r["problem"] or "").split(":")[0])
             for r in warc.read_archives(spark, scratch).collect()}
    assert found == {("<good>", b"body", ""), ("<dns>", b"20260101 a.example. 300 IN A 10.0.0.1", ""),
                     ("<unsized>", None, "no length stated"), ("<cut>", None, "cut off"), (None, None, "bytes outside of records"),
                     (None, None, "damaged compression")}


def test_pages_written_with_revisits_read_back(spark, tmp_path):
    pages = {1: "é" * 600, 2: "é" * 600, 3: "short", 4: "short", 5: None, 6: "\r\n\r\nWARC/1.1\r\n" * 9000, 9: "é" * 600}
    spark.createDataFrame([(k, "http://a.example/", h) for k, h in pages.items()], "page_id bigint, url string, html string"
                          ).write.parquet(str(tmp_path / "pages.parquet"))
    found = {r["page_id"]: tuple(r)[1:] for r in archives.page_archive_round_trip(spark, str(tmp_path)).collect()}
    raw = {k: (h or "").encode() for k, h in pages.items()}
    assert found == {k: (len(b), hashlib.sha1(b).hexdigest(), *(("revisit", 9) if k in (1, 2) else ("response", None)))
                     for k, b in raw.items()}


def test_chats_read_back_exactly_whatever_they_quote(spark):
    rng = random.Random(1)
    # Made-up turns from signs that the template gives a meaning to.
    signs = ["<", "|", "\\", "<|end|>", "<|says|>", "<|turn|>", "\n", "é", "user", ""]
    rows = [(k % 40, k, rng.choice(["user", "assistant", "<|", None]),
             None if k % 9 == 0 else "".join(rng.choices(signs, k=8))) for k in range(400)]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    made = chat.format_conversations(messages.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts")))
    read = made.select("conv_id", chat.read_turns(chat.formatted_text(F.col("segments"))).alias("turns"),
                       chat.learned_text(F.col("segments")).alias("learned")).collect()
    for r in read:
        own = [(role or "", text or "") for conv, _, role, text in rows if conv == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == own
        assert r["learned"] == "".join(text for role, text in own if role == "assistant")


def test_attachments_become_numbered_placeholders(spark):
    parts = [("text", "see <", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None),
             (None, "|x", None, None, None, None, None), ("audio", None, "b.wav", None, None, 1.5, None),
             ("document", None, "c.pdf", None, None, None, 2), ("video", None, "d.mp4", None, None, None, None)]
    rows = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                                 f"conv_id int, turn int, role string, parts array<{chat.PART_TYPE}>")
    row = chat.format_conversations(rows).select(chat.formatted_text(F.col("segments")).alias("text"), "attachments").first()
    assert row["text"] == ("<|turn|>user<|says|>see <\\<|image:2|>|x<|audio:4|><|document:5|><|video:6|><|end|>"
                           "<|turn|>assistant<|says|><|end|>")
    assert [(a["uri"], a["tokens"]) for a in row["attachments"]] == [("a.png", 3), ("b.wav", 38), ("c.pdf", 1024), ("d.mp4", 1)]


def test_tokens_equal_those_of_the_library(spark):
    library = Tokenizer.from_file(packing.default_tokenizer())
    rng = random.Random(2)
    signs = "ab cAB'sre \t\n\x1c\u0301éÉßŸΣİσς1²½中文_-!ª한"
    # Made-up texts of signs that normalisation and special tokens treat in their own way.
    texts = [None, "", "a" * 5000, "<|endoftext|>x<|startoftext|>", *(
        "".join(rng.choices([*signs, "<|endoftext|>", "the ", "aaaa"], k=rng.randrange(1, 50))) for _ in range(800))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    counted = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs).collect()}
    assert [counted[k] for k in range(len(texts))] == [len(e) for e in expected]
    pieces, ids = packing.pack(docs, max_length=64).orderBy("doc_id", "start").collect(), {}
    for p in pieces:
        own = ids.setdefault(p["doc_id"], [])
        assert p["start"] == len(own) and p["length"] == 1 << p["bucket"] <= 64
        own += array("I", bytes(p["token_ids"]))
        assert len(own) <= p["doc_tokens"]
    assert [ids[k] for k in range(len(texts))] == [[*e, 1] for e in expected]
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)


def test_binary_lengths():
    assert packing.binary_lengths(5000, 2048) == [2048, 2048, 512, 256, 128, 8]
    assert packing.binary_lengths(1) == [1]


def test_rules_come_before_the_model(spark):
    rows = [("http://A.com/x", "a.com", "/x", "com/", "allow"), ("http://com", "com", "", None, "allow"),
            ("x://www.EXAMPLE.com/en/?a://b.net/fr/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
            ("http://m.example.com/en/1#a", "m.example.com", "/en/1", "example.com/en/", "block"),
            ("http://a.net/fr/", "a.net", "/fr/", "net/fr/", "block"), ("http://telecom/x", "telecom", "/x", None, "allow"),
            (None, "", "", None, "allow"), ("no address", "", "", None, "allow"),
            ("http://big-casino.example.org/1", "big-casino.example.org", "/1", None, "block")]
    pages = spark.createDataFrame([(r[0], "clash") for r in rows], "url string, host string")
    found = urls.judge_urls(pages, urls.labelled_urls(spark)).select("url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, found), key=str) == sorted(rows, key=str)


def test_the_model_holds_on_unseen_names(spark):
    known = urls.labelled_urls(spark)
    unseen = F.pmod(F.xxhash64(F.regexp_extract("url", r"([\w-]+)\.example", 1)), F.lit(5)) == 0
    judged = urls.judge_urls(known.where(unseen).withColumnRenamed("verdict", "truth"), known.where(~unseen), rules=())
    right = judged.agg(F.avg((F.col("truth") == F.col("verdict")).cast("double"))).first()[0]
    assert right > 0.6
    assert urls.judge_urls(known, known.limit(0), rules=()).select("verdict").distinct().first()[0] == "allow"


def test_the_pipeline_keeps_columns_until_the_last_stage(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == columns and rows * 0.8 < docs.count() < rows, name
        rows = docs.count()
    assert corpus_pipeline.packing(spark, docs, odd_dir).select("doc_id").distinct().count() <= rows
