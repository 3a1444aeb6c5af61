"""Packing by binary lengths: no sequence crosses a document and none is padded.

A document's tokens are cut into pieces whose lengths are powers of two: as many of the full
length as fit, then one for each binary digit of the rest. Every piece is a sequence of its own.
Sequences of one length form a bucket, and a training batch takes sequences of one bucket
(``pieces.write.partitionBy("bucket")`` lays them out so).

Documents are tokenised and cut where they are read; nothing is shuffled. A null or empty text has
the closing id alone. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import word_bpe

MAX_LENGTH = 2048
END_ID = 1

PIECES = ("doc_id bigint, start bigint, length bigint, bucket int, token_ids binary, doc_tokens bigint")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def binary_lengths(n: int, longest: int = MAX_LENGTH) -> list[int]:
    """``n`` as a sum of powers of two up to ``longest``, in falling order."""
    full, rest = divmod(n, longest)
    return [longest] * full + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


@lru_cache(maxsize=1)
def _memory(spec: str) -> word_bpe.Memory:
    """Words to their ids as unsigned 32-bit little-endian bytes, encoded by the tokenizers library."""
    from tokenizers import Tokenizer

    word_bpe.check_kind(spec)
    whole = Tokenizer.from_str(spec)
    model = whole.model
    specials = [t.content for t in whole.get_added_tokens_decoder().values()]
    known: dict[str, bytes] = {}

    def ids_of(piece: str) -> bytes:
        if (found := known.get(piece)) is None:
            if len(known) > word_bpe.REMEMBERED:
                known.clear()
            found = known[piece] = array("I", [t.id for t in model.tokenize(word_bpe.as_letters(piece))]).tobytes()
        return found

    def encode(words: list[str]) -> list[bytes]:
        return [array("I", whole.encode(w, add_special_tokens=False).ids).tobytes() if any(s in w for s in specials)
                else b"".join(map(ids_of, word_bpe.pieces(w))) for w in words]

    return word_bpe.Memory(encode)


def pack(docs: DataFrame, tokenizer_file: str | None = None, max_length: int = MAX_LENGTH,
         end_id: int = END_ID) -> DataFrame:
    """One row per piece of the documents in ``docs`` (``doc_id``, ``text``).

    ``token_ids`` holds the piece's ids as unsigned 32-bit little-endian integers, ``start`` the
    number of the document's ids before it, ``doc_tokens`` all ids of the document with ``end_id``
    at its end. ``sequence_id`` is unique to the piece; ``offset`` in the sequence is 0.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        spec = file.read()
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("bucket", pa.int32()),
                        ("token_ids", pa.binary()), ("doc_tokens", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, end = _memory(spec), array("I", [end_id]).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [word_bpe.split_words(t or "") for t in part.column(1).to_pylist()]
                memory.learn(texts)
                rows = []
                for doc_id, words in zip(part.column(0).to_pylist(), texts):
                    ids = b"".join(map(memory.__getitem__, words)) + end
                    start, total = 0, len(ids) // 4
                    for length in binary_lengths(total, max_length):
                        rows.append((doc_id, start, length, length.bit_length() - 1,
                                     ids[4 * start:4 * (start + length)], total))
                        start += length
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    pieces = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")})


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents, with a checksum in place of their ids."""
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "bucket")
