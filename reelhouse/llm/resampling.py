"""Draws the documents that look most like a target, by importance resampling on hashed word features.

Features are single words and pairs of neighbouring words, hashed into buckets. A bucket's gain says how much
more frequent it is in the target than in the corpus, and a document's weight is the mean gain of its
features. Adding noise from a Gumbel distribution to the weights and taking the highest sums draws documents
without replacement, in proportion to how much likelier the target makes them. The noise follows from the
document's id, so a draw can be repeated.

The sum of gains is taken by bits. A document's bucket counts become bitplanes, one bit per bucket; so do the
positive and the negative gains. Two planes share as many units of a power of two as their AND has bits set,
and the sum over all pairs of planes is the exact sum over all features.

A null text has no features, weight 0, and is not drawn unless no length is asked for. Repeated rows count as
often as they occur and have equal scores. An empty table gives an empty result; an empty target gives every
bucket a gain by its frequency in the corpus alone.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.scratch import stored

BUCKETS = 10_000
GAIN_UNITS = 1000
MIN_WORDS = 20
DRAW_PERCENT = 25
SEED = 7

#: Documents whose counts are turned into bitplanes at once: 5 MB of counts.
_TOGETHER = 64
_WORDS_OF_PLANE = -(-BUCKETS // 64)

# ASCII letters become lower case, other ASCII characters but digits a space; words are what stands between.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def feature_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every word and pair of words."""
    words = text.translate(_TO_WORDS).split()
    single = list(map(crc32, words))
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), single))
    return len(words), np.array([*single, *pairs], np.int64) % BUCKETS


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (text.as_py() or b"" for text in batch.column("text"))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all of ``texts``; one row per partition and bucket is all that moves."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in _texts(batch):
                total += np.bincount(feature_buckets(text)[1], minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(some), "n": pa.array(total[some])})

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    found = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # one row per bucket
        found[bucket] = n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log ratio of smoothed frequencies of every bucket, in whole units."""
    all_corpus, all_target = float(corpus.sum()), float(target.sum())
    return np.array([math.floor(GAIN_UNITS * math.log((t + 1) * (all_corpus + BUCKETS) / ((s + 1) * (all_target + BUCKETS))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def bitplanes(values: np.ndarray) -> np.ndarray:
    """Bits of the last axis of ``values`` (not negative): planes first, lowest bit first, 64 values in a word."""
    height = int(values.max(initial=0)).bit_length()
    padded = np.zeros((height, *values.shape[:-1], _WORDS_OF_PLANE * 64), np.uint8)
    for k in range(height):
        padded[k, ..., :values.shape[-1]] = values >> k & 1
    return np.packbits(padded, axis=-1).view(np.uint64)


def summed_gains(counts: np.ndarray, positive: np.ndarray, negative: np.ndarray) -> np.ndarray:
    """For each row of ``counts``, the sum of gains over its features; the gains come as two sets of bitplanes."""
    total = np.zeros(len(counts), np.int64)
    for i, plane in enumerate(bitplanes(counts)):
        for sign, gains in ((1, positive), (-1, negative)):
            for k, gain in enumerate(gains):
                total += sign * (np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64) << (i + k))
    return total


def noise(doc_id: object, seed: int = SEED) -> int:
    """Gumbel noise in whole units, from the id alone."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-GAIN_UNITS * math.log(-math.log((drawn + 0.5) / 4294967296)))


def scored(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""
    positive, negative = bitplanes(np.maximum(gains, 0)), bitplanes(np.maximum(-gains, 0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _TOGETHER):
                batch = whole.slice(start, _TOGETHER)
                found = [feature_buckets(text) for text in _texts(batch)]
                counts = np.stack([np.bincount(buckets, minlength=BUCKETS) for _, buckets in found])
                features = np.array([len(buckets) for _, buckets in found], np.int64)
                weight = summed_gains(counts, positive, negative) // np.maximum(features, 1)
                lift = np.array([noise(i, seed) for i in batch.column("doc_id").to_pylist()], np.int64)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id"), "n_words": pa.array([n for n, _ in found], pa.int64()),
                    "n_features": pa.array(features), "weight": pa.array(weight), "score": pa.array(weight + lift)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        score, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint, score bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAW_PERCENT, min_words: int = MIN_WORDS,
             seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; undrawn ones have no rank.

    ``percent`` of the documents with at least ``min_words`` words are drawn. Ranks come from the number of
    documents per score: scores are whole numbers from a range that does not grow with the corpus, and the
    noise spreads even equal texts over them, so no score gathers many documents.
    """
    documents = stored(scored(docs, bucket_gains(bucket_counts(docs), bucket_counts(target)), seed), "document-scores")
    long_enough = F.col("n_words") >= min_words
    per_score = documents.where(long_enough).groupBy("score").count().collect()
    wanted = percent * sum(n for _, n in per_score) // 100
    above, ahead = [], 0
    for score, n in sorted(per_score, reverse=True):
        if ahead >= wanted:
            break
        above.append((score, ahead))
        ahead += n
    spark = docs.sparkSession
    offsets = spark.createDataFrame(above, "_score bigint, _ahead bigint")
    joined = documents.join(F.broadcast(offsets), long_enough & (F.col("score") == F.col("_score")), "left")
    within = F.expr("row_number() over (partition by _score order by doc_id nulls last)")
    drawn = joined.where("_score is not null").withColumn("rank", F.col("_ahead") + within)
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).cast("bigint").alias("rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return drawn.select(*columns, rank).unionByName(
        joined.where("_score is null").select(*columns, F.lit(None).cast("bigint").alias("rank")))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark's texts."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
