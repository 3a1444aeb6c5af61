"""Log-likelihood of whole documents under a recurrent language model trained on the corpus itself.

1. Every token of all training documents is counted; the counts give a smoothed unigram model.
2. The most frequent words become symbols of a gated recurrent network. Other words share a few symbols
   by their endings, and within such a symbol a word keeps its unigram share, so all words have a
   probability and those of one context sum to one.
3. The network starts from a short first training on few documents, is trained on every partition's
   documents at once, and the partitions' weights are averaged by their tokens.
4. All documents are scored; the network's state runs through a whole document, however long.

Words are runs of characters other than the six ASCII spaces, with A to Z in lower case; an end token
closes each document. Null texts are empty and consist of the end token. A null id counts as an empty
one when documents are held out. Repeated rows are counted, learned and scored as often as they occur.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import recurrent
from reelhouse.llm.scratch import stored

#: Words whose counts every task holds; rarer ones are joined.
HELD_WORDS = 150_000
#: A held word is at least one in so many tokens.
RAREST_HELD = 5_000_000
#: Documents of the first, short training, and how often it goes through them.
FIRST_DOCUMENTS = 1_000
FIRST_PASSES = 3

ENDING_GROUPS = recurrent.CLASS_SIZE - 1
END_SYMBOL = ENDING_GROUPS
_KNOWN_SYMBOLS = recurrent.SYMBOLS - recurrent.CLASS_SIZE

_COUNTED = 300_000  # different words that a task counts before it sends them on
_SLICE = 4_000  # documents that a task trains on or scores side by side


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by its id, is never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 1


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over the column ``text`` of all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(_words(text.as_py()))
                if len(found) > _COUNTED:
                    yield pa.record_batch([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])
                    found.clear()
        if found:
            yield pa.record_batch([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def ending_group(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDING_GROUPS


class Vocabulary:
    """Counts and symbols of the most frequent words."""

    def __init__(self, words: list[bytes], counts: np.ndarray, shares: np.ndarray):
        """``shares``: log10 of the summed smoothed counts of each ending group."""
        self.place = {w: k for k, w in enumerate(words)}
        self.logs = np.log10(np.append(counts, 0) + 0.5)
        groups = np.array([ending_group(w) for w in words], np.int64)
        known = np.arange(len(words)) < _KNOWN_SYMBOLS
        self.symbol = np.where(known, np.arange(len(words)) + recurrent.CLASS_SIZE, groups).astype(np.int32)
        # What the network's symbol leaves open: the word's share of its ending group.
        self.within = np.where(known, 0.0, self.logs[:-1] - shares[groups])
        self.shares = shares

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Symbols of a text with its end, places of the held words, and the other words."""
        words = _words(text)
        places = np.array([self.place.get(w, -1) for w in words], np.int64)
        other = np.flatnonzero(places < 0)
        rare = [words[k] for k in other]
        symbols = np.empty(len(words) + 1, np.int32)
        if len(self.symbol):
            symbols[:-1] = self.symbol[places]
        symbols[other] = [ending_group(w) for w in rare]
        symbols[-1] = END_SYMBOL
        return symbols, places[places >= 0], rare


def _trained(texts: DataFrame, vocabulary, weights: np.ndarray, passes: int = 1) -> DataFrame:
    """One row per partition: weights trained on its texts, times its tokens, and its tokens."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = recurrent.Trainer(weights)
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                read = [vocabulary.value.read(t.as_py())[0] for t in batch.column(0).slice(at, _SLICE)]
                for _ in range(passes):
                    trainer.learn(read, END_SYMBOL)
        if trainer.symbols:
            total = (trainer.flat.astype(np.float64) * trainer.symbols).tobytes()
            yield pa.record_batch([pa.array([total], pa.binary()), pa.array([trainer.symbols], pa.int64())], names=["weights", "tokens"])

    return texts.select("text").mapInArrow(train, "weights binary, tokens bigint")


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, tokens = None, 0
    for batch in batches:
        for weights, n in zip(batch.column(0), batch.column(1)):
            row = np.frombuffer(weights.as_py(), np.float64)
            total, tokens = row if total is None else total + row, tokens + n.as_py()
    if total is not None:
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary()), pa.array([tokens], pa.int64())], names=["weights", "tokens"])


def averaged(trained: DataFrame) -> np.ndarray | None:
    """Mean weights by tokens, summed in two steps so that no task gathers those of all partitions."""
    rows = stored(trained, "trained-weights")
    some = max(1, round(rows.count() ** 0.5))
    row = (rows.repartition(some).mapInArrow(_summed, "weights binary, tokens bigint")
           .coalesce(1).mapInArrow(_summed, "weights binary, tokens bigint").first())
    return None if row is None else (np.frombuffer(row["weights"], np.float64) / row["tokens"]).astype(np.float32)


_SCORED = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()),
                     ("score", pa.float64()), ("rare", pa.list_(pa.binary()))])


def _score(rows: DataFrame, vocabulary, weights: np.ndarray) -> DataFrame:
    """Scores of the texts of ``rows`` without the counts of their ``rare`` words."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                read = [known.read(t.as_py()) for t in part.column(2)]
                logs = recurrent.log_probabilities(weights, [symbols for symbols, _, _ in read], END_SYMBOL) / np.log(10)
                within = [known.within[places].sum() - sum(known.shares[ending_group(w)] for w in rare)
                          for _, places, rare in read]
                yield pa.record_batch([
                    part.column(0), part.column(1), pa.array([len(symbols) for symbols, _, _ in read], pa.int64()),
                    pa.array([len(places) for _, places, _ in read], pa.int64()),
                    pa.array([known.logs[places].sum() for _, places, _ in read], pa.float64()),
                    pa.array(logs + np.array(within), pa.float64()),
                    pa.array([rare for _, _, rare in read], pa.list_(pa.binary()))], schema=_SCORED)

    return rows.mapInArrow(score, "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base double, score double, rare array<binary>")


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of every row of ``docs`` (``doc_id``, ``text``), learned from those that aren't held out.

    ``n_known`` counts tokens that occur in training documents, ``train_tokens`` all tokens of these;
    ``base_score`` and ``score`` are log10 probabilities of the whole text by the smoothed unigram
    model and by the network.
    """
    context = docs.sparkSession.sparkContext
    training = docs.where(~is_held_out(F.col("doc_id"))).select("doc_id", "text")
    ends = training.count()
    counts = stored(word_counts(training), "word-counts")
    totals = counts.agg(F.count(F.lit(1)).alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens")).first()
    tokens, distinct = totals["tokens"] + ends, totals["words"] + (ends > 0)

    # At most RAREST_HELD words can have this share of all tokens each, and in running text far fewer do.
    frequent = counts.where(F.col("n") * RAREST_HELD >= tokens)
    held = frequent.orderBy(F.desc("n"), "word").limit(HELD_WORDS).collect()
    network_words = held[:_KNOWN_SYMBOLS]
    # Each group's smoothed counts, without the words that are symbols themselves, and one unseen word.
    group = F.crc32(F.substring("word", -2, 2)) % ENDING_GROUPS
    sums = np.full(ENDING_GROUPS, 0.5)
    for row in counts.groupBy(group.alias("g")).agg((F.sum("n") + 0.5 * F.count(F.lit(1))).alias("s")).collect():
        sums[row["g"]] += row["s"]
    for row in network_words:
        sums[ending_group(bytes(row["word"]))] -= row["n"] + 0.5
    vocabulary = context.broadcast(Vocabulary(
        [bytes(r["word"]) for r in held], np.array([r["n"] for r in held], np.float64), np.log10(np.maximum(sums, 0.5))))

    # Chosen by hash alone, so that no more than these texts ever meet in one task.
    chosen = training.select(F.xxhash64("doc_id", "text").alias("chosen")).orderBy("chosen").limit(FIRST_DOCUMENTS).distinct()
    few = (training.withColumn("hash", F.xxhash64("doc_id", "text")).join(F.broadcast(chosen), F.col("hash") == F.col("chosen"))
           .dropDuplicates(["hash"]).repartition(1).sortWithinPartitions("hash"))
    weights = averaged(_trained(few, vocabulary, recurrent.start_weights(), FIRST_PASSES))
    if weights is None:
        weights = recurrent.start_weights()
    else:
        weights = averaged(_trained(training, vocabulary, weights))

    # Rows have numbers of their own, since ids may repeat; they are stored with the scores.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text")
    scored = stored(_score(rows, vocabulary, weights), "document-scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs")))
    whole = scored.drop("rare").join(rare, "row", "left").withColumns({
        "rare_known": F.coalesce("rare_known", F.lit(0)), "rare_logs": F.coalesce("rare_logs", F.lit(0.0))})
    smoothed = float(np.log10(tokens + 0.5 * (distinct + 1)))
    end = float(np.log10(ends + 0.5))
    return whole.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.col("rare_known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.col("rare_logs") + end - F.col("n_tokens") * smoothed).alias("base_score"),
        (F.col("score") + F.col("rare_logs")).alias("score"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of all documents by both models."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
